"""Stateful incremental runs that lose no energy at batch boundaries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.times import time_literal, to_micros
from heliotally.jobs.run_log import RunRecord, logged, read_progress
from heliotally.jobs.totals import upsert_increments, additive_schema, totals_table
from heliotally.operators.counters import LAG_DEPTH
from heliotally.operators.extract import batch_bounds, fetch_readings
from heliotally.operators.filters import prepare_report_readings
from heliotally.operators.records import tag_records
from heliotally.operators.report import (
    union_with_context,
    daily_totals,
    compute_reading_energy,
)
from heliotally.operators.sequence import get_latest_readings
from heliotally.operators.timestamps import collect_single_row
from heliotally.settings import FIVE_MINUTE_RULES, SUCCESS, Rules
from heliotally.sources import schemas
from heliotally.sources.carry import StateStore
from heliotally.sources.lock import single_writer
from heliotally.sources.paged_log import open_log_table

_TOTALS_SCHEMA = additive_schema(
    schemas.schema(schemas.METRIC_RECORD, runs=schemas.LONG), (*schemas.TOTALS, "runs")
)
_LOG_SCHEMA = schemas.schema(
    schemas.RUN_LOG, read_until=schemas.TIMESTAMP, step=schemas.LONG
)
_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


def _summarize_progress(log: DataFrame) -> DataFrame:
    succeeded = F.col("status") == SUCCESS
    next_step = F.max(F.when(succeeded, F.col("step") + 1))
    return log.agg(
        F.max("log_id").alias("attempts"),
        F.coalesce(next_step, F.count_if(succeeded)).alias("step"),
        F.max(F.when(succeeded, F.col("read_until"))).alias("since"),
    )


class SeamlessJob:
    """Maintains daily totals in ``<folder>/totals`` and logs its runs in ``<folder>/log``.

    Each run saves the last two readings per device as state for the next run. Gaps, counter deltas
    and dips are therefore computed across batch boundaries, and apart from rounding the totals do
    not depend on how the input is batched.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = FIVE_MINUTE_RULES
    ) -> None:
        rules.fixed_interval()
        self.rules = rules
        self.totals = totals_table(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self.log = open_log_table(spark, f"{folder}/log", _LOG_SCHEMA)
        self._context = StateStore(spark, f"{folder}/context", schemas.REPORT_READINGS)

    def run(
        self, telemetry: DataFrame, until: datetime, clock: datetime
    ) -> RunRecord | None:
        """Process readings from the previous run's ``until`` (inclusive) to this one's (exclusive).

        Returns None without writing anything if the log shows the range was already processed.
        """
        with single_writer(self.totals):
            attempts, step, since = read_progress(
                self.log, _summarize_progress, "since"
            )
            since = since or _MIN_TIMESTAMP
            if until <= since:
                return None
            batch = fetch_readings(
                telemetry, since, until - timedelta.resolution, self.rules
            )
            extra = {"read_until": time_literal(until), "step": F.lit(step)}
            run = RunRecord((attempts or 0) + 1, clock, extra=extra)
            with logged(self.log, run):
                _, run.starttime, run.endtime = collect_single_row(batch_bounds(batch))
                is_processed = F.col("created_at") < time_literal(since)
                context = self._context.before(step).filter(is_processed)
                readings = union_with_context(
                    context, prepare_report_readings(batch, self.rules)
                )
                batch_range = to_micros(since), to_micros(until)
                run.keys_written = upsert_increments(
                    self.totals, self._records(readings, clock), *batch_range
                )
                self._context.hand_on(step, get_latest_readings(readings, LAG_DEPTH))
        return run

    def _records(self, readings: DataFrame, clock: datetime) -> DataFrame:
        new_energies = compute_reading_energy(readings, self.rules).filter(
            ~F.col("counted")
        )
        report = daily_totals(new_energies).withColumn("runs", F.lit(1))
        return tag_records(report, clock, self.rules.key_suffix)
