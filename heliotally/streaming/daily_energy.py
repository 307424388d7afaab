"""Daily energy totals from a stream of readings, dropping late data like the scheduled job."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.numbers import null_to_zero, total
from heliotally.functions.times import time_literal
from heliotally.jobs.run_log import RunRecord, logged, read_progress
from heliotally.jobs.totals import upsert_increments, additive_schema, totals_table
from heliotally.operators.counters import LAG_DEPTH
from heliotally.operators.filters import (
    filter_device_prefix,
    filter_valid_timestamps,
    prepare_report_readings,
)
from heliotally.operators.lateness import (
    is_late,
    slot_checkpoints,
    with_checkpoint,
    with_arrival_slot,
)
from heliotally.operators.records import tag_records
from heliotally.operators.report import (
    with_energy_balance,
    compute_reading_energy,
    wh_to_kwh,
)
from heliotally.operators.sequence import get_latest_readings
from heliotally.operators.timestamps import collect_single_row
from heliotally.settings import FIVE_MINUTE_RULES, SUCCESS, Rules
from heliotally.sources import schemas
from heliotally.sources.carry import StateStore
from heliotally.sources.paged_log import open_log_table
from heliotally.sources.scratch import cached
from heliotally.streaming.job import StreamJob

_FINALIZED_COLUMNS = {name: f"{name}_settled" for name in schemas.ENERGIES}
_PROVISIONAL_COLUMNS = {name: f"{name}_open" for name in schemas.ENERGIES}
_TOTALS_SCHEMA = additive_schema(
    schemas.schema(
        schemas.METRIC_RECORD,
        **dict.fromkeys(_FINALIZED_COLUMNS.values(), schemas.DOUBLE),
    ),
    _FINALIZED_COLUMNS.values(),
)
# Each log row stores the running maximum of these, so the last successful run has all of them.
_WATERMARK_COLUMNS = ("newest", "last_slot", "horizon")
_LOG_SCHEMA = schemas.schema(
    schemas.RUN_LOG,
    delivery=schemas.LONG,
    **dict.fromkeys(_WATERMARK_COLUMNS, schemas.TIMESTAMP),
)


def _summarize_progress(log: DataFrame) -> DataFrame:
    succeeded = F.col("status") == SUCCESS
    max_exprs = (
        F.max(F.when(succeeded, F.col(name))).alias(name)
        for name in ("delivery", *_WATERMARK_COLUMNS)
    )
    return log.agg(null_to_zero(F.max("log_id")).alias("attempts"), *max_exprs)


def _is_before(watermark: datetime | None) -> Column:
    return (F.col("created_at") < time_literal(watermark)).eqNullSafe(True)


def _build_slots(batch: DataFrame, progress: Row) -> DataFrame:
    """Return the batch's arrival slots. Slots started in an earlier batch keep their checkpoint."""
    inherited_checkpoint = F.when(
        F.col("slot") > time_literal(progress.last_slot), time_literal(progress.newest)
    )
    checkpoint = F.greatest(
        "checkpoint", inherited_checkpoint, time_literal(progress.horizon)
    )
    return slot_checkpoints(batch).withColumn("checkpoint", checkpoint)


def _compute_batch_bounds(slots: DataFrame, progress: Row) -> DataFrame:
    """Return one row with the batch's event-time range and the updated watermarks."""
    watermark_exprs = (
        F.greatest(F.max(column), time_literal(progress[name])).alias(name)
        for name, column in zip(
            _WATERMARK_COLUMNS, ("newest", "slot", "checkpoint"), strict=True
        )
    )
    return slots.agg(
        F.min("oldest").alias("starttime"),
        F.max("newest").alias("endtime"),
        *watermark_exprs,
    )


def _prune_state(readings: DataFrame, watermark: datetime | None) -> DataFrame:
    is_finalized = _is_before(watermark)
    return get_latest_readings(readings.filter(is_finalized), LAG_DEPTH).union(
        readings.filter(~is_finalized)
    )


def _with_derived_totals(merged: DataFrame) -> DataFrame:
    totals = {
        name: F.col(_FINALIZED_COLUMNS[name]) + F.col(_PROVISIONAL_COLUMNS[name])
        for name in schemas.ENERGIES
    }
    return wh_to_kwh(with_energy_balance(merged.withColumns(totals)))


class DailyEnergyStream(StreamJob):
    """Incrementally updates ``<folder>/totals`` from readings streamed in arrival order.

    The watermark (``horizon``) is the latest slot's checkpoint; incoming readings older than it
    are dropped. Energy before the watermark is final and is added to unrounded sums in the table.
    Later readings may still gain a new neighbour, so they are kept in state and re-evaluated in
    the next micro-batch, along with each device's last two finalized readings. The totals
    therefore match a single batch run regardless of micro-batch boundaries, and the cost of a
    micro-batch does not grow with the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = FIVE_MINUTE_RULES
    ) -> None:
        super().__init__(spark, folder)
        rules.fixed_interval()
        self.rules = rules
        self.table = totals_table(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self.log = open_log_table(spark, f"{folder}/log", _LOG_SCHEMA)
        self._carry = StateStore(spark, f"{folder}/carry", schemas.REPORT_READINGS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_arrival_slot(
            filter_valid_timestamps(filter_device_prefix(stream, self.rules))
        )

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        progress = read_progress(self.log, _summarize_progress, "delivery")
        if progress.delivery is not None and micro_batch_id <= progress.delivery:
            return
        run = RunRecord(
            progress.attempts + 1,
            datetime.now(UTC),
            extra={"delivery": F.lit(micro_batch_id)},
        )
        with logged(self.log, run), cached(_build_slots(batch, progress)) as slots:
            bounds = collect_single_row(_compute_batch_bounds(slots, progress))
            run.starttime, run.endtime, *_, watermark = bounds
            run.extra.update(
                {name: time_literal(bounds[name]) for name in _WATERMARK_COLUMNS}
            )
            on_time = prepare_report_readings(
                with_checkpoint(batch, slots).filter(~is_late()), self.rules
            )
            state = self._carry.before(micro_batch_id)
            with cached(state.union(on_time.select(*state.columns))) as readings:
                sums = self._sums(readings, progress.horizon, watermark)
                records = tag_records(sums, run.clock, self.rules.key_suffix)
                run.keys_written = upsert_increments(
                    self.table,
                    records,
                    micro_batch_id - 1,
                    micro_batch_id,
                    finish=_with_derived_totals,
                )
                self._carry.hand_on(micro_batch_id, _prune_state(readings, watermark))
        run.check()

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select("record_key", *schemas.REPORT.names)

    def _sums(
        self,
        readings: DataFrame,
        previous_watermark: datetime | None,
        watermark: datetime | None,
    ) -> DataFrame:
        """Sum the newly finalized Wh and the still provisional Wh per device-day."""
        pending = compute_reading_energy(readings, self.rules).filter(
            ~_is_before(previous_watermark)
        )
        is_finalized = _is_before(watermark)
        return pending.groupBy(*schemas.DEVICE_DAY).agg(
            *(
                total(F.when(is_finalized, F.col(wh))).alias(name)
                for wh, name in _FINALIZED_COLUMNS.items()
            ),
            *(
                total(F.when(~is_finalized, F.col(wh))).alias(name)
                for wh, name in _PROVISIONAL_COLUMNS.items()
            ),
        )
