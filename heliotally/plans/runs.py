"""Simulated runs of the scheduled job against copies of the stored totals and the run log."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, total
from heliotally.jobs import incremental
from heliotally.jobs.run_log import (
    REJECTED_ENTRIES_SCHEMA,
    SHARED_LOG_SCHEMA,
    RunRecord,
    append_run_log,
)
from heliotally.jobs.seamless import SeamlessJob
from heliotally.jobs.totals import totals_table
from heliotally.operators import extract
from heliotally.operators.filters import filter_received_by
from heliotally.operators.records import filter_job_records, totals_by_key
from heliotally.settings import RUN_PERIOD_S
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedTable
from heliotally.sources.paged_log import open_log_table
from heliotally.sources.scratch import materialize, create_scratch_dir
from heliotally.sources.tables import Table, load


def _utc(*iso_times: str) -> tuple[datetime, ...]:
    return tuple(datetime.fromisoformat(time).replace(tzinfo=UTC) for time in iso_times)


RUN_DATE = date(2024, 3, 3)
MIDDAY, LATE_EVENING, MIDNIGHT = _utc(
    "2024-03-03 06:00", "2024-03-03 18:20", "2024-03-03 18:30"
)
_CATCH_UP_RUN_TIMES = (
    *_utc("2024-03-02 06:00", "2024-03-02 06:10", "2024-03-02 06:30"),
    LATE_EVENING,
)
_INTO_NIGHT_RUN_TIMES = _utc(
    "2024-03-02 06:00", "2024-03-02 14:00", "2024-03-02 15:00", "2024-03-02 15:00"
)
_BATCH_BOUNDARIES = _utc("2024-02-27 06:30", "2024-03-01 09:00")
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
# Simulated crashes use a short lease so the next run does not wait minutes for it to expire.
_SHORT_LEASE_S = 2.0


class _SimulatedCrash(BaseException):
    """Aborts a run like a process crash: nothing is logged and its lease is not released."""


class _CrashingLog(Table):
    """A log table that simulates a crash just before appending."""

    def append(self, df: DataFrame) -> None:
        raise _SimulatedCrash


def copy_totals_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Copy the stored totals table's schema and rows to a scratch directory."""
    totals = totals_table(spark, f"{create_scratch_dir(spark)}/totals")
    totals.with_schema(schemas.DAILY_METRICS).create(
        load(spark, data_dir, "daily_metrics")
    )
    return totals


@dataclass(frozen=True)
class _Deployment:
    """The tables of one deployment, which are the only state shared between runs."""

    telemetry: DataFrame
    totals: KeyedTable
    log: Table

    @classmethod
    def new(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a deployment with no existing totals or run log."""
        scratch_dir = create_scratch_dir(spark)
        log = open_log_table(spark, f"{scratch_dir}/log", SHARED_LOG_SCHEMA)
        return cls(
            load(spark, data_dir, "telemetry"),
            totals_table(spark, f"{scratch_dir}/totals"),
            log,
        )

    @classmethod
    def with_log(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a deployment with a copy of the stored run log."""
        deployment = cls.new(spark, data_dir)
        deployment.log.create(load(spark, data_dir, "run_log"))
        return deployment

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a deployment with copies of the stored run log and totals."""
        return replace(
            cls.with_log(spark, data_dir), totals=copy_totals_table(spark, data_dir)
        )

    def run_at(self, run_time: datetime) -> RunRecord:
        """Run the job on the readings received by ``run_time``."""
        received = filter_received_by(self.telemetry, run_time)
        return incremental.incremental_run(
            received, self.totals, self.log, run_time.date(), run_time
        )

    def die_at(self, run_time: datetime) -> None:
        """Simulate a run that crashes after writing its totals but before writing its log entry."""
        log = _CrashingLog(self.log.spark, self.log.path, self.log.schema)
        with suppress(_SimulatedCrash):
            totals = replace(self.totals, lease_s=_SHORT_LEASE_S)
            replace(self, totals=totals, log=log).run_at(run_time)

    def log_since(self, first_run: RunRecord) -> DataFrame:
        """Return log entries from ``first_run`` onward, numbered from 1 in ``run_no``."""
        run_no = (F.col("log_id") - first_run.log_id + 1).cast("int").alias("run_no")
        entries = self.log.read().filter(F.col("log_id") >= first_run.log_id)
        return entries.select(run_no, "*").drop("log_id", "entry_id")

    def standing(self) -> DataFrame:
        """Return a one-row snapshot of the checkpoint, stored key count and total ``op_kwh``."""
        checkpoint = (
            extract.get_last_checkpoint(self.log.read()).select("checkpoint").scalar()
        )
        stats = filter_job_records(self.totals.read()).agg(
            F.count_distinct("record_key").alias("stored_keys"),
            total(finite("op_kwh")).alias("stored_op_kwh"),
        )
        return materialize(stats.select(checkpoint.alias("checkpoint_after"), "*"))


def incremental_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the readings that the next run must process, based on the run log."""
    telemetry = load(spark, data_dir, "telemetry")
    log = load(spark, data_dir, "run_log")
    return extract.incremental_extract(telemetry, log, run_date)


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    run_time: datetime = MIDNIGHT,
) -> DataFrame:
    """Return the stored totals per key after one more scheduled run."""
    deployment = _Deployment.copy_of(spark, data_dir)
    incremental.incremental_run(
        deployment.telemetry, deployment.totals, deployment.log, run_date, run_time
    ).check()
    return totals_by_key(deployment.totals.read())


def cold_start_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    run_time: datetime = MIDNIGHT,
) -> DataFrame:
    """Return the records written by the first run of a new deployment."""
    deployment = _Deployment.new(spark, data_dir)
    incremental.incremental_run(
        deployment.telemetry, deployment.totals, deployment.log, run_date, run_time
    ).check()
    return deployment.totals.read().select(*schemas.METRIC_RECORD.names)


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = _CATCH_UP_RUN_TIMES,
) -> DataFrame:
    """Return the stored totals per key after several runs, the last following a long outage."""
    deployment = _Deployment.copy_of(spark, data_dir)
    for run_time in run_times:
        deployment.run_at(run_time).check()
    return totals_by_key(deployment.totals.read())


def run_log_record(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = _INTO_NIGHT_RUN_TIMES,
) -> DataFrame:
    """Return the audit log entries for daytime, nighttime and no-new-data runs."""
    deployment = _Deployment.with_log(spark, data_dir)
    runs = [deployment.run_at(run_time).check() for run_time in run_times]
    return deployment.log_since(runs[0])


def run_after_failed_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = MIDDAY
) -> DataFrame:
    """Return the log entry and resulting state for a failed upsert and for the recovery run."""
    deployment = _Deployment.copy_of(spark, data_dir)
    misconfigured = replace(
        deployment.totals, options={"maxRecordsPerFile": "not a number"}
    )
    failed_run = replace(deployment, totals=misconfigured).run_at(run_time)
    snapshots = [deployment.standing()]
    deployment.run_at(run_time + timedelta(seconds=RUN_PERIOD_S))
    snapshots.append(deployment.standing())

    numbered = (
        df.withColumn("run_no", F.lit(run_no))
        for run_no, df in enumerate(snapshots, start=1)
    )
    runs = deployment.log_since(failed_run).select(
        "run_no", "status", "error_text", "starttime", "endtime"
    )
    return runs.join(reduce(DataFrame.union, numbered), "run_no")


def run_retry_after_crash(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = MIDDAY,
    next_run_time: datetime = LATE_EVENING,
) -> DataFrame:
    """Return the stored totals per key after a crash before logging, a retry and a later run."""
    deployment = _Deployment.copy_of(spark, data_dir)
    deployment.die_at(run_time)
    deployment.run_at(run_time).check()
    deployment.run_at(next_run_time).check()
    return totals_by_key(deployment.totals.read())


def run_retry_with_later_clock(
    spark: SparkSession, data_dir: str, run_time: datetime = MIDDAY
) -> DataFrame:
    """Return the stored totals per key after the next run recovers from a crash before logging."""
    deployment = _Deployment.copy_of(spark, data_dir)
    deployment.die_at(run_time)
    deployment.run_at(run_time + timedelta(seconds=RUN_PERIOD_S)).check()
    return totals_by_key(deployment.totals.read())


def seamless_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    batch_boundaries: Sequence[datetime] = _BATCH_BOUNDARIES,
) -> DataFrame:
    """Return totals from runs that carry each device's last readings across batch boundaries."""
    job = SeamlessJob(spark, create_scratch_dir(spark))
    telemetry = load(spark, data_dir, "telemetry")
    for batch_end in (*batch_boundaries, _MAX_TIMESTAMP):
        job.run(telemetry, batch_end, datetime.now(UTC)).check()
    return job.totals.read().select("record_key", *schemas.REPORT.names, "runs")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 27),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Return the stored totals per key after backfilling a date range from telemetry."""
    totals = copy_totals_table(spark, data_dir)
    telemetry = load(spark, data_dir, "telemetry")
    incremental.backfill(telemetry, totals, start_date, end_date, datetime.now(UTC))
    return _read_backfilled_totals(totals)


def outage_recovery(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 1),
    run_date: date = RUN_DATE,
    backfill_time: datetime = MIDDAY,
    run_time: datetime = MIDNIGHT,
) -> DataFrame:
    """Import another host's log, backfill, run the job and return the stored totals per key."""
    deployment = _Deployment.copy_of(spark, data_dir)
    rejected = Table(
        spark, f"{create_scratch_dir(spark)}/rejected", REJECTED_ENTRIES_SCHEMA
    )
    append_run_log(load(spark, data_dir, "pending_logs"), deployment.log, rejected)
    received = filter_received_by(deployment.telemetry, backfill_time)
    incremental.backfill(
        received, deployment.totals, start_date, run_date, backfill_time
    )
    incremental.incremental_run(
        deployment.telemetry, deployment.totals, deployment.log, run_date, run_time
    ).check()
    return _read_backfilled_totals(deployment.totals)


def _read_backfilled_totals(totals: KeyedTable) -> DataFrame:
    is_rebuilt = F.bool_or(F.isnotnull("rebuilt_at")).alias("rebuilt")
    return totals_by_key(totals.read(), is_rebuilt).drop("insert_datetime")
