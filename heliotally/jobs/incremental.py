"""The scheduled incremental energy job, and the backfill that recomputes past days."""

from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.times import time_literal, to_micros
from heliotally.jobs.run_log import RunRecord, logged, read_progress
from heliotally.jobs.totals import upsert_increments
from heliotally.operators.extract import batch_bounds, extraction_window, fetch_readings
from heliotally.operators.filters import (
    drop_singleton_batch,
    filter_dates,
    prepare_report_readings,
)
from heliotally.operators.records import filter_job_records, tag_records
from heliotally.operators.report import daily_totals, compute_reading_energy
from heliotally.operators.timestamps import collect_single_row
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.keyed import KeyedTable
from heliotally.sources.lock import single_writer
from heliotally.sources.schemas import DEVICE_DAY, ENERGIES
from heliotally.sources.scratch import ScratchDir
from heliotally.sources.tables import Table


def incremental_run(
    telemetry: DataFrame,
    totals: KeyedTable,
    log: Table,
    run_date: date,
    clock: datetime,
    rules: Rules = DEFAULT_RULES,
) -> RunRecord:
    """Read the batch after the log's checkpoint, add its energy to the totals, and log the run.

    A missing log or totals table is treated as empty. A failure is logged and returned rather than
    raised. It does not advance the checkpoint, so the next run reprocesses the same readings.
    Partial writes from a failed or killed run are not double-counted.

    The source is materialized once in scratch storage, so all steps see the same snapshot of a
    live source. Batches are computed independently, so the interval across a batch boundary is
    lost. Use :class:`heliotally.jobs.seamless.SeamlessJob` where that matters.
    """
    with single_writer(totals), ScratchDir(totals.spark) as scratch:
        next_window = partial(extraction_window, run_date=run_date, rules=rules)
        window = read_progress(log, next_window, "checkpoint", clock)
        run = RunRecord((window.last_log_id or 0) + 1, clock)
        with logged(log, run):
            fetched = fetch_readings(
                telemetry, window.range_start, window.range_end, rules
            )
            batch = scratch.table(fetched.drop("pac", "ct_power"))
            bounds = collect_single_row(batch_bounds(batch))
            readings = prepare_report_readings(
                drop_singleton_batch(batch, bounds.readings), rules
            )
            energies = compute_reading_energy(readings, rules)
            if bounds.readings > 1:
                run.starttime, run.endtime = bounds.starttime, bounds.endtime
                energies = _exclude_backfilled_energy(energies, totals, run, rules.zone)
            batch_range = to_micros(window.range_start), to_micros(
                run.endtime or window.range_start
            )
            records = tag_records(daily_totals(energies), clock, rules.key_suffix)
            try:
                run.keys_written = upsert_increments(totals, records, *batch_range)
            except Exception:
                run.keys_written = records.count()
                raise
    return run


def _exclude_backfilled_energy(
    energies: DataFrame, totals: KeyedTable, run: RunRecord, zone: str
) -> DataFrame:
    """Null out the energy columns of readings that a backfill has already counted."""
    date_range = (
        ts.astimezone(ZoneInfo(zone)).date() for ts in (run.starttime, run.endtime)
    )
    watermark = F.col("rebuilt_until")
    backfilled = filter_job_records(totals.read_days(*date_range)).filter(
        watermark >= time_literal(run.starttime)
    )
    if backfilled.isEmpty():
        return energies
    joined = energies.join(
        backfilled.select(*DEVICE_DAY, watermark), list(DEVICE_DAY), "left"
    )
    is_new = watermark.isNull() | (F.col("created_at") > watermark)
    return joined.withColumns({name: F.when(is_new, F.col(name)) for name in ENERGIES})


def backfill(
    telemetry: DataFrame,
    totals: KeyedTable,
    first_date: date,
    last_date: date,
    clock: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute a date range and overwrite its stored totals. Returns the keys written.

    Device-days without readings keep their stored values. The run log is not modified, so the
    scheduled job's checkpoint is unaffected, and rerunning a backfill gives the same totals. Dates
    past the checkpoint are safe too: each row stores its latest reading time as a high-water mark,
    and incremental runs add only later readings.
    """
    with single_writer(totals):
        in_range = filter_dates(telemetry, first_date, last_date, rules.zone)
        readings = prepare_report_readings(in_range, rules)
        watermark = F.max("created_at").alias("rebuilt_until")
        report = daily_totals(compute_reading_energy(readings, rules), watermark)
        records = tag_records(report, clock, rules.key_suffix)
        return totals.upsert(records.withColumn("rebuilt_at", time_literal(clock)))
