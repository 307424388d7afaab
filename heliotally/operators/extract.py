"""Incremental extraction of readings, based on the checkpoint in the run log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.times import day_start, time_literal
from heliotally.operators.filters import (
    drop_singleton_batch,
    filter_device_prefix,
    filter_time_range,
    null_non_finite,
    project_fields,
)
from heliotally.operators.timestamps import collect_single_row
from heliotally.settings import DEFAULT_RULES, LOG_TYPE, SUCCESS, Rules


def get_last_checkpoint(log: DataFrame) -> DataFrame:
    """Return one row with the latest ``endtime`` of a successful run and the highest ``log_id``.

    Entries from another host have no ``log_id``. They are ignored because they do not reflect
    this store's totals.
    """
    is_local_entry = (F.col("record_type") == LOG_TYPE) & F.isnotnull("log_id")
    is_successful = is_local_entry & (F.col("status") == SUCCESS)
    return log.agg(
        F.max(F.when(is_successful, F.col("endtime"))).alias("checkpoint"),
        F.max("log_id").alias("last_log_id"),
    )


def extraction_window(
    log: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`get_last_checkpoint` row with a run's ``range_start`` and ``range_end``.

    The range ends at 23:59:59 local time on the run date. It starts at the checkpoint, or at
    23:59:59 the day before if there is none.
    """
    default_start, end = (
        time_literal(day_start(day, rules.zone) - timedelta(seconds=1))
        for day in (run_date, run_date + timedelta(days=1))
    )
    return get_last_checkpoint(log).withColumns(
        {"range_start": F.coalesce("checkpoint", default_start), "range_end": end}
    )


def fetch_readings(
    telemetry: DataFrame,
    start: datetime | None,
    end: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the configured family's readings from ``start`` to ``end`` inclusive, at any hour."""
    filtered = filter_time_range(filter_device_prefix(telemetry, rules), start, end)
    return null_non_finite(project_fields(filtered))


def batch_bounds(batch: DataFrame) -> DataFrame:
    """Return one row with the batch's ``readings`` count, ``starttime`` and ``endtime``."""
    return batch.agg(
        F.count("*").alias("readings"),
        F.min("created_at").alias("starttime"),
        F.max("created_at").alias("endtime"),
    )


def incremental_extract(
    telemetry: DataFrame, log: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the next run's batch, skipping late-arriving readings older than the checkpoint."""
    window = collect_single_row(extraction_window(log, run_date, rules))
    batch = fetch_readings(telemetry, window.range_start, window.range_end, rules)
    return drop_singleton_batch(batch)
