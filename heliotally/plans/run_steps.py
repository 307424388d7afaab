"""Run steps before and after the report: extracting readings and preparing output records."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.functions import times
from heliotally.operators import extract, filters, merge, records, timestamps
from heliotally.operators.report import daily_energy_report
from heliotally.plans.runs import MIDNIGHT, RUN_DATE
from heliotally.settings import METRICS_TYPE, SOLAR_FLAG
from heliotally.sources import schemas, tables
from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import Table, load


def _load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.null_non_finite(load(spark, data_dir, "telemetry"))


def _load_totals(
    spark: SparkSession, data_dir: str, table_name: str = "daily_metrics"
) -> DataFrame:
    return filters.null_non_finite(load(spark, data_dir, table_name), schemas.TOTALS)


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and arrival times of timestamped readings, using predicate pushdown."""
    telemetry = tables.input_table(spark, data_dir, "telemetry")
    columns = ["reading_id", "topic", "created_at", "received_at"]
    return tables.scan_collection(telemetry, F.isnotnull("created_at"), columns)


def last_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end time of any successful run and the highest log ID."""
    return extract.get_last_checkpoint(load(spark, data_dir, "run_log"))


def extraction_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the event-time range that the next run covers."""
    window = extract.extraction_window(load(spark, data_dir, "run_log"), run_date)
    return window.select("range_start", "range_end")


def filter_device_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from the device family that the energy job processes."""
    return filters.filter_device_prefix(_load_telemetry(spark, data_dir))


def filter_time_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return readings from all device families within the next run's extraction window."""
    start, end = timestamps.collect_single_row(
        extraction_window(spark, data_dir, run_date)
    )
    return filters.filter_time_range(_load_telemetry(spark, data_dir), start, end)


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the telemetry columns that a run needs."""
    return filters.project_fields(_load_telemetry(spark, data_dir))


def drop_singleton_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target device family's readings, or no rows if there is only one reading."""
    return filters.drop_singleton_batch(filter_device_prefix(spark, data_dir))


def batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and min/max event time of the target device family's readings."""
    return extract.batch_bounds(filter_device_prefix(spark, data_dir))


def tag_records(
    spark: SparkSession, data_dir: str, run_time: datetime = MIDNIGHT
) -> DataFrame:
    """Return the daily report with solar flag, insert time, record type and record key added."""
    return records.tag_records(
        daily_energy_report(load(spark, data_dir, "telemetry")), run_time
    )


def record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's key and the expected key derived from its topic and date."""
    stored = load(spark, data_dir, "daily_metrics")
    return stored.select(
        "metric_id", "record_key", records.record_key().alias("proper_key")
    )


def date_to_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored row's date to a timezone-naive timestamp at midnight."""
    midnight = times.date_to_midnight(F.col("report_date")).alias("date_midnight")
    return load(spark, data_dir, "daily_metrics").select("metric_id", "topic", midnight)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that match both the energy job's record type and its solar flag."""
    stored = _load_totals(spark, data_dir)
    return filters.filter_equals(
        stored, record_type=METRICS_TYPE, solar_flag=SOLAR_FLAG
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows without ``metric_id`` and the kWh columns."""
    return filters.drop_columns(
        load(spark, data_dir, "daily_metrics"), "metric_id", suffix="_kwh"
    )


def lookup_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored metric rows whose keys appear in the pending batches."""
    return merge.lookup_existing(
        _load_totals(spark, data_dir), load(spark, data_dir, "metric_batches")
    )


def union_old_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending batch rows with the stored metric rows for the same keys."""
    incoming = _load_totals(spark, data_dir, "metric_batches")
    return merge.union_old_new(lookup_existing(spark, data_dir), incoming)


def localize_write_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of pending log entries, dropping entries that fail to parse."""
    entries = timestamps.with_timestamp_errors(load(spark, data_dir, "pending_logs"))
    return timestamps.localize_write_times(entries.filter(F.size("faults") == 0)).drop(
        "faults"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily report to a copy of the stored totals without merging; return all rows."""
    table = Table(spark, f"{create_scratch_dir(spark)}/report", schemas.REPORT)
    table.create(_load_totals(spark, data_dir))
    table.append(daily_energy_report(load(spark, data_dir, "telemetry")))
    return table.read()
