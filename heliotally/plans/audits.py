"""Audits of the stored totals and of the scheduled runs that maintain them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliotally.analytics import doubled_totals, run_audits, store_audits
from heliotally.sources.tables import load


def metrics_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with duplicate or wrong keys, null or negative totals, or balance errors."""
    return store_audits.metrics_integrity_check(load(spark, data_dir, "daily_metrics"))


def reconcile_stored_totals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 26),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Reconcile the stored totals of completed days with totals recomputed from telemetry."""
    telemetry = load(spark, data_dir, "telemetry")
    stored = load(spark, data_dir, "daily_metrics")
    return store_audits.reconcile_stored_totals(telemetry, stored, start_date, end_date)


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's stored history and count the days telemetry could backfill."""
    telemetry = load(spark, data_dir, "telemetry")
    stored = load(spark, data_dir, "daily_metrics")
    return store_audits.missing_report_days(stored, telemetry)


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scheduled job's daily outcomes, rows written and run times."""
    return run_audits.run_log_health(load(spark, data_dir, "run_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs, with each one's stalled checkpoint and backlog."""
    telemetry = load(spark, data_dir, "telemetry")
    run_log = load(spark, data_dir, "run_log")
    return run_audits.failure_streaks(run_log, telemetry)


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving readings that the ten-minute schedule would never read."""
    return run_audits.late_reading_audit(load(spark, data_dir, "telemetry"))


def look_back_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings that would still be missed with various lookback windows."""
    return run_audits.look_back_tradeoff(load(spark, data_dir, "telemetry"))


def run_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings covered by zero, one or multiple successful runs, per device and day."""
    telemetry = load(spark, data_dir, "telemetry")
    run_log = load(spark, data_dir, "run_log")
    return run_audits.run_coverage_audit(telemetry, run_log)


def trace_doubled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored keys incremented by two runs with overlapping ranges, and identify those runs."""
    tables = (
        load(spark, data_dir, name)
        for name in ("run_writes", "run_log", "daily_metrics")
    )
    return doubled_totals.trace_doubled_totals(*tables)
