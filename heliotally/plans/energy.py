"""Energy queries over telemetry: the daily report, its variants and its breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from heliotally.analytics import energy, meter_repair
from heliotally.operators import counters, report
from heliotally.operators.filters import prepare_report_readings
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.tables import load


def daily_energy_report(
    spark: SparkSession, data_dir: str, capacity_kw: float = DEFAULT_RULES.capacity_kw
) -> DataFrame:
    """Compute energy generated, delivered, imported, exported and consumed per device and day."""
    telemetry = load(spark, data_dir, "telemetry")
    return report.daily_energy_report(telemetry, Rules(capacity_kw=capacity_kw))


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily report by local hour for the app's daily chart."""
    return energy.hourly_energy(load(spark, data_dir, "telemetry"))


def report_full_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report over all 24 hours, listing night-time grid import separately."""
    return energy.report_full_day(load(spark, data_dir, "telemetry"))


def report_rated_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report with grid spike thresholds based on each device's rated capacity."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    return energy.report_rated_capacity(telemetry, devices)


def panel_energy_own_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily panel energy with per-device intervals to avoid undercounting slow loggers."""
    return energy.panel_energy_own_interval(load(spark, data_dir, "telemetry"))


def logging_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each day's logging interval and count the gaps that would be clamped to it."""
    return energy.daily_logging_intervals(load(spark, data_dir, "telemetry"))


def interval_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel energy contributed by each reading."""
    return energy.panel_energy_trace(load(spark, data_dir, "telemetry"))


def counter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delta, classification and accepted energy for each reading and counter."""
    deltas = counters.counter_deltas(
        prepare_report_readings(load(spark, data_dir, "telemetry"))
    )
    return counters.classify_counter_steps(deltas).select(
        "reading_id",
        "counter_name",
        "topic",
        "delta_wh",
        "ceiling_wh",
        "verdict",
        "accepted_wh",
    )


def counter_policy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily fault counts and totals with spikes dropped, clipped or kept."""
    deltas = counters.counter_deltas(
        prepare_report_readings(load(spark, data_dir, "telemetry"))
    )
    return counters.counter_policy_totals(deltas)


def batch_cut_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-pass energy totals with ten-minute batch totals per device and day."""
    return energy.batch_cut_loss(load(spark, data_dir, "telemetry"))


def repair_meter_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover grid energy by validating each reading against the last trusted reading."""
    return meter_repair.repair_meter_counters(load(spark, data_dir, "telemetry"))
