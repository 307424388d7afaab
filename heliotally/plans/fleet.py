"""Fleet health queries over telemetry: connectivity, sensors and power."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliotally.analytics import connectivity, power, sensors
from heliotally.sources.tables import load


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with telemetry to find silent devices and unregistered topics."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    return connectivity.registry_coverage(devices, telemetry)


def flooding_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that send a disproportionate share of all readings."""
    return connectivity.flooding_topics(load(spark, data_dir, "telemetry"))


def reporting_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daytime reporting outages relative to each device's own logging interval."""
    return connectivity.reporting_outages(load(spark, data_dir, "telemetry"))


def device_day_completeness(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 26),
    end_date: date = date(2024, 3, 3),
) -> DataFrame:
    """Measure daytime data completeness per device and day, including days with no readings."""
    return connectivity.device_day_completeness(
        load(spark, data_dir, "telemetry"), start_date, end_date
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the fleet's logging gaps per day."""
    return connectivity.approx_gap_quantiles(load(spark, data_dir, "telemetry"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of readings per district."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    return connectivity.approx_arrival_delay(telemetry, devices)


def meter_power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grid power readings with meter counters to detect reversed sensors."""
    return sensors.meter_power_check(load(spark, data_dir, "telemetry"))


def stuck_power_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings where the panel power sensor was stuck at one value."""
    return sensors.stuck_power_runs(load(spark, data_dir, "telemetry"))


def daily_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's daily peak output and production start and end times."""
    return power.daily_peak_power(load(spark, data_dir, "telemetry"))


def resample_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample output to five-minute intervals, interpolating short gaps but not outages."""
    return power.resample_power(load(spark, data_dir, "telemetry"))


def fleet_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's output, import and export power per 15-minute interval."""
    return power.fleet_power_curve(load(spark, data_dir, "telemetry"))


def inverter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion efficiency by inverter model and panel power band."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    return power.inverter_efficiency(telemetry, devices)
