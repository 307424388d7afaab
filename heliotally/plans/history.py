"""Reports over the stored daily totals."""

from pyspark.sql import DataFrame, SparkSession

from heliotally.analytics import history, replacements
from heliotally.sources.tables import load


def period_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and yearly energy, self-consumption and self-sufficiency by device."""
    return history.period_energy_totals(load(spark, data_dir, "daily_metrics"))


def running_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day, month-to-date and lifetime output per device and day."""
    return history.running_energy_totals(load(spark, data_dir, "daily_metrics"))


def fleet_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's monthly energy by district and model, with subtotals."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return history.fleet_energy_rollup(metrics, devices)


def top_yield_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by output per rated kW for each district and month."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return history.top_yield_devices(metrics, devices)


def underperforming_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that consistently yield far less than district peers in the same weather."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return history.underperforming_devices(metrics, devices)


def zero_output_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a device reported zero output."""
    return history.zero_output_streaks(load(spark, data_dir, "daily_metrics"))


def shutdown_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy each device lost on zero-output days from its peers' output."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return history.shutdown_losses(metrics, devices)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct producing devices per day and over the trailing week and month."""
    return history.approx_active_devices(load(spark, data_dir, "daily_metrics"))


def replacement_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each installation's output across its chain of inverter replacements."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return replacements.replacement_chain_totals(devices, metrics)
