"""Statistical and machine learning models fitted to fleet data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliotally.functions.times import day_start
from heliotally.models import (
    anomalies,
    baselines,
    expected_output,
    faults,
    forecast,
    inverter,
    load_profiles,
)
from heliotally.settings import LOCAL_ZONE
from heliotally.sources.scratch import materialize
from heliotally.sources.tables import load

logger = logging.getLogger(__name__)

_FEBRUARY = date(2024, 2, 1)
_MARCH = date(2024, 3, 1)


def robust_output_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline daily output, excluding doubled totals and shutdowns."""
    return baselines.robust_output_baseline(load(spark, data_dir, "daily_metrics"))


def yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's yield degradation rate relative to its district peers."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return baselines.yield_trend(metrics, devices)


def expected_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's expected daily output from device and weather factors."""
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    return expected_output.expected_daily_output(metrics, devices)


def forecast_daily_output(
    spark: SparkSession, data_dir: str, holdout_start: date = _FEBRUARY
) -> DataFrame:
    """Forecast output one day ahead over the holdout period and log the error metrics."""
    metrics = load(spark, data_dir, "daily_metrics")
    forecasts = forecast.forecast_daily_output(metrics, holdout_start)
    logger.info(
        "held-out errors: %s", forecast.forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def forecast_errors(
    spark: SparkSession, data_dir: str, holdout_start: date = _FEBRUARY
) -> DataFrame:
    """Compare the output forecast's holdout error with a naive persistence baseline."""
    return forecast.forecast_errors(
        forecast_daily_output(spark, data_dir, holdout_start)
    )


def inverter_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each inverter's conversion efficiency and fixed loss by linear regression."""
    return inverter.inverter_power_fit(load(spark, data_dir, "telemetry"))


def estimate_panel_power(
    spark: SparkSession, data_dir: str, holdout_start: date = _MARCH
) -> DataFrame:
    """Estimate panel power from output over the holdout period and log the error metrics."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    train_cutoff = day_start(holdout_start, LOCAL_ZONE)
    estimates = inverter.estimate_panel_power(telemetry, devices, train_cutoff)
    logger.info(
        "held-out errors: %s", inverter.estimate_errors(estimates).first().asDict()
    )
    return estimates


def panel_estimate_errors(
    spark: SparkSession, data_dir: str, holdout_start: date = _MARCH
) -> DataFrame:
    """Return the typical and tail errors of the panel power estimates on the holdout set."""
    return inverter.estimate_errors(
        estimate_panel_power(spark, data_dir, holdout_start)
    )


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by the shape of their daily load profile."""
    return load_profiles.load_profile_clusters(load(spark, data_dir, "telemetry"))


def unusual_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device-days by power curve anomaly score for service staff to inspect."""
    telemetry = load(spark, data_dir, "telemetry")
    devices = load(spark, data_dir, "devices")
    return anomalies.rank_anomalous_device_days(telemetry, devices)


def diagnose_device_faults(
    spark: SparkSession, data_dir: str, holdout_start: date = _MARCH
) -> DataFrame:
    """Predict the fault class for each holdout device-day and log the confusion matrix."""
    tables = (
        load(spark, data_dir, name) for name in ("telemetry", "devices", "inspections")
    )
    diagnoses = materialize(faults.diagnose_device_faults(*tables, holdout_start))
    for actual, predicted, count in sorted(
        faults.confusion_counts(diagnoses).collect()
    ):
        logger.info("found %s, predicted %s: %d device-days", actual, predicted, count)
    return diagnoses
