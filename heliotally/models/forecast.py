"""Forecast each device's output one day ahead.

The forecast blends a device's latest output with its level, the rolling median of its positive
output. The blend is fitted separately for devices that were running and for those that were
shut down, by minimising mean absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.numbers import null_to_zero
from heliotally.operators.filters import filter_not_null
from heliotally.operators.records import deduplicate_stored_days
from heliotally.sources.schemas import DEVICE_DAY
from heliotally.sources.scratch import materialize

_LEVEL_WINDOW_DAYS = 28
_MAX_LEVEL_MULTIPLIER = 1.5
_WEIGHT_GRID = [tenths / 10 for tenths in range(11)]
_GAIN_GRID = [0.94, 0.97, 1.0, 1.03, 1.06]


def _build_features(stored_days: DataFrame, min_history: int) -> DataFrame:
    """Build the features of each device-day using only data from earlier days."""
    output = F.col("op_kwh")
    device_window = Window.partitionBy("topic").orderBy("report_date")
    level = F.percentile_approx(F.when(output > 0, output), 0.5)
    daily = filter_not_null(deduplicate_stored_days(stored_days), "op_kwh").select(
        *DEVICE_DAY,
        output.alias("actual_kwh"),
        F.lag(output).over(device_window).alias("naive_kwh"),
        null_to_zero(
            level.over(device_window.rowsBetween(-_LEVEL_WINDOW_DAYS, -1))
        ).alias("level_kwh"),
        F.row_number().over(device_window).alias("day_no"),
    )
    eligible_days = daily.filter(F.col("day_no") > min_history)
    return eligible_days.withColumn("running", F.col("naive_kwh") > 0)


def _blend_forecast(weight: Column | float, gain: Column | float) -> Column:
    """Blend the latest output with the level.

    The latest output is capped so a double-counted total does not carry over to the next day.
    """
    level = F.col("level_kwh")
    latest = F.greatest(F.least("naive_kwh", level * _MAX_LEVEL_MULTIPLIER), F.lit(0.0))
    return (latest * weight + level * (1 - weight)) * gain


def _fit(train_df: DataFrame) -> Column:
    """Grid-search the blend per ``running`` state and return the forecast expression.

    A state that is absent from the training data falls back to the level.
    """
    error = F.abs(_blend_forecast(F.col("weight"), F.col("gain")) - F.col("actual_kwh"))
    best_params = (
        train_df.withColumn("weight", F.explode(F.lit(_WEIGHT_GRID)))
        .withColumn("gain", F.explode(F.lit(_GAIN_GRID)))
        .groupBy("running", "weight", "gain")
        .agg(F.round(F.avg(error), 9).alias("error"))
        .groupBy("running")
        .agg(F.min(F.struct("error", "weight", "gain")).alias("best"))
    )
    forecast = F.col("level_kwh")
    for running, (_, weight, gain) in best_params.collect():
        forecast = F.when(
            F.col("running") == running, _blend_forecast(weight, gain)
        ).otherwise(forecast)
    return forecast


def forecast_daily_output(
    stored_days: DataFrame, holdout_start: date, min_history: int = 7
) -> DataFrame:
    """Train on the days before ``holdout_start`` and forecast each holdout day one step ahead."""
    features = materialize(_build_features(stored_days, min_history))
    is_holdout = F.col("report_date") >= holdout_start
    forecast = _fit(features.filter(~is_holdout)).alias("forecast_kwh")
    return features.filter(is_holdout).select(
        *DEVICE_DAY, "actual_kwh", "naive_kwh", forecast
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the naive lag-1 forecast."""
    actual = F.col("actual_kwh")
    return forecasts.agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("forecast_kwh") - actual)).alias("model_error_kwh"),
        F.avg(F.abs(F.col("naive_kwh") - actual)).alias("naive_error_kwh"),
    )
