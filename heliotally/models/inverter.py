"""Linear regressions of inverter output on panel power, and of panel power on output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import positive_part, ratio
from heliotally.functions.times import time_literal
from heliotally.operators.filters import (
    filter_dated_readings,
    filter_not_null,
    null_non_finite,
)
from heliotally.settings import OVERFLOW_W
from heliotally.sources.scratch import materialize

_MOMENTS = ("n", "x", "y", "xx", "xy")

# How far panel power in a training row may deviate from output times the fleet's median ratio.
_RELATIVE_TOLERANCE = 0.15
_ABSOLUTE_TOLERANCE_W = 200


def _is_valid_panel_power(panel_power: Column) -> Column:
    return (panel_power > 0) & (panel_power < OVERFLOW_W)


def inverter_power_fit(telemetry: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least-squares regression of output on panel power for each inverter.

    The slope is its conversion efficiency, and a negative intercept is its standing loss.
    """
    output = F.col("pac")
    panel_power = F.col("pv1_power")
    readings = null_non_finite(filter_not_null(telemetry, "topic"))
    return (
        readings.filter((output > 0) & _is_valid_panel_power(panel_power))
        .groupBy("topic")
        .agg(
            F.count("*").alias("readings"),
            F.regr_slope(output, panel_power).alias("slope"),
            F.regr_intercept(output, panel_power).alias("intercept_w"),
            F.when(F.min(output) < F.max(output), F.regr_r2(output, panel_power)).alias(
                "r_squared"
            ),
            (F.min(panel_power) < F.max(panel_power)).alias("varies"),
        )
        .filter((F.col("readings") >= min_readings) & F.col("varies"))
        .drop("varies")
    )


def _filter_valid_training_rows(train_df: DataFrame) -> DataFrame:
    """Drop rows with frozen, negative or overflowed panel power, which would bias the fit."""
    output = F.col("pac")
    panel_power = F.col("pv1_power")
    valid_df = train_df.filter(_is_valid_panel_power(panel_power))
    # Rounding and capping leaves at most 1,001 distinct ratios, so the exact median is cheap.
    ratio_pct = F.least(F.rint(100 * ratio(panel_power, output)), F.lit(1000))
    expected = output * valid_df.agg(F.median(ratio_pct) / 100).scalar()
    return valid_df.filter(
        F.abs(panel_power - expected)
        <= expected * _RELATIVE_TOLERANCE + _ABSOLUTE_TOLERANCE_W
    )


def _fit_linear_models(
    moments: DataFrame, output_col: str, min_readings: int, *keys: str
) -> DataFrame:
    """Fit least-squares coefficients per group; null with too few readings or too low variance."""
    n, x, y, xx, xy = map(F.sum, _MOMENTS)
    scaled_variance = n * xx - x * x
    slope = F.try_divide(n * xy - x * y, scaled_variance)
    coefficients = F.struct(
        slope.alias("slope"), F.try_divide(y - slope * x, n).alias("intercept")
    )
    is_reliable = (n >= min_readings) & (scaled_variance > 0.01 * x * x)
    return moments.groupBy(*keys).agg(
        F.when(is_reliable, coefficients).alias(output_col)
    )


def estimate_panel_power(
    telemetry: DataFrame,
    devices: DataFrame,
    holdout_start: datetime,
    min_readings: int = 50,
) -> DataFrame:
    """Estimate panel power from output for each producing reading from ``holdout_start`` on.

    Each device uses a regression fitted on its own earlier readings. With too little data, it
    falls back to the fit for its inverter model, and then to the fleet-wide fit.
    """
    x, y = F.col("pac"), F.col("pv1_power")
    producing_df = filter_dated_readings(telemetry).filter(x > 0)
    is_training = F.col("created_at") < time_literal(holdout_start)
    terms = dict(zip(_MOMENTS, (F.lit(1), x, y, x * x, x * y), strict=True))
    moments = materialize(
        _filter_valid_training_rows(producing_df.filter(is_training))
        .groupBy("topic")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(devices.select("topic", "model_name"), "topic", "full")
    )
    coefficients = materialize(
        _fit_linear_models(moments, "own", min_readings, "topic", "model_name")
        .join(
            _fit_linear_models(moments, "of_model", min_readings, "model_name"),
            "model_name",
            "left",
        )
        .select("topic", F.coalesce("own", "of_model").alias("line"))
    )
    slope, intercept = _fit_linear_models(
        moments, "line", min_readings
    ).first().line or (1.0, 0.0)
    estimate = F.coalesce(
        x * F.col("line.slope") + F.col("line.intercept"), x * slope + intercept
    )
    holdout_df = producing_df.filter(~is_training).join(coefficients, "topic", "left")
    return holdout_df.select(
        "reading_id",
        "topic",
        y.alias("observed_w"),
        positive_part(estimate).alias("estimated_w"),
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the median and p95 absolute error where panel power was observed."""
    error = F.abs(F.col("estimated_w") - F.col("observed_w"))
    quantiles = F.percentile_approx(error, [0.5, 0.95])
    return estimates.agg(
        F.count(error).alias("readings"),
        quantiles[0].alias("median_error_w"),
        quantiles[1].alias("p95_error_w"),
    )
