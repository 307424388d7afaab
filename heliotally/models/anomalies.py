"""Rank device-days by how far their power curve deviates from the expected curve.

A curve is the mean output in each solar hour, as a fraction of system capacity. The baseline is
estimated in three steps, each using medians to stay robust to the faulty days themselves:

1. The same-day peer median controls for weather, so cloudy days are not flagged.
2. The device's history gives its bias at each hour, so an east-facing roof is not flagged.
3. Fleet-wide residuals give the typical spread of healthy devices at each hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, null_to_zero, ratio
from heliotally.functions.times import local_hour
from heliotally.operators.filters import filter_not_null, prepare_report_readings
from heliotally.operators.registry import UNKNOWN
from heliotally.operators.timeline import with_running_aggregates
from heliotally.settings import ALL_FAMILIES, Rules
from heliotally.sources.schemas import DEVICE_DAY
from heliotally.sources.scratch import materialize

# Grouping keys for peer comparison, in fallback order from most to least specific.
_PEER_GROUPS = (("district", "report_date", "hour"), ("report_date", "hour"), ("hour",))
_MIN_PEERS = 5

# Estimating device bias needs this many days. It is clamped to these limits, since anything
# beyond them indicates a persistent fault.
_MIN_BIAS_DAYS = 3
_DEVICE_BIAS_LIMITS = (0.6, 1.6)

_MAD_TO_SIGMA = 1.4826
_MIN_RESIDUAL_SCALE = 0.02
_OUTLIER_THRESHOLD = 4
_NO_OUTPUT_RATIO = 0.05
_RANK_BLOCKS_PER_LOG_UNIT = 1000


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5)


def _normalized_hourly_output(
    telemetry: DataFrame, devices: DataFrame, rules: Rules
) -> DataFrame:
    """Compute hourly output as a ``share`` of rated power, or of peak hourly output if unknown."""
    readings = filter_not_null(prepare_report_readings(telemetry, rules), "pac")
    by_hour = readings.groupBy(
        *DEVICE_DAY, local_hour("created_at", rules.zone).alias("hour")
    )
    rated_w = F.when(finite("capacity_kw") > 0, F.col("capacity_kw") * 1000).alias(
        "rated_w"
    )
    peak_w = F.max("pac").over(Window.partitionBy("topic"))
    return (
        by_hour.agg(F.avg("pac").alias("pac"))
        .join(devices.select("topic", "district", rated_w), "topic", "left")
        .withColumn(
            "share", null_to_zero(ratio(F.col("pac"), F.coalesce("rated_w", peak_w)))
        )
        .fillna(UNKNOWN, ["district"])
    )


def _with_peer_median(curves: DataFrame) -> DataFrame:
    """Add ``weather``: the median share of the most specific peer group that is large enough."""
    result = curves.withColumn("weather", F.lit(None).cast("double"))
    for keys in _PEER_GROUPS:
        peer_median = F.when(F.count("*") >= _MIN_PEERS, _median("share")).alias(
            "typical"
        )
        result = result.join(
            materialize(curves.groupBy(*keys).agg(peer_median)), list(keys)
        )
        result = result.withColumn("weather", F.coalesce("weather", "typical")).drop(
            "typical"
        )
    return result


def _with_residuals(curves: DataFrame) -> DataFrame:
    """Add the expected share (``normal``) from peer median and device bias, and the ``residual``.

    Devices of unknown capacity are first rescaled to fit the peer median, because their peak
    hour may be just an isolated reading at dusk.
    """
    share = F.col("share")
    peer_median = F.col("weather")
    device_window = Window.partitionBy("topic")
    hour_window = Window.partitionBy("topic", "hour")
    fitted = F.col("pac") * ratio(
        F.sum(peer_median).over(device_window), F.sum("pac").over(device_window)
    )
    rescaled_share = F.when(F.isnull("rated_w"), null_to_zero(fitted)).otherwise(share)

    peer_ratio = F.when(share > 0, ratio(share, peer_median))
    has_enough_days = F.count(peer_ratio).over(hour_window) >= _MIN_BIAS_DAYS
    bias = F.when(has_enough_days, _median(peer_ratio).over(hour_window)).otherwise(1.0)
    min_bias, max_bias = map(F.lit, _DEVICE_BIAS_LIMITS)
    return (
        curves.withColumn("share", rescaled_share)
        .withColumn(
            "normal", peer_median * F.least(F.greatest(bias, min_bias), max_bias)
        )
        .withColumn("residual", null_to_zero(share - F.col("normal")))
    )


def _classify_symptom() -> Column:
    output_ratio = F.col("output_ratio")
    outlier_hours = F.col("odd_hours")
    return (
        F.when(outlier_hours == 0, "none")
        .when(output_ratio < _NO_OUTPUT_RATIO, "no_output")
        .when(outlier_hours * 2 < F.col("hours_seen"), "odd_hours")
        .when(output_ratio < 1, "low_all_day")
        .otherwise("high_all_day")
    )


def _compute_anomaly_scores(residuals: DataFrame, solar_hours: int) -> DataFrame:
    sigma = F.greatest(
        _median(F.abs("residual")) * _MAD_TO_SIGMA, F.lit(_MIN_RESIDUAL_SCALE)
    )
    # Safe to broadcast: one row per hour of the day, regardless of fleet size.
    hourly_sigma = F.broadcast(residuals.groupBy("hour").agg(sigma.alias("sigma")))
    abs_z_score = F.abs("residual") / F.col("sigma")
    return (
        residuals.join(hourly_sigma, "hour")
        .groupBy(*DEVICE_DAY, "district")
        .agg(
            F.round(F.sum(abs_z_score) / solar_hours, 6).alias("score"),
            F.count("*").alias("hours_seen"),
            F.count_if(abs_z_score > _OUTLIER_THRESHOLD).alias("odd_hours"),
            F.max_by("hour", F.struct(abs_z_score, "hour")).alias("worst_hour"),
            F.round(ratio(F.sum("share"), F.sum("normal")), 6).alias("output_ratio"),
        )
        .withColumn("symptom", _classify_symptom())
    )


def rank_anomalous_device_days(
    telemetry: DataFrame, devices: DataFrame, rules: Rules = ALL_FAMILIES
) -> DataFrame:
    """Rank every device-day with daytime output readings; ``place`` 1 is the most anomalous.

    ``score`` is the mean absolute robust z-score over the solar hours. Hours without readings
    contribute zero, so an isolated reading cannot top the ranking. ``odd_hours`` counts the
    outlier hours, ``worst_hour`` is the hour with the largest deviation, and ``output_ratio`` is
    the day's actual output divided by its expected output. ``symptom`` summarizes these as
    ``none``, ``odd_hours``, ``low_all_day``, ``high_all_day`` or ``no_output``.
    """
    curves = materialize(_normalized_hourly_output(telemetry, devices, rules))
    residuals = materialize(_with_residuals(_with_peer_median(curves)))
    scored = materialize(
        _compute_anomaly_scores(residuals, rules.end_hour - rules.first_hour)
    )
    keyed = scored.withColumn("order", F.struct(-F.col("score"), *DEVICE_DAY))
    block = -F.floor(F.log1p("score") * _RANK_BLOCKS_PER_LOG_UNIT)
    ranked = with_running_aggregates(
        keyed, "order", block, ahead=(F.sum, F.lit(1).cast("long"))
    )
    return ranked.select((null_to_zero("ahead") + 1).alias("place"), *scored.columns)
