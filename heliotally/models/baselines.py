"""Per-device baselines: typical daily output and yield trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.series import clipped_summary, median_slope
from heliotally.operators.filters import filter_not_null
from heliotally.operators.records import deduplicate_stored_days
from heliotally.operators.registry import with_peer_yield_ratio


def robust_output_baseline(
    stored_days: DataFrame, sigmas: float = 3.0, tolerance_kwh: float = 1e-6
) -> DataFrame:
    """Compute each device's mean daily output, sigma clipping until no outliers remain."""
    grouped = filter_not_null(deduplicate_stored_days(stored_days), "op_kwh").groupBy(
        "topic"
    )
    outputs = grouped.agg(F.sort_array(F.collect_list("op_kwh")).alias("outputs"))
    clipped = outputs.withColumn(
        "fit", clipped_summary(F.col("outputs"), sigmas, tolerance_kwh)
    )
    return clipped.select(
        "topic",
        F.col("fit.kept").alias("days_kept"),
        (F.size("outputs") - F.col("fit.kept")).alias("days_discarded"),
        F.col("fit.passes").alias("rounds"),
        F.col("fit.mean").alias("mean_kwh"),
        F.round("fit.deviation", 9).alias("deviation_kwh"),
    )


def yield_trend(
    stored_days: DataFrame, devices: DataFrame, min_days: int = 20
) -> DataFrame:
    """Estimate each device's yield drift relative to its peers, e.g. from soiling or ageing.

    The slope is the Theil-Sen estimate, which is robust to outlier days.
    """
    ratios = with_peer_yield_ratio(
        deduplicate_stored_days(stored_days).filter(F.col("op_kwh") > 0), devices
    )
    point = F.struct(F.unix_date("report_date").alias("day"), "ratio")
    return (
        ratios.groupBy("topic", "district")
        .agg(
            F.count("*").alias("days_compared"),
            F.median("ratio").alias("median_ratio"),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
        .filter(F.col("days_compared") >= min_days)
        .withColumn(
            "slope_per_day", median_slope(F.col("points.day"), F.col("points.ratio"))
        )
        .drop("points")
    )
