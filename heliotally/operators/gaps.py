"""Compute gaps between readings, infer the logging interval and integrate panel power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.energy import clamp_gap, interval_energy
from heliotally.functions.numbers import null_to_zero, total
from heliotally.functions.times import seconds_between
from heliotally.operators.medians import exact_median
from heliotally.operators.sequence import (
    ORDER,
    SEGMENT,
    SplitPoints,
    lag_column,
    with_lag_columns,
)
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.scratch import materialize


def gap_seconds(scope: str | None = None) -> Column:
    """Return the seconds since the previous reading, or 0 if there is none in the same ``scope``."""
    gap = seconds_between(lag_column("created_at"), "created_at")
    return null_to_zero(
        F.when(F.col(scope) == lag_column(scope), gap) if scope else gap
    )


def with_sample_gaps(
    readings: DataFrame, scope: str | None = None, cuts: SplitPoints | None = None
) -> DataFrame:
    """Add ``gap_s``. Gaps span day boundaries unless ``scope`` names a date or batch column."""
    columns = ["created_at", scope] if scope else ["created_at"]
    return with_lag_columns(readings, columns, cuts=cuts).withColumn(
        "gap_s", gap_seconds(scope)
    )


def with_median_gap(
    gap_counts: DataFrame, output_col: str, cuts: SplitPoints
) -> DataFrame:
    """Add each device's median positive gap to a frequency table of ``readings`` per ``gap_s``.

    The median is 0 for a device with no positive gaps. ``gap_counts`` must be grouped by the
    ``segment`` defined by ``cuts``. An unsplit device's median is computed within its existing
    partition, without another shuffle. A split device's counts are never gathered in one task.
    """
    is_positive = F.col("gap_s") > 0
    median = F.percentile(F.when(is_positive, F.col("gap_s")), 0.5, F.col("readings"))
    gap_counts = gap_counts.withColumn(
        output_col, null_to_zero(median.over(Window.partitionBy("topic", SEGMENT)))
    )
    if not cuts:
        return gap_counts
    gap_counts = materialize(gap_counts)
    split_device_counts = gap_counts.filter(
        is_positive & F.col("topic").isin(*cuts.topics)
    )
    device_medians = exact_median(
        split_device_counts, ["topic"], "gap_s", "overall", frequency="readings"
    )
    # One row per split device, so the broadcast size does not depend on the data volume.
    joined = gap_counts.join(F.broadcast(materialize(device_medians)), "topic", "left")
    return joined.withColumn(output_col, F.coalesce("overall", output_col)).drop(
        "overall"
    )


def tail_readings(
    readings: DataFrame, tail_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each batch's last ``tail_size`` readings, ordered by topic, time and id if present.

    These belong to the devices whose names sort last. They are not the most recent readings.
    """
    descending_order = [
        F.desc(column) for column in ("topic", *ORDER) if column in readings.columns
    ]
    if not keys:
        return readings.orderBy(*descending_order).limit(tail_size)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*descending_order)
    )
    return (
        readings.withColumn("place", row_number)
        .filter(F.col("place") <= tail_size)
        .drop("place")
    )


def tail_median_interval(
    readings: DataFrame, tail_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tail_median_s``, the median gap of each batch's last ``tail_size`` readings.

    One extra reading is enough to compute all of their gaps, so the full batch is never shuffled.
    Ids are not read either: readings with equal timestamps give the same gaps in any order.
    """
    tail = tail_readings(
        readings.select(*keys, "topic", "created_at"), tail_size + 1, keys
    )
    device_window = Window.partitionBy(*keys, "topic").orderBy("created_at")
    gap = null_to_zero(
        seconds_between(F.lag("created_at").over(device_window), "created_at")
    )
    gaps = tail.withColumns(
        {"gap_s": gap, "reading_id": F.row_number().over(device_window)}
    )
    median = F.median("gap_s").alias("tail_median_s")
    return tail_readings(gaps, tail_size, keys).groupBy(*keys).agg(median)


def resolve_logging_interval(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> float:
    """Return the logging interval, in seconds, that applies to all devices in a batch.

    Use ``rules.interval_s`` if set, otherwise the tail's median gap. The median of all gaps is
    computed only when the tail's is 0, e.g. when the last devices sent one reading each.
    """
    if rules.interval_s is not None:
        return float(rules.interval_s)
    tail_median = tail_median_interval(readings, rules.tail_size).first().tail_median_s
    if tail_median is None:
        return 0.0
    if tail_median > 0:
        return tail_median
    return (
        exact_median(with_sample_gaps(readings), [], "gap_s", "median_s")
        .first()
        .median_s
    )


def clamp_gaps(
    gaps: DataFrame, interval_s: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``step_s``, the gap with outages clamped, and ``pv_wh``, the panel energy over it."""
    step_s = clamp_gap(F.col("gap_s"), interval_s, rules.gap_tolerance)
    return gaps.withColumns(
        {"step_s": step_s, "pv_wh": interval_energy(F.col("pv1_power"), step_s)}
    )


def with_panel_energy(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, cuts: SplitPoints | None = None
) -> DataFrame:
    """Add ``gap_s``, ``step_s`` and ``pv_wh`` to the readings of one batch."""
    interval_s = F.lit(resolve_logging_interval(readings, rules))
    return clamp_gaps(with_sample_gaps(readings, cuts=cuts), interval_s, rules)


def integrate_power(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute panel energy in Wh per device and day. Null power counts as 0."""
    grouped = with_panel_energy(readings, rules).groupBy("topic", "report_date")
    return grouped.agg(total("pv_wh").alias("pv_wh"))
