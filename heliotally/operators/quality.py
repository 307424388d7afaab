"""Data quality checks and deduplication for raw readings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite
from heliotally.functions.times import HOUR_S, seconds_between
from heliotally.operators.filters import filter_dated_readings
from heliotally.sources.schemas import COUNTERS, MEASURES

_VALID_TOPIC_PATTERN = r"\A[A-Z]+[0-9]+\z"


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the rule names whose condition is true. Null counts as false."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def reading_quality_rules(stale_after_hours: float = 720) -> dict[str, Column]:
    """Return the row-level violation conditions for readings, keyed by rule name."""
    topic = F.col("topic")
    delay_s = seconds_between("created_at", "received_at")
    return {
        "missing_topic": topic.isNull() | (topic == ""),
        "malformed_topic": (topic != "") & ~topic.rlike(_VALID_TOPIC_PATTERN),
        "missing_time": F.isnull("created_at"),
        "future_time": delay_s < 0,
        "stale_time": delay_s > stale_after_hours * HOUR_S,
        "no_measures": F.coalesce(*MEASURES).isNull(),
        "non_finite": _any(
            F.isnotnull(name) & finite(name).isNull() for name in MEASURES
        ),
        "negative_value": _any(finite(name) < 0 for name in ("pv1_power", *COUNTERS)),
    }


def split_by_rules(
    rows: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, listing the latter's violated rules in ``reasons``."""
    is_invalid = _any(rules.values()).eqNullSafe(True)
    return rows.filter(~is_invalid), rows.filter(is_invalid).withColumn(
        "reasons", violated_rules(rules)
    )


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Keep the last received reading per device and timestamp, flagging conflicting duplicates.

    Duplicates are aggregated map-side, so a burst of resends costs no more to shuffle than one row.
    """
    measures = F.struct(*MEASURES)
    grouped = filter_dated_readings(telemetry).groupBy("topic", "created_at")
    deduplicated_df = grouped.agg(
        F.max(F.struct("received_at", "reading_id", *MEASURES)).alias("kept"),
        F.count("*").alias("copies"),
        (F.min(measures) != F.max(measures)).alias("conflicting"),
    )
    flattened_df = deduplicated_df.select(
        "topic", "created_at", "kept.*", "copies", "conflicting"
    )
    return flattened_df.drop("received_at")


def first_per_key(
    rows: DataFrame, keys: Iterable[str], rank: Column | str
) -> DataFrame:
    """Return the row with the lowest ``rank`` for each key. Tied rows must be exact duplicates.

    Unlike a window, an aggregate reduces a hot key on the map side.
    """
    keys = list(keys)
    agg_exprs = [
        F.min_by(name, rank).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
