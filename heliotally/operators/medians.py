"""Compute exact medians of groups too large to fit in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.sources.scratch import materialize

_ACCURACY = 10_000
_QUANTILE_MARGIN = 5 / _ACCURACY
_REPEAT_CHUNK_SIZE = 4096


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    frequency: str | None = None,
) -> DataFrame:
    """Return each group's median of non-null values as ``output_col``, plus ``extra_aggs``.

    Spark's ``median`` collects every distinct value of a group in one task. Here a first pass
    finds lower and upper bounds for the median with a quantile sketch, whose rank error is
    bounded. Clamping values to those bounds preserves the median and leaves only the middle 0.1%
    distinct. ``df`` is scanned twice, and keys must not be null. For pre-aggregated input,
    ``frequency`` names the column that holds each value's count.
    """
    df = df.filter(F.isnotnull(value_col))
    bounds_agg = F.percentile_approx(
        value_col, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _ACCURACY
    )
    values_df = _repeat_rows(df, F.col(frequency)) if frequency else df
    bounds_df = values_df.groupBy(*keys).agg(bounds_agg.alias("bracket"))
    if keys:
        bounded_df = df.join(materialize(bounds_df), list(keys))
    else:
        bounded_df = df.withColumn("bracket", bounds_df.scalar())
    bounds = F.col("bracket")
    clamped = F.least(F.greatest(value_col, bounds[0]), bounds[1])
    median = F.percentile(clamped, 0.5, F.col(frequency) if frequency else 1)
    return bounded_df.groupBy(*keys).agg(median.alias(output_col), *extra_aggs)


def _repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, in chunks, because the sketch does not accept weights."""
    remaining = F.explode(F.sequence(count, F.lit(1), F.lit(-_REPEAT_CHUNK_SIZE)))
    copies = F.sequence(F.lit(1), F.least("remaining", F.lit(_REPEAT_CHUNK_SIZE)))
    return df.withColumn("remaining", remaining).withColumn("copy", F.explode(copies))
