"""Merge new totals with those already stored under the same keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from heliotally.functions.numbers import finite, total
from heliotally.operators.records import filter_job_records
from heliotally.sources.scratch import materialize

RECORD_KEY = ("record_key",)


def lookup_existing(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return this job's stored rows whose key occurs in the batch."""
    batch_keys = materialize(batch.select(*RECORD_KEY).distinct())
    return filter_job_records(stored).join(batch_keys, batch_keys.columns, "left_semi")


def union_old_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two DataFrames by name with an ``is_new`` flag, filling missing columns with null."""
    return old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def merge_additive(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    ids: Sequence[str] = ("metric_id", "batch_id"),
    special: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge to one row per key, summing numeric columns and keeping others' oldest non-null value.

    Old rows sort before new rows, and each side is ordered by whichever ``ids`` are present.
    ID columns are never summed. ``special`` overrides the aggregate for specific columns.
    ``old_rows`` and ``new_rows`` count the rows merged from each side.
    """
    combined_df, special = union_old_new(old_df, new_df), special or {}
    sort_key = F.struct(
        "is_new", *(name for name in ids if name in combined_df.columns)
    )

    def build_merge_expr(field: StructField) -> Column:
        name = field.name
        if name in special:
            return special[name]
        if name in ids or not isinstance(field.dataType, NumericType):
            return F.min_by(name, F.when(F.isnotnull(name), sort_key))
        return total(
            finite(name) if isinstance(field.dataType, DoubleType | FloatType) else name
        )

    value_fields = [
        field for field in combined_df.schema if field.name not in (*key, "is_new")
    ]
    return combined_df.groupBy(*key).agg(
        *(build_merge_expr(field).alias(field.name) for field in value_fields),
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
