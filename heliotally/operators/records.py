"""Build and query the keyed daily-total records in the app's store."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, total
from heliotally.functions.times import time_literal
from heliotally.operators.filters import filter_equals, null_non_finite
from heliotally.operators.quality import first_per_key
from heliotally.settings import KEY_SUFFIX, METRICS_TYPE, SOLAR_FLAG
from heliotally.sources.schemas import DEVICE_DAY, TOTALS

# Rows inserted by this library have no metric_id and are newer than any row that has one.
_MAX_ID = 2**63 - 1


def record_key(suffix: str = KEY_SUFFIX) -> Column:
    """Build the record key of a device-day: ``<topic>_<yyyy-MM-dd>_solar_<suffix>``."""
    date_str = F.col("report_date").cast("string")
    return F.concat("topic", F.lit("_"), date_str, F.lit(f"_{SOLAR_FLAG}_{suffix}"))


def age() -> Column:
    """Return a sort key that orders stored rows from oldest to newest."""
    return F.coalesce("metric_id", F.lit(_MAX_ID))


def tag_records(
    report: DataFrame, insert_time: datetime, suffix: str = KEY_SUFFIX
) -> DataFrame:
    """Add the solar flag, insert time, record type and record key needed to store report rows."""
    return report.withColumns(
        {
            "solar_flag": F.lit(SOLAR_FLAG),
            "insert_datetime": time_literal(insert_time),
            "record_type": F.lit(METRICS_TYPE),
            "record_key": record_key(suffix),
        }
    )


def filter_job_records(stored: DataFrame) -> DataFrame:
    """Filter the shared store to this job's record type."""
    return filter_equals(stored, record_type=METRICS_TYPE)


def deduplicate_stored_days(stored: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the first stored row per device and day, replacing non-finite totals with null.

    The result has at most one row per calendar day for each device, so a per-device window or
    collected list is safe.
    """
    records = filter_job_records(stored).select(
        *DEVICE_DAY, "metric_id", *TOTALS, *extra_cols
    )
    return first_per_key(null_non_finite(records, TOTALS), DEVICE_DAY, age()).drop(
        "metric_id"
    )


def total_sum_exprs() -> list[Column]:
    """Return sum expressions for the six totals, ignoring null and non-finite values."""
    return [total(finite(name)).alias(name) for name in TOTALS]


def totals_by_key(stored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row count, summed totals and first non-null insert time per record key."""
    insert_order = F.when(F.isnotnull("insert_datetime"), F.struct("metric_id"))
    grouped = filter_job_records(stored).groupBy("record_key")
    return grouped.agg(
        *extra_aggs,
        F.count("*").alias("stored_rows"),
        *total_sum_exprs(),
        F.min_by("insert_datetime", insert_order).alias("insert_datetime"),
    )
