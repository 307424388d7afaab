"""Partition layouts for the library's tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliotally.functions.times import local_date
from heliotally.settings import LOCAL_ZONE
from heliotally.sources.tables import PartitionLayout

DAY_FOLDER = "day_folder"
UNDATED = "undated"


def day_folder(timestamp_col: Column | str) -> Column:
    """Return the timestamp's local date as a partition value, or ``UNDATED`` if it is null."""
    return F.coalesce(
        local_date(timestamp_col, LOCAL_ZONE).cast("string"), F.lit(UNDATED)
    )


def partition_by_local_day(timestamp_col: str, partition_col: str) -> PartitionLayout:
    """Partition by the local date of a timestamp column."""
    return PartitionLayout(partition_col, lambda: day_folder(timestamp_col))


def partition_by_device(num_buckets: int = 8) -> PartitionLayout:
    """Hash-partition a table with one row per device. Each bucket may contain many files."""
    return PartitionLayout(
        "bucket", lambda: F.pmod(F.xxhash64("topic"), F.lit(num_buckets)).cast("string")
    )


def partition_by_key_day(key_col: str) -> PartitionLayout:
    """Partition by the date in the key, so a row is found even if its date column differs."""

    def partition_value() -> Column:
        day = F.regexp_extract(key_col, r"(?s).*_(\d{4}-\d{2}-\d{2})", 1)
        return F.when(day != "", day).otherwise(UNDATED)

    return PartitionLayout("key_day", partition_value)


BY_READING_DAY = partition_by_local_day("created_at", DAY_FOLDER)

BY_REPORT_DATE = PartitionLayout("report_date", lambda: F.col("report_date"))

BY_KEY_DAY = partition_by_key_day("record_key")
