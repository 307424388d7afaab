"""The stored totals table and the idempotent upsert that adds each batch to it exactly once."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotally.operators.merge import RECORD_KEY, merge_additive
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedFileTable, KeyedTable
from heliotally.sources.layouts import BY_KEY_DAY

_BEFORE_SUFFIX = "_before"


def additive_schema(base: StructType, additive_cols: Iterable[str]) -> StructType:
    """Extend a schema with the retry metadata :func:`upsert_increments` needs for ``additive_cols``."""
    before_fields = {
        name + _BEFORE_SUFFIX: base[name].dataType for name in additive_cols
    }
    return schemas.schema(base, added_until=schemas.LONG, **before_fields)


# A backfill records its run time and the latest reading it counted, and upserted rows carry their
# batch_id and note. These columns read as null from files written without them.
_RECORD_SCHEMA = schemas.schema(
    schemas.DAILY_METRICS,
    rebuilt_at=schemas.TIMESTAMP,
    rebuilt_until=schemas.TIMESTAMP,
    batch_id=schemas.LONG,
    note=schemas.STRING,
)
STORED_TOTALS_SCHEMA = additive_schema(_RECORD_SCHEMA, schemas.TOTALS)


def totals_table(
    spark: SparkSession,
    path: str,
    schema: StructType = STORED_TOTALS_SCHEMA,
    format: str = "parquet",
) -> KeyedFileTable:
    """Return the daily totals table, keyed by ``record_key`` and partitioned by date."""
    return KeyedFileTable(
        spark, path, schema, format, layout=BY_KEY_DAY, key=RECORD_KEY
    )


def upsert_increments(
    totals: KeyedTable,
    increments: DataFrame,
    since: int,
    until: int,
    special: Mapping[str, Column] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Idempotently add a batch of increments to the totals and return the number of keys written.

    ``since`` is the job's last committed offset and ``until`` is this batch's end offset, on any
    monotonically increasing scale. Each written row stores ``until`` and its pre-batch values. A
    row whose offset is past ``since`` was written by an uncommitted attempt, so the sum restarts
    from those pre-batch values. A retry therefore replaces the attempt, even if it covers more or
    fewer readings, or the attempt wrote only some of the rows.

    ``special`` is passed to ``merge_additive``; ``finish`` may derive columns on the merged rows.
    """
    columns = totals.schema.names
    additive_cols = [
        name.removesuffix(_BEFORE_SUFFIX)
        for name in columns
        if name.endswith(_BEFORE_SUFFIX)
    ]
    is_uncommitted = F.col("added_until") > since
    committed_values = {}
    for name in additive_cols:
        value = F.when(is_uncommitted, F.col(name + _BEFORE_SUFFIX)).otherwise(
            F.col(name)
        )
        committed_values[name] = committed_values[name + _BEFORE_SUFFIX] = value

    # Also join on record_type so that another job's record with the same key is left unchanged.
    join_keys = [name for name in columns if name in (*totals.key, "record_type")]
    special = {**(special or {}), "added_until": F.lit(until)}

    def merge_batch(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        matched = stored.join(incoming, join_keys, "left_semi").withColumns(
            committed_values
        )
        merged = merge_additive(matched, incoming, totals.key, special=special)
        unmatched = stored.join(incoming, join_keys, "left_anti")
        return unmatched.unionByName(
            (finish(merged) if finish else merged).select(*columns)
        )

    return totals.update(increments, merge_batch)
