"""DataFrame helpers shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotally.llm.arrays import release_memory, iter_slices

# Join key for documents in narrow tables. Unlike doc_id, it is never null and distinguishes
# different texts with the same id. Unlike the text, it avoids skew from large duplicate groups.
DOC_KEY = ["id_hash", "text_hash"]

_MAX_BROADCAST_ROWS = 500_000
_TASKS_PER_SHUFFLE_PARTITION = 4


def key_columns(names: list[str] = DOC_KEY) -> list[Column]:
    """Return the expressions that compute ``DOC_KEY``, aliased to ``names``."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), names)
    ]


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def estimate_num_partitions(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return a partition count that targets ``size_per_task`` and keeps every core busy.

    The size-based count is capped at a multiple of ``spark.sql.shuffle.partitions``, beyond which
    tasks grow larger instead.
    """
    max_partitions = _TASKS_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(-(-total_size // size_per_task), max_partitions),
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema: str,
    text_bytes: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Run ``compute`` on slices of the input columns and add its struct fields as columns.

    Only ``text_bytes`` and ``extra_columns`` are serialised to the Python workers.
    """

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            compute(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that a filter on an output field does not evaluate it twice.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    struct_col = _temp_column_name()
    return _flatten_struct(
        df.withColumn(struct_col, compute_udf(text_bytes, *extra_columns)), struct_col
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` onto ``docs``. ``results`` must have at most one row per ``DOC_KEY``."""
    join_key = [_temp_column_name() for _ in DOC_KEY]
    struct_col = _temp_column_name()
    values = F.struct(*results.drop(*DOC_KEY).columns)
    results = results.select(*DOC_KEY, values).toDF(*join_key, struct_col)
    joined = docs.select("*", *key_columns(join_key)).join(results, join_key, "left")
    return _flatten_struct(joined.drop(*join_key), struct_col)


def select_unique_docs(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per selected ``DOC_KEY``. Spark drops duplicates before the shuffle."""
    join_key = [_temp_column_name() for _ in DOC_KEY]
    row_num_col = _temp_column_name()
    numbered = docs.select("*", *key_columns(join_key)).withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*join_key).orderBy("doc_id")),
    )
    deduped = numbered.filter(F.col(row_num_col) == 1)
    return deduped.join(
        selected_keys.select(*DOC_KEY).toDF(*join_key), join_key, "left_semi"
    ).drop(row_num_col, *join_key)
