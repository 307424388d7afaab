"""Length-bucketed batching of tokenized documents to minimize padding during training."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    split_batches,
)
from heliotally.llm.frames import broadcast_if_small
from heliotally.llm.tokens import ENCODE_BYTES, Encoder, Vocabulary, encodable_text
from heliotally.sources.scratch import materialize


@dataclass(frozen=True)
class BatchingConfig:
    """Constraints on the shape of training batches."""

    max_length: int = 2048
    # Maximum number of distinct padded lengths.
    buckets: int = 16
    # Maximum tokens per batch, including padding.
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.buckets >= 1 and 1 <= self.max_length <= self.token_budget):
            raise ValueError(
                "there must be a bucket, and a batch must fit the longest sequence"
            )


def pack_batches(
    docs: DataFrame, vocabulary: Vocabulary, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Each document, followed by the end id, is split into sequences of up to ``max_length`` tokens
    with ``doc_id``, ``token_start``, ``n_tokens`` and ``ids`` (the bytes of a ``vocabulary.dtype``
    array). Each sequence gets a ``padded_length`` and a zero-based ``bucket``, ``batch_id`` and
    ``slot``. Sequences are shuffled deterministically within their bucket on any cluster, and only
    a bucket's last batch can be partial.

    Null or empty text yields only the end id. Null ids and duplicate rows are packed as usual.
    """
    sequences = materialize(_split_into_sequences(docs, vocabulary, config))
    # Safe to collect: the histogram covers all documents but has at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, config.buckets) or [config.max_length]
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values()), 1
    )
    batch_sizes = config.token_budget // np.array(boundaries)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes.astype(np.int64) // batch_sizes))

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    numbered = _number_within_buckets(sequences.withColumn("bucket", bucket))
    padded_length, batch_size, batch_offset = (
        F.lit(values)[F.col("bucket")].cast("long")
        for values in (boundaries, batch_sizes.tolist(), batch_offsets.tolist())
    )
    return numbered.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        padded_length.alias("padded_length"),
        (batch_offset + F.floor(F.col("number") / batch_size)).alias("batch_id"),
        (F.col("number") % batch_size).alias("slot"),
        "ids",
    )


def collate(sequences: DataFrame, vocabulary: Vocabulary, pad_id: int = 0) -> DataFrame:
    """Return one row per batch, with ``doc_ids``, ``lengths`` and padded ``ids`` in slot order."""
    padding = F.lit(np.array(pad_id, vocabulary.dtype).tobytes())
    padded_bytes = (F.col("padded_length") * vocabulary.dtype.itemsize).cast("int")
    row = F.struct(
        "slot",
        "doc_id",
        "n_tokens",
        F.hex(F.rpad("ids", padded_bytes, padding)).alias("ids"),
    )
    batches = sequences.groupBy("batch_id", "padded_length").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return batches.select(
        "batch_id",
        "padded_length",
        F.col("rows.doc_id").alias("doc_ids"),
        F.col("rows.n_tokens").alias("lengths"),
        F.unhex(F.array_join("rows.ids", "")).alias("ids"),
    )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending padded lengths that minimize total padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded token count for the ``j``
    shortest lengths in at most ``k`` buckets, the last of which pads to the ``j``-th length.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = np.zeros((max_buckets + 1, len(cumulative_counts)), np.int64)
    cost[0, 1:] = np.iinfo(np.int64).max // 2
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers[max_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, vocabulary: Vocabulary, config: BatchingConfig
) -> DataFrame:
    @releasing_memory
    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, "text", ENCODE_BYTES):
            ids, token_counts = encoder.encode(batch["text"])
            sequence_counts = -(-token_counts // config.max_length)
            row_indices = np.repeat(np.arange(len(batch)), sequence_counts)
            starts = concat_ranges(0, sequence_counts) * config.max_length
            lengths = np.minimum(token_counts[row_indices] - starts, config.max_length)
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                to_binary_array(ids, lengths),
            ]
            yield pa.record_batch(columns, ["doc_id", "token_start", "n_tokens", "ids"])

    sequence_fields = StructType.fromDDL("token_start long, n_tokens long, ids binary")
    schema = StructType([docs.schema["doc_id"], *sequence_fields])
    shuffle_key = F.xxhash64(F.lit(config.seed), "doc_id", "token_start", "ids")
    return (
        docs.select("doc_id", encodable_text())
        .mapInArrow(tokenize_and_split, schema)
        .withColumn("draw", shuffle_key)
    )


def _number_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` per bucket, without sorting a whole bucket in one task.

    Each bucket is split into shards (the ``lane`` column). Shards are numbered independently, then
    offset by the row count of the preceding shards.
    """
    num_shards = 8 * int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Shards are ranges of the shuffle key (draw), so the order does not depend on the shard count.
    sharded = sequences.withColumn(
        "lane", F.floor(F.col("draw") / 2.0**64 * num_shards)
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - F.col("count")
    shard_sizes = sharded.groupBy("bucket", "lane").count()
    offsets = materialize(
        shard_sizes.select("bucket", "lane", shard_offset.alias("before"))
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("bucket", "lane").orderBy("draw", "doc_id")
    )
    return (
        sharded.withColumn("number", shard_row_number - 1)
        .join(broadcast_if_small(offsets, offsets.count()), ["bucket", "lane"])
        .withColumn("number", F.col("before") + F.col("number"))
    )
