"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002).

Fingerprints are deduplicated first. Their bits are then split into enough blocks that two near
duplicates must match in ``key_blocks`` of them; each combination of blocks groups the fingerprints
into *buckets* (Manku, Jain and Das Sarma 2007). Buckets are range-partitioned in Gray code order
and split into *pages* of bounded size, and each page is searched with a ``GrayIndex``.
A bucket that spans several pages has one *run* in each. Runs form the top level of the index: a
pair of runs is searched unless the bits that are constant in both already exceed the distance limit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.llm.arrays import run_start_mask
from heliotally.llm.components import connected_components
from heliotally.llm.frames import (
    DOC_KEY,
    select_unique_docs,
    key_columns,
    utf8_bytes,
    with_computed_columns,
)
from heliotally.llm.gray_index import GrayIndex
from heliotally.sources.scratch import ScratchDir, materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SEARCH_RESULT_SCHEMA = (
    "a long, b long, key_mask long, key long, shared_mask long, run array<long>"
)
_SEARCH_RESULT_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["a", "b", "key_mask", "key", "shared_mask"], pa.int64())
    | {"run": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria. ``key_blocks`` and ``page_rows`` affect partitioning, not results."""

    shingle_words: int = 4
    max_distance: int = 4
    # Two blocks give 15 sort keys of about 21 bits each. Use three for tens of billions of documents.
    key_blocks: int = 2
    page_rows: int = 10_000

    def key_masks(self) -> list[int]:
        """Return the bit mask for each combination of blocks, as signed 64-bit integers."""
        num_blocks = self.max_distance + self.key_blocks
        bit_ranges = pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        )
        block_masks = [(1 << high) - (1 << low) for low, high in bit_ranges]
        masks = sorted(
            {
                sum(combination)
                for combination in combinations(block_masks, self.key_blocks)
            }
        )
        return np.array(masks, np.uint64).view(np.int64).tolist()


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full text, as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Text with too few words
    forms a single shingle; null text or text with no words gets 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.StructArray.from_arrays(
            [np.frombuffer(packed, "<i8")], ["fingerprint"]
        )

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint long", utf8_bytes("text")
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY``, ``fingerprint``, ``component_id`` and ``is_first`` per document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, so
    all documents with no words are connected. ``component_id`` is the minimum ID in the connected
    component, null only if all its IDs are null. ``is_first`` flags that document; the text hash
    breaks ties between equal IDs, and duplicate rows get identical results.
    """
    texts = docs.select("doc_id", *key_columns(), "text")
    fingerprints = materialize(
        with_fingerprints(texts, config.shingle_words).drop("text")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *DOC_KEY)
    with ScratchDir(docs.sparkSession) as scratch:
        by_fingerprint = fingerprints.groupBy("fingerprint")
        unique_fingerprints = scratch.table(
            by_fingerprint.agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            find_near_duplicate_edges(unique_fingerprints, config, scratch)
        )
        connected = scratch.table(
            unique_fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint")
        )
        representatives = scratch.table(
            connected.groupBy("root").agg(F.min("first").alias("first"))
        )
        merged = connected.drop("first").join(representatives, "root").drop("root")
        groups = materialize(
            unique_fingerprints.join(connected, "fingerprint", "left_anti").unionByName(
                merged
            )
        )
    return fingerprints.join(groups, "fingerprint").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum ID."""
    return select_unique_docs(
        docs, near_duplicate_groups(docs, config).filter("is_first")
    )


def find_near_duplicate_edges(
    unique_fingerprints: DataFrame, config: SimHashConfig, scratch: ScratchDir
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all near-duplicate pairs."""

    def search_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.page_rows):
                yield from _search_page(batch.slice(start, config.page_rows), config)

    def search_run_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                combined = np.concatenate(
                    [left.values.to_numpy(), right.values.to_numpy()]
                )
                range_stops = np.where(
                    np.arange(len(combined)) < len(left), len(combined), 0
                )
                yield pa.record_batch(
                    _find_edges(
                        combined, np.full(len(combined), len(left)), range_stops, config
                    )
                )

    ranked = unique_fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("rank")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        shifted = F.shiftrightunsigned("rank", shift)
        ranked = ranked.withColumn("rank", F.col("rank").bitwiseXOR(shifted))
    sort_columns = "key", "key_mask", "rank"
    page_results = scratch.table(
        ranked.withColumn(
            "key_mask", F.explode(F.lit(config.key_masks()).cast("array<long>"))
        )
        .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("key_mask")))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(search_pages, _SEARCH_RESULT_SCHEMA)
    )

    runs = page_results.dropna(subset="run").drop("a", "b")
    other_runs = runs.withColumnsRenamed(
        {"shared_mask": "other_mask", "run": "other_run"}
    )
    fingerprint = F.col("run")[0]
    other_fingerprint = F.col("other_run")[0]
    constant_bits = F.col("shared_mask").bitwiseAND(F.col("other_mask"))
    min_distance = F.bit_count(
        fingerprint.bitwiseXOR(other_fingerprint).bitwiseAND(constant_bits)
    )
    candidate_pairs = (
        runs.join(other_runs, ["key_mask", "key"])
        .filter(
            (fingerprint < other_fingerprint) & (min_distance <= config.max_distance)
        )
        .select("run", "other_run")
        .repartition(unique_fingerprints.sparkSession.sparkContext.defaultParallelism)
    )
    page_edges = page_results.select("a", "b").dropna()
    return page_edges.union(
        candidate_pairs.mapInArrow(search_run_pairs, "a long, b long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(bit_weights > 0).tobytes()


def _find_edges(
    fingerprints: np.ndarray,
    range_starts: np.ndarray,
    range_stops: np.ndarray,
    config: SimHashConfig,
) -> dict[str, np.ndarray]:
    index = GrayIndex(fingerprints.view(np.uint64))
    roots = fingerprints[
        index.components(range_starts, range_stops, config.max_distance)
    ]
    return {"a": fingerprints[roots != fingerprints], "b": roots[roots != fingerprints]}


def _search_page(
    page: pa.RecordBatch, config: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within the page's buckets, then its first and last buckets as runs."""
    masks, keys, fingerprints = (
        page[c].to_numpy() for c in ("key_mask", "key", "fingerprint")
    )
    bucket_bounds = np.append(
        np.flatnonzero(run_start_mask(masks) | run_start_mask(keys)), len(page)
    )
    range_stops = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    edges = _find_edges(fingerprints, np.arange(len(page)) + 1, range_stops, config)
    null_columns = {
        field.name: pa.nulls(len(edges["a"]), field.type)
        for field in _SEARCH_RESULT_ARROW_SCHEMA
    }
    yield pa.record_batch(null_columns | edges)

    runs = []
    for start, end in {tuple(bucket_bounds[:2]), tuple(bucket_bounds[-2:])}:
        run = fingerprints[start:end]
        shared_mask = ~np.bitwise_or.reduce(run ^ run[0])
        bucket_key = {"key_mask": masks[start], "key": keys[start]}
        runs.append({**bucket_key, "shared_mask": shared_mask, "run": run})
    yield pa.RecordBatch.from_pylist(runs, _SEARCH_RESULT_ARROW_SCHEMA)
