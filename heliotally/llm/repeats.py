"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

Texts are split into segments (the ``piece`` column) and partitioned into shards by anchor, so all
occurrences of a window land in the same shard. Each shard's suffix array then identifies the
repeated windows. Hashes are only used for partitioning; windows are always compared by their bytes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotally.llm.anchors import ByteWindows
from heliotally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    releasing_memory,
    run_start_mask,
    split_batches,
)
from heliotally.llm.frames import (
    DOC_KEY,
    broadcast_if_small,
    key_columns,
    estimate_num_partitions,
    utf8_bytes,
    with_computed_columns,
    join_results,
)
from heliotally.llm.spill import Spool, Workspace
from heliotally.llm.suffix_array import MAX_LCP, descending_suffixes, with_previous
from heliotally.sources.scratch import ScratchDir, materialize

_SEGMENT_SCHEMA = (
    "piece_id binary, anchor long, anchor_start int, piece binary, starts array<int>"
)
_SEGMENT_TYPE = pa.struct(
    {
        "piece_id": pa.binary(),
        "anchor": pa.int64(),
        "anchor_start": pa.int32(),
        "piece": pa.binary(),
        "starts": pa.list_(pa.int32()),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"kept": pa.binary(), "removed": pa.list_(_SPAN_TYPE)})
_ID_BYTES = 16
_SHARD_ENTRY = np.dtype(
    [("id", f"V{_ID_BYTES}"), ("at", "i8"), ("size", "i4"), ("copies", "i8")]
)
_SEPARATOR = 256
_SPLIT_FACTOR = 4


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings. Only ``min_bytes`` affects results."""

    min_bytes: int = 200
    # Shards of this size sort fastest. Larger ones use more local disk but no more memory.
    shard_bytes: int = 8 << 20
    memory_bytes: int = 128 << 20
    # Skew threshold: an anchor with more distinct segments is split across several shards.
    max_anchor_pieces: int = 2000

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_LCP:
            raise ValueError(f"min_bytes must be from 1 to {MAX_LCP}")


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed spans as byte
    offsets ``start`` and ``end``. All occurrences are removed, within or across documents,
    overlapping or not; a substring never crosses a document boundary. With
    ``whole_characters``, spans are expanded to UTF-8 character boundaries.

    Every row is returned. Null text is treated as empty, text shorter than ``min_bytes`` is
    unchanged, and duplicate rows count as repeats of each other. IDs may be null or duplicated.
    """
    windows = ByteWindows(config.min_bytes)
    texts = docs.select(*key_columns(), utf8_bytes("text").alias("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        segments = _find_candidate_segments(texts, windows, scratch)
        segment_spans = _find_repeated_spans(
            segments.withColumn("copies", F.size("starts")), config, scratch
        )
        spans = materialize(
            segments.join(scratch.table(segment_spans), "piece_id")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set(F.struct("starts", "start", "end")).alias("removed"))
        )
    deduplicated = with_computed_columns(
        join_results(docs, spans),
        partial(_remove_spans, whole_characters=whole_characters),
        "kept binary, removed array<struct<start: long, end: long>>",
        utf8_bytes(F.when(F.col("removed").isNotNull(), F.col("text"))),
        F.col("removed"),
    )
    return deduplicated.withColumn("kept", F.coalesce("kept", utf8_bytes("text")))


def _find_candidate_segments(
    texts: DataFrame, windows: ByteWindows, scratch: ScratchDir
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Only these can contain a repeated window."""

    @releasing_memory
    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            segments = windows.pieces(batch["text"])
            order = np.lexsort((segments.anchors, segments.rows))
            rows = segments.rows[order]
            anchors = segments.anchors[order]
            group_starts = np.flatnonzero(
                run_start_mask(rows) | run_start_mask(anchors)
            )
            keys = batch.select(DOC_KEY).take(rows[group_starts]).columns
            counts = np.diff(group_starts, append=len(rows))
            yield pa.record_batch(
                [*keys, anchors[group_starts], counts], [*DOC_KEY, "anchor", "uses"]
            )

    @releasing_memory
    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            segments, data = windows.pieces(batch["text"]), batch["text"].to_pylist()
            is_candidate = np.isin(
                segments.anchors, batch["anchors"].flatten().to_numpy()
            )
            starts_by_segment = defaultdict(list)
            for row, start, end, anchor_start, anchor in zip(
                *(c[is_candidate].data for c in segments)
            ):
                starts_by_segment[
                    row, anchor, anchor_start - start, data[row][start:end]
                ].append(start)
            yield _build_segment_batch(batch.select(DOC_KEY), starts_by_segment)

    with ScratchDir(texts.sparkSession) as local_scratch:
        anchors = local_scratch.table(
            texts.mapInArrow(
                count_anchors, "id_hash long, text_hash long, anchor long, uses long"
            )
        )
        anchor_counts = anchors.groupBy("anchor").agg(F.sum("uses").alias("uses"))
        repeated_anchors = local_scratch.table(
            anchor_counts.filter(F.col("uses") > 1).select("anchor")
        )
        anchors_by_doc = local_scratch.table(
            anchors.join(repeated_anchors, "anchor", "left_semi")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set("anchor").alias("anchors"))
        )
        schema = f"id_hash long, text_hash long, {_SEGMENT_SCHEMA}"
        return scratch.table(
            texts.join(anchors_by_doc, DOC_KEY).mapInArrow(extract_segments, schema)
        )


def _build_segment_batch(
    parents: pa.RecordBatch, starts_by_segment: dict[tuple, list[int]]
) -> pa.RecordBatch:
    """Build one row per segment: its parent's columns, then the segment and its offsets in the parent."""
    rows = pa.array([row for row, *_ in starts_by_segment], pa.int64())
    segments = [
        (xxhash.xxh3_128_digest(segment), anchor, anchor_start, segment, starts)
        for (_, anchor, anchor_start, segment), starts in starts_by_segment.items()
    ]
    columns = [
        *parents.take(rows).columns,
        *pa.array(segments, _SEGMENT_TYPE).flatten(),
    ]
    return pa.record_batch(columns, [*parents.schema.names, *_SEGMENT_TYPE.names])


def _find_repeated_spans(
    segments: DataFrame,
    config: RepeatSearchConfig,
    scratch: ScratchDir,
    max_windows: int | None = None,
) -> DataFrame:
    """Return the byte spans (``start``, ``end``) covered by repeated windows, keyed by ``piece_id``.

    Identical segments are deduplicated and counted. Each contains at most ``max_windows`` windows.
    """
    max_windows = max_windows or ByteWindows(config.min_bytes).anchor_places
    unique_segments = scratch.table(
        segments.groupBy("piece_id", "anchor", "anchor_start", "piece").agg(
            F.sum("copies").alias("copies")
        )
    )
    segment_counts = unique_segments.groupBy("anchor").count()
    hot_anchors = scratch.table(
        segment_counts.filter(F.col("count") > config.max_anchor_pieces).select(
            "anchor"
        )
    )
    hot_count = hot_anchors.count() if max_windows > 1 else 0
    estimated_bytes = unique_segments.count() * (config.min_bytes + max_windows // 2)
    if not hot_count:
        return _search_shards(unique_segments, estimated_bytes, config)

    hot_anchors = broadcast_if_small(hot_anchors, hot_count)
    max_windows = -(-max_windows // _SPLIT_FACTOR)
    parts = scratch.table(
        _split_segments(
            unique_segments.join(hot_anchors, "anchor", "left_semi"),
            config,
            max_windows,
        )
    )
    hot_spans = parts.join(
        _find_repeated_spans(parts, config, scratch, max_windows), "piece_id"
    ).select(
        "owner_id", *(F.col("starts")[0] + F.col(bound) for bound in ("start", "end"))
    )
    return _search_shards(
        unique_segments.join(hot_anchors, "anchor", "left_anti"),
        estimated_bytes,
        config,
    ).union(hot_spans)


def _split_segments(
    segments: DataFrame, config: RepeatSearchConfig, max_windows: int
) -> DataFrame:
    """Split segments into parts of at most ``max_windows`` windows, keyed by longer anchors.

    Windows are grouped by anchor offset. All windows in a group contain the same substring around
    the anchor, which becomes the new anchor, so equal windows stay co-located. When ``max_windows``
    is 1 that substring is the whole window, and a hot anchor deduplicates to a single row.
    """
    window_bytes = config.min_bytes
    max_offset = ByteWindows(config.min_bytes).anchor_places - 1

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "piece"):
            starts_by_segment = {}
            values = zip(batch["piece"].to_pylist(), batch["anchor_start"].to_pylist())
            for row, (segment, anchor_start) in enumerate(values):
                min_offset = anchor_start - (len(segment) - window_bytes)
                for low in range(
                    min_offset // max_windows * max_windows,
                    anchor_start + 1,
                    max_windows,
                ):
                    high = min(low + max_windows - 1, max_offset)
                    anchor_bytes = segment[
                        max(anchor_start - low, 0) : anchor_start - high + window_bytes
                    ]
                    start = max(anchor_start - high, 0)
                    anchor = xxhash.xxh64_intdigest(anchor_bytes, low) >> 1
                    starts_by_segment[
                        row,
                        anchor,
                        anchor_start - start,
                        segment[start : anchor_start - low + window_bytes],
                    ] = [start]
            parents = batch.select(["piece_id", "copies"]).rename_columns(
                ["owner_id", "copies"]
            )
            yield _build_segment_batch(parents, starts_by_segment)

    return segments.mapInArrow(
        split_partition, f"owner_id binary, copies long, {_SEGMENT_SCHEMA}"
    )


def _search_shards(
    segments: DataFrame, estimated_bytes: int, config: RepeatSearchConfig
) -> DataFrame:
    """Find repeated spans in each shard. A window repeats if adjacent sorted suffixes start with it."""

    @releasing_memory
    def search_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workspace = Workspace(config.memory_bytes)
        text, entries = _spool_shard(batches, workspace)
        is_repeated = workspace.zeros(len(text), bool)
        suffixes = descending_suffixes(
            text, _SEPARATOR + 1, config.min_bytes, workspace
        )
        for (positions, lcp), previous in with_previous(suffixes):
            is_match = lcp >= config.min_bytes
            is_repeated[positions[is_match]] = is_repeated[previous[is_match]] = True
        batch_size = max(workspace.chunk // config.min_bytes, 1) * 8
        for start in range(0, len(entries), batch_size):
            yield _build_span_batch(
                entries[start : start + batch_size], is_repeated, config.min_bytes
            )

    num_shards = estimate_num_partitions(
        segments.sparkSession, estimated_bytes, config.shard_bytes
    )
    # Skip sorting when all segments of an anchor have duplicates: every window is already a repeat.
    needs_sort = F.min("copies").over(Window.partitionBy("anchor")) == 1
    return (
        segments.repartition(num_shards, "anchor")
        .withColumns({"size": F.length("piece"), "is_undecided": needs_sort})
        .withColumn(
            "piece", F.when(F.col("is_undecided"), F.col("piece")).otherwise(b"")
        )
        .mapInArrow(search_shard, "piece_id binary, start long, end long")
    )


def _spool_shard(
    batches: Iterable[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's text, with a non-byte separator after each segment, and its segment index."""
    text = Spool(workspace, np.uint16)
    entries = Spool(workspace, _SHARD_ENTRY)
    text_length = 0
    for batch in split_batches(batches, "piece"):
        data, offsets = flatten_bytes(batch["piece"])
        text.append(np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR))
        new_entries = np.empty(len(batch), _SHARD_ENTRY)
        new_entries["id"] = flatten_bytes(batch["piece_id"])[0].view(_SHARD_ENTRY["id"])
        new_entries["at"] = text_length + offsets[:-1] + np.arange(len(batch))
        new_entries["size"], new_entries["copies"] = (
            batch["size"].to_numpy(),
            batch["copies"].to_numpy(),
        )
        entries.append(new_entries)
        text_length += len(data) + len(batch)
    return text.finish(), entries.finish()


def _build_span_batch(
    entries: np.ndarray, is_repeated: np.ndarray, window_bytes: int
) -> pa.RecordBatch:
    """Build one span per segment with repeats. Its windows all overlap, so one span covers them."""
    window_counts = entries["size"] - window_bytes + 1
    entry_indices = np.repeat(np.arange(len(entries)), window_counts)
    offsets = concat_ranges(0, window_counts)
    is_match = entries["copies"][entry_indices] > 1
    is_match[~is_match] = is_repeated[
        (entries["at"][entry_indices] + offsets)[~is_match]
    ]
    entry_indices = entry_indices[is_match]
    offsets = offsets[is_match]
    first = np.flatnonzero(run_start_mask(entry_indices))
    last = np.append(first, len(entry_indices))[1:] - 1
    ids = to_binary_array(
        entries["id"][entry_indices[first]].view(np.uint8),
        np.full(len(first), _ID_BYTES),
    )
    starts = offsets[first]
    ends = offsets[last] + window_bytes
    return pa.record_batch({"piece_id": ids, "start": starts, "end": ends})


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping spans and remove them. ``kept`` is null if there are no spans."""
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans):
        if not doc_spans.is_valid:
            results.append((None, []))
            continue
        segment_starts, starts, ends = doc_spans.values.flatten()
        base_offsets = segment_starts.flatten().to_numpy()
        counts = np.diff(segment_starts.offsets.to_numpy())
        starts = np.sort(base_offsets + np.repeat(starts.to_numpy(), counts))
        ends = np.sort(base_offsets + np.repeat(ends.to_numpy(), counts))
        if whole_characters:
            char_boundaries = np.flatnonzero(
                np.frombuffer(b" " + text[1:] + b" ", np.uint8) & 0xC0 != 0x80
            )
            starts = char_boundaries[
                np.searchsorted(char_boundaries, starts, "right") - 1
            ]
            ends = char_boundaries[np.searchsorted(char_boundaries, ends)]
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = (
            starts[np.append(0, gaps + 1)].tolist(),
            ends[np.append(gaps, -1)].tolist(),
        )
        remaining_text = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        results.append((remaining_text, list(zip(starts, ends))))
    return pa.array(results, _REMOVAL_RESULT_TYPE)
