"""Store a tokenized corpus in compact binary files, sorted by document id.

Token ids are replaced by their frequency ranks, so the 256 most frequent take one data byte each.
The output folder contains:

``ranks``     a Parquet table mapping each ``rank`` to its ``token_id`` and ``count``
``*.tokens``  the token files; sorting them by name gives the document order
``manifest``  a Parquet table listing the files. It is written last and marks the folder as complete

A file is a sequence of blocks. Each block has a header, one entry per document, the control bytes
of all its ranks, and their data bytes (see ``varint``). All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotally.llm import varint
from heliotally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    releasing_memory,
    split_batches,
)
from heliotally.llm.frames import estimate_num_partitions
from heliotally.llm.task_files import create_folder, open_file, publish_file
from heliotally.llm.tokens import ENCODE_BYTES, Encoder, Vocabulary, encodable_text
from heliotally.sources.files import Location
from heliotally.sources.scratch import ScratchDir

_MAGIC = b"TOK1"
# Magic bytes, document count, token count, data byte count, and CRC-32 of the block body.
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_bytes: int = 64 << 20
) -> DataFrame:
    """Tokenize documents into a new folder, ``shard_bytes`` per task, and return the manifest.

    Documents are sorted by their integer ``doc_id``, nulls first, with ties broken by a text hash.
    Texts are not truncated and duplicate rows are kept; a null or empty text encodes to just the
    end-of-document id. Token ids of equal frequency are ranked in ascending order. Empty input
    produces a folder without token files.
    """
    spark = docs.sparkSession
    uri = create_folder(spark, folder)
    with ScratchDir(spark) as scratch:
        encoded = scratch.table(_encode_in_order(docs, vocabulary, shard_bytes))
        ranks = _frequency_ranks(encoded, vocabulary)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        id_to_rank = np.argsort(ranks["token_id"].to_numpy()).astype(np.uint32)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name, blocks in _group_consecutive_runs(batches):
                n_docs = n_tokens = n_bytes = 0
                with publish_file(uri, name) as file:
                    for block in blocks:
                        data, offsets = flatten_bytes(block["ids"])
                        values = id_to_rank.take(data.view(vocabulary.dtype))
                        counts = np.diff(offsets) // vocabulary.dtype.itemsize
                        n_bytes += file.write(
                            _pack_block(block["doc_id"], counts, values)
                        )
                        n_docs, n_tokens = n_docs + len(block), n_tokens + len(values)
                row = {
                    "file": name,
                    "n_docs": n_docs,
                    "n_tokens": n_tokens,
                    "n_bytes": n_bytes,
                }
                yield pa.RecordBatch.from_pylist([row])

        # An unpartitioned window is safe here: there is only one small row per file.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
        manifest = encoded.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
            "start", start
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers. A corrupt or
    truncated file fails the job.
    """
    uri = Location(spark, folder).uri()
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = file_info["start"]
            with open_file(f"{uri}/{file_info['file']}") as file:
                for entries, values in _read_blocks(file):
                    counts = entries["n_tokens"].astype(np.int64)
                    doc_ids = pa.array(
                        entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
                    )
                    ids = to_binary_array(rank_to_id.take(values), counts)
                    columns = [
                        doc_ids,
                        start + lengths_to_offsets(counts)[:-1],
                        counts,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(values)
            if start != file_info["start"] + file_info["n_tokens"]:
                raise ValueError(
                    f"token file {file_info['file']} is damaged: blocks are missing"
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_in_order(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int
) -> DataFrame:
    """Sort and tokenize documents, recording each row's position in ``place``.

    The upper 32 bits hold the partition id and the lower 32 the row number within the partition.
    """

    @releasing_memory
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        position = TaskContext.get().partitionId() << 32
        for batch in split_batches(batches, "text", ENCODE_BYTES):
            ids = to_binary_array(*encoder.encode(batch["text"]))
            positions = position + np.arange(len(batch))
            yield pa.record_batch(
                {"place": positions, "doc_id": batch["doc_id"], "ids": ids}
            )
            position += len(batch)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sort_keys = "doc_id", F.xxhash64("text")
    return (
        texts.repartitionByRange(
            estimate_num_partitions(docs.sparkSession, total_bytes, shard_bytes),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", encodable_text())
        .mapInArrow(encode_partition, "place long, doc_id long, ids binary")
    )


def _frequency_ranks(encoded: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Rank every token id in the vocabulary by descending frequency across all documents."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(vocabulary.size, np.int64)
        for batch in split_batches(batches, "ids"):
            freqs += np.bincount(
                flatten_bytes(batch["ids"])[0].view(vocabulary.dtype), None, len(freqs)
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(freqs), "count": freqs[freqs > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    ids, totals = partial_counts.groupBy("token_id").sum("count").toArrow().columns
    counts = np.zeros(vocabulary.size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    ranked = np.argsort(-counts, kind="stable")
    return pa.table(
        {"rank": np.arange(len(ranked)), "token_id": ranked, "count": counts[ranked]}
    )


def _group_consecutive_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield a file name and blocks for each run of consecutive ``place`` values a task reads."""

    def iter_blocks() -> Iterator[tuple[int, pa.RecordBatch]]:
        run_start, expected = -1, -1
        for batch in split_batches(batches, "ids", 1 << 19):
            positions = batch["place"].to_numpy()
            boundaries = (np.flatnonzero(np.diff(positions) != 1) + 1).tolist()
            for start, stop in zip([0, *boundaries], [*boundaries, len(positions)]):
                run_start = (
                    run_start if positions[start] == expected else positions[start]
                )
                expected = positions[stop - 1] + 1
                yield run_start, batch[start:stop]

    for run_start, run in groupby(iter_blocks(), key=lambda block: block[0]):
        yield f"part-{run_start:016x}.tokens", (block for _, block in run)


def _pack_block(doc_ids: pa.Array, counts: np.ndarray, values: np.ndarray) -> bytes:
    entries = np.empty(len(counts), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["lacks_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = counts
    control, data = varint.encode(values)
    body = entries.tobytes() + control + data
    sizes = len(entries), len(values), len(data)
    return struct.pack(_HEADER_FORMAT, _MAGIC, *sizes, zlib.crc32(body)) + body


def _read_blocks(file: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while header := file.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("token file is damaged: a block has no header")
        _, n_docs, n_tokens, data_size, checksum = struct.unpack(_HEADER_FORMAT, header)
        control_start = n_docs * _ENTRY_DTYPE.itemsize
        data_start = control_start + varint.control_size(n_tokens)
        body = file.read(data_start + data_size)
        if zlib.crc32(body) != checksum:
            raise ValueError("token file is damaged: a block fails its checksum")
        values = varint.decode(
            body[control_start:data_start], body[data_start:], n_tokens
        )
        yield np.frombuffer(body, _ENTRY_DTYPE, n_docs), values
