"""Read WARC archives, and write pages to them with payload deduplication."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliotally.llm.arrays import SLICE_BYTES, split_batches
from heliotally.llm.frames import utf8_bytes
from heliotally.llm.task_files import create_folder, open_file, publish_file
from heliotally.llm.warc_format import (
    CorruptRange,
    Record,
    WarcError,
    pack_record,
    read_records,
    salvage_records,
)
from heliotally.sources.scratch import ScratchDir, materialize

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "original_record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)
_PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per row to a new folder, one file per task, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` is written as a response and the others as revisits of it. Rows tied for that id
    are all responses, and null ids sort last. A null ``html`` gives an empty payload, and a null
    ``url`` omits the target URI header. Control characters in a URL are percent-encoded.
    """
    uri = create_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    duplicates = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if first_row := next(rows, None):
            with publish_file(
                uri, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as file:
                for count, row in enumerate(chain([first_row], rows), start=1):
                    file.write(_build_page_record(date=date, **row))
            yield pa.record_batch({"records": [count]})

    with ScratchDir(pages.sparkSession) as scratch:
        records = payloads.join(
            scratch.table(duplicates.drop("copies")), "digest", "left"
        )
        return (
            records.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(spark: SparkSession, folder: str, salvage: bool = False) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files, including third-party ones, as one row per record.

    Each file is streamed by one task, and a corrupt record fails the job with its file and offset.
    With ``salvage``, all valid records are returned instead, and each corrupt range produces a row
    with only ``file``, ``offset`` and the reason in ``damage``, which is otherwise null.

    ``payload_digest`` is the hexadecimal SHA-256 of the payload as read. It and ``payload`` are
    null for a revisit; see ``resolve_revisits``. ``page_id`` is null in third-party archives.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            try:
                yield from _read_file(path, salvage)
            except WarcError as exc:
                raise WarcError(f"{path}: {exc}") from exc

    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add its ``page_id`` as ``refers_to``.

    The records are materialized so that the archives are read only once; drop the payloads first
    if they are not needed. A revisit whose response is missing from ``records`` gets nulls.
    """
    records = materialize(records.drop("refers_to", "original"))
    referenced_ids = (
        records.select(F.col("original_record_id").alias("record_id"))
        .dropna()
        .distinct()
    )
    originals = materialize(
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("original_record_id"))
        .agg(F.min(F.struct("page_id", *columns)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_columns = {name: F.col("original")[name] for name in columns}
    revisits = (
        records.where(is_revisit)
        .join(originals, "original_record_id", "left")
        .withColumns({**original_columns, "refers_to": F.col("original.page_id")})
    )
    return records.where(~is_revisit).unionByName(revisits.drop("original"), True)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return pack_record(
        headers, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _read_file(path: str, salvage: bool) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with open_file(path) as file:
        for item in salvage_records(file) if salvage else read_records(file):
            if isinstance(item, CorruptRange):
                rows.append(
                    {"file": path, "offset": item.offset, "damage": item.reason}
                )
                continue
            rows.append(_record_to_row(path, item))
            batch_bytes += len(item.block) + len(path)
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    payload = None if headers.get("warc-type") == "revisit" else record.payload
    return {
        "file": path,
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "original_record_id": headers.get("warc-refers-to"),
        "payload_digest": (
            None if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "payload": payload,
    }
