"""Tests that WARC archives round-trip exactly and that corruption is detected."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from heliotally.llm.warc import read_archives, resolve_revisits, write_archives
from heliotally.llm.warc_format import (
    CorruptRange,
    Record,
    WarcError,
    digest,
    pack_record,
    read_records,
    salvage_records,
)
from tests.llm.corpus import sorted_tuples, pages, generate_text

RECORD = pack_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": digest(b"body")}, b"body"
)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(RECORD).replace(old, new, 1))


def test_records_are_framed_by_length_and_readable_from_their_offsets():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(200_000),
        bytes(10**6),
    ]
    archive = b"".join(
        pack_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    records = list(read_records(io.BytesIO(archive)))
    assert [record.block for record in records] == blocks
    for record in records:
        assert (
            next(read_records(io.BytesIO(archive[record.offset :]))).block
            == record.block
        )
    assert gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")


def test_records_are_read_lazily():
    file = io.BytesIO(RECORD + pack_record({}, random.Random(0).randbytes(10**6)))
    next(read_records(file))
    assert file.tell() < 10**5


def test_reads_records_from_third_party_crawlers():
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\npage"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    ) % (base64.b32encode(hashlib.sha1(b"page").digest()), len(block))
    (record,) = read_records(io.BytesIO(gzip.compress(header + block + b"\r\n\r\n")))
    assert record.payload == b"page"


CHUNKED_BODY = b"2\r\npa\r\nA;note=1\r\nge\r\n0\r\n\r\n!\r\n0\r\nTrailer: x\r\n\r\n"


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (CHUNKED_BODY, b"page\r\n0\r\n\r\n!"),
        (b"0\r\n\r\n", b""),
        (b"joined by the crawler", b"joined by the crawler"),
        (b"f" * 40 + b"\r\ncut short", b"f" * 40 + b"\r\ncut short"),
    ],
    ids=["chunks", "empty", "already joined", "cut short"],
)
def test_decodes_chunked_body_with_raw_or_decoded_digest(body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    for digest_input in (body, payload):
        headers = {
            "Content-Type": "application/http",
            "WARC-Payload-Digest": digest(digest_input),
        }
        (record,) = read_records(io.BytesIO(pack_record(headers, block)))
        assert record.payload == payload


def test_segmented_record_skips_payload_digest_check():
    headers = {
        "WARC-Segment-Number": 1,
        "WARC-Payload-Digest": digest(b"first, second"),
    }
    (record,) = read_records(io.BytesIO(pack_record(headers, b"first")))
    assert record.payload == b"first"


# Synthetic records, each deliberately corrupted.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_modified_record(b"body", b"b0dy"), "does not match the digest"),
        (
            make_modified_record(
                b"Payload-Digest: sha256:", b"Payload-Digest: sha256:0"
            ),
            "does not match",
        ),
        (make_modified_record(b"Length: 4", b"Length: 3"), "Content-Length"),
        (make_modified_record(b"Length: 4", b"Length: 40"), "Content-Length"),
        (make_modified_record(b"Length: 4", b"Length: -4"), "Content-Length"),
        (gzip.compress(b"no record"), "no end"),
        (RECORD[:-3], "ends within"),
        (RECORD[:-8] + bytes(8), "data check"),
        (b"not gzip", "header check"),
    ],
    ids=range(9),
)
def test_corruption_is_reported_with_its_offset(damaged, complaint):
    with pytest.raises(WarcError, match=f"at byte {len(RECORD)}: .*{complaint}"):
        list(read_records(io.BytesIO(RECORD + damaged)))
    salvaged = salvage_records(io.BytesIO(RECORD + damaged + RECORD))
    expected = [
        (Record, 0),
        (CorruptRange, len(RECORD)),
        (Record, len(RECORD + damaged)),
    ]
    assert [(type(item), item.offset) for item in salvaged] == expected


@given(
    st.integers(1, len(RECORD) - 9), st.binary(max_size=8), st.integers(16_370, 16_390)
)
def test_salvage_recovers_valid_records_after_corruption(prefix_len, noise, size):
    # Synthetic corruption: a truncated record, noise and a partial gzip header, padded to end
    # near a read buffer boundary.
    corrupt_bytes = (RECORD[:prefix_len] + noise + RECORD[:3]).ljust(size, b"\0")
    salvaged = salvage_records(
        io.BytesIO(
            corrupt_bytes + RECORD + RECORD[:prefix_len] + RECORD + RECORD[:prefix_len]
        )
    )
    assert [type(item) for item in salvaged] == [
        CorruptRange,
        Record,
        CorruptRange,
        Record,
        CorruptRange,
    ]


def test_corrupt_file_fails_job_unless_salvage_is_enabled(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc.gz").write_bytes(RECORD + RECORD[:40] + RECORD)
    with pytest.raises(
        PythonException, match=f"a.warc.gz: damaged record at byte {len(RECORD)}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path), salvage=True), "payload"
    )
    actual = [
        (row.payload, bool(row.damage))
        for row in records_df.orderBy("offset").collect()
    ]
    assert actual == [(b"body", False), (None, True), (b"body", False)]


def test_pages_round_trip_with_task_retries_and_payload_deduplication(spark, tmp_path):
    duplicate_text = "é" * 50
    short_text = "x" * 99
    long_text = generate_text(1, 500_000)
    cases = [
        (5, "http://a/5", duplicate_text, "revisit", 2),
        (2, "http://a/2", duplicate_text, "response", None),
        (2, "http://a/2", duplicate_text, "response", None),
        (None, None, duplicate_text, "revisit", 2),
        (6, "http://a/6", short_text, "response", None),
        (7, "http://a/7", short_text, "response", None),
        (8, "http://a/é", None, "response", None),
        (9, "http://a/9", long_text, "response", None),
    ]

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source_df = pages(spark, (case[:3] for case in cases))
    output_dir = str(tmp_path / "with space")
    source_df = source_df.coalesce(2).mapInArrow(fail_first_attempt, source_df.schema)
    assert write_archives(source_df, output_dir) == len(cases)
    records = resolve_revisits(
        read_archives(spark, output_dir), "payload", "payload_digest"
    ).collect()
    actual = (
        (r.page_id, r.url, r.payload.decode(), r.record_type, r.refers_to)
        for r in records
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (*case[:2], case[2] or "", *case[3:]) for case in cases
    )
    assert all(
        row.payload_digest == hashlib.sha256(row.payload).hexdigest() for row in records
    )


def test_url_is_escaped_to_prevent_header_injection():
    record = pack_record({"WARC-Target-URI": "http://a/\r\nWARC-Type: revisit"}, b"")
    (parsed,) = read_records(io.BytesIO(record))
    assert parsed.headers["warc-target-uri"] == "http://a/%0D%0AWARC-Type: revisit"


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "none")) == 0
    assert resolve_revisits(
        read_archives(spark, str(tmp_path / "none")), "payload"
    ).isEmpty()
