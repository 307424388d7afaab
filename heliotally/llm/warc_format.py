"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\A|\r\n)([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n"
)
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised when an archive is corrupt."""


class Record(NamedTuple):
    """A WARC record. ``offset`` is the start of its gzip member; header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def message(self) -> tuple[bytes, bytes]:
        """The block's HTTP header (empty if it has none) and its raw body."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, body = self.block.partition(_BLANK_LINE)
        return header, body

    @property
    def payload(self) -> bytes:
        """The body, with any chunked transfer encoding decoded."""
        header, body = self.message
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(header)
            else body
        )


class CorruptRange(NamedTuple):
    """An unreadable byte range, from ``offset`` to the next valid record or the end of the file."""

    offset: int
    reason: str


def digest(data: bytes) -> str:
    """Return the SHA-256 of ``data``, formatted as a WARC digest header value."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member.

    The block's length and digest are added to the headers, and null headers are omitted.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = (
        re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", x) for x in lines
    )
    raw_header = "\r\n".join(["WARC/1.1", *escaped]).encode()
    return zlib.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive sequentially, holding one record in memory at a time.

    Raises ``WarcError`` at the first record with invalid compression, framing or digests.
    """
    for item in salvage_records(file):
        if isinstance(item, CorruptRange):
            raise WarcError(f"damaged record at byte {item.offset}: {item.reason}")
        yield item


def salvage_records(file: BinaryIO) -> Iterator[Record | CorruptRange]:
    """Yield every valid record of a seekable archive, and report each corrupt range once.

    After a corrupt record, reading resumes at the next gzip magic bytes. A false match fails
    record validation, and the scan continues.
    """
    reader, is_resyncing = _Members(file), False
    while (offset := reader.begin()) is not None:
        try:
            record = _read_record(reader, offset)
        except (WarcError, zlib.error) as exc:
            if not is_resyncing:
                yield CorruptRange(offset, str(exc))
            is_resyncing = True
            reader.search_from(offset + 1)
        else:
            is_resyncing = False
            yield record


def _read_record(reader: "_Members", offset: int) -> Record:
    headers = _parse_headers(reader.read_header())
    record = Record(offset, headers, reader.read(int(headers["content-length"])))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("its Content-Length is not the length of its block")
    _verify_digest(headers.get("warc-block-digest"), record.block)
    # Truncated, segmented and revisit records lack the full payload, so skip its digest check.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        # Crawlers differ on whether they hash a chunked body before or after decoding it.
        _verify_digest(
            headers.get("warc-payload-digest"), record.payload, record.message[1]
        )
    return record


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A malformed or incomplete body is returned unchanged."""
    chunks, pos = [], 0
    while match := _CHUNK_HEADER_PATTERN.match(body, pos):
        size = int(match[1], 16)
        if not size:
            return b"".join(chunks)
        pos = min(match.end() + size, len(body))
        chunks.append(body[match.end() : pos])
    return body


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise WarcError("it lacks a version or a Content-Length")
    return headers


def _verify_digest(header_value: str | None, *candidates: bytes) -> None:
    """Check that a hex or base32 digest matches at least one of the candidate byte strings."""
    if header_value is None:
        return
    algorithm, _, expected = (
        header_value.lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"its digest {header_value} is of an unknown kind")
    for data in candidates:
        actual = hashlib.new(algorithm, data).digest()
        if expected == actual.hex() or expected.upper() == base64.b32encode(
            actual
        ).decode().strip("="):
            return
    raise WarcError(f"its content does not match the digest {header_value}")


class _Members:
    """A streaming reader that lazily decompresses a file's gzip members one at a time."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._bytes_read = file, 0
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at the end of the file."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._bytes_read - len(self._compressed) if self._fill() else None

    def search_from(self, offset: int) -> None:
        """Seek to the first gzip magic bytes at or after ``offset``, or to the end of the file.

        This may seek backwards, since reading a truncated member consumes the members after it.
        """
        self._file.seek(offset)
        self._bytes_read, self._compressed, self._inflated = offset, b"", bytearray()
        buffer = b""
        while self._fill():
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + self._compressed
            if (pos := buffer.find(_GZIP_MAGIC)) >= 0:
                self._compressed = buffer[pos:]
                return
            self._compressed = b""

    def read_header(self) -> bytes:
        """Return the bytes before the first blank line, and consume the blank line."""
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("its header has no end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and self._inflate():
            pass
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def _fill(self) -> bool:
        if not self._compressed:
            self._compressed = self._file.read(_READ_BYTES)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        inflater = self._inflater
        if inflater.eof:
            return False
        if not self._fill():
            raise WarcError("the file ends within it")
        self._inflated += inflater.decompress(self._compressed, 4 * _READ_BYTES)
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True
