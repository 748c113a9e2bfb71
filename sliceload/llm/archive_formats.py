"""Parse legacy ARC files (versions 1 and 2), and parse and serialize WARC 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# ARC header fields that follow the URL, keyed by format version.
_ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: (
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
        "length",
    ),
}
# Old crawlers left spaces in URLs and content types, so the other fields anchor the regex.
_FIELD_PATTERNS = {
    "date": r"\d{8,17}",
    "content_type": r".*?",
    "offset": r"\d+",
    "length": r"\d+",
}
_ARC_HEADER_PATTERNS = {
    version: re.compile(
        " ".join(
            [
                "(?P<url>.+?)",
                *(f"(?P<{n}>{_FIELD_PATTERNS.get(n, '[^ ]+')})" for n in names),
            ]
        )
    )
    for version, names in _ARC_FIELDS.items()
}
_VERSION_BLOCK_PREFIX = "filedesc://"
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_CHUNK_BYTES = 1 << 16


class MalformedArchive(ValueError):
    """Raised when an archive violates its format. Records from that point on are unreliable."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP blocks have empty headers."""
    end = _HTTP_HEADER_END.search(block).end() if block.startswith(b"HTTP/") else 0
    return block[:end], block[end:]


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record, with its capture ``date`` in ISO 8601 format."""

    file_name: str
    number: int
    fields: Mapping[str, str]
    date: str
    block: bytes

    @property
    def is_capture(self) -> bool:
        """False for a version block, which describes the records that follow it."""
        return not self.fields["url"].startswith(_VERSION_BLOCK_PREFIX)

    @property
    def record_id(self) -> str:
        """A deterministic record ID that is stable across conversions."""
        name = " ".join([self.file_name, str(self.number), *self.fields.values()])
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def read_arc(stream: io.BufferedReader, file_name: str) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file, delimited by their declared lengths.

    Files may be concatenated, so each version block sets the format of the records after it.
    """
    stream = _open_decompressed(stream, file_name)
    version = None
    for record_no, line in enumerate(_iter_header_lines(stream)):
        location = f"{file_name}, record {record_no}"
        block = _read_exact(stream, line.rpartition(" ")[2], location)
        if line.startswith(_VERSION_BLOCK_PREFIX):
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        elif version and stream.readline(2) not in (b"\n", b"\r\n", b""):
            raise MalformedArchive(f"{location}: the content is longer than declared")
        if version is None:
            raise MalformedArchive(
                f"{location}: not the version block of an ARC 1 or 2 file"
            )
        if not (header := _ARC_HEADER_PATTERNS[version].fullmatch(line)):
            raise MalformedArchive(
                f"{location}: not a header line of version {version}"
            )
        date = _to_iso_date(header["date"], location)
        _advance_to_next_record(stream)
        yield ArcRecord(file_name, record_no, header.groupdict(), date, block)


def as_warc(record: ArcRecord, original: tuple[str, str, str] | None = None) -> bytes:
    """Serialize an ARC record as WARC, or as a revisit of ``original`` (ID, URL, date) if given.

    A version block becomes ``warcinfo``, and a capture without HTTP headers becomes ``resource``.
    Status, checksum and location, which only ARC version 2 has, are preserved in ``ARC-`` fields.
    """
    http_headers, payload = split_http(record.block)
    warc_type = (
        "warcinfo"
        if not record.is_capture
        else "response" if http_headers else "resource"
    )
    block = http_headers if original else record.block
    fields = {
        "WARC-Type": "revisit" if original else warc_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
    }
    if record.is_capture:
        fields["WARC-Target-URI"] = target_uri(record)
        fields["WARC-IP-Address"] = record.fields["ip"]
        fields["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
    if original:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, original, strict=True)),
        }
    for name in ("status", "checksum", "location"):
        fields[f"ARC-{name.title()}"] = record.fields.get(name, "-")
    content_type = record.fields["content_type"] or "application/octet-stream"
    fields["WARC-Block-Digest"] = f"sha1:{sha1_base32(block)}"
    fields["Content-Type"] = (
        "application/http; msgtype=response" if http_headers else content_type
    )
    fields["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value != "-"
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def target_uri(record: ArcRecord) -> str:
    return record.fields["url"].replace(" ", "%20").replace("\r", "%0D")


def read_warc(
    stream: io.BufferedReader, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block, verifying SHA-1 digests."""
    stream = _open_decompressed(stream, file_name)
    for record_no, line in enumerate(_iter_header_lines(stream)):
        location = f"{file_name}, record {record_no}"
        fields = {}
        if not line.startswith("WARC/"):
            raise MalformedArchive(f"{location}: no WARC version line")
        while field := stream.readline().rstrip(b"\r\n"):
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = _read_exact(stream, fields.get("content-length", ""), location)
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        if algorithm == "sha1" and digest != sha1_base32(block):
            raise MalformedArchive(f"{location}: the block does not match its digest")
        yield fields, block


def _to_iso_date(digits: str, location: str) -> str:
    """Convert an ARC timestamp to ISO 8601, zero-padding it and dropping fractional seconds."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError as error:
        raise MalformedArchive(f"{location}: {error}") from error


class _IncrementalGzipReader(io.RawIOBase):
    """Decompresses one chunk per read, so later corruption does not block earlier valid records."""

    def __init__(self, stream: BinaryIO, file_name: str):
        self._members = gzip.GzipFile(fileobj=stream, mode="rb")
        self._file_name = file_name

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._members.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise MalformedArchive(
                f"{self._file_name}: damaged gzip data: {error}"
            ) from error


def _open_decompressed(stream: io.BufferedReader, file_name: str) -> io.BufferedReader:
    if stream.peek(2)[:2] == b"\x1f\x8b":
        return io.BufferedReader(
            _IncrementalGzipReader(stream, file_name), _READ_CHUNK_BYTES
        )
    return stream


def _iter_header_lines(stream: BinaryIO) -> Iterator[str]:
    """Yield non-blank lines from the current position. The caller may read between yields."""
    while line := stream.readline():
        if line := line.rstrip(b"\r\n"):
            yield line.decode(errors="replace")


def _advance_to_next_record(stream: io.BufferedReader) -> None:
    """Read past the end of a record's gzip member, since its checksum is only verified then."""
    while (lookahead := stream.peek(1)) and not lookahead.lstrip(b"\r\n"):
        stream.read(len(lookahead))


def _read_exact(stream: BinaryIO, declared_length: str, location: str) -> bytes:
    if not (declared_length.isascii() and declared_length.isdigit()):
        raise MalformedArchive(f"{location}: no length is declared")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise MalformedArchive(f"{location}: the file ends {remaining} bytes early")
    return b"".join(chunks)
