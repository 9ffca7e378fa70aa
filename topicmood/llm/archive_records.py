"""Streaming readers for ARC and WARC records, and a WARC record serializer.

Records are delimited only by their declared length, so a payload may contain arbitrary bytes.
Header lines may have any length. Corrupt input raises `ValueError`, because record boundaries
can't be trusted after an incorrect length.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# The fields that follow the URL in an ARC header line, keyed by format version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: (
        *("ip", "date", "content_type", "result_code", "checksum"),
        *("location", "offset", "file_name", "length"),
    ),
}
COMPRESSION_LEVEL = 3

_ARC_PREAMBLE = b"filedesc://"
# Matches the leading fields of a header line. Old crawlers left spaces in URLs and content types,
# so the IP address and date between those two fields are used to separate them.
_ARC_HEADER_START = re.compile(r"(.*) ([^ ]*) ([0-9]{8,17}) (.*)")
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class ArcRecord:
    """A capture or an archive's leading version block. `number` is its 0-based index in the file."""

    number: int
    url: str
    fields: dict[str, str]
    block: bytes

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_ARC_PREAMBLE.decode())

    @property
    def is_http(self) -> bool:
        return self.url.lower().startswith(
            ("http:", "https:")
        ) and self.block.startswith(b"HTTP/")

    @property
    def date(self) -> str:
        """The capture timestamp in WARC format. Old crawlers wrote 8 to 17 digits instead of 14."""
        digits = self.fields["date"].ljust(14, "0")
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"

    def split(self) -> tuple[bytes, bytes]:
        """Return the HTTP headers (empty for a non-HTTP record) and the payload."""
        return split_http(self.block) if self.is_http else (b"", self.block)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of a version 1 or 2 ARC file, or of several concatenated ARC files."""
    field_names = None
    for record_index, line in enumerate(_iter_header_lines(stream)):
        block = _read_exactly(stream, line.rpartition(b" ")[2])
        if line.startswith(_ARC_PREAMBLE):
            field_names = ARC_FIELDS.get(int(block.partition(b" ")[0]))
        if field_names is None:
            raise ValueError("no version block of ARC 1 or 2")
        prefix, *trailing_values = line.decode(errors="replace").rsplit(
            " ", len(field_names) - 3
        )
        if not (prefix_match := _ARC_HEADER_START.fullmatch(prefix)):
            raise ValueError(f"expected an ARC header line, found {line[:40]!r}")
        url, *values = *prefix_match.groups(), *trailing_values
        yield ArcRecord(
            record_index, url, dict(zip(field_names, values, strict=True)), block
        )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, verifying SHA-1 digests."""
    for line in _iter_header_lines(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers: dict[str, str] = {}
        while field := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if field[0] in " \t" and headers:
                headers[next(reversed(headers))] += " " + field.strip()
            else:
                name, _, value = field.partition(":")
                headers[name.lower()] = value.strip()
        block = _read_exactly(stream, headers.get("content-length", "").encode())
        expected_digest = headers.get("warc-block-digest", "")
        if (
            re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
            and expected_digest != f"sha1:{digest(block)}"
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} doesn't match its digest"
            )
        yield headers, block


def build_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it. Omits None headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    record = b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])
    return zlib.compress(record, COMPRESSION_LEVEL, wbits=31)


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    separator = _HTTP_HEADERS_END.search(message)
    headers_end = separator.end() if separator else len(message)
    return message[:headers_end], message[headers_end:]


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _iter_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Yield non-blank lines from the stream's current position, which the caller may advance."""
    while line := stream.readline():
        if line := line.rstrip():
            yield line


def _read_exactly(stream: BinaryIO, declared_length: bytes) -> bytes:
    if not declared_length.isdigit():
        raise ValueError(f"expected a record's length, found {declared_length[:40]!r}")
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise ValueError(
            f"a record of {int(declared_length)} bytes ends after {len(block)}"
        )
    return block
