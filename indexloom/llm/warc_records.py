"""Serialise and parse individual WARC 1.1 records."""

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)


class Record(NamedTuple):
    """A parsed record: raw header, header fields keyed by lower-case name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record with its header and content block unchanged."""
        return b"".join([self.head, self.block, HEADER_TERMINATOR])


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields set to None. Values must not contain line breaks."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    return b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, raising ValueError on a malformed record."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:20]!r}.")
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        fields = parse_header_fields(header)
        remaining_bytes = int(fields.get("content-length", -1))
        chunks = []
        while remaining_bytes > 0 and (
            chunk := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise ValueError("A record lacks its length or is shorter than that.")
        yield Record(header, fields, b"".join(chunks))


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name."""
    return {
        name.lower(): value
        for name, value in _FIELD_PATTERN.findall(header.decode(errors="replace"))
    }


def labelled_digest(hex_sha1: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_sha1)).decode()}"


def hex_digest(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed base32 or hex digest to bare lower-case hex, or None if invalid."""
    if re.fullmatch("(?i)sha1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:], casefold=True).hex()
    return digest[5:].lower() if re.fullmatch("(?i)sha1:[0-9A-F]{40}", digest) else None
