"""Read and write WARC 1.1 records: a version line, header fields, a blank line, a content block and two CRLFs."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, skipping leading blank lines. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("no record starts where one should")
    header = bytearray(line)
    while not line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's fields don't end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block following a header in chunks, so records of any size can be streamed."""
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record doesn't state its length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name.

    Folded lines are joined. If a field is repeated, its last value is kept.
    """
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields
