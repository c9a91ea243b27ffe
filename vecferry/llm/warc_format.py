"""Streaming reader and writer for WARC 1.1 (ISO 28500), holding one chunk in memory at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_MAX_HEADER_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31


class ArchiveError(ValueError):
    """Raised when bytes or chunks do not form a valid WARC record."""


class Chunk(NamedTuple):
    """A slice of a record's payload. The size and SHA-1 are cumulative through this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: list[tuple[str, str]]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. Header names are lowercased. The payload excludes the
    HTTP status line and headers.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise ArchiveError(f"expected a record, found {line[:40]!r}")


def write_record(
    sink: BinaryIO,
    headers: Iterable[tuple[str, str]],
    block: Iterable[bytes],
    compression_level: int,
) -> None:
    """Write a record as a separate gzip member so that readers can seek to it."""
    fields = {name.lower(): value for name, value in headers if value is not None}
    lines = (
        f"{_canonical_header_name(name)}: {value}" for name, value in fields.items()
    )
    header_block = "\r\n".join(["WARC/1.1", *map(_escape_newlines, lines), "", ""])
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW_BITS)
    sink.write(compressor.compress(header_block.encode()))
    block_bytes = 0
    for part in block:
        block_bytes += len(part)
        sink.write(compressor.compress(part))
    if block_bytes != _content_length(fields):
        raise ArchiveError(
            f"the chunks of {fields.get('warc-record-id')} do not make its length"
        )
    sink.write(compressor.compress(_RECORD_END) + compressor.flush())


def _record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _parse_fields(_read_head(stream, _MAX_HEADER_BYTES))
    remaining = _content_length(fields)
    http_head = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_head = _read_head(stream, min(remaining, _MAX_HEADER_BYTES))
        remaining -= len(http_head)
    record_id = fields.get("warc-record-id")
    headers = list(fields.items())
    hasher = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        data = stream.read(min(remaining, chunk_bytes))
        remaining = remaining - len(data)
        bytes_read = bytes_read + len(data)
        if not (data if remaining else stream.read(len(_RECORD_END)) == _RECORD_END):
            raise ArchiveError(
                f"record {record_id} is cut off or not of its stated length"
            )
        hasher.update(data)
        digest = base64.b32encode(hasher.digest()).decode()
        yield Chunk(
            record_id,
            chunk_no,
            not remaining,
            headers,
            http_head,
            data,
            bytes_read,
            digest,
        )
        if not remaining:
            return


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_fields(header_block: bytes) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated headers with a comma."""
    fields: dict[str, str] = {}
    name = None
    for line in header_block.decode(errors="replace").rstrip("\r\n").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"expected a header, found {line[:40]!r}")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _content_length(fields: dict[str, str]) -> int:
    if not fields.get("content-length", "").isdecimal():
        raise ArchiveError(f"record {fields.get('warc-record-id')} states no length")
    return int(fields["content-length"])


def _canonical_header_name(name: str) -> str:
    parts = name.split("-")
    return "-".join(
        p.upper() if p in ("warc", "id", "uri", "ip") else p.title() for p in parts
    )


def _escape_newlines(header: str) -> str:
    return header.replace("\r", "%0D").replace("\n", "%0A")
