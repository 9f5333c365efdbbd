"""The byte framing of web archives that SQL cannot follow: gzip members, record lengths and HTTP chunks."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,10})[ \t]*\r?\n", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20
_MAX_LINE_BYTES = 1 << 24


def bundles(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each ``record`` as a gzip member of its own, and join the members into rows for a text writer.

    That writer ends each row with a separator. A member ends with the highest byte of its size,
    which is zero below 16 MiB, so that byte is left off and a zero serves as the separator.
    """
    held = bytearray()
    for batch in batches:
        for record in batch["record"].to_pylist():
            if len(record) >> 24:
                raise ValueError("a record with its header must be smaller than 16 MiB")
            held += zlib.compress(record, level, wbits=31)
            if len(held) >= bundle_bytes:
                yield pa.record_batch({"bundle": [bytes(held[:-1])]})
                held.clear()
    if held:
        yield pa.record_batch({"bundle": [bytes(held[:-1])]})


def stored_records(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``header`` and ``block`` of each record in each ``content``. A damaged archive ends with a row of nulls."""

    def as_batch(path: str, records: list[tuple]) -> pa.RecordBatch:
        parts = (pa.array(part, pa.binary()) for part in zip(*records))
        return pa.record_batch(
            [pa.repeat(path, len(records)), *parts], ["archive", "header", "block"]
        )

    for batch in archives:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            held, size = [], 0
            for header, block in _iter_records(content.as_buffer()):
                held.append((header, block))
                if (
                    size := size + len(header or b"") + len(block or b"")
                ) >= _BATCH_BYTES:
                    yield as_batch(path, held)
                    held, size = [], 0
            if held:
                yield as_batch(path, held)


def _iter_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, bytes | None]]:
    """Blocks are skipped by their declared length, so a page that quotes a record is not taken for one."""
    raw = io.BufferedReader(pa.BufferReader(content))
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16)
        if raw.peek(2)[:2] == b"\x1f\x8b"
        else raw
    )
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise EOFError
            lines = [line]
            while (line := stream.readline(_MAX_LINE_BYTES)) not in (
                b"\r\n",
                b"\n",
                b"",
            ):
                lines.append(line)
            length = _CONTENT_LENGTH_PATTERN.search(header := b"".join(lines))
            if (
                not length
                or int(length[1]) >> 31
                or len(block := stream.read(int(length[1]))) < int(length[1])
            ):
                raise EOFError
            yield header, block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None


def extract_http_body(message: bytes) -> bytes | None:
    """What follows the head of an HTTP message, without its transfer framing; None if that is broken."""
    head, _, body = message.partition(b"\r\n\r\n")
    return decode_chunked_body(body) if _CHUNKED_ENCODING_PATTERN.search(head) else body


def decode_chunked_body(body: bytes) -> bytes | None:
    """The content of a chunked body, or None if it is broken. Extensions and trailers are skipped."""
    pieces, position = [], 0
    while announced := _CHUNK_SIZE_PATTERN.match(body, position):
        start = announced.end()
        size = int(announced[1], 16)
        if size == 0:
            return b"".join(pieces)
        position = start + size + 2
        if body[position - 2 : position] != b"\r\n":
            return None
        pieces.append(body[start : position - 2])
    return None
