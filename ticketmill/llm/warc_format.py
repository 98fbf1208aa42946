"""Streaming reader and writer for WARC 1.1 records. Payloads are processed one chunk at a time to bound memory."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

Chunk = dict[str, Any]

# Maps chunk table columns to WARC record headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
MAX_HEAD_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class DamagedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def compress_record(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    """Compress one record as a separate gzip member, consuming the rest of its chunks from `remaining_chunks`."""
    http_head = first_chunk["http_head"] or b""
    stored_bytes = (
        0 if first_chunk["record_type"] == "revisit" else first_chunk["payload_bytes"]
    )
    fields = {
        name: first_chunk[column]
        for column, name in HEADERS.items()
        if first_chunk[column] is not None
    }
    lines = [
        f"{name}: {quote(value, punctuation + ' ' * (name == 'Content-Type'))}"
        for name, value in fields.items()
    ]
    header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(http_head) + stored_bytes}", "", ""]
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    yield compressor.compress(header.encode() + http_head)
    for data in _iter_payload_bytes(first_chunk, remaining_chunks):
        stored_bytes -= len(data)
        yield compressor.compress(data)
    if stored_bytes:
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} don't add up to its payload_bytes"
        )
    yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def _iter_payload_bytes(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    chunk, chunk_no = first_chunk, 0
    while chunk and (chunk["record_id"], chunk["chunk_no"]) == (
        first_chunk["record_id"],
        chunk_no,
    ):
        yield chunk["data"]
        if chunk["is_last"]:
            return
        chunk = next(remaining_chunks, None)
        chunk_no = chunk_no + 1
    raise ValueError(
        f"chunk {chunk_no} of {first_chunk['record_id']} is missing or out of order"
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of all records in an uncompressed stream, each with the running payload size and SHA-1."""
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise DamagedArchive("a record doesn't start with a WARC version")
        fields = _parse_header_fields(_read_header(stream, MAX_HEAD_BYTES).splitlines())
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchive("a record has no Content-Length")
        record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        block_bytes = int(fields["content-length"])
        is_http = (record["content_type"] or "").startswith("application/http")
        http_head = (
            _read_header(stream, min(block_bytes, MAX_HEAD_BYTES)) if is_http else b""
        )
        stored_bytes = block_bytes - len(http_head)
        record |= {"http_head": http_head, "payload_bytes": stored_bytes}
        if record["record_type"] == "revisit":
            content_length = _parse_header_fields(http_head.splitlines()).get(
                "content-length", ""
            )
            record["payload_bytes"] = (
                int(content_length) if content_length.isdecimal() else None
            )
        yield from (
            record | chunk
            for chunk in _read_payload_chunks(stream, stored_bytes, chunk_bytes)
        )


def _read_payload_chunks(
    stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[Chunk]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if start + len(data) < end:
            raise DamagedArchive("a record is cut off")
        digest.update(data)
        running_fields = {
            "running_bytes": end,
            "running_digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        }
        yield {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            **running_fields,
        }


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most `limit` bytes."""
    header = io.BytesIO()
    while line := stream.readline(limit - header.tell()):
        header.write(line)
        if line in (b"\r\n", b"\n"):
            break
    return header.getvalue()


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}
