"""Read and write WARC archives as a table of record chunks, so row size is bounded regardless of payload size.

Each row has the record's headers plus `record_id`, a zero-based `chunk_no`, `is_last` and the chunk's `data`. Empty
payloads and revisit records have one empty chunk. A revisit's `payload_bytes` and `payload_digest` describe the
original payload. Archives may be on any file system that PyArrow can open from the executors.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    regexp_extract,
    sha1,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketmill.functions.sql import named_columns
from ticketmill.llm.staging import Counted
from ticketmill.llm.warc_format import (
    HEADERS,
    Chunk,
    DamagedArchive,
    compress_record,
    read_chunks,
)
from ticketmill.session import stage

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 27
BATCH_BYTES = 1 << 22
MANIFEST = "manifest"
PAGE_ID_PREFIX = "<urn:page:"

# Defined by the WARC standard, and by RFC 4648 for base32.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CHUNK_FIELDS = dict.fromkeys(HEADERS, pa.string()) | {
    "http_head": pa.binary(),
    "payload_bytes": pa.int64(),
    "chunk_no": pa.int32(),
    "is_last": pa.bool_(),
    "data": pa.binary(),
}
_READ_SCHEMA = pa.schema(
    _CHUNK_FIELDS
    | {
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "archive": pa.string(),
        "error": pa.string(),
    }
)
_MANIFEST_SCHEMA = "name string, n_records long, n_bytes long"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    body_column: str = "html",
) -> DataFrame:
    """Convert pages to a chunk table with one record per page, using the full UTF-8 body as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records. A null body is treated as empty and a null URL as
    `about:blank`. A page with a null id becomes a response identified by its payload hash. Rows with duplicate ids
    produce records with the same record id. Other columns are ignored, and empty input produces no chunks.
    """
    payloads = pages.select(
        col(id_column).cast("long").alias("id"),
        coalesce(col(url_column).cast("string"), lit("about:blank")).alias("url"),
        coalesce(col(body_column).cast("binary"), lit(b"")).alias("payload"),
    ).selectExpr(
        "*", "bigint(length(payload)) AS size", "unhex(sha2(payload, 256)) AS content"
    )
    by_hash = payloads.where(col("size") >= min_revisit_bytes).groupBy("content")
    duplicates = (
        by_hash.agg(*named_columns(first="min(id)", last="max(id)"))
        .where("first < last")
        .drop("last")
    )
    originals = Counted.of(duplicates, "repeated-payloads")
    joined = originals.join_skewed(
        payloads, ["content"], row_bytes=48, spread_by="id", how="left"
    )
    is_revisit = coalesce(col("id") > col("first"), lit(False))
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = joined.withColumn("sha1", sha1("payload")).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        coalesce(
            _build_record_id("id"),
            concat(lit("<urn:sha256:"), F.hex("content"), lit(">")),
        ).alias("record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _build_record_id("first")).alias("refers_to"),
        when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        concat(lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(http_head), col("size").cast("string"), lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        col("size").alias("payload_bytes"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("stored"),
    )
    last_chunk = f"int(greatest(length(stored) - 1, 0) DIV {chunk_bytes})"
    return records.selectExpr(
        "*", f"explode(sequence(0, {last_chunk})) AS chunk_no"
    ).selectExpr(
        "* EXCEPT (stored)",
        f"chunk_no = {last_chunk} AS is_last",
        f"substring(stored, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `pages_to_chunks`. Return null for other identifiers."""
    return regexp_extract(record_id, f"^{PAGE_ID_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition by record and restore chunk order, e.g. after a shuffle or a Parquet round trip."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Stream a chunk table into `.warc.gz` files of about `archive_bytes`, in a folder that has no archives yet.

    Each record's chunks must be contiguous and ordered, as returned by `pages_to_chunks`, `read_archives` and
    `sort_chunks_by_record`. Each task attempt uses unique file names, and Spark commits a manifest listing only the
    files from successful attempts, so orphan files from a lost executor are never read.
    """
    manifest = chunks.select(*_CHUNK_FIELDS).mapInArrow(
        partial(_write_partition, folder, archive_bytes), _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `n_records` and `n_bytes` for each archive that `write_archives` committed to `folder`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    return manifest.select(
        concat(lit(f"{folder}/"), "name").alias("path"), "n_records", "n_bytes"
    )


def read_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, strict: bool = True
) -> DataFrame:
    """Stream the plain or gzipped WARC files listed in the `path` column into a chunk table.

    Each chunk also has its source `archive` and the payload's cumulative `running_bytes` and `running_digest`. On a
    record's last chunk, these can be validated against its headers. A corrupt archive fails the job if `strict` is
    set; otherwise its output ends with a row containing only `archive` and `error`.
    """
    paths = stage(archives.select("path").where("path IS NOT NULL"), "archive-paths")
    repartitioned = paths.repartition(max(1, paths.count()))
    return repartitioned.mapInArrow(
        partial(_read, chunk_bytes, strict), from_arrow_schema(_READ_SCHEMA)
    )


def _build_record_id(id_column: str) -> Column:
    return concat(lit(PAGE_ID_PREFIX), col(id_column).cast("string"), lit(">"))


def _hex_to_base32(sha1_column: str) -> Column:
    """Convert a 40-digit hex SHA-1 digest to base32, ten hex digits at a time."""
    groups = [
        lpad(conv(substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(
        concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    first_chunk = next(chunks, None)
    while first_chunk:
        name = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            while first_chunk and n_bytes < archive_bytes:
                n_bytes += sum(map(archive.write, compress_record(first_chunk, chunks)))
                first_chunk, n_records = next(chunks, None), n_records + 1
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read(
    chunk_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _batch_chunks(
                chunk | {"archive": path}
                for chunk in _read_archive(path, chunk_bytes, strict)
            )


def _read_archive(path: str, chunk_bytes: int, strict: bool) -> Iterator[Chunk]:
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), CHUNK_BYTES
    ) as stream:
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from read_chunks(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream, chunk_bytes
            )
        except (DamagedArchive, gzip.BadGzipFile, EOFError, zlib.error) as error:
            if strict:
                raise DamagedArchive(f"{path}: {error}") from error
            yield {"error": str(error)}


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_bytes += (
            1024 + len(chunk.get("data", b"")) + len(chunk.get("http_head", b""))
        )
        if pending_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, _READ_SCHEMA)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, _READ_SCHEMA)
