"""Tests for writing and reading WARC files. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.support import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, records
from ticketmill.llm.queries import archive_round_trip
from ticketmill.llm.queries_sql import ARCHIVE_ROUND_TRIP
from ticketmill.llm.warc import (
    sort_chunks_by_record,
    pages_to_chunks,
    read_archives,
    write_archives,
    read_manifest,
)
from ticketmill.llm.warc_format import HEADERS, compress_record, read_chunks

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 1, 12, tzinfo=UTC)
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"


def compute_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        archive_round_trip(spark, corpus_dir),
        run_corpus_sql(corpus_dir, ARCHIVE_ROUND_TRIP),
    )


def test_record_follows_warc_format(spark, tmp_path):
    write_archives(
        pages_to_chunks(
            table(spark, [(7, "http://a.example/é\r\nX: 1", "é")], PAGES_SCHEMA),
            CAPTURED_AT,
        ),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né"
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/%C3%A9%0D%0AX:%201\r\nWARC-Payload-Digest: {compute_digest('é'.encode())}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block) + 1}\r\n\r\n{block}\r\n\r\n"
    )


def test_shuffled_chunks_round_trip_with_running_digests(
    spark, tmp_path, many_partitions
):
    bodies = {
        page_id: f"{page_id} é😀\r\n\r\n{RESOURCE_RECORD.decode()}" * page_id
        for page_id in range(12)
    }
    pages = with_conflicting_columns(
        table(
            spark,
            [(page_id, None, body) for page_id, body in bodies.items()],
            PAGES_SCHEMA,
        )
    )
    shuffled_chunks = pages_to_chunks(pages, CAPTURED_AT, chunk_bytes=7).repartition(5)
    write_archives(
        sort_chunks_by_record(shuffled_chunks), tmp_path.as_uri(), archive_bytes=500
    )
    (tmp_path / "left-by-a-lost-executor.warc.gz").write_bytes(
        gzip.compress(RESOURCE_RECORD)
    )
    archives = read_manifest(spark, tmp_path.as_uri())
    assert archives.count() > 4
    payloads = {}
    for chunk in records(read_archives(archives, chunk_bytes=50).orderBy("chunk_no")):
        payloads[chunk["record_id"]] = running_payload = (
            payloads.get(chunk["record_id"], b"") + chunk["data"]
        )
        assert len(chunk["data"]) <= 50
        assert (chunk["running_bytes"], chunk["running_digest"]) == (
            len(running_payload),
            compute_digest(running_payload),
        )
        assert chunk["is_last"] == (chunk["running_digest"] == chunk["payload_digest"])
    assert payloads == {
        f"<urn:page:{page_id}>": body.encode() for page_id, body in bodies.items()
    }


def test_revisit_records_require_min_payload_size_and_non_null_id(spark):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (5, "u", "abc"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
    ]
    chunks = records(
        pages_to_chunks(
            table(spark, pages, PAGES_SCHEMA), CAPTURED_AT, min_revisit_bytes=3
        )
    )
    revisits = [
        (row["record_id"], row["refers_to"], row["data"])
        for row in chunks
        if row["record_type"] == "revisit"
    ]
    assert len(chunks) == len(pages)
    assert revisits == [("<urn:page:5>", "<urn:page:3>", b"")]


def test_large_record_streams_with_bounded_memory():
    data, n_chunks = bytes(1 << 16), 2000
    record = dict.fromkeys([*HEADERS, "http_head"]) | {
        "record_id": "<urn:x:1>",
        "payload_bytes": n_chunks * len(data),
    }
    chunks = (
        record | {"chunk_no": i, "is_last": i == n_chunks - 1, "data": data}
        for i in range(n_chunks)
    )
    tracemalloc.start()
    archive = io.BytesIO(b"".join(compress_record(next(chunks), chunks)))
    bytes_read = sum(
        len(chunk["data"])
        for chunk in read_chunks(gzip.GzipFile(fileobj=archive), len(data))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == record["payload_bytes"] > 25 * peak_bytes


def test_missing_chunk_fails_without_writing_manifest(spark, tmp_path):
    chunks = pages_to_chunks(
        table(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), CAPTURED_AT, chunk_bytes=2
    )
    with pytest.raises(Exception, match="chunk 1 of <urn:page:1> is missing"):
        write_archives(chunks.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.glob("manifest/*.parquet"))


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    files = {
        "whole": RESOURCE_RECORD * 2,
        "cut": (RESOURCE_RECORD * 2)[:-7],
        "cut.gz": gzip.compress(RESOURCE_RECORD)[:-30],
        "html": b"<p>",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    archives = table(
        spark, [(None,), *((str(tmp_path / name),) for name in files)], "path string"
    )
    result = read_archives(archives, strict=False).selectExpr(
        "substring_index(archive, '/', -1)", "string(data)"
    )
    corrupt_archive_rows = [
        ("cut", "hello"),
        ("cut", None),
        ("cut.gz", None),
        ("html", None),
    ]
    assert (
        sorted(result.collect(), key=str)
        == corrupt_archive_rows + [("whole", "hello")] * 2
    )
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(archives).collect()
