"""Tests for WARC serialization, chunked reads and corrupt input handling."""

import base64
import gzip
import hashlib
import re
import tracemalloc
import zlib
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from farelane.llm import warc, warc_format
from farelane.runtime import create_local_df
from tests.llm.corpus import sort_rows, generate_text

LARGE_HTML = f"<p>{generate_text(1, 3000, 'лю')}</p>"
PAGES = [
    (5, "http://example.com/a b\r\nWARC-Type: forged", LARGE_HTML),
    (3, "http://example.com/first", LARGE_HTML),
    (4, None, None),
    (9, "", ""),
    (6, "http://example.com/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (7, "http://example.com/twice", "twice"),
    (7, "http://example.com/twice", "twice"),
    (None, None, "twice"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(spark, archive_dir, rows, **options):
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS content", "2 AS payload")
    chunks_df = warc.build_page_chunks(
        pages_df, datetime(2025, 1, 2, 3, 4, 5), chunk_bytes=1000, **options
    )
    return warc.write_archives(
        chunks_df, str(archive_dir), in_order=True, file_bytes=2000
    )


def describe_archives(spark, archive_dir):
    records_df = warc.resolve_revisits(
        warc.list_records(warc.read_chunks(spark, str(archive_dir), with_data=False))
    )
    summary_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "refers_to", "is_intact"
    )
    return sort_rows(summary_df.collect())


def read_gzip_members(archive_dir):
    """Yield the decompressed content of each gzip member in each archive."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def build_expected_records(revisits):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    return sort_rows(
        (
            page_id,
            len(payload),
            digest(payload),
            revisits.get(page_id),
            None if page_id in revisits else True,
        )
        for page_id, payload in payloads
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "with space 100%"
    assert sum(row.records for row in write(spark, path, PAGES).collect()) == len(PAGES)
    return path


def test_pages_round_trip_with_duplicates_as_revisits(spark, folder):
    assert describe_archives(spark, folder) == build_expected_records({5: 3, 9: 4})


def test_small_payloads_are_never_revisits(spark, tmp_path):
    write(spark, tmp_path, PAGES, revisit_min_bytes=1)
    assert describe_archives(spark, tmp_path) == build_expected_records({5: 3})


def test_each_record_is_one_gzip_member_with_valid_header(folder):
    payloads = {str(page_id): (html or "").encode() for page_id, _, html in PAGES}
    records = list(read_gzip_members(folder))
    assert len(records) == len(PAGES)
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        payload = payloads[fields.get("Page-ID", "None")]
        assert (version, fields["WARC-Date"], len(fields)) == (
            "WARC/1.1",
            "2025-01-02T03:04:05Z",
            len(lines),
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        assert int(fields["Content-Length"]) == len(block) - 4
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert (
            block.split(b"\r\n\r\n", 1)[1]
            == (payload if fields["WARC-Type"] == "response" else b"") + b"\r\n\r\n"
        )


def test_chunks_include_cumulative_digest(spark, folder):
    chunks = sorted(
        warc.read_chunks(spark, str(folder), 777)
        .filter(f"{warc.field('Page-ID')} = '3'")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == LARGE_HTML.encode()
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    for chunk in chunks:
        assert len(chunk.data) <= 777 and chunk.digest_so_far == digest(
            LARGE_HTML.encode()[: chunk.bytes_so_far]
        )


def test_shuffled_chunks_are_written_back_byte_for_byte(spark, folder, tmp_path):
    chunks_df = warc.read_chunks(spark, str(folder), 500)
    warc.write_archives(chunks_df.repartition(3), str(tmp_path / "copy"))
    assert set(read_gzip_members(tmp_path / "copy")) == set(read_gzip_members(folder))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path / "copy"))
    with pytest.raises(PySparkException, match="missing or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 2"), str(tmp_path / "holed"))


def read_file(path, chunk_bytes=2**16):
    return warc_format.read_chunks(
        [pa.record_batch({"path": [f"file:{path}"]})], chunk_bytes, with_data=False
    )


def test_reads_large_record_with_bounded_memory(tmp_path):
    size = 2**26
    with gzip.open(tmp_path / "large.warc.gz", "wb", 1) as out:
        out.write(
            f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {size}\r\n\r\n".encode()
            + bytes(size)
        )
    tracemalloc.start()
    *_, last_batch = read_file(tmp_path / "large.warc.gz")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < size / 16
    assert last_batch.to_pylist()[-1]["digest_so_far"] == digest(bytes(size))


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n", mtime=0)[:-9],
    ],
    ids=["no archive", "short record", "short gzip member"],
)
def test_corrupt_archive_error_includes_filename(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(warc_format.CorruptArchiveError, match="bad.warc"):
        list(read_file(tmp_path / "bad.warc"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write(spark, tmp_path, []).collect() == describe_archives(spark, tmp_path) == []
    )
