"""Read and write web archives (WARC 1.1) as a table of chunks, so no row or task has to hold a whole record.

A record is one or more rows that share ``record_id``, ``warc_head`` and ``http_head``. ``data`` is a chunk of the
payload, ``chunk_no`` is its zero-based index, and ``is_last`` marks the final chunk. Rows read from an archive also
have ``bytes_so_far`` and ``digest_so_far``, the cumulative length and base32 SHA-1 of the payload. The last row
therefore describes the whole record, which can be verified without reassembling it.

Tasks open the archives through PyArrow, which supports local and mounted file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelane import files
from farelane.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm import warc_format
from farelane.llm.scratch import store
from farelane.llm.text import get_shuffle_partitions

CHUNK_BYTES = 2**20
FILE_BYTES = 2**30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = r"'\r\n'"
_WRITTEN_COLUMNS = (
    "record_id",
    "chunk_no",
    "is_last",
    "warc_head",
    "http_head",
    "data",
)
_URL_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}


def field(name: str) -> str:
    """Build SQL that extracts a header field from ``warc_head``, or null if the field is missing."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return f"nullif(rtrim(regexp_extract(warc_head, {literal(pattern)}, 1)), '')"


def _base32(sha1: str) -> str:
    groups = ", ".join(
        f"lpad(conv(substring({sha1}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _record_id(page_id: str, url: str) -> str:
    """Build SQL for a deterministic, name-based UUID, so a retried task writes the same record."""
    name_hash = f"md5(concat_ws(' ', {page_id}, {url}, hex(content)))"
    return f"regexp_replace({name_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _format_header(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a header block and its terminating blank line. Fields with null values are omitted."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return f"concat_ws({_LINE_END}, '{first_line}', {lines}, '', '')"


def _extract_payloads(pages: DataFrame) -> DataFrame:
    url = "nullif(string(url), '')"
    for character, escape in _URL_ESCAPES.items():
        url = f"replace({url}, {literal(character)}, '{escape}')"
    payloads = select_expressions(
        pages,
        page_id="bigint(page_id)",
        url=f"coalesce({url}, concat_ws(':', 'urn:page', page_id))",
        payload="binary(coalesce(string(html), ''))",
    )
    return with_columns(payloads, content="unhex(sha2(payload, 256))")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the lowest-id page with that payload. Shuffles digests, not payloads."""
    digests = store(
        payloads.where(F.length("payload") >= min_bytes).drop("payload"),
        "payload_digests",
    )
    duplicate_groups = (
        digests.groupBy("content")
        .agg(*aliased_columns(pages="count(page_id)", first_id="min(page_id)"))
        .where("pages > 1")
    )
    originals = duplicate_groups.join(
        select_expressions(digests, content="content", first_id="page_id", url="url"),
        ["content", "first_id"],
    )
    originals = store(
        originals.groupBy("content", "first_id").agg(
            *aliased_columns(first_url="min(url)")
        ),
        "originals",
    )
    revisits = digests.join(originals, "content").where("page_id > first_id")
    return store(
        revisits.select("page_id", "content", "first_id", "first_url").distinct(),
        "revisits",
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    revisit_min_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a WARC record, as chunk rows in write order.

    The payload is the UTF-8 HTML, or empty if that is null. Among pages with the same payload of at least
    ``revisit_min_bytes``, the one with the smallest id is a ``response`` and the others are ``revisit`` records with
    no payload. Payloads are deduplicated by SHA-256, as SHA-1 collisions can be forged. ``captured_at`` is in UTC.

    The id is stored in the ``Page-ID`` header. A null or empty URL becomes ``urn:page:<id>``. A page with a null id is
    a response that no revisit refers to. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    payloads = _extract_payloads(pages)
    warc_date = f"'{captured_at:%Y-%m-%dT%H:%M:%SZ}'"
    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "length(payload)",
    }
    records = with_columns(
        payloads.join(
            _find_revisits(payloads, revisit_min_bytes), ["page_id", "content"], "left"
        ),
        record_id=_record_id("page_id", "url"),
        http_head=f"binary({_format_header('HTTP/1.1 200 OK', http_fields)})",
        sha1="sha1(payload)",
        body="if(first_id IS NULL, payload, X'')",
    )
    revisit_fields = {
        "WARC-Profile": literal(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("first_id", "first_url"),
        "WARC-Refers-To-Target-URI": "first_url",
        "WARC-Refers-To-Date": warc_date,
    }
    warc_fields = {
        "WARC-Type": "if(first_id IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": warc_date,
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": f"concat('sha1:', {_base32('sha1')})",
        **{
            name: f"if(first_id IS NULL, NULL, {value})"
            for name, value in revisit_fields.items()
        },
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "bigint(length(http_head)) + length(body)",
    }
    last_chunk_no = f"int(greatest(length(body) - 1, 0) DIV {chunk_bytes})"
    records = with_columns(
        records,
        warc_head=_format_header("WARC/1.1", warc_fields),
        last_no=last_chunk_no,
    )
    return with_columns(
        with_columns(records, chunk_no="explode(sequence(0, last_no))"),
        is_last="chunk_no = last_no",
        data=f"substring(body, chunk_no * {chunk_bytes} + 1, {chunk_bytes})",
    ).select(*_WRITTEN_COLUMNS)


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    *,
    in_order: bool = False,
    file_bytes: int = FILE_BYTES,
    level: int = 4,
) -> DataFrame:
    """Write chunk rows as ``.warc.gz`` files and return each file's ``name``, ``records`` and ``bytes``.

    ``output_dir`` must be absent or empty. Set ``in_order`` if each record's chunks are already consecutive in one
    partition, as when they come directly from ``build_page_chunks`` or ``read_chunks``. This skips the shuffle that
    sorts and deduplicates the chunks. A record with a missing chunk fails the job. Empty input writes no files.
    """
    spark = chunks.sparkSession
    if files.list_folder(spark, output_dir):
        raise FileExistsError(output_dir)
    files.create_folder(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)
    chunks = chunks.select(*_WRITTEN_COLUMNS)
    if not in_order:
        deduplicated = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = deduplicated.sortWithinPartitions("record_id", "chunk_no")
    manifest = chunks.mapInArrow(
        lambda partition: warc_format.write_chunks(
            partition, output_uri, file_bytes, level
        ),
        from_arrow_schema(warc_format.ARCHIVE_SCHEMA),
    )
    return store(manifest, "archives")


def read_chunks(
    spark: SparkSession,
    input_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir`` as chunk rows, streaming each file in one task.

    A record with no payload has one empty chunk. If ``with_data`` is false, payloads are still read and hashed but
    ``data`` is null. A truncated or invalid archive fails the job with an error that names the file.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = select_expressions(reader.load(files.escape_glob(input_dir)), path="path")
    return paths.repartition(
        max(paths.count(), get_shuffle_partitions(paths))
    ).mapInArrow(
        lambda partition: warc_format.read_chunks(partition, chunk_bytes, with_data),
        from_arrow_schema(warc_format.CHUNK_SCHEMA),
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its main header fields and the length and digest of its stored payload.

    ``is_intact`` compares that digest with the declared one; it is null for revisits and if no SHA-1 is declared.
    """
    record_type = field("WARC-Type")
    declared_digest = f"upper({field('WARC-Payload-Digest')})"
    return select_expressions(
        chunks.where("is_last"),
        record_id="record_id",
        record_type=record_type,
        page_id=f"try_cast({field('Page-ID')} AS bigint)",
        url=field("WARC-Target-URI"),
        refers_to_record=field("WARC-Refers-To"),
        n_chunks="chunk_no + 1",
        payload_bytes="bytes_so_far",
        payload_digest="digest_so_far",
        is_intact=f"if({record_type} != 'revisit' AND {declared_digest} LIKE 'SHA1:%', {declared_digest} = 'SHA1:' || digest_so_far, NULL)",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``list_records`` to its original record to fill in the payload length, the digest, and
    the original's page id as ``refers_to``. All three are null if the original is missing.

    Both sides of the join are materialized, so Spark can split skewed partitions caused by heavily duplicated pages.
    """
    records = store(records, "records")
    is_revisit = F.expr("record_type <=> 'revisit'")
    originals = records.where(~is_revisit)
    targets = originals.groupBy(*aliased_columns(refers_to_record="record_id")).agg(
        *aliased_columns(
            target="min(struct(page_id AS refers_to, payload_bytes, payload_digest))"
        )
    )
    targets = store(targets.select("refers_to_record", "target.*"), "targets")
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    revisits = revisits.join(targets, "refers_to_record", "left")
    return with_columns(originals, refers_to="bigint(NULL)").unionByName(revisits)
