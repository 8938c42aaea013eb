"""Executor-side conversion between chunk rows and WARC bytes, streaming one chunk at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from farelane.llm import batches

batches.register_pickle_by_value(__name__)

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
ARCHIVE_SCHEMA = pa.schema(
    {"name": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)

MAX_HEADER_BYTES = 2**24

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive or its chunk rows contain malformed or incomplete WARC records."""


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path (an unescaped URI) to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    file_system, root = FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return file_system, root.rstrip("/") + path


def _get_header_field(header: str, name: str) -> str | None:
    match = re.search(rf"\n{name}:[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match[1].rstrip() if match else None


def _get_content_length(header: str) -> int:
    length = _get_header_field(header, "Content-Length") or ""
    if not header.startswith("WARC/") or not length.isdecimal():
        raise CorruptArchiveError(f"not the head of a record: {header[:200]!r}")
    return int(length)


def _rows(chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in chunks:
        for row, data in zip(
            batch.drop_columns("data").to_pylist(),
            batch["data"].fill_null(b""),
            strict=True,
        ):
            yield row | {"data": data.as_buffer()}


def _serialize_record(first: dict, rest: Iterator[dict]) -> Iterator[bytes]:
    """Yield the bytes of one record, starting at chunk row ``first`` and consuming its other chunks from ``rest``."""
    http_header = first["http_head"] or b""
    remaining_bytes = _get_content_length(first["warc_head"] or "") - len(http_header)
    yield first["warc_head"].encode() + http_header
    for chunk_no, row in enumerate(itertools.chain([first], rest)):
        if (row["record_id"], row["chunk_no"]) != (first["record_id"], chunk_no):
            raise CorruptArchiveError(
                f"chunk {chunk_no} of {first['record_id']} is missing or out of order"
            )
        remaining_bytes -= len(row["data"])
        yield row["data"]
        if row["is_last"]:
            break
    if remaining_bytes:
        raise CorruptArchiveError(
            f"the chunks of {first['record_id']} do not add up to its Content-Length"
        )
    yield _RECORD_END


def write_chunks(
    chunks: Iterable[pa.RecordBatch], output_dir: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to files of about ``file_bytes`` and yield one metadata row per file.

    Each record is a separate gzip member. Files are written to a hidden temporary path and then renamed
    deterministically by partition, so a retried task overwrites the output of the previous attempt.
    """
    file_system, path = _resolve_path(output_dir)
    rows = _rows(chunks)
    partition_id = TaskContext.get().partitionId()
    for file_no, first_row in enumerate(rows):
        name = f"part-{partition_id:06}-{file_no:04}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as out:
            for first_chunk in itertools.chain([first_row], rows):
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
                for data in _serialize_record(first_chunk, rows):
                    out.write(compressor.compress(data))
                out.write(compressor.flush())
                record_count += 1
                if (size := out.tell()) >= file_bytes:
                    break
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch([[name], [record_count], [size]], ARCHIVE_SCHEMA)


def _read_header(stream: BinaryIO, limit: int, first: bytes = b"") -> bytes:
    """Read header lines up to and including the first empty line, stopping at ``limit`` bytes."""
    header = bytearray(first)
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while first_line := stream.readline(MAX_HEADER_BYTES):
        if first_line.isspace():
            continue
        header = _read_header(stream, MAX_HEADER_BYTES, first_line).decode(
            errors="replace"
        )
        record_id = _get_header_field(header, "WARC-Record-ID")
        content_length = _get_content_length(header)
        is_http = (
            (_get_header_field(header, "Content-Type") or "")
            .lower()
            .startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(content_length, MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_size = content_length - len(http_header)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            stop = min(start + chunk_bytes, payload_size)
            data = stream.read(stop - start)
            if len(data) < stop - start:
                raise CorruptArchiveError(f"{record_id} is cut short")
            digest.update(data)
            yield record_id, chunk_no, stop == payload_size, header, http_header, data, stop, base64.b32encode(
                digest.digest()
            )


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    file_system, path = _resolve_path(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 2**16
    ) as raw:
        is_compressed = raw.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield from _read_records(
                gzip.GzipFile(fileobj=raw, mode="rb") if is_compressed else raw,
                chunk_bytes,
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{os.path.basename(path)}: {error}") from error


def read_chunks(
    path_batches: Iterable[pa.RecordBatch], chunk_bytes: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    """Read the given archives and yield their chunk rows in batches of bounded byte size."""
    rows = []
    buffered_bytes = 0
    data_index = CHUNK_SCHEMA.names.index("data")
    for uri in (uri for batch in path_batches for uri in batch["path"].to_pylist()):
        for row in _read_archive(uri, chunk_bytes):
            rows.append(
                row if with_data else (*row[:data_index], None, *row[data_index + 1 :])
            )
            buffered_bytes += sum(map(len, row[data_index - 2 : data_index + 1]))
            if buffered_bytes >= batches.BLOCK_BYTES:
                yield pa.record_batch(list(zip(*rows, strict=True)), CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), CHUNK_SCHEMA)
