"""Read, write and index WARC archives (ISO 28500) with one gzip member per record.

Tasks stream the files through `pyarrow.fs`, so the folder must be accessible to all executors and
on a supported filesystem: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmart import files
from chatmart.scratch import stage

INDEX_SCHEMA = "archive string, ordinal long, offset long, length long, is_last boolean, page_id long, url string"

ARCHIVE_BYTES = 1 << 30

_ARCHIVE_RECORDS = 1 << 16
_TASK_BYTES = 128 << 20
_RECORDS_PER_SLICE = 256
_READ_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def locate(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to a URI for `pyarrow.fs`."""
    return quote(
        files.qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row's `html` as a resource record, without a shuffle, and return the staged index (`INDEX_SCHEMA`).

    Each completed archive is renamed to its content hash, so task retries are idempotent.
    Null `html` is stored as empty; the header for a null `url` or `page_id` is omitted.
    Duplicate rows each get a record, other columns are ignored, and empty input writes nothing.
    """
    files.make_folder(pages.sparkSession, folder)
    uri = locate(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    schema = _arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for chunk in _slice_batch(batch)
            for row in chunk.to_pylist()
        )
        for first_row in rows:
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            hasher = hashlib.sha256()
            entries = []
            with fs.open_output_stream(temp_path, compression=None) as sink:
                for page in chain([first_row], rows):
                    member = gzip.compress(
                        _serialize_record(page, date), compresslevel=3, mtime=0
                    )
                    entries.append(
                        {
                            "offset": sink.tell(),
                            "length": len(member),
                            **page,
                            "html": None,
                        }
                    )
                    sink.write(member)
                    hasher.update(member)
                    if sink.tell() >= archive_bytes or len(entries) == _ARCHIVE_RECORDS:
                        break
            filename = f"{hasher.hexdigest()[:32]}.warc.gz"
            fs.move(temp_path, f"{root}/{filename}")
            yield _build_index_batch(filename, entries, schema)

    records_df = pages.selectExpr(
        "CAST(page_id AS LONG)",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS html",
        "monotonically_increasing_id() AS serial",
    )
    return stage(records_df.mapInArrow(write_partition, INDEX_SCHEMA))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build a staged index (`INDEX_SCHEMA`) of a folder's `.warc.gz` files from any writer. They must be intact."""
    uri = locate(spark, folder)
    schema = _arrow_schema(INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for filename in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{filename}") as source:
                yield _build_index_batch(
                    filename, list(_iter_index_entries(source)), schema
                )

    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return stage(
        files_df.select("_metadata.file_name").mapInArrow(index_partition, INDEX_SCHEMA)
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for each indexed record. `html` is null for corrupt records."""

    def extract_html(stored: bytes, _: int) -> dict:
        block = unpack_record(stored)
        return {"html": None if block is None else block.decode(errors="replace")}

    return with_stored_bytes(index_df, folder, extract_html, "html string").select(
        "page_id", "url", "html"
    )


def unpack_record(stored: bytes) -> bytes | None:
    """Decompress a record and return its content block, or None if it is truncated or fails its gzip checksum."""
    try:
        record = zlib.decompress(stored, _GZIP_WBITS)
    except zlib.error:
        return None
    return record.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)


def with_stored_bytes(
    index_df: DataFrame,
    folder: str,
    process_record: Callable[[bytes, int], dict],
    schema: str,
) -> DataFrame:
    """Call `process_record` with each record's bytes and byte count, and add the results to a staged index as columns.

    A missing or truncated file yields only the available bytes. For an archive's last record, the count
    includes any trailing bytes. Partitioning is based on stored size, so many tasks can read one archive.
    """
    spark = index_df.sparkSession
    uri = locate(spark, folder)
    result_schema = _arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for chunk in (chunk for batch in batches for chunk in _slice_batch(batch)):
            results = []
            for filename, entries in groupby(
                chunk.to_pylist(), lambda entry: entry["archive"]
            ):
                with _open_or_empty(fs, f"{root}/{filename}") as source:
                    results += [
                        process_record(*_read_range(source, entry)) for entry in entries
                    ]
            columns = [
                *chunk.columns,
                *pa.RecordBatch.from_pylist(results, result_schema).columns,
            ]
            yield pa.record_batch(
                columns, names=[*chunk.schema.names, *result_schema.names]
            )

    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        index_df.repartition(
            num_partitions, "archive", F.expr(f"ordinal div {_RECORDS_PER_SLICE}")
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            read_partition, StructType([*index_df.schema, *StructType.fromDDL(schema)])
        )
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _RECORDS_PER_SLICE)
        for start in range(0, len(batch), _RECORDS_PER_SLICE)
    )


def _build_index_batch(
    filename: str, entries: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        {
            **entry,
            "archive": filename,
            "ordinal": ordinal,
            "is_last": ordinal == len(entries) - 1,
        }
        for ordinal, entry in enumerate(entries)
    ]
    return pa.RecordBatch.from_pylist(rows, schema)


def _serialize_record(page: dict, date: str) -> bytes:
    digest = hashlib.sha256(page["html"]).hexdigest()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['url']} {date} {page['serial']} {digest}"
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=string.punctuation),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["html"]),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + page["html"] + _BLANK_LINE


def _iter_index_entries(source: pa.NativeFile) -> Iterator[dict]:
    """Yield an index entry for each gzip member of an archive, buffering only enough to parse its headers."""
    while (offset := source.tell()) < source.size():
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        header_buffer = b""
        while not decompressor.eof:
            if not (chunk := source.read(_READ_BYTES)):
                raise EOFError(f"the record at offset {offset} is cut off")
            decompressed = decompressor.decompress(chunk)
            if _BLANK_LINE not in header_buffer:
                header_buffer += decompressed
        source.seek(source.tell() - len(decompressor.unused_data))
        lines = (
            header_buffer.partition(_BLANK_LINE)[0]
            .decode(errors="replace")
            .split("\r\n")
        )
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        yield {
            "offset": offset,
            "length": source.tell() - offset,
            "page_id": int(headers["page-id"]) if "page-id" in headers else None,
            "url": headers.get("warc-target-uri"),
        }


def _open_or_empty(fs: FileSystem, path: str) -> pa.NativeFile:
    try:
        return fs.open_input_file(path)
    except FileNotFoundError:
        return pa.BufferReader(b"")


def _read_range(source: pa.NativeFile, entry: dict) -> tuple[bytes, int]:
    available_bytes = max(source.size() - entry["offset"], 0)
    stored = (
        source.read_at(min(entry["length"], available_bytes), entry["offset"])
        if available_bytes
        else b""
    )
    return stored, available_bytes if entry["is_last"] else len(stored)
