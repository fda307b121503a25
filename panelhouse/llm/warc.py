"""Read and write WARC archives of web pages, storing duplicate payloads as revisit records."""

from base64 import b32encode
from collections.abc import Iterable, Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelhouse.llm.warc_format import Record, format_record, gzip_member, parse_archive
from panelhouse.llm.warc_ranges import (
    archive_error_context,
    open_archive,
    compute_file_splits,
)
from panelhouse.operators.joins import join_lookup, repartition_for_fan_out
from panelhouse.scratch import checkpoint
from panelhouse.sources.filesystem import (
    NO_CHECKSUM_OPTIONS,
    FileSystem,
    resolve_arrow_path,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
COMPRESSION_LEVEL = 3
# Default limit on the archive bytes a task holds in memory, for both writing and reading.
ARCHIVE_BYTES = 2**25

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORDS_PER_BATCH = 256
_BYTES_PER_BATCH = 2**23
# Output columns populated from WARC headers.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "original_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
    | dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string())
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response and the others as revisits of it. Record dates come from the `captured_at` column, if present. Spark
    commits the files, so a failed task leaves no partial archive. No file exceeds `file_bytes` unless a single record
    does. Each task buffers one file at a time and needs a few times its size in memory.

    Null html becomes an empty payload, a null URL `about:blank` and a missing timestamp the Unix epoch. Null ids sort
    lowest, ties are broken by hash, and duplicate rows produce identical records. Other columns are ignored. A very
    large page is never split and needs a few times its size in memory. Empty input produces no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    date = (
        _format_warc_date(F.col("captured_at"))
        if "captured_at" in pages.columns
        else F.lit(None)
    )
    captures = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce(date, F.lit(UNKNOWN_DATE)).alias("date"),
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    ).withColumn(
        "identity", F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    )

    original_candidate = F.struct(
        *(
            F.col(name).alias(f"original_{name}")
            for name in ("page_id", "identity", "url", "date")
        )
    )
    captures_by_digest = captures.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    originals = captures_by_digest.agg(
        F.max(original_candidate).alias("original"), F.count("*").alias("n_captures")
    )
    originals = originals.where(F.col("n_captures") > 1).select("digest", "original.*")

    captures = join_lookup(captures, originals, ["digest"], "left")
    lines = captures.mapInArrow(
        partial(_serialize_archives, file_bytes), "line binary"
    ).select(F.col("line").cast("string"))
    # Skip checksum files, since each gzip member already has its own checksum.
    lines.write.options(maxRecordsPerFile=1, **NO_CHECKSUM_OPTIONS).text(
        folder, compression="none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, folder)


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a folder, returning one row per record.

    `file`, `offset` and `length` locate the record. The other columns are `record_id`, `record_type`, `url`,
    `captured_at`, `page_id`, `payload` and, for a revisit, the `original_id` that it refers to. Missing headers
    become nulls. A corrupt archive fails the job with an error that names the file.

    Files of up to `range_bytes` are read whole. Larger files, of any size, are streamed as splits by multiple tasks.
    This yields the same rows, but tasks must be able to open the files with PyArrow. A gzip member is always loaded in full.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    is_large = F.col("length") > range_bytes
    records = (
        files.where(~is_large)
        .select("path", "content")
        .mapInArrow(_read_contents, schema)
    )
    if files.where(is_large).count():
        records = records.union(
            compute_file_splits(files.where(is_large), range_bytes).mapInArrow(
                _read_spans, schema
            )
        )
    return records.withColumns(
        {
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "page_id": F.col("page_id").try_cast("bigint"),
        }
    )


def _format_warc_date(timestamp: Column) -> Column:
    epoch_seconds = F.unix_seconds(timestamp.try_cast("timestamp"))
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def _serialize_archives(
    file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize captures into archives, yielding each archive as a single line for Spark's text writer."""
    archive = bytearray()
    for member in _iter_gzip_members(batches):
        if archive and len(archive) + len(member) > file_bytes:
            yield _archive_to_line(archive)
            archive = bytearray()
        archive += member
    if archive:
        yield _archive_to_line(archive)


def _iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield gzipped records ending in a zero byte, appending an empty member if the size field's high byte is nonzero."""
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            for capture in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                member = gzip_member(_serialize_capture(capture), COMPRESSION_LEVEL)
                yield (
                    member + gzip_member(b"", COMPRESSION_LEVEL)
                    if member[-1]
                    else member
                )


def _archive_to_line(archive: bytearray) -> pa.RecordBatch:
    """Strip the archive's trailing zero byte, which the text writer restores as the line separator."""
    return pa.record_batch({"line": pa.array([memoryview(archive)[:-1]], pa.binary())})


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the text writer's output files to `.warc.gz` on the executors. Retried tasks skip files already renamed.

    On storage that PyArrow cannot access, fall back to renaming the files sequentially through Spark's connectors.
    """

    def rename_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            try:
                arrow_fs, path = resolve_arrow_path(uri)
                if (
                    arrow_fs.get_file_info(_archive_name(path)).type
                    == FileType.NotFound
                ):
                    arrow_fs.move(path, _archive_name(path))
            except (pa.ArrowException, OSError):
                yield pa.record_batch({"path": [uri]})

    # Checkpoint the file listing first, since the scan cannot be recomputed once some files have been renamed.
    part_files = checkpoint(
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.txt")
        .load(folder)
        .select("path")
    )
    fs = FileSystem(spark)
    for (uri,) in (
        repartition_for_fan_out(part_files, "path")
        .mapInArrow(rename_partition, part_files.schema)
        .collect()
    ):
        fs.rename(uri, _archive_name(uri))


def _archive_name(part_path: str) -> str:
    return f"{part_path.removesuffix('.txt')}.warc.gz"


def _serialize_capture(capture: dict) -> bytes:
    is_revisit = capture["original_identity"] not in (None, capture["identity"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(capture["identity"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(capture['digest'])).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_record_id(capture["original_identity"])
        headers["WARC-Refers-To-Target-URI"] = quote(
            capture["original_url"], punctuation
        )
        headers["WARC-Refers-To-Date"] = capture["original_date"]
    http_header = _HTTP_HEADER.format(len(capture["payload"]))
    return format_record(
        headers, http_header.encode() + (b"" if is_revisit else capture["payload"])
    )


def _format_record_id(identity_hash: str) -> str:
    return f"<{UUID(identity_hash, version=3).urn}>"


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with archive_error_context(path):
                yield from _records_to_batches(path, parse_archive(content.as_py()))


def _read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(split["path"]) as archive:
            yield from _records_to_batches(
                split["path"], archive.records(split["start"], split["end"])
            )


def _records_to_batches(
    path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        base_fields = {
            "file": path,
            "offset": record.offset,
            "length": record.length,
            "payload": record.payload(),
        }
        rows.append(
            base_fields
            | {
                column: record.headers.get(header)
                for column, header in _WARC_HEADER_BY_COLUMN.items()
            }
        )
        n_bytes += len(record.block)
        if len(rows) == _RECORDS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
