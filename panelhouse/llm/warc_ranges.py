"""Divide large archives into record-aligned splits that tasks can read in parallel.

An archive has no index, and a payload may itself be an archive. Each byte range is therefore scanned speculatively, from
a guessed first record offset into the next range. A guess is accepted only if the scan of the previous range ends at the
same offset. Otherwise, only that range is rescanned from the correct offset.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelhouse.llm.warc_format import ArchiveReader
from panelhouse.operators.joins import repartition_for_fan_out
from panelhouse.sources.filesystem import resolve_arrow_path

_BUFFER_BYTES = 2**22
_SPAN_SCHEMA = pa.schema({"path": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_SCHEMA = pa.schema(
    {"path": pa.string(), "end": pa.int64(), "guess": pa.int64(), "arrival": pa.int64()}
)


def compute_file_splits(files: DataFrame, range_bytes: int) -> DataFrame:
    """Divide each file (`path`, `length`) into record-aligned splits (`start`, `end`) of about `range_bytes`."""
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.select("path", "length", starts.alias("start"))
    ranges = ranges.select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")
    )
    scans = repartition_for_fan_out(ranges, "path", "start").mapInArrow(
        _scan_ranges, from_arrow_schema(_SCAN_SCHEMA)
    )
    splits = (
        repartition_for_fan_out(scans, "path")
        .groupBy("path")
        .applyInArrow(_merge_range_scans, from_arrow_schema(_SPAN_SCHEMA))
    )
    return repartition_for_fan_out(splits, "path", "start")


@contextmanager
def open_archive(uri: str) -> Iterator[ArchiveReader]:
    """Open an archive on an executor without loading the whole file into memory."""
    arrow_fs, path = resolve_arrow_path(uri)
    with archive_error_context(uri), BufferedReader(
        arrow_fs.open_input_file(path), _BUFFER_BYTES
    ) as stream:
        yield ArchiveReader(stream)


@contextmanager
def archive_error_context(uri: str) -> Iterator[None]:
    """Re-raise any ValueError with the archive's URI prepended to the message."""
    try:
        yield
    except ValueError as error:
        raise ValueError(f"{uri}: {error}") from error


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for scan in (row for batch in batches for row in batch.to_pylist()):
        # A wrong guess can cause spurious parse errors. Real corruption resurfaces when rescanning from the correct offset.
        with open_archive(scan["path"]) as archive, suppress(ValueError):
            if (
                candidate_start := archive.guess_start(scan["start"], scan["end"])
            ) is not None:
                scan |= {
                    "guess": candidate_start,
                    "arrival": archive.walk(candidate_start, scan["end"]),
                }
        yield pa.RecordBatch.from_pylist([scan], _SCAN_SCHEMA)


def _merge_range_scans(walks: pa.Table) -> pa.Table:
    splits, start = [], 0
    for scan in walks.sort_by("end").to_pylist():
        if start >= scan["end"]:
            continue
        if scan["guess"] != start:
            with open_archive(scan["path"]) as archive:
                scan["arrival"] = archive.walk(start, scan["end"])
        splits.append({"path": scan["path"], "start": start, "end": scan["arrival"]})
        start = scan["arrival"]
    return pa.Table.from_pylist(splits, _SPAN_SCHEMA)
