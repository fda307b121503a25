"""Validate every file of the landed Parquet tables against the declared schemas.

Spark reads a column that is missing from a file as null, which a load would mistake for deleted values and links. To
prevent this, every footer is checked before a load starts. Executors read the footers in parallel without scanning any
rows, and only summaries are collected. Small sets of files are read on the driver instead, with the same result.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelhouse.concurrency import run_concurrently
from panelhouse.operators.joins import get_partition_count
from panelhouse.sources.filesystem import FileSystem, resolve_arrow_path

ABSENT = "absent"
MISSING_COLUMNS = "missing_columns"
WRONG_TYPES = "wrong_types"
UNREADABLE = "unreadable"
EMPTY, OK = "empty", "ok"

# Up to this many files, reading footers on the driver is faster than starting Python workers on the executors.
DIRECT_FOOTER_LIMIT_SETTING = "spark.panelhouse.directFooterLimit"
DEFAULT_DIRECT_FOOTER_LIMIT = 32

# Name prefixes of the Arrow types that Spark can read as each declared type.
_COMPATIBLE_ARROW_TYPES = {
    IntegerType: ("int8", "int16", "int32", "uint8", "uint16"),
    LongType: ("int", "uint"),
    DoubleType: ("float", "double", "int8", "int16", "int32"),
    BooleanType: ("bool",),
    StringType: ("string", "large_string", "binary", "large_binary"),
    TimestampNTZType: ("timestamp", "date32"),
    ArrayType: ("list", "large_list", "fixed_size_list"),
    StructType: ("struct",),
}
# A Parquet file ends with the length of its footer and four magic bytes.
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class FileGroup:
    """Files of one table that share the same validation errors, if any. `n_rows` is None if they are unreadable."""

    first_path: str
    n_files: int
    n_rows: int | None
    missing: Sequence[str] = ()
    mistyped: Sequence[str] = ()

    @property
    def faults(self) -> list[str]:
        """Validation error messages for these files."""
        columns_by_error = {
            "lacks the columns": self.missing,
            "has wrong types in": self.mistyped,
        }
        errors = [
            f"{error} {', '.join(columns)}"
            for error, columns in columns_by_error.items()
            if columns
        ]
        return ["is not readable as Parquet"] if self.n_rows is None else errors


@dataclass(frozen=True)
class TableCheck:
    """Validation result for one table. `layouts` holds its file groups, or None if the table doesn't exist."""

    name: str
    layouts: Sequence[FileGroup] | None

    @property
    def n_rows(self) -> int | None:
        """The total row count of all readable files."""
        return (
            None
            if self.layouts is None
            else sum(group.n_rows or 0 for group in self.layouts)
        )

    @property
    def missing_columns(self) -> list[str] | None:
        """The columns that any file lacks, sorted. A nested one is named like `topics.topic_id`."""
        return (
            None
            if self.layouts is None
            else sorted({name for group in self.layouts for name in group.missing})
        )

    @property
    def status(self) -> str:
        """The highest-priority status that applies. Only `empty` and `ok` tables can be loaded."""
        if self.layouts is None:
            return ABSENT
        status_conditions = {
            MISSING_COLUMNS: self.missing_columns,
            WRONG_TYPES: any(group.mistyped for group in self.layouts),
            UNREADABLE: any(group.n_rows is None for group in self.layouts),
            EMPTY: not self.n_rows,
        }
        return next(
            (status for status, applies in status_conditions.items() if applies), OK
        )

    @property
    def faults(self) -> list[str]:
        """One message for each error that prevents the table from being loaded."""
        if self.layouts is None:
            return [f"The table {self.name} is absent."]
        return [
            f"The table {self.name} {error} in {group.n_files} of its files, such as {group.first_path}."
            for group in self.layouts
            for error in group.faults
        ]


def check_tables(
    spark: SparkSession, paths: Mapping[str, str], schemas: Mapping[str, StructType]
) -> list[TableCheck]:
    """Validate the file or directory at each path against the schema with the same table name.

    Column order, column name case, extra columns and nulls are ignored, and partition columns count as present. Files
    that PyArrow can't open on the executors are read on the driver through Spark's Hadoop connectors instead.
    """
    fs = FileSystem(spark)
    listings = {
        name: spark.read.format("binaryFile").load(path)
        for name, path in paths.items()
        if fs.exists(path)
    }

    def validate_group(group: Row) -> tuple[str, FileGroup]:
        try:
            n_rows, file_schema = (
                (group.n_rows, _deserialize_schema(group.layout))
                if group.layout
                else _read_footer(fs, group.path)
            )
        except (pa.ArrowException, OSError):
            return group.table_name, FileGroup(group.path, group.n_files, None)
        path_keys = {
            segment.partition("=")[0].lower()
            for segment in group.path.split("/")
            if "=" in segment
        }
        partition_columns = path_keys & {
            name.lower() for name in listings[group.table_name].columns
        }
        expected_fields = [
            field
            for field in schemas[group.table_name]
            if field.name.lower() not in partition_columns
        ]
        mismatches = sorted(_find_schema_mismatches(expected_fields, file_schema))
        missing, mistyped = (
            [name for name, kind in mismatches if kind == k]
            for k in (MISSING_COLUMNS, WRONG_TYPES)
        )
        return group.table_name, FileGroup(
            group.path, group.n_files, n_rows, missing, mistyped
        )

    footer_limit = int(
        spark.conf.get(DIRECT_FOOTER_LIMIT_SETTING, str(DEFAULT_DIRECT_FOOTER_LIMIT))
    )
    if (
        listings
        and sum(fs.count_files(paths[name]) for name in listings) > footer_limit
    ):
        groups = _group_by_schema(listings).collect()
    else:
        groups = [
            Row(table_name=name, path=unquote(uri), n_files=1, layout=None)
            for name, listing in listings.items()
            for uri in listing.inputFiles()
        ]
    groups_by_table = {name: [] for name in listings}
    for name, file_group in run_concurrently(spark, validate_group, groups):
        groups_by_table[name].append(file_group)
    return [
        TableCheck(
            name,
            (
                _merge_by_schema_errors(groups_by_table[name])
                if name in groups_by_table
                else None
            ),
        )
        for name in paths
    ]


def _merge_by_schema_errors(groups: Sequence[FileGroup]) -> list[FileGroup]:
    """Merge file groups that have the same errors, and return them ordered by `first_path`."""
    merged: dict[tuple[str, ...], FileGroup] = {}
    for group in sorted(groups, key=lambda g: g.first_path):
        if existing := merged.get(errors := tuple(group.faults)):
            n_rows = None if group.n_rows is None else existing.n_rows + group.n_rows
            group = replace(
                existing, n_files=existing.n_files + group.n_files, n_rows=n_rows
            )
        merged[errors] = group
    return list(merged.values())


def _group_by_schema(listings: Mapping[str, DataFrame]) -> DataFrame:
    """Count files and rows by table and file schema. Each file that can't be opened forms its own group."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts = [None] * len(batch)
            serialized_schemas = [None] * len(batch)
            for i, uri in enumerate(batch["path"].to_pylist()):
                try:
                    arrow_fs, path = resolve_arrow_path(uri)
                    footer = pq.read_metadata(path, filesystem=arrow_fs)
                except (pa.ArrowException, OSError):
                    continue
                file_schema = footer.schema.to_arrow_schema().remove_metadata()
                row_counts[i], serialized_schemas[i] = (
                    footer.num_rows,
                    file_schema.serialize().to_pybytes(),
                )
            footer_columns = [
                pa.array(row_counts, pa.int64()),
                pa.array(serialized_schemas, pa.binary()),
            ]
            yield pa.record_batch(
                [*batch.columns, *footer_columns],
                [*batch.column_names, "n_rows", "layout"],
            )

    path_dfs = (
        listing.select(F.lit(name).alias("table_name"), "path")
        for name, listing in listings.items()
    )
    files_df = reduce(DataFrame.union, path_dfs)
    # Spark partitions by file size, which would create too many tasks given that only the footers are read.
    files_df = files_df.coalesce(get_partition_count(files_df.sparkSession))
    return (
        files_df.mapInArrow(
            read_footers, "table_name string, path string, n_rows bigint, layout binary"
        )
        .groupBy(
            "table_name", "layout", F.when(F.col("layout").isNull(), F.col("path"))
        )
        .agg(
            F.min("path").alias("path"),
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def _deserialize_schema(serialized_schema: bytes) -> pa.Schema:
    return pa.ipc.read_schema(pa.py_buffer(serialized_schema))


def _read_footer(fs: FileSystem, path: str) -> tuple[int, pa.Schema]:
    footer_length = int.from_bytes(fs.read_end(path, _TRAILER_BYTES)[:4], "little")
    is_parquet = fs.read_end(path, 4) == b"PAR1"
    footer = pq.read_metadata(
        pa.BufferReader(fs.read_end(path, footer_length * is_parquet + _TRAILER_BYTES))
    )
    return footer.num_rows, footer.schema.to_arrow_schema()


def _find_schema_mismatches(
    expected_fields: Sequence[StructField],
    actual_schema: pa.Schema | pa.StructType,
    prefix: str = "",
) -> Iterator[tuple[str, str]]:
    """Yield (field name, error kind) for each expected field that is missing or mistyped, including nested fields."""
    actual_types = {field.name.lower(): field.type for field in actual_schema}
    for field in expected_fields:
        name = prefix + field.name
        expected_type = field.dataType
        actual_type = actual_types.get(field.name.lower())
        while isinstance(expected_type, ArrayType) and _is_compatible_type(
            actual_type, expected_type
        ):
            expected_type = expected_type.elementType
            actual_type = actual_type.value_type
        if actual_type is None:
            yield name, MISSING_COLUMNS
        elif isinstance(expected_type, StructType) and _is_compatible_type(
            actual_type, expected_type
        ):
            yield from _find_schema_mismatches(expected_type, actual_type, f"{name}.")
        elif not (
            pa.types.is_null(actual_type)
            or _is_compatible_type(actual_type, expected_type)
        ):
            yield name, WRONG_TYPES


def _is_compatible_type(
    actual_type: pa.DataType | None, expected_type: DataType
) -> bool:
    value_type = (
        actual_type.value_type
        if isinstance(actual_type, pa.DictionaryType)
        else actual_type
    )
    return str(value_type).startswith(_COMPATIBLE_ARROW_TYPES[type(expected_type)])
