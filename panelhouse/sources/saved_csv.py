"""Read UTF-8 CSV files that were edited by hand or exported by other tools.

Supports LF, CRLF and CR line endings, and tolerates a byte order mark, blank lines and a missing trailing newline.
Quoted delimiters, quotes and line breaks are preserved in headers and fields of any length.

A file with quoted line breaks must be parsed from the start, so it isn't splittable and is read by a single task.
Supply large multiline datasets as a directory of part files that each start with the header.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import InputError, MissingInputError
from panelhouse.sources.filesystem import NO_CHECKSUM_OPTIONS, FileSystem

CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **NO_CHECKSUM_OPTIONS,
}

# Spark reads a quoted empty field as null unless `nullValue` is set to another string. This sentinel is
# wrapped in Unicode noncharacters and is never written.
_NULL_SENTINEL = "\ufdd0null\ufdd1"
# Suffix of the backup files that text editors create.
_BACKUP_SUFFIX = "~"
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FILE_LISTING_OPTIONS = {
    "pathGlobFilter": f"*[^{_BACKUP_SUFFIX}]",
    **NO_CHECKSUM_OPTIONS,
}


class _Header(NamedTuple):
    names: list[str]
    line_end: str = "\n"
    follows_blank_line: bool = False


@dataclass(frozen=True)
class CsvSource:
    """A CSV file or directory of part files at `path`. Reading fails if the path doesn't exist."""

    spark: SparkSession
    path: str
    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise InputError(
                f"{self.separator!r} cannot separate the fields of a CSV file."
            )

    def exists(self) -> bool:
        return self._files.exists(self.path)

    @property
    def header(self) -> list[str]:
        """The raw column names, or an empty list for an empty file. Spark would rename blank or duplicate names."""
        return self._header.names

    def fields(self, keep_empty_text: bool = False) -> DataFrame:
        """Read all records as string columns named `_0`, `_1` and so on.

        Empty fields are read as null, including quoted ones unless `keep_empty_text` is set. A record may omit trailing
        fields. The read fails if a record has too many fields or a part file's header differs from the first.

        Mixed LF and CRLF line endings, as left by different editors, are normalized unless the file contains a CR
        immediately before a quote. In that case, every line must use the header's line ending.
        """
        if not self.header:
            raise MissingInputError(f"The file {self.path} has no header.")
        for part_path, header in zip(
            self._parts, run_concurrently(self.spark, self._read_header, self._parts)
        ):
            if header.names not in ([], self.header):
                raise InputError(
                    f"The part {part_path} has another header than the first."
                )
        schema = StructType(
            [
                StructField(f"_{position}", StringType())
                for position in range(len(self.header))
            ]
        )
        reader = self._reader().options(
            maxColumns=len(schema), nullValue=_NULL_SENTINEL if keep_empty_text else ""
        )
        if (
            self._header.line_end == "\r"
            or self._header.follows_blank_line
            or self._survey.has_quoted_return
        ):
            return reader.csv(self.path, schema)
        reader = reader.options(
            lineSep="\n", multiLine=self._survey.needs_whole_files, columnPruning=False
        )
        records_df = reader.csv(self.path, schema).filter(~F.col("_0").eqNullSafe("\r"))
        return records_df.select(
            *(_strip_carriage_return(F.col(name)).alias(name) for name in schema.names)
        )

    def columns(self, names: Sequence[str], keep_empty_text: bool = False) -> DataFrame:
        """Select columns from `fields` by header name, raising an error that lists any missing columns."""
        selected_columns = (
            F.col(f"_{position}").alias(name)
            for name, position in zip(names, self.positions(names))
        )
        return self.fields(keep_empty_text).select(*selected_columns)

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the first index of each name in the header, raising an error that lists any missing columns."""
        if missing_columns := [name for name in names if name not in self.header]:
            raise MissingInputError(
                f"The file {self.path} lacks the columns {', '.join(missing_columns)}."
            )
        return [self.header.index(name) for name in names]

    def typed(self, schema: StructType) -> DataFrame:
        """Read columns by position in a single pass. Records must match `schema` and use the header's line ending."""
        reader = self._reader().options(
            maxColumns=len(schema) + 1, mode="FAILFAST", nullValue=_NULL_SENTINEL
        )
        if len({name.lower() for name in schema.names}) == len(schema):
            return reader.csv(self.path, schema)
        # Spark rejects a schema with column names that differ only in case.
        positional_schema = StructType(
            [
                StructField(f"_{position}", field.dataType)
                for position, field in enumerate(schema)
            ]
        )
        return reader.csv(self.path, positional_schema).toDF(*schema.names)

    def _reader(self) -> DataFrameReader:
        options = (
            CSV_OPTIONS
            | _FILE_LISTING_OPTIONS
            | {
                "sep": self.separator,
                "lineSep": self._header.line_end,
                "multiLine": True,
            }
        )
        return self.spark.read.options(**options)

    @cached_property
    def _survey(self) -> Row:
        """Flags that determine the parser options, computed by a parallel scan of the raw lines."""
        line = F.col("value")
        escaped_sep = f"\\x{{{ord(self.separator):x}}}"
        has_unclosed_quote = line.rlike(
            rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+"{_QUOTED_CONTENT_PATTERN}\z'
        )
        # Without `multiLine`, Spark drops whitespace-only lines even though they are valid records.
        is_whitespace_only = line.rlike(r"^(?!\r\z)[\x00- ]++\z")
        conditions = {
            "has_quoted_return": line.contains('\r"'),
            "needs_whole_files": (line.contains('"') & has_unclosed_quote)
            | is_whitespace_only,
        }
        lines_df = self.spark.read.options(**_FILE_LISTING_OPTIONS).text(
            self.path, lineSep="\n"
        )
        return lines_df.agg(
            *(
                (F.count_if(condition) > 0).alias(name)
                for name, condition in conditions.items()
            )
        ).first()

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark)

    @cached_property
    def _parts(self) -> list[str]:
        if not self.exists():
            raise MissingInputError(f"The file {self.path} is missing.")
        if self._files.is_file(self.path):
            return [self.path]
        names = self._files.children(self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name[0] not in "._" and name[-1] != _BACKUP_SUFFIX
        ]

    @cached_property
    def _header(self) -> _Header:
        return next(
            (header for header in map(self._read_header, self._parts) if header.names),
            _Header([]),
        )

    def _read_header(self, part_path: str, n_bytes: int = 4096) -> _Header:
        head_bytes = self._files.read_start(
            part_path, n_bytes, gzipped=part_path.endswith(".gz")
        )
        raw_text = head_bytes.decode("utf-8-sig", "replace")
        text = raw_text.lstrip("\r\n")
        names, end = _parse_first_record(text, self.separator) if text else ([], 0)
        if len(head_bytes) == n_bytes and end + 2 > len(text):
            return self._read_header(part_path, 16 * n_bytes)
        return _Header(
            names,
            "\r\n" if text.startswith("\r\n", end) else text[end : end + 1] or "\n",
            text != raw_text,
        )


def _strip_carriage_return(column: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF lines on LF. A value that is only a CR becomes null."""
    return F.when(~column.endswith("\r"), column).when(
        column != "\r", F.left(column, F.length(column) - 1)
    )


def _parse_first_record(text: str, separator: str) -> tuple[list[str], int]:
    """Return the first record's fields and end offset. Avoids Python's `csv` module, which limits field size."""
    field_pattern = re.compile(
        rf'(?:"({_QUOTED_CONTENT_PATTERN})"?)?([^{re.escape(separator)}\r\n]*)'
    )
    fields, start = [], 0
    while True:
        match = field_pattern.match(text, start)
        fields.append((match[1] or "").replace('""', '"') + match[2])
        if not text.startswith(separator, match.end()):
            return fields, match.end()
        start = match.end() + 1
