"""Hand-editable UTF-8 CSV files that have a header and round-trip losslessly.

Null is written as an empty field and an empty string as `""`. Leading and trailing whitespace, quotes, delimiters and
line breaks are preserved. Each file is a directory of part files with their own headers, for parallel reads and writes.
"""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelhouse.scratch import run_with_metrics
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.saved_csv import CSV_OPTIONS, CsvSource

# Multiline CSV isn't splittable, so cap the size of each part file.
ROWS_PER_PART = 2_000_000

_PLAIN_WRITE_OPTIONS = {"maxRecordsPerFile": ROWS_PER_PART}
# Spark packs files into partitions by size plus a fixed open cost per file. With this lower limit, a task reads about
# as many rows from gzip parts as it would from uncompressed ones.
_GZIP_WRITE_OPTIONS = {
    "maxRecordsPerFile": ROWS_PER_PART // 10,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}


@dataclass(frozen=True)
class CsvFile:
    """A CSV file at `<folder>/<name>.csv`."""

    spark: SparkSession
    folder: str
    name: str
    separator: str = ","

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}.csv"

    def as_saved(self) -> CsvSource:
        """Return a `CsvSource` for the file's current contents, including any external edits."""
        return CsvSource(self.spark, self.path, self.separator)

    def exists(self) -> bool:
        return self.as_saved().exists()

    def write(self, df: DataFrame, compress: bool = False) -> int:
        """Overwrite the file with `df` and return the number of rows written.

        Output is staged in `<folder>.versions` and then swapped into place, so `df` may be derived from this file.
        If `compress` is set, the part files are gzipped.
        """
        staging_path = f"{self.folder}.versions/{self.name}-{uuid.uuid4().hex}"

        def write_to_staging(observed_df: DataFrame) -> None:
            writer = observed_df.write.options(
                **CSV_OPTIONS,
                **(_GZIP_WRITE_OPTIONS if compress else _PLAIN_WRITE_OPTIONS),
            )
            writer.csv(staging_path, sep=self.separator, lineSep="\n")

        _, metrics = run_with_metrics(write_to_staging, df, n_rows=F.count("*"))
        FileSystem(self.spark).publish(staging_path, self.path)
        return metrics["n_rows"]

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Overwrite the file with `df` and read it back with the same schema."""
        self.write(df)
        return self.read(df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read columns by position. The read fails if a value can't be parsed as its column's type."""
        return self.as_saved().typed(schema)

    def read_by_name(self, schema: StructType) -> DataFrame:
        """Read the schema's columns by header name, raising an error that lists any missing columns."""
        source = self.as_saved()
        file_fields = _text_schema(source.header).fields
        for field, position in zip(schema, source.positions(schema.names)):
            file_fields[position] = field
        return source.typed(StructType(file_fields)).select(*schema.names)

    def copy_to(self, folder: str, name: str) -> int:
        """Write a compressed copy of the file and return the number of rows read back from it.

        A missing or empty file is skipped.
        """
        source = self.as_saved()
        if not (source.exists() and source.header):
            return 0
        df = source.typed(_text_schema(source.header))
        if df.isEmpty():
            return 0
        target = replace(self, folder=folder, name=name)
        target.write(df.toDF(*source.header), compress=True)
        return target.read(df.schema).count()

    def header(self) -> list[str]:
        """Return the column names exactly as they appear in the header."""
        return self.as_saved().header


def _text_schema(header: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in header])
