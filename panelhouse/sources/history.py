"""Dataset snapshots stored as a date-partitioned Parquet table."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from panelhouse.operators.snapshots import SNAPSHOT_DATE
from panelhouse.scratch import run_with_metrics
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.literals import create_literal_df


@dataclass(frozen=True)
class SnapshotTable:
    """A table in `folder`, partitioned by `snapshot_date`. `schema` excludes the partition column."""

    spark: SparkSession
    folder: str
    schema: StructType

    def write(self, df: DataFrame, snapshot_date: date) -> int:
        """Overwrite only the `snapshot_date` partition with `df` and return the number of rows written.

        The snapshot is staged in `<folder>.versions` and then swapped with the existing partition. Unlike Spark's
        dynamic partition overwrite, this deletes nothing and replaces the partition even if `df` is empty.
        """
        staging_path = f"{self.folder}.versions/{snapshot_date}-{uuid.uuid4().hex}"
        _, metrics = run_with_metrics(
            lambda observed_df: observed_df.write.parquet(staging_path),
            df.to(self.schema),
            n_rows=F.count("*"),
        )
        FileSystem(self.spark).publish(
            staging_path, f"{self.folder}/{SNAPSHOT_DATE}={snapshot_date}"
        )
        return metrics["n_rows"]

    def dates(self) -> list[date]:
        """Return the snapshot dates in ascending order, including those of empty snapshots."""
        partitions = (
            name.partition("=") for name in FileSystem(self.spark).children(self.folder)
        )
        return [
            date.fromisoformat(value)
            for column, _, value in partitions
            if column == SNAPSHOT_DATE
        ]

    def read(self) -> DataFrame:
        """Read all snapshots with their `snapshot_date` column. Filters on that column use partition pruning."""
        full_schema = StructType([*self.schema, StructField(SNAPSHOT_DATE, DateType())])
        if not self.dates():
            return create_literal_df(self.spark, [], full_schema)
        return self.spark.read.schema(full_schema).parquet(self.folder)
