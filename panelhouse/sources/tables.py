"""Parquet tables with atomic writes.

Overwriting plain Parquet deletes the old data before the new data is committed. Each write therefore goes to a new
numbered directory, which becomes visible only once Spark has written its `_SUCCESS` marker:

    dim_category/000001-snapshot/   full snapshot
    dim_category/000002-append/     incremental rows

A table consists of its latest snapshot plus subsequent appends. Older commits are never read again and may be
expired by the storage retention policy. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelhouse.errors import InputError
from panelhouse.functions.text import quoted_col
from panelhouse.operators.joins import (
    RowFilter,
    get_broadcast_limit,
    split_by_key_filter,
)
from panelhouse.operators.revisions import VERSION, get_latest_versions
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.literals import create_literal_df

SNAPSHOT, APPEND = "snapshot", "append"

# Conservative estimate of the ratio of in-memory size to Parquet file size.
MEMORY_PER_FILE_BYTE = 32

_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)-({SNAPSHOT}|{APPEND})")


class TableCommit(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema, stored in `folder`. The read-only `seed` is its base until the first snapshot.

    If `key` is set, appends are upserts: rows get a `version` column and supersede earlier rows with the same key.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    seed: str | None = None
    # Snapshots are partitioned by the first of these columns, and every file is sorted by all of them.
    cluster_by: Sequence[str] = ()
    after_write: Callable[[], None] = lambda: None

    def read(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame.

        `row_filter` is pushed down to each scan, so it must only reference columns that are immutable for a key.
        """
        commits = self.live_writes()
        base_paths = [commit.path for commit in commits if commit.kind == SNAPSHOT] or (
            [self.seed] if self.has_seed() else []
        )
        dfs = [
            row_filter(self.spark.read.schema(self.schema).parquet(path))
            for path in base_paths
        ]
        if append_paths := [commit.path for commit in commits if commit.kind == APPEND]:
            appended_df = row_filter(
                self.spark.read.schema(self._appended_schema).parquet(*append_paths)
            )
            if self.key:
                dfs = [
                    self._not_replaced(base_df, appended_df, append_paths)
                    for base_df in dfs
                ]
            dfs.append(
                get_latest_versions(appended_df, self.key)
                if self.key and append_paths[1:]
                else appended_df
            )
        return reduce(
            DataFrame.union,
            map(self._columns, dfs or [create_literal_df(self.spark, [], self.schema)]),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        self._write(df, SNAPSHOT, partition_by=self.cluster_by[:1])

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self._write(create_literal_df(self.spark, [], self.schema), SNAPSHOT)

    def append(self, df: DataFrame) -> None:
        """Append `df`. If the table has a key, `df` must not contain duplicate keys."""
        self._write(df, APPEND)

    def live_writes(self) -> list[TableCommit]:
        """Return the successful commits from the latest snapshot onward, oldest first."""
        active_commits = []
        for commit in reversed(self._writes()):
            if self._files.exists(f"{commit.path}/_SUCCESS"):
                active_commits.append(commit)
                if commit.kind == SNAPSHOT:
                    break
        return active_commits[::-1]

    def snapshot(self) -> TableCommit | None:
        """Return the latest snapshot, if any. Once a snapshot exists, the seed is ignored."""
        return next(
            (commit for commit in self.live_writes() if commit.kind == SNAPSHOT), None
        )

    def has_seed(self) -> bool:
        """Return whether a seed path is configured and exists."""
        return self.seed is not None and self._files.exists(self.seed)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark)

    @property
    def _appended_schema(self) -> StructType:
        return (
            StructType([*self.schema, StructField(VERSION, LongType())])
            if self.key
            else self.schema
        )

    def _writes(self) -> list[TableCommit]:
        matches = {
            name: _COMMIT_NAME_PATTERN.fullmatch(name)
            for name in self._files.children(self.folder)
            if name[0].isdigit()
        }
        if invalid_names := [name for name, match in matches.items() if not match]:
            raise InputError(
                f"{self.folder} has folders that are neither snapshots nor appends: {', '.join(invalid_names)}."
            )
        return sorted(
            TableCommit(int(match[1]), match[2], f"{self.folder}/{name}")
            for name, match in matches.items()
        )

    def _not_replaced(
        self, base_df: DataFrame, appended_df: DataFrame, append_paths: Sequence[str]
    ) -> DataFrame:
        """Return the base rows with no newer version. For large appends, only candidate matches are anti-joined."""
        key_columns = list(self.key)
        if MEMORY_PER_FILE_BYTE * sum(
            map(self._files.count_bytes, append_paths)
        ) <= get_broadcast_limit(self.spark):
            return base_df.join(appended_df, key_columns, "left_anti")
        # Keys above the base maximum, such as new IDs, cannot match and would only saturate the key filter.
        updates_df = appended_df.filter(
            F.col(key_columns[0]) <= base_df.agg(F.max(key_columns[0])).scalar()
        )
        candidates_df, unchanged_df = split_by_key_filter(
            base_df, updates_df, key_columns
        )
        return unchanged_df.unionByName(
            candidates_df.join(updates_df, key_columns, "left_anti")
        )

    def _columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted_col, self.schema.names))

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        df = self._columns(df).to(self.schema)
        if self.key and kind == APPEND:
            df = df.withColumn(VERSION, F.lit(commit_number).cast("bigint"))
        if partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.folder}/{commit_number:06d}-{kind}",
            partitionBy=list(partition_by) or None,
        )
        self.after_write()
