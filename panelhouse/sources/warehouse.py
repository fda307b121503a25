"""Access to a job's read-only source directory and the warehouse directory it maintains."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import MissingInputError
from panelhouse.operators.joins import (
    RowFilter,
    get_broadcast_limit,
    join_by_size,
    estimate_size_bytes,
)
from panelhouse.scratch import run_with_metrics, new_scratch_path
from panelhouse.sources import schemas
from panelhouse.sources.audit import AuditLog
from panelhouse.sources.csv_files import CsvFile
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.inspection import TableCheck, check_tables
from panelhouse.sources.parameter_files import ParameterFiles
from panelhouse.sources.tables import Table

ENVIRONMENT_SETTING = "spark.panelhouse.environment"
# Directory of the warehouse whose tables are registered as temp views in the session.
NAMED_WAREHOUSE_SETTING = "spark.panelhouse.namedWarehouse"

# Source files up to this size are fingerprinted by content, larger ones by size and modification time.
SMALL_FILE_BYTES = 2**20

# Delimiters of the staged files that are not comma-separated.
SEPARATORS = {"ml_extract": ";"}


class Warehouse:
    """Inputs, tables and files of one deployment.

    `source_dir` contains `<name>.parquet` for every raw input and, optionally, for seed tables
    from earlier runs. If `run_parameters` is absent, CSV parameter files in that directory are used, or else
    a previous import of them. The source is read-only. All job output is written under `folder`:

        tables/<name>/             warehouse tables
        imports/<name>/            tables imported from saved CSV files
        history/panel/             dated snapshots of the extracted panel
        files/<name>.csv/          staged files and reports
        files.versions/            previous versions of those files
        rejected/<name>/run_no=N/  rows rejected by a load, with the reason
        archive/                   dated copies of the files
        runs/                      state for resuming interrupted runs
        streams/<name>/            checkpoints and state of the streaming jobs

    If `folder` is omitted, the job is a dry run that writes to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        if not FileSystem(spark).exists(self.source_dir):
            raise MissingInputError(f"The source folder {source_dir} is missing.")
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "warehouse")
        )
        self.audit = AuditLog(
            self.table("audit_log"), self.spark.conf.get(ENVIRONMENT_SETTING, "manual")
        )
        self._measured: dict[tuple, tuple[DataFrame, int]] = {}
        self._found_sound: set[str] = set()

    @cached_property
    def parameter_files(self) -> ParameterFiles:
        """The CSV parameter files in the source directory."""
        return ParameterFiles(self.spark, self.source_dir)

    def read(self, name: str) -> DataFrame:
        """Read a raw input or the current state of a warehouse table."""
        if name == "run_parameters" and not self._is_landed(name):
            return (
                self.parameter_files.lines
                if self.parameter_files.present
                else self.table(name).read()
            )
        if name in schemas.INPUT_SCHEMAS:
            return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
                self.source_path(name)
            )
        return self.table(name).read()

    def inspect(self, names: Sequence[str]) -> tuple[list[TableCheck], list[str]]:
        """Validate the named tables that the source must provide, and return the checks and error messages.

        A source without seed tables starts a new warehouse. A source with any seed table must provide all required
        ones, or their IDs would be reused. A seed is no longer required once its table has a snapshot.
        """
        expected_paths = {
            name: self.source_path(name) for name in names if self._is_landed(name)
        }
        checks = check_tables(
            self.spark, expected_paths, schemas.INPUT_SCHEMAS | schemas.TABLE_SCHEMAS
        )
        errors = [error for check in checks for error in check.faults]
        if (
            "run_parameters" in names
            and "run_parameters" not in expected_paths
            and self.parameter_files.present
        ):
            errors += self.parameter_files.faults
        return checks, errors

    def require(self, *names: str) -> None:
        """Validate the named tables and raise a single `MissingInputError` listing any errors."""
        _, errors = self.inspect(
            [name for name in names if name not in self._found_sound]
        )
        if errors:
            raise MissingInputError(" ".join(errors))
        self._found_sound.update(names)

    def name_tables(self) -> None:
        """Register the warehouse tables as temp views, replacing those of any other warehouse.

        Writes from this session refresh the views automatically. Call this again to pick up writes from other
        applications. Lookup tables are sized on each registration and broadcast only if within the broadcast limit.
        """
        self.spark.conf.set(NAMED_WAREHOUSE_SETTING, self.folder)
        run_concurrently(self.spark, self._renew_name, schemas.SEED_TABLES)

    def look_up(
        self,
        df: DataFrame,
        name: str,
        join_key: str,
        transform: RowFilter = lambda df: df,
        how: str = "inner",
    ) -> DataFrame:
        """Join a large `df` to a dimension table, which `transform` can first filter, project or rename.

        The dimension is broadcast if its measured size is small enough; otherwise hot keys are salted.
        It is not materialized, so the result can be used as a view.
        """
        dim_df, size_bytes = self._with_size(name)
        return join_by_size(df, transform(dim_df), [join_key], size_bytes, how)

    def measure(self, *names: str) -> None:
        """Compute and cache the sizes of several dimension tables concurrently, for later `look_up` calls."""
        run_concurrently(self.spark, self._with_size, names)

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/tables/{name}",
            schemas.TABLE_SCHEMAS[name],
            key=schemas.TABLE_KEYS.get(name, ()),
            seed=self.source_path(name),
            cluster_by=schemas.CLUSTER_COLUMNS.get(name, ()),
            after_write=partial(self._renew_name, name),
        )

    def file(self, name: str) -> CsvFile:
        return CsvFile(
            self.spark, f"{self.folder}/files", name, SEPARATORS.get(name, ",")
        )

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine the rows rejected by the current run's `load_<name>` step. A retry overwrites them."""
        rejected_df = rejected_df.withColumn("step_name", F.lit(f"load_{name}"))
        rejected_df.write.parquet(
            f"{self.folder}/rejected/{name}/run_no={self.audit.run_no}",
            mode="overwrite",
        )

    def rejected(self, name: str) -> DataFrame:
        """Read the rejected rows for `name` across all runs, with their `run_no`."""
        return self.spark.read.parquet(f"{self.folder}/rejected/{name}")

    def input_identity(self, names: Sequence[str]) -> int:
        """Return a fingerprint of the named inputs that changes when a file is added, removed or modified."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            [path for name in names for path in self._input_paths(name)]
        )
        small_file_hashes = files_df.filter(F.col("length") <= SMALL_FILE_BYTES).select(
            F.xxhash64("path", "content").alias("stamp")
        )
        large_file_hashes = files_df.filter(F.col("length") > SMALL_FILE_BYTES).select(
            F.xxhash64("path", "length", "modificationTime")
        )
        return (
            small_file_hashes.union(large_file_hashes)
            .agg(F.bit_xor("stamp"))
            .first()[0]
            or 0
        )

    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def _is_landed(self, name: str) -> bool:
        """Return whether the table is expected to be read from Parquet in the source directory."""
        if name == "run_parameters":
            table = self.table(name)
            return table.has_seed() or not (
                self.parameter_files.present or table.snapshot()
            )
        if name in schemas.SEED_TABLES:
            return self._hands_over and not self.table(name).snapshot()
        return name in schemas.INPUT_SCHEMAS

    @cached_property
    def _hands_over(self) -> bool:
        return any(self.table(name).has_seed() for name in schemas.SEED_TABLES)

    def _input_paths(self, name: str) -> list[str]:
        if self._is_landed(name):
            return [self.source_path(name)]
        return [file.path for file in self.parameter_files.present.values()] or [
            self.table(name).snapshot().path
        ]

    def _renew_name(self, name: str) -> None:
        if (
            name not in schemas.SEED_TABLES
            or self.spark.conf.get(NAMED_WAREHOUSE_SETTING, None) != self.folder
        ):
            return
        if name in schemas.LOOKUP_TABLES:
            df, size_bytes = self._with_size(name)
            df = df.hint(
                "broadcast"
                if size_bytes <= get_broadcast_limit(self.spark)
                else "merge"
            )
        else:
            df = self.read(name)
        df.createOrReplaceTempView(name)

    def _with_size(self, name: str) -> tuple[DataFrame, int]:
        cache_key = name, *self.table(name).live_writes()
        if cache_key not in self._measured:
            df = self.read(name)
            _, metrics = run_with_metrics(
                lambda observed_df: observed_df.write.save(None, "noop", "append"),
                df,
                n_bytes=estimate_size_bytes(df),
            )
            self._measured[cache_key] = df, metrics["n_bytes"]
        return self._measured[cache_key]
