"""Ingestion jobs that validate landed source tables and import manually maintained CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.text import map_lookup
from panelhouse.operators.inference import (
    SPARK_TYPES,
    TEXT,
    profile_columns,
    infer_types,
    cast_to_inferred_types,
)
from panelhouse.sources.inspection import EMPTY
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.saved_csv import CsvSource
from panelhouse.sources.schemas import BIGINT, BOOLEAN, SOURCE_DATASETS, STRING, schema
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Column metadata key that stores the original CSV header.
HEADER_NOTE = "header"

_CHECK_SCHEMA = schema(
    table_name=STRING,
    status=STRING,
    missing_columns=STRING,
    n_rows=BIGINT,
    can_load=BOOLEAN,
)


def check_landed_inputs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each source table exists, has the required columns in every file and is non-empty.

    `status` is the first that applies of `absent`, `missing_columns`, `wrong_types`, `unreadable`, `empty` and
    `ok`. An empty table only logs a warning; `can_load` is false if any table has a more severe status. Only Parquet
    footers are read, and nothing is written. Every load runs the same check on its own inputs before it starts.
    """
    checks, errors = Warehouse(spark, source_dir, warehouse_dir).inspect(
        SOURCE_DATASETS
    )
    for error in errors:
        logger.error("%s", error)
    report = []
    for check in checks:
        if check.status == EMPTY:
            logger.warning("The table %s has no rows.", check.name)
        missing_columns = (
            None if check.missing_columns is None else ",".join(check.missing_columns)
        )
        report.append(
            (check.name, check.status, missing_columns, check.n_rows, not errors)
        )
    return create_literal_df(spark, report, _CHECK_SCHEMA)


def import_parameter_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import a folder of manually maintained CSV lists into `run_parameters`, overwriting the previous import.

    `countries.csv` and `indicators.csv` are required; `classes.csv`, `selected.csv` and `aliases.csv` are optional.
    All missing files and columns are reported together before anything is written. Later loads fall back to this
    import if their source folder has no lists. Returns every record with its `line_no` within its file.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table = warehouse.table("run_parameters")
    table.replace(warehouse.parameter_files.lines)
    lines_df = table.read()
    first_line_ids = dict(lines_df.groupBy("list_name").agg(F.min("line_id")).collect())
    line_no = F.col("line_id") - map_lookup(F.col("list_name"), first_line_ids) + 1
    return lines_df.select("list_name", line_no.alias("line_no"), "entry", "detail")


def import_saved_csv(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    separator: str = ",",
) -> DataFrame:
    """Import a CSV file, or a folder of part files, as a typed table and profile its columns.

    `source_dir` is the file's path. Headers and line endings are detected from the file, and each column's type
    (`integer`, `float` or `text`) is inferred from all rows. Empty fields become null. The table `imports/<file name>`
    is overwritten if it exists. Returns each column's header, type, counts, and mean or total character count.
    """
    csv_source = CsvSource(spark, str(source_dir).rstrip("/"), separator)
    raw_df = csv_source.fields()
    column_mapping = zip(
        raw_df.columns, _deduplicate_column_names(csv_source.header), csv_source.header
    )
    aliased_columns = [
        F.col(column).alias(name, metadata={HEADER_NOTE: header})
        for column, name, header in column_mapping
    ]
    typed_df = cast_to_inferred_types(raw_df, infer_types(raw_df)).select(
        *aliased_columns
    )
    stem = csv_source.path.rpartition("/")[2].removesuffix(".csv")
    table = Table(
        spark,
        f"{Warehouse(spark, source_dir, warehouse_dir).folder}/imports/{stem}",
        typed_df.schema,
    )
    table.replace(typed_df)
    return _profile_table(spark.read.parquet(table.snapshot().path))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, appending the column position to empty or duplicate (case-insensitive) headers."""
    names, seen = [], {""}
    for position, name in enumerate(header, 1):
        while name.lower() in seen:
            name += f"_{position}"
        seen.add(name.lower())
        names.append(name)
    return names


def _profile_table(df: DataFrame) -> DataFrame:
    type_names = {
        spark_type: type_name for type_name, spark_type in SPARK_TYPES.items()
    }
    columns = [
        (i, f.metadata[HEADER_NOTE], type_names[f.dataType.simpleString()])
        for i, f in enumerate(df.schema)
    ]
    columns_df = create_literal_df(
        df.sparkSession,
        columns,
        schema(position=BIGINT, header=STRING, column_type=STRING),
    )
    return columns_df.join(profile_columns(df), "position", "left").select(
        (F.col("position") + 1).alias("column_no"),
        "header",
        "column_type",
        F.zeroifnull("n_values").alias("n_values"),
        F.zeroifnull("n_null").alias("n_null"),
        "mean_value",
        F.when(F.col("column_type") == TEXT, F.zeroifnull("n_chars")).alias("n_chars"),
    )
