"""Load the continent and country dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import MissingInputError
from panelhouse.functions.continents import CONTINENTS, continent_number
from panelhouse.functions.text import short_name
from panelhouse.operators.merge import insert_missing, upsert
from panelhouse.operators.validation import is_missing
from panelhouse.plans.load.classes import UNASSIGNED_CLASS, find_class_id
from panelhouse.plans.load.parameters import read_listed_codes
from panelhouse.plans.steps import (
    StepResult,
    append_inserts,
    load_step,
    run_steps,
    quarantine_invalid_rows,
    write_merged,
)
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import (
    BIGINT,
    COUNTRY_MAX_LENGTHS,
    DOUBLE,
    STRING,
    schema,
)
from panelhouse.sources.warehouse import Warehouse

STAGE_FILE = "country_stage"
STAGE_SCHEMA = schema(
    country_code=STRING,
    continent_no=BIGINT,
    country_name=STRING,
    region_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    capital=STRING,
)


def load_continents(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing continents into `dim_continent` and return each continent with its country count.

    The load runs twice so that the audit log shows it is idempotent: the second pass inserts nothing.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require("dim_country", *add_continents.reads)
    run_steps(warehouse, add_continents, add_continents)
    counts_df = (
        warehouse.read("dim_country")
        .groupBy("continent_no")
        .agg(F.count("*").alias("n_countries"))
    )
    return (
        warehouse.read("dim_continent")
        .join(counts_df, "continent_no", "left")
        .fillna({"n_countries": 0})
    )


def extract_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the listed countries from the catalog to a staging file, adding a short name and a continent number.

    Returns the rows read back from the file. Incomplete rows are staged too; the load step validates them.
    """
    return stage_countries.run(Warehouse(spark, source_dir, warehouse_dir))


def load_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the listed countries, upsert them into `dim_country` and return the table with `change_type`.

    Existing countries keep their id and class when their attributes change, and new countries get the
    unassigned class. Rows with a missing or overlong field are quarantined.
    """
    return run_steps(
        Warehouse(spark, source_dir, warehouse_dir), stage_countries, merge_countries
    )


@load_step("load_continents", "dim_continent")
def add_continents(warehouse: Warehouse) -> StepResult:
    table = warehouse.table("dim_continent")
    incoming_df = create_literal_df(warehouse.spark, CONTINENTS, table.schema)
    merge_result = insert_missing(
        table.read(),
        incoming_df,
        key=["continent_es"],
        id_column="continent_no",
        order=["continent_no"],
    )
    return append_inserts(table, merge_result, len(CONTINENTS))


@load_step("extract_countries", reads=["run_parameters", "country_catalog"])
def stage_countries(warehouse: Warehouse) -> StepResult:
    listed_codes_df = read_listed_codes(warehouse, "countries", "country_code")
    staged_df = (
        warehouse.read("country_catalog")
        .distinct()
        .join(listed_codes_df, "country_code", "left_semi")
        .withColumn("continent_no", continent_number(F.col("continent")))
        .withColumn("country_name", short_name("full_name"))
    )
    stage_file = warehouse.file(STAGE_FILE)
    n_rows = stage_file.write(staged_df.select(*STAGE_SCHEMA.names))
    return StepResult(stage_file.read(STAGE_SCHEMA), RowCounts(n_rows))


@load_step("load_countries", "dim_country", reads=["dim_class"])
def merge_countries(warehouse: Warehouse) -> StepResult:
    staged_df = warehouse.file(STAGE_FILE).read(STAGE_SCHEMA)
    has_missing_field = F.greatest(
        *(is_missing(staged_df, name) for name in staged_df.columns)
    )
    reason = F.when(has_missing_field, "missing_field").otherwise("field_too_long")
    valid_df, n_read = quarantine_invalid_rows(
        warehouse,
        "countries",
        staged_df,
        dict.fromkeys(staged_df.columns) | COUNTRY_MAX_LENGTHS,
        reason,
    )
    unassigned_id = find_class_id(warehouse, UNASSIGNED_CLASS)
    table = warehouse.table("dim_country")
    merge_result = upsert(
        table.read(),
        valid_df.withColumn("class_id", F.lit(unassigned_id).cast("bigint")),
        key=["country_code"],
        id_column="country_id",
        order=["country_code"],
        update=["continent_no", *COUNTRY_MAX_LENGTHS],
    )
    if merge_result.n_inserted and unassigned_id is None:
        raise MissingInputError(
            f"New countries need the class '{UNASSIGNED_CLASS}', which dim_class lacks."
        )
    return write_merged(table, merge_result, n_read)
