"""Load the indicator and category dimensions and the bridge table that links them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.functions.numbers import parse_digits
from panelhouse.operators.joins import min_id_per_key
from panelhouse.operators.merge import (
    DELETE,
    INSERT,
    insert_missing,
    has_change_type,
    sync_links,
    upsert,
)
from panelhouse.operators.validation import split_by_validity
from panelhouse.plans.load.parameters import read_listed_codes
from panelhouse.plans.steps import (
    StepResult,
    append_inserts,
    load_step,
    require_inputs,
    quarantine_invalid_rows,
    write_merged,
)
from panelhouse.scratch import checkpoint, checkpoint_and_count, run_with_metrics
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.schemas import INDICATOR_MAX_LENGTHS, TOPIC_MAX_LENGTHS
from panelhouse.sources.warehouse import Warehouse

# The source's official topics are numbered from 1 to this value.
MAX_TOPIC_NO = 21

_CATALOG_INPUTS = ("run_parameters", "indicator_catalog")


def load_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the listed indicators' topics into `dim_category` and return the table with `change_type`.

    Categories are matched by name, and a name shared by several topics gets the lowest topic number.
    Existing categories are never updated, because some were created manually.
    """
    return add_categories.run(Warehouse(spark, source_dir, warehouse_dir))


def load_indicators(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the listed indicators into `dim_indicator` and return the table with `change_type`.

    Descriptions come from the catalog, and new ids are assigned in list order. Codes with a missing or overlong
    description are quarantined. If existing rows share a code, only the one with the lowest id is updated.
    """
    return merge_indicators.run(Warehouse(spark, source_dir, warehouse_dir))


def sync_indicator_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both dimensions, then sync the listed indicators' category links with their topics.

    Returns every existing or desired link with its `change_type`. Links of unlisted indicators are left
    unchanged.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    require_inputs(warehouse, add_categories, merge_indicators, link_categories)
    run_concurrently(
        spark, lambda step: step.run(warehouse), [add_categories, merge_indicators]
    )
    return link_categories.run(warehouse)


@load_step("load_categories", "dim_category", reads=_CATALOG_INPUTS)
def add_categories(warehouse: Warehouse) -> StepResult:
    valid_df, _ = split_by_validity(_listed_topics(warehouse), TOPIC_MAX_LENGTHS)
    topics_by_name = valid_df.groupBy(F.col("topic_name").alias("category_name"))
    incoming_df, n_read = checkpoint_and_count(
        topics_by_name.agg(F.min("topic_no").alias("topic_no"))
    )
    table = warehouse.table("dim_category")
    merge_result = insert_missing(
        table.read(),
        incoming_df,
        key=["category_name"],
        id_column="category_id",
        order=["topic_no", "category_name"],
    )
    return append_inserts(table, merge_result, n_read)


@load_step("load_indicators", "dim_indicator", reads=_CATALOG_INPUTS)
def merge_indicators(warehouse: Warehouse) -> StepResult:
    descriptions_df = (
        warehouse.read("indicator_catalog")
        .select("indicator_code", "description")
        .distinct()
    )
    descriptions_df = descriptions_df.withColumn("in_catalog", F.lit(True))
    incoming_df = _listed_indicators(warehouse).join(
        descriptions_df, "indicator_code", "left"
    )
    reason = (
        F.when(
            F.length("indicator_code") > INDICATOR_MAX_LENGTHS["indicator_code"],
            "code_too_long",
        )
        .when(F.col("in_catalog").isNull(), "not_in_catalog")
        .when(F.col("description").isNull(), "missing_description")
        .otherwise("description_too_long")
    )
    valid_df, n_read = quarantine_invalid_rows(
        warehouse, "indicators", incoming_df, INDICATOR_MAX_LENGTHS, reason
    )
    table = warehouse.table("dim_indicator")
    existing_df = table.read()
    merge_result = upsert(
        existing_df,
        valid_df.join(indicator_ids(existing_df), "indicator_code", "left"),
        key=["indicator_id"],
        id_column="indicator_id",
        order=["first_line_id"],
        update=["description"],
    )
    return write_merged(table, merge_result, n_read)


@load_step(
    "load_indicators",
    "indicator_category",
    reads=[*_CATALOG_INPUTS, "dim_indicator", "dim_category"],
)
def link_categories(warehouse: Warehouse) -> StepResult:
    indicator_ids_df = indicator_ids(warehouse.read("dim_indicator"))
    in_scope_df = indicator_ids_df.join(
        _listed_indicators(warehouse), "indicator_code", "left_semi"
    )
    desired_links_df = (
        _explode_topics(warehouse.read("indicator_catalog"))
        .join(in_scope_df, "indicator_code")
        .join(warehouse.read("dim_category"), "topic_no")
        .select("indicator_id", "category_id")
    )
    table = warehouse.table("indicator_category")
    links_df, counts = run_with_metrics(
        checkpoint,
        sync_links(table.read(), desired_links_df, in_scope_df.select("indicator_id")),
        read=F.count("*"),
        inserted=F.count_if(has_change_type(INSERT)),
        deleted=F.count_if(has_change_type(DELETE)),
    )
    return StepResult(
        links_df,
        RowCounts(**counts),
        lambda: table.replace(links_df.filter(~has_change_type(DELETE))),
    )


def indicator_ids(indicators: DataFrame) -> DataFrame:
    """Return the lowest `indicator_id` for each `indicator_code`."""
    return min_id_per_key(indicators, "indicator_code", "indicator_id")


def _listed_indicators(warehouse: Warehouse) -> DataFrame:
    return read_listed_codes(warehouse, "indicators", "indicator_code")


def _listed_topics(warehouse: Warehouse) -> DataFrame:
    catalog_df = warehouse.read("indicator_catalog")
    return _explode_topics(
        catalog_df.join(_listed_indicators(warehouse), "indicator_code", "left_semi")
    )


def _explode_topics(catalog_df: DataFrame) -> DataFrame:
    return (
        catalog_df.select("indicator_code", F.inline("topics"))
        .withColumn("topic_no", parse_digits(F.col("topic_id"), 2))
        .filter(F.col("topic_no").between(1, MAX_TOPIC_NO))
    )
