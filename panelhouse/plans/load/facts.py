"""Upsert the cleaned panel into the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import UnresolvedCodesError
from panelhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from panelhouse.operators.joins import min_id_per_key
from panelhouse.operators.merge import (
    Comparison,
    MergeResult,
    differs_beyond_tolerance,
    upsert,
)
from panelhouse.operators.recency import FACT_SERIES_KEYS
from panelhouse.operators.reshape import SeriesPanel
from panelhouse.plans.load.indicators import indicator_ids
from panelhouse.plans.load.panel import (
    RECORD_SCHEMA,
    RECORDS_FILE,
    write_panel_records,
    write_wide_panel,
)
from panelhouse.plans.steps import StepResult, load_step, run_steps, write_merged
from panelhouse.scratch import checkpoint, run_with_metrics
from panelhouse.sources.warehouse import Warehouse

FACT_KEYS = ("country_id", "indicator_id", "obs_year")


def load_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Extract and clean the panel, upsert it into `indicator_facts` and return the table with `change_type`.

    New observations are inserted, changed values are updated and nothing is deleted. Records with an unknown
    country or indicator are quarantined; if `strict`, any such record fails the load before it writes.
    """
    merge_step = merge_facts.using(rules=rules, strict=strict)
    return run_steps(
        Warehouse(spark, source_dir, warehouse_dir),
        write_wide_panel,
        write_panel_records,
        merge_step,
    )


@load_step("load_facts", "indicator_facts", reads=["dim_country", "dim_indicator"])
def merge_facts(
    warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES, strict: bool = False
) -> StepResult:
    panel = SeriesPanel.from_records(
        warehouse.file(RECORDS_FILE).read_by_name(RECORD_SCHEMA)
    )
    incoming_df, metrics = run_with_metrics(
        checkpoint,
        resolve_codes(warehouse, clean(panel, rules).drop("is_imputed")),
        n_read=F.count("*"),
        n_unresolved=F.count(unresolved_reason()),
    )
    if strict and metrics["n_unresolved"]:
        raise UnresolvedCodesError(
            f"{metrics['n_unresolved']} records name an unknown country or indicator."
        )
    warehouse.set_aside("facts", unresolved_rows(incoming_df))
    table = warehouse.table("indicator_facts")
    return write_merged(
        table,
        upsert_facts(table.read(), incoming_df, differs_beyond_tolerance),
        metrics["n_read"],
    )


def resolve_codes(warehouse: Warehouse, observations_df: DataFrame) -> DataFrame:
    """Look up `country_id` and `indicator_id` for each observation; an id is null if its code is unknown.

    Observations are already deduplicated, so a country that is overrepresented in the feed does not skew the join.
    """
    country_ids_df = min_id_per_key(
        warehouse.read("dim_country"), "country_code", "country_id"
    )
    observations_df = warehouse.look_up(
        observations_df, "dim_indicator", "indicator_code", indicator_ids, "left"
    )
    return observations_df.join(country_ids_df, "country_code", "left")


def unresolved_reason() -> Column:
    """Return the rejection reason for a row from `resolve_codes`, or null if both ids were resolved."""
    unknown_country = F.when(F.col("country_id").isNull(), "unknown_country")
    return unknown_country.when(F.col("indicator_id").isNull(), "unknown_indicator")


def unresolved_rows(resolved_df: DataFrame) -> DataFrame:
    """Return the rows from `resolve_codes` that have an unknown code, with their rejection `reason`."""
    checked_df = resolved_df.withColumn("reason", unresolved_reason())
    return checked_df.filter(F.col("reason").isNotNull()).drop(
        "country_id", "indicator_id"
    )


def upsert_facts(
    existing_df: DataFrame,
    resolved_df: DataFrame,
    differs: Comparison,
    last_id: int | None = None,
) -> MergeResult:
    """Upsert the fully resolved rows from `resolve_codes` into the existing facts."""
    return upsert(
        existing_df,
        resolved_df.dropna(subset=["country_id", "indicator_id"]),
        key=FACT_KEYS,
        id_column="fact_id",
        order=["indicator_code", "country_code", "obs_year"],
        update=["obs_value"],
        differs=differs,
        last_id=last_id,
        gather_by=FACT_SERIES_KEYS,
    )
