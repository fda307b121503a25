"""End-to-end entry points for loading the warehouse and segmenting and labelling countries."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.functions.numbers import finite_or_null, total
from panelhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from panelhouse.plans.load.classes import merge_classes
from panelhouse.plans.load.countries import (
    add_continents,
    merge_countries,
    stage_countries,
)
from panelhouse.plans.load.facts import merge_facts
from panelhouse.plans.load.indicators import (
    add_categories,
    link_categories,
    merge_indicators,
)
from panelhouse.plans.load.panel import write_panel_records, write_wide_panel
from panelhouse.plans.load.parameters import ParameterListCheck, write_parameter_files
from panelhouse.plans.reports.audit import get_latest_entries
from panelhouse.plans.runs.archive import archive_files
from panelhouse.plans.runs.execution import Run, Stage
from panelhouse.plans.segments.features import write_ml_extract
from panelhouse.plans.segments.labels import (
    add_listed_names,
    label_published_selection,
    label_selected_segment,
    require_profitable_class_id,
)
from panelhouse.plans.segments.model import N_SEGMENTS, SEED
from panelhouse.plans.segments.publish import cluster_countries
from panelhouse.plans.steps import clear_open_run, require_inputs, run_steps
from panelhouse.sources import schemas
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, BOOLEAN, STRING, schema
from panelhouse.sources.tables import APPEND
from panelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Upstream dependencies of the fact load: the dimensions and the staged records.
PREPARATION_STAGE: Stage = (
    (write_wide_panel, write_panel_records),
    (add_continents, merge_classes, stage_countries, merge_countries),
    (add_categories, merge_indicators, link_categories),
    (write_parameter_files,),
)

# Possible row rejection reasons for each load step.
REJECTION_REASONS = {
    "classes": ("bad_code", "missing_description", "description_too_long"),
    "countries": ("missing_field", "field_too_long"),
    "indicators": (
        "code_too_long",
        "not_in_catalog",
        "missing_description",
        "description_too_long",
    ),
    "facts": ("unknown_country", "unknown_indicator"),
}

LOADED_TABLES = tuple(
    step.target_table
    for chain in (*PREPARATION_STAGE, [merge_facts])
    for step in chain
    if step.target_table
)


def warehouse_load_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Incrementally load all dimensions and facts, and report the number of rows changed in each table.

    An interrupted load resumes under its original run number, unless `resume` is false or the inputs, rules
    or warehouse have changed since. The load is idempotent for the same input.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_no = run_full_load(warehouse, rules, strict, resume)
    audit_entries = warehouse.read("audit_log").filter(F.col("run_no") == run_no)
    tagged_dfs = (
        warehouse.read(name).select(F.lit(name).alias("target_table"))
        for name in LOADED_TABLES
    )
    row_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("target_table")
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        audit_entries.filter(F.col("target_table").isin(*LOADED_TABLES))
        .groupBy("target_table", "run_no")
        .agg(total("rows_inserted"), total("rows_updated"), total("rows_deleted"))
        .join(row_counts, "target_table", "left")
        .fillna({"rows_after": 0})
    )


def load_rejections(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the warehouse and count this run's rejected rows by step and reason, including zero counts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_no = run_full_load(warehouse, rules)
    zero_rows = [
        (f"load_{name}", reason, 0)
        for name, reasons in REJECTION_REASONS.items()
        for reason in reasons
    ]
    zero_counts = create_literal_df(
        spark, zero_rows, schema(step_name=STRING, reason=STRING, n_rows=BIGINT)
    )
    rejected_dfs = (
        warehouse.rejected(name)
        .filter(F.col("run_no") == run_no)
        .select("step_name", "reason", F.lit(1))
        for name in REJECTION_REASONS
    )
    rejections = reduce(DataFrame.union, rejected_dfs, zero_counts).withColumn(
        "run_no", F.lit(run_no).cast("bigint")
    )
    return rejections.groupBy("step_name", "reason", "run_no").agg(total("n_rows"))


def resume_load_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate an interrupted load: stop after writing the dimensions, then resume from persisted state only.

    This exercises failure recovery and produces the same tables as an uninterrupted load.
    Returns each indicator's fact count, id range and mean value, for comparing two warehouses.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    _open_load_run(warehouse, rules).perform(PREPARATION_STAGE)
    run_full_load(Warehouse(spark, source_dir, warehouse.folder), rules)
    return (
        warehouse.read("indicator_facts")
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("country_id").alias("n_countries"),
            F.min("fact_id").alias("first_fact_id"),
            F.max("fact_id").alias("last_fact_id"),
            F.avg(finite_or_null("obs_value")).alias("mean_value"),
        )
    )


def rebuild_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Truncate every warehouse table, including the audit log, and reload with all ids restarting at 1.

    The segment tables are also truncated because they reference the old ids. Returns the new facts with
    their country and indicator codes.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require(*schemas.LOAD_INPUTS)
    ParameterListCheck(warehouse).require()
    clear_open_run(warehouse)
    run_concurrently(
        spark,
        lambda name: warehouse.table(name).truncate(),
        schemas.TABLE_SCHEMAS.keys() - schemas.INPUT_SCHEMAS.keys(),
    )
    run_full_load(warehouse, rules)
    return (
        warehouse.look_up(
            warehouse.read("indicator_facts"), "dim_indicator", "indicator_id"
        )
        .join(warehouse.read("dim_country"), "country_id")
        .select(
            "fact_id",
            "country_id",
            "country_code",
            "indicator_id",
            "indicator_code",
            "obs_year",
            "obs_value",
        )
    )


def segmentation_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    seed: int = SEED,
    segment: int | None = None,
    reset: bool = False,
) -> DataFrame:
    """Export the stored facts, cluster the countries, publish the envelope and label the selected countries.

    The model is refitted, and the top-ranked segment is selected unless `segment` overrides it.
    Returns every stored country with its segment and its class before and after. Existing labels are cleared
    only if `reset` is true.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cluster_step = cluster_countries.using(k=k, seed=seed, segment=segment)
    steps = write_ml_extract, cluster_step, label_selected_segment.using(reset=reset)
    require_inputs(warehouse, *steps)
    require_profitable_class_id(warehouse)
    run_steps(warehouse, *steps)
    return _labelled_segments(warehouse)


def reviewed_relabel_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    reset: bool = True,
) -> DataFrame:
    """Segment the countries, add the analysts' `selected` list to the published file, and label from that file.

    Returns every stored country with its segment, its selection source and its class before and after.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require(
        "run_parameters", *cluster_countries.reads, *label_published_selection.reads
    )
    require_profitable_class_id(warehouse)
    segments = cluster_countries.run(warehouse)
    add_listed_names(warehouse)
    labelled = label_published_selection.using(reset=reset).run(warehouse)
    return segments.join(
        labelled.select("country_id", "is_added", "class_id"), "country_id"
    )


def full_refresh_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    resume: bool = True,
    run_date: date | None = None,
) -> DataFrame:
    """Load the warehouse, segment and label the countries, archive the files and export the latest audit entries.

    All steps share one run number. The archive is stamped with `run_date`, which defaults to today. Returns
    every country with its fact count, its segment and its class before and after labelling.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run = Run.open(warehouse, f"full refresh by {rules}", resume)
    _run_load_stages(run, rules, strict)
    archive_step = archive_files.using(run_date=run_date or date.today())
    run.perform(
        [[write_ml_extract, cluster_countries, label_selected_segment, archive_step]]
    )
    run.close()

    audit_tail_file = warehouse.file("audit_tail")
    audit_tail_file.write(get_latest_entries(warehouse.read("audit_log")))
    logger.info(
        "Run %d is complete. Its audit rows are in %s.",
        run.run_no,
        audit_tail_file.path,
    )

    fact_counts = (
        warehouse.read("indicator_facts")
        .groupBy("country_id")
        .agg(F.count("*").alias("n_facts"))
    )
    return (
        _labelled_segments(warehouse)
        .join(fact_counts, "country_id", "left")
        .join(
            warehouse.read("dim_country").select("country_id", "country_code"),
            "country_id",
        )
        .fillna({"n_facts": 0})
        .select(
            "country_id",
            "country_code",
            "class_before",
            "n_facts",
            "cluster_no",
            "is_selected",
            "class_id",
        )
    )


def compact_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact each table with appended folders into one snapshot, reducing file listing and joins on read.

    The data is unchanged. Run this periodically between loads. Returns each table's folder count before compaction.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    live_writes = {
        name: warehouse.table(name).live_writes() for name in schemas.TABLE_SCHEMAS
    }
    fragmented_tables = [
        name
        for name, writes in live_writes.items()
        if any(write.kind == APPEND for write in writes)
    ]
    warehouse.require(*fragmented_tables)
    run_concurrently(
        spark,
        lambda name: warehouse.table(name).replace(warehouse.read(name)),
        fragmented_tables,
    )
    report_rows = [
        (name, len(writes), name in fragmented_tables)
        for name, writes in live_writes.items()
    ]
    return create_literal_df(
        spark,
        report_rows,
        schema(table_name=STRING, n_folders=BIGINT, was_compacted=BOOLEAN),
    )


def run_full_load(
    warehouse: Warehouse,
    rules: CleaningRules,
    strict: bool = False,
    resume: bool = True,
) -> int:
    """Execute or resume a load run and return its run number."""
    run = _open_load_run(warehouse, rules, resume)
    _run_load_stages(run, rules, strict)
    run.close()
    return run.run_no


def _open_load_run(
    warehouse: Warehouse, rules: CleaningRules, resume: bool = True
) -> Run:
    return Run.open(warehouse, f"load by {rules}", resume)


def _run_load_stages(run: Run, rules: CleaningRules, strict: bool) -> None:
    run.perform(PREPARATION_STAGE, [[merge_facts.using(rules=rules, strict=strict)]])


def _labelled_segments(warehouse: Warehouse) -> DataFrame:
    country_classes = warehouse.read("dim_country").select("country_id", "class_id")
    return warehouse.read("country_segments").join(country_classes, "country_id")
