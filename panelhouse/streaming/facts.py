"""Streaming upsert of the observation feed into the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelhouse.functions.periods import INCOMPLETE_YEAR, format_year_label
from panelhouse.operators.joins import (
    checkpoint_with_key_filter,
    repartition_by_key,
    prefilter,
)
from panelhouse.operators.merge import (
    INSERT,
    UPDATE,
    differs_exactly,
    get_max_id,
    has_change_type,
)
from panelhouse.operators.revisions import (
    CELL_KEYS,
    SERIES_KEYS,
    get_current_cells,
    drop_superseded,
)
from panelhouse.plans.load.facts import (
    FACT_KEYS,
    resolve_codes,
    unresolved_rows,
    upsert_facts,
)
from panelhouse.sources.schemas import STRING
from panelhouse.sources.warehouse import Warehouse
from panelhouse.streaming.feeds import StreamJob


def stream_upsert_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised values into `indicator_facts` in micro-batches, without cleaning them.

    Withdrawn values become null, and the incomplete year is excluded. Cells with no matching dimension
    row go to the stream's `unresolved` table. Returns all facts, with `stored_fact_id` set for
    those that existed before the stream's first run.

    Each batch saves the latest release of its cells to Parquet so that later batches can compare in bulk. A state
    store would require a read and a write per cell.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require("observations", "indicator_facts", "dim_country", "dim_indicator")
    job = StreamJob(warehouse, "upsert_facts")
    feed_df = job.read("observations", without=["footnote"])
    cell_fields = get_current_cells(feed_df).schema.fields
    release_schema = StructType([*cell_fields, feed_df.schema["released_at"]])
    fact_table = warehouse.table("indicator_facts")
    unresolved_table = job.table(
        "unresolved",
        StructType([*cell_fields, StructField("reason", STRING)]),
        CELL_KEYS,
    )
    max_id = get_max_id(fact_table.read(), "fact_id")
    initial_max_id = job.starting_point("highest_fact_id", max_id)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal max_id
        cells_df = _get_affected_cells(
            batch_df, job.kept_before("releases", batch_id, release_schema)
        )
        save_releases = partial(job.keep, "releases", batch_id)
        resolved_df, key_filter = checkpoint_with_key_filter(
            resolve_codes(warehouse, cells_df), FACT_KEYS, save_releases, exact=False
        )
        if not (unresolved_df := unresolved_rows(resolved_df)).isEmpty():
            unresolved_table.append(unresolved_df)
        merge_result = upsert_facts(
            fact_table.read(key_filter), resolved_df, differs_exactly, max_id
        )
        if (
            merge_result.n_inserted
            or not merge_result.stored.filter(has_change_type(UPDATE)).isEmpty()
        ):
            fact_table.append(merge_result.rows.filter(has_change_type(INSERT, UPDATE)))
        max_id += merge_result.n_inserted

    job.run(
        feed_df.filter(
            F.col("period_label") != format_year_label(F.lit(INCOMPLETE_YEAR))
        ),
        upsert_batch,
    )
    stored_fact_id = F.when(F.col("fact_id") <= initial_max_id, F.col("fact_id"))
    return (
        fact_table.read().withColumn("stored_fact_id", stored_fact_id).drop("fact_id")
    )


def _get_affected_cells(batch_df: DataFrame, previous_cells_df: DataFrame) -> DataFrame:
    """Return the latest release of each cell in the batch, across this and all previous batches."""
    history_df = previous_cells_df.withColumn(
        "period_label", format_year_label(F.col("obs_year"))
    ).drop("obs_year")
    candidates_df = prefilter(history_df, batch_df.select("country_code").distinct())
    releases_df = batch_df.withColumn("in_batch", F.lit(True)).unionByName(
        candidates_df.withColumn("in_batch", F.lit(False))
    )
    aggregations = {
        "released_at": F.max("released_at"),
        "in_batch": F.bool_or("in_batch"),
    }
    repartitioned_df = repartition_by_key(
        releases_df, "country_code", shrink=drop_superseded
    )
    return (
        get_current_cells(repartitioned_df, **aggregations)
        .filter("in_batch")
        .drop("in_batch")
    )
