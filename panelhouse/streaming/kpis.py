"""Streaming job that incrementally updates the annual KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import percent_change
from panelhouse.functions.periods import INCOMPLETE_YEAR
from panelhouse.functions.text import map_lookup
from panelhouse.operators.joins import checkpoint_with_key_filter
from panelhouse.operators.revisions import CELL_KEYS, SERIES_KEYS, get_current_cells
from panelhouse.plans.reports.kpis import KPIS, meets_target
from panelhouse.sources.warehouse import Warehouse
from panelhouse.streaming.feeds import StreamJob

ANNUAL_KPI_NAMES = {
    kpi.indicator_code: kpi.name for kpi in KPIS if kpi.block_years == 1
}


def stream_annual_kpis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each country's senior population, urban population and GDP KPIs as new years and revisions arrive.

    Each KPI compares the two latest complete years with a non-null value. All years are retained, because a
    withdrawn value forces a fallback to an older year, but each batch recomputes only the affected series.
    """
    job = StreamJob(Warehouse(spark, source_dir, warehouse_dir), "annual_kpis")
    feed_df = job.read("observations", without=["footnote"]).filter(
        F.col("indicator_code").isin(*ANNUAL_KPI_NAMES)
    )
    stream_df = get_current_cells(feed_df).filter(F.col("obs_year") != INCOMPLETE_YEAR)
    cell_table = job.table("cells", stream_df.schema, CELL_KEYS)
    kpi_table = job.table(
        "verdicts",
        _compute_series_kpis(cell_table.read()).schema,
        ["country_code", "kpi"],
    )

    def update_kpis(changed_cells_df: DataFrame, _: int) -> None:
        changed_cells_df, key_filter = checkpoint_with_key_filter(
            changed_cells_df, SERIES_KEYS
        )
        cell_table.append(changed_cells_df)
        kpi_table.append(_compute_series_kpis(cell_table.read(key_filter)))

    job.run(stream_df, update_kpis)
    return kpi_table.read().filter(F.col("current_year").isNotNull())


def _compute_series_kpis(cells_df: DataFrame) -> DataFrame:
    """Compute one KPI row per series. `current_year` is null if all values in the series have been withdrawn."""
    non_null_observation = F.when(
        F.col("obs_value").isNotNull(), F.struct("obs_year", "obs_value")
    )
    current = F.get("newest_first", 0)
    previous = F.get("newest_first", 1)
    return (
        cells_df.groupBy(*SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(non_null_observation), asc=False).alias(
                "newest_first"
            )
        )
        .select(
            "country_code",
            map_lookup(F.col("indicator_code"), ANNUAL_KPI_NAMES).alias("kpi"),
            current["obs_year"].alias("current_year"),
            previous["obs_year"].alias("previous_year"),
            percent_change(current["obs_value"], previous["obs_value"]).alias(
                "pct_change"
            ),
        )
        .withColumn("is_met", meets_target(F.col("kpi"), F.col("pct_change")))
    )
