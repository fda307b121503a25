"""Definitions of the five market launch KPIs, and reports that score countries against them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import (
    FLOAT_TOLERANCE,
    round_for_comparison,
    percent_change,
)
from panelhouse.functions.text import map_lookup
from panelhouse.operators.joins import find_ids
from panelhouse.operators.quantiles import exact_quantiles
from panelhouse.operators.recency import compare_periods, get_latest_facts
from panelhouse.plans.load.classes import PROFITABLE_CLASS
from panelhouse.plans.reports.dashboard import PERIOD_YEARS, country_profiles
from panelhouse.scratch import checkpoint, run_with_metrics
from panelhouse.sources.warehouse import Warehouse


class Kpi(NamedTuple):
    """A target for an indicator's period-over-period percent change."""

    name: str
    indicator_code: str
    block_years: int
    target: float
    is_ceiling: bool = False


KPIS = (
    Kpi("life_expectancy", "LIFE.TOTAL", PERIOD_YEARS, 0.1),
    Kpi("senior_population", "POP.SENIOR", 1, 1.0),
    Kpi("urban_population", "POP.URBAN", 1, 2.0),
    Kpi("gdp", "GDP.PC", 1, 0.25),
    Kpi("inflation", "INFL.CONSUMER", PERIOD_YEARS, 0.0, is_ceiling=True),
)


def kpi_scorecard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every country on each launch KPI for which it has a series.

    `pct_change` and `is_met` are null if either value is missing or the previous value is 0.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    codes = [kpi.indicator_code for kpi in KPIS]
    ids_by_code = find_ids(
        warehouse.read("dim_indicator"), "indicator_code", "indicator_id", codes
    )
    kpis_by_id = {
        ids_by_code[kpi.indicator_code]: kpi
        for kpi in KPIS
        if kpi.indicator_code in ids_by_code
    }

    indicator_id = F.col("indicator_id")
    facts = warehouse.read("indicator_facts").filter(indicator_id.isin(*kpis_by_id))
    period_years = map_lookup(
        indicator_id, {key: kpi.block_years for key, kpi in kpis_by_id.items()}
    ).cast("int")
    kpi_name = map_lookup(
        indicator_id, {key: kpi.name for key, kpi in kpis_by_id.items()}
    ).cast("string")
    pct_change = percent_change(F.col("current_mean"), F.col("previous_mean"))
    return (
        compare_periods(get_latest_facts(facts, 2 * PERIOD_YEARS), period_years)
        .select(
            "country_id",
            kpi_name.alias("kpi"),
            F.col("current_mean").alias("current_value"),
            F.col("previous_mean").alias("previous_value"),
            F.when(F.abs(pct_change) < FLOAT_TOLERANCE, 0.0)
            .otherwise(pct_change)
            .alias("pct_change"),
        )
        .withColumn("is_met", meets_target(F.col("kpi"), F.col("pct_change")))
    )


def kpi_by_continent(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how often each KPI is met per continent and class, with the exact median percent change."""
    group_keys = ["continent", "class_name", "kpi"]
    scores = kpi_scorecard(spark, source_dir, warehouse_dir)
    enriched_scores = scores.join(
        country_profiles(spark, source_dir, warehouse_dir), "country_id"
    )
    enriched_scores = checkpoint(
        enriched_scores.select(*group_keys, "pct_change", "is_met")
    )
    is_met = F.col("is_met")
    kpi_stats = enriched_scores.groupBy(*group_keys).agg(
        F.count_if(is_met).alias("n_met"),
        F.count_if(~is_met).alias("n_missed"),
        F.count_if(is_met.isNull()).alias("n_unknown"),
        F.avg(is_met.cast("double")).alias("met_share"),
    )
    return kpi_stats.join(
        exact_quantiles(
            enriched_scores, group_keys, "pct_change", {"median_change": 0.5}
        ),
        group_keys,
        "left",
    )


def launch_shortlist(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the countries labelled profitable by the number of KPIs they meet. Ties share a rank."""
    met_kpi_names = F.array_sort(F.collect_list(F.when(F.col("is_met"), F.col("kpi"))))
    scores = (
        kpi_scorecard(spark, source_dir, warehouse_dir)
        .groupBy("country_id")
        .agg(
            F.count_if("is_met").alias("n_met"),
            F.count("is_met").alias("n_scored"),
            F.array_join(met_kpi_names, ",").alias("met_kpis"),
        )
    )
    shortlist = (
        country_profiles(spark, source_dir, warehouse_dir)
        .filter(F.col("class_name") == PROFITABLE_CLASS)
        .select("country_id", "country_code", "country_name", "continent")
        .join(scores, "country_id", "left")
        .fillna({"n_met": 0, "n_scored": 0, "met_kpis": ""})
    )
    # With only six possible scores, ranks can be computed by counting higher-scoring countries, without a global sort.
    higher_score_counts = F.array(
        *(F.count_if(F.col("n_met") > n_met) for n_met in range(len(KPIS) + 1))
    )
    shortlist, metrics = run_with_metrics(
        checkpoint, shortlist, n_better=higher_score_counts
    )
    rank = (
        map_lookup(F.col("n_met"), dict(enumerate(metrics["n_better"]))).cast("bigint")
        + 1
    )
    return shortlist.withColumn("launch_rank", rank).orderBy(
        "launch_rank", "country_code"
    )


def meets_target(kpi_name: Column, pct_change: Column) -> Column:
    """Return whether `pct_change` meets the named KPI's target, or null if `pct_change` is null."""
    rounded_change = round_for_comparison(pct_change)
    target = map_lookup(kpi_name, {kpi.name: kpi.target for kpi in KPIS})
    is_ceiling = kpi_name.isin(*(kpi.name for kpi in KPIS if kpi.is_ceiling))
    return F.when(is_ceiling, rounded_change <= target).otherwise(
        rounded_change >= target
    )
