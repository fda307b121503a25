"""Exploratory analysis of the prepared spreadsheets: outliers, rankings, continent trends and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import round_for_comparison
from panelhouse.operators.distributions import DEFAULT_BINS, describe, histogram
from panelhouse.operators.ranking import top_k_per_key
from panelhouse.plans.sheets.prepared import (
    ALL_RECIPES,
    COUNTRY_YEAR_KEYS,
    ECONOMY_AND_POPULATION,
    GDP,
    build_country_year_table,
    get_measure_columns,
    with_continent,
)
from panelhouse.scratch import checkpoint
from panelhouse.sources.warehouse import Warehouse

RECENT_YEARS = (2018, 2022)
RANKING_MEASURES = ("gdp_growth", "pop_growth", "pop_senior", "pop_urban")


def extreme_gdp_years(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_growth: float = 20.0,
    max_level: float = 70_000.0,
) -> DataFrame:
    """Return country-years whose GDP growth or GDP per capita exceeds its outlier threshold, with a flag for each."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    flags = {
        "high_growth": F.col("gdp_growth") > max_growth,
        "high_level": F.col("gdp_pc") > max_level,
    }
    flagged = with_continent(
        warehouse, build_country_year_table(warehouse, [GDP])
    ).withColumns(flags)
    return flagged.filter(F.col("high_growth") | F.col("high_level")).fillna(False)


def top_countries_recent(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    n_countries: int = 10,
) -> DataFrame:
    """Rank the top countries by mean GDP growth, population growth, senior and urban population in `RECENT_YEARS`."""
    recipes = [recipe.only(RANKING_MEASURES) for recipe in ECONOMY_AND_POPULATION]
    means = (
        build_country_year_table(Warehouse(spark, source_dir, warehouse_dir), recipes)
        .filter(F.col("obs_year").between(*RECENT_YEARS))
        .groupBy("country_code")
        .agg(*(F.avg(measure).alias(measure) for measure in RANKING_MEASURES))
        .unpivot("country_code", list(RANKING_MEASURES), "measure", "mean_value")
    )
    return top_countries(means, ["measure"], n_countries)


def sheet_continent_means(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Average each economic and population measure by continent and year.

    Means are unweighted and ignore nulls. Countries without a continent in the catalog are excluded.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    means = (
        F.avg(measure).alias(measure)
        for measure in get_measure_columns(ECONOMY_AND_POPULATION)
    )
    return (
        with_continent(
            warehouse, build_country_year_table(warehouse, ECONOMY_AND_POPULATION)
        )
        .filter(F.col("continent").isNotNull())
        .groupBy("continent", "obs_year")
        .agg(F.count("*").alias("n_countries"), *means)
    )


def prepared_sheet_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each prepared measure over all countries and years, to check its range."""
    values = _prepared_values(Warehouse(spark, source_dir, warehouse_dir))
    return describe(values, ["measure"], "obs_value").drop("n_null")


def prepared_sheet_histograms(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of each prepared measure over all country-years."""
    return histogram(
        _prepared_values(Warehouse(spark, source_dir, warehouse_dir)),
        ["measure"],
        "obs_value",
        bins,
    )


def top_countries(means: DataFrame, keys: Sequence[str], n_countries: int) -> DataFrame:
    """Return the top `n_countries` per group by non-null `mean_value`, breaking ties by country code."""
    order = [round_for_comparison("mean_value").desc(), "country_code"]
    ranked = top_k_per_key(
        means.filter(F.col("mean_value").isNotNull()), keys, order, n_countries
    )
    return ranked.select(*keys, "rank_no", "country_code", "mean_value")


def _prepared_values(warehouse: Warehouse) -> DataFrame:
    table = checkpoint(build_country_year_table(warehouse, ALL_RECIPES))
    return table.unpivot(
        list(COUNTRY_YEAR_KEYS),
        get_measure_columns(ALL_RECIPES),
        "measure",
        "obs_value",
    ).dropna()
