"""Dashboard views over the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.continents import english_name, is_continent
from panelhouse.functions.numbers import FLOAT_TOLERANCE
from panelhouse.operators.recency import (
    FACT_SERIES_KEYS,
    compare_periods,
    get_latest_facts,
)
from panelhouse.plans.reports.views import PERIOD_YEARS, register_views
from panelhouse.sources.warehouse import Warehouse

_CATEGORY_LOOKUPS = ("dim_indicator", "indicator_category", "dim_category")

_TREND_OVERVIEW = """
    WITH series AS (
        SELECT country_id, indicator_id, category_name, count(*) AS n_facts
        FROM facts_by_category
        GROUP BY country_id, indicator_id, category_name
    ),
    countries AS (
        SELECT country_id, category_name,
               sum(n_facts) AS n_facts,
               count(*) AS n_series,
               count_if(current_value > previous_value) AS n_rising,
               count_if(current_mean - previous_mean > :noise * abs(previous_mean)) AS n_rising_blocks
        FROM series
        JOIN latest_vs_previous USING (country_id, indicator_id)
        JOIN five_year_blocks USING (country_id, indicator_id)
        GROUP BY country_id, category_name
    )
    SELECT continent, class_name, category_name,
           sum(n_facts) AS n_facts,
           sum(n_series) AS n_series,
           count(*) AS n_countries,
           sum(n_rising) AS n_rising,
           sum(n_rising_blocks) AS n_rising_blocks
    FROM countries JOIN country_profiles USING (country_id)
    GROUP BY continent, class_name, category_name
"""


def latest_vs_previous(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each series' latest value with its previous value.

    The previous value comes from the preceding stored row, regardless of gaps between years. Nulls
    are preserved rather than forward-filled.
    """
    return _latest_vs_previous(Warehouse(spark, source_dir, warehouse_dir))


def five_year_blocks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the mean of each series' latest five rows with the mean of the preceding five.

    A partial period uses the available rows. Nulls count toward the five rows but are excluded from the mean.
    """
    return _compare_series(Warehouse(spark, source_dir, warehouse_dir))


def country_profiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each country with its English continent name and class, excluding countries missing either."""
    return _country_profiles(Warehouse(spark, source_dir, warehouse_dir))


def facts_by_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join facts to categories, returning one row per fact and matching `indicator_category` row."""
    return _facts_by_category(Warehouse(spark, source_dir, warehouse_dir))


def class_distribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the countries in each profitability class, omitting empty classes."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    counts = (
        warehouse.read("dim_country")
        .groupBy("class_id")
        .agg(F.count("*").alias("n_countries"))
    )
    return _class_names(warehouse.read("dim_class")).join(counts, "class_id")


def dashboard_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the four SQL views and query them to count the series that are trending upward.

    Returns one row per continent, class and category. The views reflect all subsequent writes in this session.
    """
    register_views(Warehouse(spark, source_dir, warehouse_dir))
    return spark.sql(_TREND_OVERVIEW, {"noise": FLOAT_TOLERANCE})


def _latest_vs_previous(warehouse: Warehouse) -> DataFrame:
    return _compare_series(warehouse, block_size=1).select(
        *FACT_SERIES_KEYS,
        "indicator_name",
        F.col("current_end").alias("current_year"),
        F.col("current_mean").alias("current_value"),
        F.col("previous_end").alias("previous_year"),
        F.col("previous_mean").alias("previous_value"),
    )


def _compare_series(warehouse: Warehouse, block_size: int = PERIOD_YEARS) -> DataFrame:
    period_stats = compare_periods(
        get_latest_facts(warehouse.read("indicator_facts"), 2 * block_size), block_size
    )
    metric_columns = [
        name for name in period_stats.columns if name not in FACT_SERIES_KEYS
    ]
    enriched_stats = warehouse.look_up(
        period_stats, "dim_indicator", "indicator_id", _indicator_names
    )
    return enriched_stats.select(*FACT_SERIES_KEYS, "indicator_name", *metric_columns)


def _country_profiles(warehouse: Warehouse) -> DataFrame:
    countries_with_continent = warehouse.read("dim_country").filter(
        is_continent(F.col("continent_no"))
    )
    return (
        warehouse.look_up(
            countries_with_continent, "dim_class", "class_id", _class_names
        )
        .withColumn("continent", english_name(F.col("continent_no")))
        .select(
            "country_id",
            "country_name",
            "country_code",
            "region_code",
            "continent",
            "class_name",
        )
    )


def _facts_by_category(warehouse: Warehouse) -> DataFrame:
    warehouse.measure(*_CATEGORY_LOOKUPS)
    facts = warehouse.look_up(
        warehouse.read("indicator_facts"),
        "dim_indicator",
        "indicator_id",
        _indicator_names,
    )
    facts_with_category_id = warehouse.look_up(
        facts, "indicator_category", "indicator_id"
    )
    return warehouse.look_up(
        facts_with_category_id, "dim_category", "category_id"
    ).select(
        "country_id",
        "obs_year",
        "obs_value",
        "indicator_id",
        "indicator_name",
        "category_name",
    )


def _indicator_names(indicators: DataFrame) -> DataFrame:
    return indicators.select(
        "indicator_id", F.col("description").alias("indicator_name")
    )


def _class_names(classes: DataFrame) -> DataFrame:
    return classes.select("class_id", F.col("description").alias("class_name"))
