"""Time series queries for charts and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import finite_or_null, is_finite
from panelhouse.operators.joins import join_lookup
from panelhouse.sources.warehouse import Warehouse

ASIA_CONTINENT_NO = 4


def facts_for_indicator(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    indicator_code: str = "LIFE.TOTAL",
) -> DataFrame:
    """Return one indicator's facts with their ids and codes for countries in `dim_country`, ordered by `fact_id`."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    countries = warehouse.read("dim_country").select("country_id", "country_code")
    return (
        join_lookup(
            _indicator_facts(warehouse, indicator_code), countries, ["country_id"]
        )
        .select(
            "fact_id",
            "country_id",
            "indicator_id",
            "obs_year",
            "obs_value",
            "country_code",
            "indicator_code",
        )
        .orderBy("fact_id")
    )


def continent_series(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    indicator_code: str = "GDP.GROWTH",
    continent_no: int = ASIA_CONTINENT_NO,
    country_code: str | None = None,
) -> DataFrame:
    """Return one indicator's yearly values for a line chart, ordered by country code, id and year.

    Covers every country in the continent, or only `country_code` if provided. Countries that share a
    code remain separate series, and duplicate values for a year are averaged.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    country_filter = F.col("continent_no") == continent_no
    if country_code is not None:
        country_filter = F.col("country_code") == country_code
    return (
        _indicator_facts(warehouse, indicator_code)
        .filter(F.col("obs_year").isNotNull())
        .groupBy("country_id", "obs_year")
        .agg(F.avg(finite_or_null("obs_value")).alias("obs_value"))
        .join(warehouse.read("dim_country").filter(country_filter), "country_id")
        .select("country_id", "country_code", "country_name", "obs_year", "obs_value")
        .orderBy("country_code", "country_id", "obs_year")
    )


def continent_year_means(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Average each indicator by continent and year, giving equal weight to every country with a value."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return (
        warehouse.read("indicator_facts")
        .filter(F.col("obs_year").isNotNull() & is_finite("obs_value"))
        .groupBy("country_id", "indicator_id", "obs_year")
        .agg(F.avg("obs_value").alias("cell_value"))
        .join(warehouse.read("dim_country"), "country_id")
        .groupBy("continent_no", "indicator_id", "obs_year")
        .agg(F.count("*").alias("n_countries"), F.avg("cell_value").alias("mean_value"))
    )


def indicators_per_country(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the indicator codes stored for each country, including countries with no facts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    series_keys = (
        warehouse.read("indicator_facts")
        .select("country_id", "indicator_id")
        .distinct()
    )
    codes_by_country = (
        warehouse.look_up(series_keys, "dim_indicator", "indicator_id")
        .groupBy("country_id")
        .agg(F.sort_array(F.collect_set("indicator_code")).alias("codes"))
    )
    return (
        warehouse.read("dim_country")
        .join(codes_by_country, "country_id", "left")
        .select(
            "country_id",
            "country_code",
            F.coalesce(F.array_size("codes"), F.lit(0))
            .cast("bigint")
            .alias("n_indicators"),
            F.concat_ws(",", "codes").alias("indicator_codes"),
        )
    )


def _indicator_facts(warehouse: Warehouse, indicator_code: str) -> DataFrame:
    """Read the facts of all indicators with the given code, avoiding a full table scan.

    Snapshots are partitioned by indicator, so the join triggers dynamic partition pruning. Appended and externally
    supplied files are unpartitioned, so they rely on predicate pushdown of the id range to skip row groups.
    """

    def select_matching_ids(indicators: DataFrame) -> DataFrame:
        return indicators.filter(F.col("indicator_code") == indicator_code).select(
            "indicator_id"
        )

    id_range = (
        select_matching_ids(warehouse.read("dim_indicator"))
        .agg(F.min("indicator_id"), F.max("indicator_id"))
        .first()
    )

    def filter_by_indicator(facts: DataFrame) -> DataFrame:
        facts_in_range = facts.filter(F.col("indicator_id").between(*id_range))
        return warehouse.look_up(
            facts_in_range,
            "dim_indicator",
            "indicator_id",
            select_matching_ids,
            "left_semi",
        )

    return (
        warehouse.table("indicator_facts")
        .read(filter_by_indicator)
        .withColumn("indicator_code", F.lit(indicator_code))
    )
