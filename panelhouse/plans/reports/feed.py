"""Profiling and data quality reports on the raw source data, before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import estimate_distinct, is_finite
from panelhouse.functions.text import safe_folder_name, short_name
from panelhouse.operators.quantiles import QUARTILES
from panelhouse.operators.ranking import value_counts
from panelhouse.operators.revisions import get_current_cells, yearly_observations
from panelhouse.operators.validation import find_orphan_keys, violation_counts
from panelhouse.sources.schemas import (
    COUNTRY_MAX_LENGTHS,
    INDICATOR_MAX_LENGTHS,
    TOPIC_MAX_LENGTHS,
)
from panelhouse.sources.warehouse import Warehouse

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

WRITERS_PER_INDICATOR = 8


def current_observations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to the latest revision per country, indicator and year, and count distinct versions."""
    observations = Warehouse(spark, source_dir, warehouse_dir).read("observations")
    return get_current_cells(observations, n_versions=F.count_distinct("obs_id"))


def orphan_codes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the feed's country and indicator codes that have no matching dimension row, including nulls."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def find_orphans(dimension: str) -> DataFrame:
        key = f"{dimension}_code"
        aggregations = (
            F.count("*").alias("n_rows"),
            F.min("obs_id").alias("first_obs_id"),
        )
        orphans = find_orphan_keys(
            warehouse.read("observations"),
            warehouse.read(f"dim_{dimension}"),
            key,
            *aggregations,
        )
        return orphans.select(
            F.lit(dimension).alias("code_kind"),
            F.col(key).alias("code"),
            "n_rows",
            "first_obs_id",
        )

    return find_orphans("country").union(find_orphans("indicator"))


def schema_violations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the catalog values that violate the warehouse's required-field and length constraints."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    countries = warehouse.read("country_catalog").withColumn(
        "country_name", short_name("full_name")
    )
    indicators = warehouse.read("indicator_catalog")
    country_violations = violation_counts(
        countries, COUNTRY_MAX_LENGTHS | {"continent": None}
    )
    indicator_violations = violation_counts(indicators, INDICATOR_MAX_LENGTHS).union(
        violation_counts(indicators.select(F.inline("topics")), TOPIC_MAX_LENGTHS)
    )
    return country_violations.select(
        F.lit("country_catalog").alias("source_table"), "*"
    ).union(indicator_violations.select(F.lit("indicator_catalog"), "*"))


def feed_value_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build ranked frequency tables of the feed's countries, indicators and periods, exactly as spelt."""
    observations = Warehouse(spark, source_dir, warehouse_dir).read("observations")
    return value_counts(
        observations, ["country_code", "indicator_code", "period_label"]
    )


def split_by_indicator(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the feed as Parquet partitioned by indicator, then read it back and return per-indicator statistics.

    Partitions are written to `feed_by_indicator/indicator=<code>`. Files retain all columns, so each can be
    read independently. Salting spreads each indicator across a few tasks, and rebalancing splits skewed
    indicators further to keep file sizes even.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    code = F.col("indicator_code")
    observations = warehouse.read("observations").filter(code != "")
    path = f"{warehouse.folder}/feed_by_indicator"
    rebalanced = (
        observations.withColumn("salt", F.spark_partition_id() % WRITERS_PER_INDICATOR)
        .hint("rebalance", "indicator_code", "salt")
        .select(*observations.columns, safe_folder_name(code).alias("indicator"))
    )
    writer = rebalanced.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="indicator")

    written = spark.read.schema(observations.schema).parquet(
        path, recursiveFileLookup=True
    )
    return written.groupBy(code).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_finite("obs_value")).alias("n_values"),
        F.min("obs_id").alias("first_obs_id"),
        F.max("obs_id").alias("last_obs_id"),
        F.coalesce(F.sum(F.length("footnote")), F.lit(0)).alias("footnote_chars"),
    )


def approx_indicator_quartiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each indicator's quartiles over all finite raw values, in a single pass with bounded memory.

    The count, minimum and maximum are exact.
    """
    observations = Warehouse(spark, source_dir, warehouse_dir).read("observations")
    estimates = F.percentile_approx(
        "obs_value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        observations.filter(
            F.col("indicator_code").isNotNull() & is_finite("obs_value")
        )
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("n_values"),
            F.min("obs_value").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("obs_value").alias("max_value"),
        )
    )


def approx_reporting_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct countries with a value for each indicator and year, across all revisions."""
    observations = Warehouse(spark, source_dir, warehouse_dir).read("observations")
    return (
        yearly_observations(observations)
        .filter(F.col("obs_value").isNotNull())
        .groupBy("indicator_code", "obs_year")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("country_code").alias("n_countries"),
        )
    )
