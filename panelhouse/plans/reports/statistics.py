"""Distribution statistics for each indicator, computed over finite values only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import is_finite
from panelhouse.operators.correlation import correlation_matrix
from panelhouse.operators.distributions import (
    DEFAULT_BINS,
    STATISTICS,
    box_stats,
    describe,
    histogram,
    find_outliers,
)
from panelhouse.sources.warehouse import Warehouse


def indicator_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics per indicator: count, mean, dispersion, min, max and exact quartiles."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return (
        describe(warehouse.read("indicator_facts"), ["indicator_id"], "obs_value")
        .join(warehouse.read("dim_indicator"), "indicator_id")
        .select("indicator_id", "indicator_code", "n_values", "n_null", *STATISTICS)
    )


def indicator_histogram(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute an equal-width histogram per indicator, including empty bins."""
    facts = Warehouse(spark, source_dir, warehouse_dir).read("indicator_facts")
    return histogram(facts, ["indicator_id"], "obs_value", bins)


def indicator_box_stats(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics per indicator: exact quartiles, whiskers and outlier count."""
    facts = Warehouse(spark, source_dir, warehouse_dir).read("indicator_facts")
    return box_stats(facts, ["indicator_id"], "obs_value")


def indicator_outliers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the facts outside their indicator's box plot whiskers, with the side each one falls on."""
    facts = Warehouse(spark, source_dir, warehouse_dir).read("indicator_facts")
    return find_outliers(facts, ["indicator_id"], "obs_value")


def indicator_correlation_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute pairwise Pearson correlations of indicators across countries, using each country's mean over time."""
    means = (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("indicator_facts")
        .filter(is_finite("obs_value"))
        .groupBy("country_id", "indicator_id")
        .agg(F.avg("obs_value").alias("mean_value"))
    )
    matrix = correlation_matrix(means, "country_id", "indicator_id", "mean_value")
    return matrix.toDF("indicator_a", "indicator_b", "n_countries", "pearson_r")
