"""Cluster analysis jobs. All use the same deterministic initialization, so cluster numbers match across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.continents import english_name
from panelhouse.operators.distributions import DEFAULT_BINS, box_stats, histogram
from panelhouse.operators.silhouette import cluster_silhouettes
from panelhouse.plans.segments.features import FEATURES, yearly_features
from panelhouse.plans.segments.model import (
    N_SEGMENTS,
    SELECTION_FEATURES,
    Segmentation,
    most_promising,
)
from panelhouse.scratch import checkpoint
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, DOUBLE, INT, schema
from panelhouse.sources.warehouse import Warehouse


def kmeans_fixed_start(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Run k-means on the countries with deterministic initialization, so cluster numbers are reproducible.

    Returns each country's cluster and its squared distance to the cluster centroid.
    """
    segmentation = Segmentation.from_fixed_start(
        Warehouse(spark, source_dir, warehouse_dir), k
    )
    return segmentation.members().select("country_id", "cluster_no", "squared_distance")


def cluster_profiles(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Return each cluster's size and mean standardized features, and flag the highest-scoring cluster."""
    segmentation = Segmentation.from_fixed_start(
        Warehouse(spark, source_dir, warehouse_dir), k
    )
    profiles = checkpoint(segmentation.profiles())
    return profiles.withColumn(
        "is_selected", F.col("cluster_no").eqNullSafe(most_promising(profiles))
    )


def segment_members(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Return each country's name, continent, cluster and unscaled features, for use in a scatter plot."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    country_names = warehouse.read("dim_country").select("country_id", "country_name")
    members = (
        Segmentation.from_fixed_start(warehouse, k)
        .members()
        .join(country_names, "country_id")
    )
    continent = english_name(F.col("continent_no")).alias("continent")
    return members.select(
        "country_id", "country_name", continent, "cluster_no", *FEATURES
    )


def cluster_box_stats(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Compute per-cluster box plot statistics for GDP per capita, life expectancy and senior ratio."""
    values = _selection_feature_values(Warehouse(spark, source_dir, warehouse_dir), k)
    return box_stats(values, ["cluster_no", "feature"], "value").withColumnRenamed(
        "n_values", "n_countries"
    )


def cluster_histograms(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute per-cluster histograms of GDP per capita, life expectancy and senior ratio.

    Each feature uses the same bin edges across all clusters. Empty bins are omitted.
    """
    values = _selection_feature_values(Warehouse(spark, source_dir, warehouse_dir), k)
    return (
        histogram(values, ["feature"], "value", bins, split_by=["cluster_no"])
        .filter(F.col("n_values") > 0)
        .select(
            "feature",
            "cluster_no",
            "bin_no",
            "bin_start",
            F.col("n_values").alias("n_countries"),
        )
    )


def assign_country_years(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Assign each country-year to the nearest current centroid, to track cluster membership over time.

    Historical years reuse the scaler and centroids fitted on the model years; nothing is refitted.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    assignments = Segmentation.from_fixed_start(warehouse, k).place(
        yearly_features(warehouse)
    )
    return assignments.select(
        "country_id", "obs_year", "cluster_no", "squared_distance"
    )


def silhouette_estimate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Estimate each cluster's mean silhouette score, a measure of its separation from the other clusters.

    Every country is scored, using summaries of all clusters.
    """
    segmentation = Segmentation.from_fixed_start(
        Warehouse(spark, source_dir, warehouse_dir), k
    )
    scores = cluster_silhouettes(
        segmentation.model_input.points, segmentation.centroids
    )
    return create_literal_df(
        spark, scores, schema(cluster_no=INT, n_countries=BIGINT, silhouette=DOUBLE)
    )


def _selection_feature_values(warehouse: Warehouse, k: int) -> DataFrame:
    members = Segmentation.from_fixed_start(warehouse, k).members()
    return checkpoint(
        members.unpivot("cluster_no", list(SELECTION_FEATURES), "feature", "value")
    )
