"""Elbow and silhouette curves for choosing the number of clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators.kmeans import Clustering, fit_best, nearest_centroid
from panelhouse.operators.points import Points
from panelhouse.operators.silhouette import mean_silhouettes
from panelhouse.plans.segments.features import FEATURES, ModelInput
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, DOUBLE, INT, schema
from panelhouse.sources.warehouse import Warehouse

MAX_K = 10
SWEEP_SEED = 123
STARTS_PER_K = 4

_ELBOW_SCHEMA = schema(
    k=INT,
    cluster_no=INT,
    n_countries=BIGINT,
    **dict.fromkeys(FEATURES, DOUBLE),
    inertia=DOUBLE
)


def elbow_curve(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_k: int = MAX_K
) -> DataFrame:
    """Fit k-means for k from 2 to `max_k` and return each fit's inertia, cluster sizes and cluster means.

    Values of k greater than the number of distinct feature vectors are skipped.
    """
    points = ModelInput(Warehouse(spark, source_dir, warehouse_dir)).points
    cluster_rows = [
        (k, cluster_no, size, *mean, fit.inertia)
        for k, fit in _sweep_k(points, max_k).items()
        for cluster_no, (size, mean) in enumerate(
            zip(fit.sizes.tolist(), fit.means.tolist())
        )
    ]
    return create_literal_df(spark, cluster_rows, _ELBOW_SCHEMA)


def silhouette_curve(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_k: int = MAX_K
) -> DataFrame:
    """Fit k-means for k from 2 to `max_k` and return each fit's mean silhouette score and cluster assignments.

    Values of k greater than or equal to the number of distinct feature vectors are skipped. Every country
    is scored, using summaries of all clusters.
    """
    points = ModelInput(Warehouse(spark, source_dir, warehouse_dir)).points
    n_distinct = points.rows.select(*FEATURES).distinct().count()
    fits = _sweep_k(points, min(max_k, n_distinct - 1))
    assignments = (
        F.struct(
            F.lit(fit.k),
            nearest_centroid(FEATURES, fit.centroids)["cluster_no"],
            F.lit(silhouette),
        )
        for fit, silhouette in zip(
            fits.values(), mean_silhouettes(points, list(fits.values()))
        )
    )
    per_fit = F.array(*assignments).cast(
        "array<struct<k: int, cluster_no: int, silhouette: double>>"
    )
    return points.rows.select("country_id", F.inline(per_fit)).select(
        "k", "country_id", "cluster_no", "silhouette"
    )


def _sweep_k(points: Points, max_k: int) -> dict[int, Clustering]:
    fits = (
        fit_best(points, range(2, max_k + 1), STARTS_PER_K, SWEEP_SEED)
        if max_k >= 2
        else {}
    )
    return {k: fit for k, fit in fits.items() if k >= 2}
