"""The k-means country segmentation model and selection of the highest-scoring segment."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.operators import kmeans
from panelhouse.plans.segments.features import FEATURES, ModelInput
from panelhouse.sources.warehouse import Warehouse

N_SEGMENTS = 5
N_STARTS = 10
SEED = 42

# Segments score higher with higher GDP per capita, life expectancy and senior ratio.
SELECTION_FEATURES = ("gdp_pc", "life_total", "senior_ratio")


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model, with centroids in the standardized feature space."""

    model_input: ModelInput
    centroids: np.ndarray

    @classmethod
    def from_fixed_start(
        cls, warehouse: Warehouse, k: int = N_SEGMENTS
    ) -> "Segmentation":
        """Fit with centroids initialized at evenly spaced GDP per capita quantiles, for stable cluster numbers."""
        model_input = ModelInput(warehouse)
        initial_centroids = kmeans.quantile_initial_centroids(model_input.points, [k])[
            k
        ]
        return cls(
            model_input,
            kmeans.fit_from_centroids(model_input.points, initial_centroids),
        )

    @classmethod
    def from_best_start(
        cls, warehouse: Warehouse, k: int = N_SEGMENTS, seed: int = SEED
    ) -> "Segmentation":
        """Fit with several initializations and keep the result with the lowest inertia."""
        model_input = ModelInput(warehouse)
        fits = kmeans.fit_best(model_input.points, [k], N_STARTS, seed)
        return cls(
            model_input,
            fits[max(fits)].centroids if fits else np.empty((0, len(FEATURES))),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Assign rows of unscaled features to the nearest centroid, adding `cluster_no` and `squared_distance`."""
        scaled_columns = [f"_scaled_{feature}" for feature in FEATURES]
        return (
            df.withColumns(
                dict(
                    zip(scaled_columns, map(self.model_input.scaler.z_score, FEATURES))
                )
            )
            .withColumn(
                "_nearest", kmeans.nearest_centroid(scaled_columns, self.centroids)
            )
            .select(*df.columns, "_nearest.cluster_no", "_nearest.squared_distance")
        )

    def members(self) -> DataFrame:
        """Return each country's unscaled features and cluster assignment."""
        return self.place(self.model_input.raw)

    def profiles(self) -> DataFrame:
        """Return `n_countries`, the mean standardized features and the `score` for each non-empty cluster."""
        cluster_no = kmeans.nearest_centroid(FEATURES, self.centroids)["cluster_no"]
        return (
            self.model_input.points.rows.groupBy(cluster_no.alias("cluster_no"))
            .agg(
                F.count("*").alias("n_countries"),
                *(F.avg(feature).alias(feature) for feature in FEATURES),
            )
            .withColumn(
                "score", sum(map(F.col, SELECTION_FEATURES)) / len(SELECTION_FEATURES)
            )
        )


def most_promising(profiles: DataFrame) -> int | None:
    """Return the highest-scoring `cluster_no` (the lowest on a tie), or None if there are no countries."""
    best = profiles.orderBy(F.desc("score"), "cluster_no").first()
    return best and best["cluster_no"]
