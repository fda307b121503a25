"""Input points and distance computation for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

# Standardized points within this squared distance differ only by floating-point noise.
SQUARED_DISTANCE_TOLERANCE = 1e-24


@dataclass(frozen=True)
class Points:
    """Rows with a unique `id_column` and finite coordinates. Checkpoint `rows` first, since every pass scans it."""

    rows: DataFrame
    id_column: str
    columns: Sequence[str]

    @cached_property
    def coordinates(self) -> DataFrame:
        return self.rows.select(*self.columns)


def squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_centroids, n_points), accumulated in axis order."""
    distances = np.zeros((len(centroids), len(block)))
    for axis in range(block.shape[1]):
        distances += np.square(block[:, axis] - centroids[:, axis, None])
    return distances
