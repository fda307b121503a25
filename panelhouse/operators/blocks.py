"""Dense array computation on Arrow batches in executors, for work that would require a cross join in SQL."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

MAX_COLLECTED_ARRAYS = 64

_ARRAY_SCHEMA = StructType().add("numbers", ArrayType(DoubleType()))


def fold_blocks(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    neutral: np.ndarray,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Map each non-empty batch to an array with `summarize`, then reduce the arrays with `combine`.

    Every array must have the shape of `neutral`, the identity element. Each partition is reduced locally.
    With many partitions, a second stage merges the partial results, so the driver collects only a few arrays.
    `rows` should be checkpointed.
    """

    def reduce_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"numbers": [reduce(combine, arrays, neutral).ravel()]})

    def unpack_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from batch.column("numbers").flatten().to_numpy().reshape(
                -1, *neutral.shape
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(summarize(batch) for batch in batches if batch.num_rows)

    partials_df = rows.mapInArrow(aggregate_partition, _ARRAY_SCHEMA)
    if rows.rdd.getNumPartitions() > MAX_COLLECTED_ARRAYS:
        repartitioned_df = partials_df.repartition(MAX_COLLECTED_ARRAYS)
        partials_df = repartitioned_df.mapInArrow(
            lambda batches: reduce_to_batch(unpack_arrays(batches)), _ARRAY_SCHEMA
        )
    return reduce(combine, unpack_arrays(partials_df.toArrow().to_batches()), neutral)


def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a numeric batch with no nulls to a matrix of the same shape."""
    return np.stack([column.to_numpy() for column in batch.columns]).T
