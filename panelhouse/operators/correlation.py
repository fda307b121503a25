"""Pearson correlations over pairwise complete rows.

A correlation is null if fewer than two rows have both values or either variable is constant over those rows.
Spark's `corr` is avoided because it fails on a constant column in ANSI mode.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.operators.joins import join_by_size, estimate_size_bytes
from panelhouse.operators.numbering import add_row_numbers
from panelhouse.operators.scaling import ZERO_SPREAD_TOLERANCE
from panelhouse.scratch import checkpoint

# The matrix is computed in square tiles of this many variables per side, which bounds memory per task.
TILE_SIZE = 256

_MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")


def target_correlations(
    df: DataFrame, measure_cols: Sequence[str], target_cols: Sequence[str]
) -> DataFrame:
    """Correlate each measure column with each target column.

    Returns `measure`, `target`, `n_pairs` and `pearson_r` for every combination, even if the input is empty.
    """
    numeric_df = df.select(
        F.array(*target_cols).cast("array<double>").alias("_targets"),
        *(F.col(name).cast("double") for name in measure_cols),
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    unpivoted_df = numeric_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).unpivot("_targets", list(measure_cols), "measure", "_x")

    def correlate_with_target(target_index: int) -> Column:
        y = F.col("_targets")[target_index]
        x = F.col("_x")
        moment_fns = (
            F.regr_count,
            F.regr_avgx,
            F.regr_avgy,
            F.regr_sxx,
            F.regr_syy,
            F.regr_sxy,
        )
        return F.struct(
            F.lit(target_cols[target_index]).alias("target"),
            F.regr_count(y, x).alias("n_pairs"),
            _pearson_from_moments(*(moment_fn(y, x) for moment_fn in moment_fns)).alias(
                "pearson_r"
            ),
        )

    per_measure_df = unpivoted_df.groupBy("measure").agg(
        F.array(*map(correlate_with_target, range(len(target_cols)))).alias("_all")
    )
    return per_measure_df.select("measure", F.inline("_all"))


def correlation_matrix(
    df: DataFrame,
    entity_col: str,
    variable_col: str,
    value_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Correlate all variables across entities, given at most one value per entity and variable.

    Returns `variable_a`, `variable_b`, `n_pairs` and `pearson_r` for every ordered pair. To avoid a
    self-join, each task reduces blocks of entities to moment matrices, which Spark then merges.
    """
    df = checkpoint(
        df.select(entity_col, variable_col, F.col(value_col).alias("_value")).dropna()
    )
    variables_df, n_variables = add_row_numbers(
        df.select(variable_col).distinct(), [variable_col], "_position"
    )
    variables_bytes = variables_df.agg(estimate_size_bytes(variables_df)).first()[0]

    own_band = F.floor(F.col("_position") / tile_size)
    other_band = F.col("_other_band")
    tile = F.array(
        F.least(own_band, other_band), F.greatest(own_band, other_band)
    ).alias("_tile")
    vectors_df = (
        join_by_size(df, variables_df, [variable_col], variables_bytes)
        .withColumn(
            "_other_band",
            F.explode(F.sequence(F.lit(0), F.lit((n_variables - 1) // tile_size))),
        )
        .groupBy(tile, entity_col)
        .agg(F.collect_list(F.struct("_position", "_value")).alias("_entries"))
        .sortWithinPartitions("_tile")
        .drop(entity_col)
    )

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch.column("_tile").flatten().to_numpy().reshape(-1, 2)
            for bands in np.unique(tiles, axis=0):
                entries = batch.column("_entries").filter((tiles == bands).all(axis=1))
                yield _tile_moments(entries, bands, tile_size, n_variables)

    schema = "a bigint, b bigint, " + ", ".join(f"{name} double" for name in _MOMENTS)
    matrix_df = _merge_moments(vectors_df.mapInArrow(compute_partial_moments, schema))
    for side in "ab":
        matrix_df = join_by_size(
            matrix_df,
            variables_df.toDF(f"variable_{side}", side),
            [side],
            variables_bytes,
        )
    return matrix_df.select("variable_a", "variable_b", "n_pairs", "pearson_r")


def _pearson_from_moments(
    n: Column, mean_x: Column, mean_y: Column, sxx: Column, syy: Column, sxy: Column
) -> Column:
    def has_variance(sum_squares: Column, mean: Column) -> Column:
        return sum_squares > n * F.pow(ZERO_SPREAD_TOLERANCE * mean, 2)

    r = F.try_divide(sxy, F.when(sxx == syy, sxx).otherwise(F.sqrt(sxx) * F.sqrt(syy)))
    is_defined = (n >= 2) & has_variance(sxx, mean_x) & has_variance(syy, mean_y)
    return F.when(is_defined, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def _tile_moments(
    entries: pa.ListArray, bands: np.ndarray, tile_size: int, n_variables: int
) -> pa.RecordBatch:
    """Return one row of moments per ordered variable pair in a tile, identified by its row and column `bands`."""
    positions = np.flatnonzero(np.isin(np.arange(n_variables) // tile_size, bands))
    flat_entries = entries.flatten()
    row_indices = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    block = np.full((len(entries), len(positions)), np.nan)
    block[row_indices, np.searchsorted(positions, flat_entries.field("_position"))] = (
        flat_entries.field("_value")
    )

    a, b = np.meshgrid(positions, positions, indexing="ij")
    in_tile = a // tile_size + b // tile_size == bands.sum()
    return pa.record_batch(
        [matrix[in_tile] for matrix in (a, b, *_block_moments(block))],
        ["a", "b", *_MOMENTS],
    )


def _block_moments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the centred moments of each column pair over the rows where both values are present."""
    n_cols = block.shape[1]
    n, mean, sum_squares, sum_products = (np.zeros((n_cols, n_cols)) for _ in range(4))
    for j in range(n_cols):
        valid_rows = block[~np.isnan(block[:, j])]
        n[:, j] = np.count_nonzero(~np.isnan(valid_rows), axis=0)
        mean[:, j], deviations = _center_columns(valid_rows, np.maximum(n[:, j], 1))
        sum_squares[:, j] = np.einsum("ij,ij->j", deviations, deviations)
        sum_products[:, j] = np.einsum("ij,i->j", deviations, deviations[:, j])
    return (
        n,
        mean,
        mean.T,
        sum_squares,
        sum_squares.T,
        (sum_products + sum_products.T) / 2,
    )


def _center_columns(
    matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations, with 0 for missing values. A second pass corrects summation error."""
    mean = np.nansum(matrix, axis=0) / counts
    mean += np.nansum(matrix - mean, axis=0) / counts
    return mean, np.nan_to_num(matrix - mean)


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-block moments into correlations, adding the between-block variation (Chan, Golub and LeVeque)."""
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    with_means_df = moments_df.withColumns(
        {
            f"centre_{axis}": F.try_divide(
                F.sum(n * F.col(f"mean_{axis}")).over(pair_window),
                F.sum(n).over(pair_window),
            )
            for axis in "xy"
        }
    )
    dx, dy = (F.col(f"mean_{axis}") - F.col(f"centre_{axis}") for axis in "xy")
    pearson_r = _pearson_from_moments(
        F.sum(n),
        F.first("centre_x"),
        F.first("centre_y"),
        F.sum(F.col("sxx") + n * dx * dx),
        F.sum(F.col("syy") + n * dy * dy),
        F.sum(F.col("sxy") + n * dx * dy),
    )
    return with_means_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n_pairs"), pearson_r.alias("pearson_r")
    )
