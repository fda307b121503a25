"""Top-k rows per group and frequency tables.

Filtering on `row_number <= k` lets Spark limit each group to k rows per task before the shuffle, so
these operators scale to groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.operators.numbering import add_row_numbers


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first `k` rows per key, with their one-based rank in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn(rank_column, row_number)
        .filter(F.col(rank_column) <= k)
        .withColumn(rank_column, F.col(rank_column).cast("bigint"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order`."""
    return top_k_per_key(df, keys, order, 1, "_place").drop("_place")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute frequency tables for several columns of the same type in a single scan, ignoring nulls.

    Returns `column_name`, `column_value`, `n_rows`, the value's `rank_no` by descending frequency and
    the column's `n_distinct`.
    """
    values = df.unpivot([], list(columns), "column_name", "column_value")
    counts = (
        values.filter(F.col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("n_rows"))
    )
    numbered, _ = add_row_numbers(
        counts, ["column_name", F.desc("n_rows"), "column_value"], "_position"
    )
    column_stats = numbered.groupBy("column_name").agg(
        F.min("_position").alias("_first"), F.count("*").alias("n_distinct")
    )
    return numbered.join(F.broadcast(column_stats), "column_name").select(
        *counts.columns,
        (F.col("_position") - F.col("_first") + 1).alias("rank_no"),
        "n_distinct"
    )
