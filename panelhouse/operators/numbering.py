"""Consecutive, globally ordered row numbers without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.scratch import checkpoint, run_with_metrics


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers as `output_column`, and return the result with its row count.

    Rows are range-partitioned and numbered within each partition. That result is checkpointed so that
    executor loss cannot change the numbers, and each partition is then offset by the row count of the
    preceding partitions. `order` should be unique; otherwise ties are numbered arbitrarily.
    """
    numbered = df.orderBy(*order).withColumns(
        {
            "_partition": F.spark_partition_id(),
            output_column: F.monotonically_increasing_id(),
        }
    )
    numbered, metrics = run_with_metrics(
        checkpoint, numbered, n_rows=F.count("*"), last=F.max(output_column)
    )
    if metrics["last"] not in (None, metrics["n_rows"] - 1):
        numbered = numbered.withColumn(
            output_column,
            F.col(output_column) + _partition_offset(numbered, output_column),
        )
    return numbered.drop("_partition"), metrics["n_rows"]


def _partition_offset(numbered: DataFrame, id_column: str) -> Column:
    partition_stats = sorted(
        numbered.groupBy("_partition").agg(F.min(id_column), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_partition"] + 1)
    n_preceding = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - min_id
        n_preceding += n_rows
    return F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_partition")]
