"""Duplicate detection and deduplication. Duplicates are counted map-side, before any shuffle, to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.operators.joins import repartition_for_fan_out

COPIES_PER_CHUNK = 1000


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return one row per distinct value of `keys`, with `first_<position_col>` and the duplicate count `n_removed`."""
    return df.groupBy(*keys).agg(
        F.min(position_col).alias(f"first_{position_col}"),
        (F.count("*") - 1).alias("n_removed"),
    )


def get_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return every occurrence of each row except the first.

    Duplicates are regenerated from their count in chunks, so no single task has to emit all copies of a row.
    """
    duplicate_counts_df = (
        df.groupBy(*df.columns)
        .agg((F.count("*") - 1).alias("_surplus"))
        .filter("_surplus > 0")
    )
    chunk_starts = F.sequence(F.lit(0), F.col("_surplus") - 1, F.lit(COPIES_PER_CHUNK))
    chunks_df = repartition_for_fan_out(
        duplicate_counts_df.withColumn("_start", F.explode(chunk_starts)),
        "_start",
        *df.columns,
    )
    chunk_size = F.least(F.col("_surplus") - F.col("_start"), F.lit(COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*df.columns)
