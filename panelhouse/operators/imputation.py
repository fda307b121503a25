"""Missing value imputation for series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interpolate_single_gaps(values: Column) -> Column:
    """Fill each null in an array with the mean of its two neighbours, if both are non-null."""

    def interpolate(value: Column, index: Column) -> Column:
        return F.coalesce(
            value, (F.get(values, index - 1) + F.get(values, index + 1)) / 2
        )

    return F.transform(values, interpolate)


def series_means(
    df: DataFrame, series_keys: Sequence[str], array_col: str = "cells"
) -> DataFrame:
    """Return the `mean_value` of all non-null array elements per series, or null if a series has none."""
    exploded_df = df.select(*series_keys, F.explode_outer(array_col).alias("number"))
    return exploded_df.groupBy(*series_keys).agg(F.avg("number").alias("mean_value"))
