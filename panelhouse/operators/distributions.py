"""Descriptive statistics for summary tables, box plots and histograms, computed over finite values only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import FLOAT_TOLERANCE, finite_or_null, is_finite
from panelhouse.operators.joins import join_lookup
from panelhouse.operators.quantiles import QUARTILES, exact_quantiles

STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

DEFAULT_BINS = 20


def describe(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_values`, `n_null`, mean, sample standard deviation, min, max and exact quartiles per group."""
    stats_df = (
        df.withColumn(value_col, finite_or_null(value_col))
        .groupBy(*keys)
        .agg(
            F.count(value_col).alias("n_values"),
            F.count_if(F.col(value_col).isNull()).alias("n_null"),
            F.avg(value_col).alias("mean_value"),
            F.stddev_samp(value_col).alias("std_value"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
    )
    summary_df = stats_df.join(exact_quantiles(df, keys, value_col), list(keys), "left")
    return summary_df.select(*keys, "n_values", "n_null", *STATISTICS)


def box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_values`, the quartiles, both whiskers and `n_outliers` per group."""
    inlier = F.when(F.col("side").isNull(), F.col(value_col))
    return (
        _with_outlier_side(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.count("side").alias("n_outliers"),
        )
    )


def find_outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows outside their group's box plot whiskers, with `side` set to `low` or `high`."""
    return (
        _with_outlier_side(df, keys, value_col)
        .filter(F.col("side").isNotNull())
        .select(*df.columns, "side")
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int = DEFAULT_BINS,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's values in `bins` equal-width bins between its minimum and maximum.

    Returns a zero-based `bin_no`, `bin_start`, `bin_end` and `n_values`, including empty bins. The maximum
    falls in the last bin, and a constant group falls in the first. Subgroups defined by `split_by` are
    counted separately but share their group's bin edges, so they can be compared.
    """
    finite_df = df.filter(is_finite(value_col)).select(*keys, *split_by, value_col)
    bounds_df = finite_df.groupBy(*keys).agg(
        F.min(value_col).alias("_low"), F.max(value_col).alias("_high")
    )
    low = F.col("_low")
    value_range = F.col("_high") - F.col("_low")
    raw_bin_no = F.floor(F.try_divide(bins * (F.col(value_col) - low), value_range))
    bin_no = F.least(F.coalesce(raw_bin_no, F.lit(0)), F.lit(bins - 1))
    group_cols = [*keys, *split_by, "_low", "_high"]
    return (
        join_lookup(finite_df, bounds_df, keys)
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "_counts"
            )
        )
        .withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(bins - 1)))
        )
        .select(
            *keys,
            *split_by,
            "bin_no",
            (low + F.col("bin_no") * value_range / bins).alias("bin_start"),
            (low + (F.col("bin_no") + 1) * value_range / bins).alias("bin_end"),
            F.coalesce(F.try_element_at("_counts", "bin_no"), F.lit(0)).alias(
                "n_values"
            ),
        )
    )


def _with_outlier_side(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    with_quartiles_df = join_lookup(
        df.filter(is_finite(value_col)), exact_quantiles(df, keys, value_col), keys
    )
    return with_quartiles_df.withColumn(
        "side", _outlier_side(F.col(value_col), F.col("q1"), F.col("q3"))
    )


def _outlier_side(value: Column, q1: Column, q3: Column) -> Column:
    max_distance = (WHISKER_IQR_MULTIPLIER + FLOAT_TOLERANCE) * (q3 - q1)
    return F.when(q1 - value > max_distance, "low").when(
        value - q3 > max_distance, "high"
    )
