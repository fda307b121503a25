"""Exact quantiles for groups of any size.

Spark's `percentile` collects all values of a group in one task. This module refines a histogram instead:
the first pass counts values in ordered ranges to find the few that contain a target rank, and
later passes subdivide only those until each holds a single distinct value. Every pass is a partial
aggregation with bounded output per group. Two passes handle millions of values per group, and
each additional pass handles a few thousand times as many.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.functions.numbers import is_finite
from panelhouse.operators.joins import join_by_size, estimate_size_bytes
from panelhouse.scratch import checkpoint, run_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BUCKETS_PER_OCTAVE = 16
SPLITS_PER_RANGE = 4096
# A range with at most this many values is split into its distinct values.
MAX_SORTED_VALUES = 250_000

_MIN_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group that has a finite value, with one column per named quantile.

    Quantile p is linearly interpolated at position `p * (n - 1)` of the sorted values. Rows with
    a null key are dropped.
    """
    values = (
        df.filter(is_finite(value_column))
        .dropna(subset=list(keys))
        .select(
            *keys,
            F.col(value_column).alias("_value"),
            _log_bucket(F.col(value_column)).alias("_band"),
        )
    )
    contains_quantile = _contains_any_quantile(quantiles.values())
    needs_split = F.col("_low") < F.col("_high")
    ranges = _compute_bucket_ranges(values, keys).filter(contains_quantile)
    while True:
        max_range_size = F.max(F.when(needs_split, F.col("_size")))
        ranges, metrics = run_with_metrics(
            checkpoint,
            ranges,
            largest=max_range_size,
            n_bytes=estimate_size_bytes(ranges),
        )
        if metrics["largest"] is None:
            break
        candidates = join_by_size(
            values, ranges.filter(needs_split), [*keys, "_band"], metrics["n_bytes"]
        )
        ranges = ranges.filter(~needs_split).unionByName(
            _split_ranges(candidates, keys, max_sorted_values).filter(contains_quantile)
        )
        if metrics["largest"] <= max_sorted_values:
            break
    interpolated = (_interpolate(p).alias(name) for name, p in quantiles.items())
    return ranges.groupBy(*keys, "_n").agg(*interpolated).drop("_n")


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonic in `value` and independent of the group's min and max."""
    octaves = F.log2(F.abs(value)) - _MIN_EXPONENT
    return F.coalesce(
        (F.signum(value) * octaves * BUCKETS_PER_OCTAVE).cast("bigint"), F.lit(0)
    )


def _range_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _compute_bucket_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bucket's count (`_size`), bounds (`_low`, `_high`), rank offset (`_below`) and group size (`_n`)."""
    group_window = Window.partitionBy(*keys)
    rank_offset = F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")
    histogram = values.groupBy(*keys, "_band").agg(*_range_aggregates())
    return histogram.withColumns(
        {"_below": rank_offset, "_n": F.sum("_size").over(group_window)}
    )


def _split_ranges(
    candidates: DataFrame, keys: Sequence[str], max_sorted_values: int
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    equal_width_bin = F.floor(F.try_divide(value - low, high - low) * SPLITS_PER_RANGE)
    subrange = F.when(F.col("_size") <= max_sorted_values, value).otherwise(
        equal_width_bin
    )
    parent_window = Window.partitionBy(*keys, "_below").orderBy("_part")
    return (
        candidates.filter(value.between(low, high))
        .groupBy(*keys, "_band", "_n", "_below", subrange.alias("_part"))
        .agg(*_range_aggregates())
        .withColumn(
            "_below",
            F.col("_below") + F.sum("_size").over(parent_window) - F.col("_size"),
        )
        .drop("_part")
    )


def _quantile_position(p: float) -> Column:
    return (F.col("_n") - 1) * float(p)


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("_below")).between(0, F.col("_size") - 1)


def _contains_any_quantile(probabilities: Iterable[float]) -> Column:
    positions = map(_quantile_position, probabilities)
    return reduce(
        or_,
        (
            _contains_rank(F.floor(position)) | _contains_rank(F.ceil(position))
            for position in positions
        ),
    )


def _interpolate(p: float) -> Column:
    position = _quantile_position(p)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    return lower + (upper - lower) * (position - F.floor(position))
