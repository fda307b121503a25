"""Skew-resistant joins and repartitioning."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from panelhouse.functions.text import map_lookup
from panelhouse.scratch import checkpoint, run_with_metrics

BROADCAST_LIMIT_SETTING = "spark.panelhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

ROWS_PER_TASK_SETTING = "spark.panelhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

BUCKETS_PER_TASK = 64
SALTS_PER_TASK = 16

# Hash buckets that `repartition_by_key` uses to detect skew, and the row count below which it never salts a key.
REPARTITION_BUCKETS = 2048
MIN_ROWS_PER_TASK = 1000

# Broadcast memory per 64-bit Bloom filter word, and the number of bits each key sets in its word.
BYTES_PER_WORD = 32
BITS_PER_KEY = 3

RowFilter = Callable[[DataFrame], DataFrame]


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a `lookup` table with scalar columns and few rows per key.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast, which avoids
    shuffling `df`; otherwise hot keys are salted. Supported join types are
    inner, left, left_semi and left_anti.
    """
    lookup, metrics = run_with_metrics(
        checkpoint, lookup, n_bytes=estimate_size_bytes(lookup)
    )
    return join_by_size(df, lookup, keys, metrics["n_bytes"], how)


def join_by_size(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join like `join_lookup`, using a lookup size already computed with `estimate_size_bytes`."""
    if lookup_bytes <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Left join for low match rates. Unmatched rows mostly skip the shuffle, even if the lookup is large."""
    if lookup_bytes <= get_broadcast_limit(df.sparkSession):
        return join_by_size(df, lookup, keys, lookup_bytes, "left")
    candidates, unmatched = split_by_key_filter(df, lookup, keys)
    return salted_join(candidates, lookup, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join to `filter_keys` only if they can be broadcast. The caller must still apply an exact filter."""
    filter_keys, metrics = run_with_metrics(
        checkpoint, filter_keys, n_bytes=estimate_size_bytes(filter_keys)
    )
    if metrics["n_bytes"] > get_broadcast_limit(df.sparkSession):
        return df
    return df.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")


def split_by_key_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup` and rows that definitely do not.

    Only the possible matches need an exact join. The lookup keys are broadcast as a Bloom filter capped at the
    broadcast limit, so more keys only raise the false positive rate.
    """
    n_words = get_broadcast_limit(df.sparkSession) // BYTES_PER_WORD
    if n_words < 1:
        return df, df.limit(0)
    key_hash = _key_hash(df, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(n_words))
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def checkpoint_with_key_filter(
    changes: DataFrame,
    keys: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    exact: bool = True,
) -> tuple[DataFrame, RowFilter]:
    """Materialize `changes` and return it with a function that filters another DataFrame to the same keys.

    The filter pushes down each key's min/max range for data skipping, then semi-joins like `join_lookup`, so a small
    batch of changes never shuffles a large table. With `exact=False`, the join is skipped if it would need a shuffle.
    """
    key_ranges = {f"{key}_range": F.struct(F.min(key), F.max(key)) for key in keys}
    changes, metrics = run_with_metrics(
        materialize,
        changes,
        n_bytes=estimate_size_bytes(changes.select(*keys)),
        **key_ranges,
    )
    in_range = reduce(
        and_, (F.col(key).between(*metrics[f"{key}_range"]) for key in keys)
    )
    if not exact and metrics["n_bytes"] > get_broadcast_limit(changes.sparkSession):
        return changes, lambda df: df.filter(in_range)
    changed_keys = changes.select(*keys)
    return changes, lambda df: join_by_size(
        df.filter(in_range), changed_keys, keys, metrics["n_bytes"], "left_semi"
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast lookup, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate estimating the in-memory size of `df`, optionally filtered by `where`. Scalar columns only."""
    var_length_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_columns
    )
    row_bytes = sum(lengths, F.lit(8 * (1 + len(df.columns) + len(var_length_columns))))
    return F.coalesce(
        F.sum(row_bytes if where is None else F.when(where, row_bytes)), F.lit(0)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting keys that have more rows in `df` than the per-task average.

    Hot keys are detected by counting rows per hash bucket, which scans the key columns but shuffles very
    little. Only the lookup rows in hot buckets are replicated. The salt depends on a row's content
    and partition but not on row order, so it is deterministic across task retries.
    """
    n_tasks = get_partition_count(df.sparkSession)
    bucket = F.pmod(_key_hash(df, keys), F.lit(BUCKETS_PER_TASK * n_tasks))
    bucket_counts, metrics = run_with_metrics(
        checkpoint, df.groupBy(bucket).count(), n_rows=F.sum("count")
    )
    rows_per_task = max((metrics["n_rows"] or 0) / n_tasks, 1)
    hot_buckets = bucket_counts.filter(F.col("count") > rows_per_task).collect()
    salts_by_bucket = {
        bucket_id: ceil(SALTS_PER_TASK * count / rows_per_task)
        for bucket_id, count in hot_buckets
    }
    if not salts_by_bucket:
        return df.join(lookup.hint("merge"), list(keys), how)

    n_salts = F.coalesce(map_lookup(bucket, salts_by_bucket), F.lit(1))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        _with_salt(df, n_salts)
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def repartition_by_key(
    df: DataFrame, *keys: str, fan_out: int = 1, shrink: RowFilter | None = None
) -> DataFrame:
    """Repartition by `keys` into partitions of bounded size, assuming each row later expands to `fan_out` rows.

    Aggregations that group by these keys then need no further shuffle and hold only one partition's groups in memory.
    This helps when map-side aggregation would reduce the data very little. Rows are counted first with a scan of the
    key columns. Hot keys are salted as in `salted_join`, in which case the aggregation shuffles its partial results.
    If given, `shrink` is applied to hot keys instead of salting; it must reduce any key to a bounded number of rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(REPARTITION_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    n_tasks = get_partition_count(df.sparkSession, n_rows * fan_out)
    rows_per_task = max(n_rows / n_tasks, MIN_ROWS_PER_TASK)
    skew_threshold = max(rows_per_task, 4 * n_rows / REPARTITION_BUCKETS)
    salts_by_bucket = {
        bucket_id: ceil(SALTS_PER_TASK * count / rows_per_task)
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    }
    if not salts_by_bucket:
        return df.repartition(n_tasks, *keys)
    if shrink:
        is_hot = bucket.isin(*salts_by_bucket)
        return (
            df.filter(~is_hot)
            .unionByName(shrink(df.filter(is_hot)))
            .repartition(n_tasks, *keys)
        )
    salted = _with_salt(df, F.coalesce(map_lookup(bucket, salts_by_bucket), F.lit(1)))
    return salted.repartition(n_tasks, *keys, "_salt").drop("_salt")


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit partition count ahead of an operation that multiplies rows.

    Adaptive query execution would otherwise coalesce to too few partitions based on the size before the fan-out.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def get_partition_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the session's shuffle partition count, increased if `n_rows` would exceed the rows-per-task limit."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(n_rows / rows_per_task),
    )


def min_id_per_key(dimension: DataFrame, natural_key: str, id_column: str) -> DataFrame:
    """Return the lowest id per natural key, so that duplicate keys cannot fan out a join."""
    return dimension.groupBy(natural_key).agg(F.min(id_column).alias(id_column))


def find_ids(
    dimension: DataFrame, natural_key: str, id_column: str, key_values: Sequence[str]
) -> dict[str, int]:
    """Map each of `key_values` to its lowest id, omitting keys that are not in the dimension."""
    min_id_exprs = (
        F.min(F.when(F.col(natural_key) == value, F.col(id_column)))
        for value in key_values
    )
    min_ids = (
        dimension.filter(F.col(natural_key).isin(*key_values))
        .agg(*min_id_exprs)
        .first()
    )
    return {
        value: row_id
        for value, row_id in zip(key_values, min_ids)
        if row_id is not None
    }


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _with_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    scalar_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *scalar_columns), n_salts)
    )
