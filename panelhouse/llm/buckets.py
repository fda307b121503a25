"""Partition a similarity search across tasks so that no task gets more rows than it can index.

Candidate rows are grouped into buckets. An oversized bucket is never truncated or sampled. Instead, it is split
into finer buckets such that every similar pair still shares at least one.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.operators.joins import join_lookup, get_partition_count
from panelhouse.scratch import checkpoint, run_with_metrics


def search_buckets_by_shard(
    df: DataFrame,
    refine: Callable[[DataFrame], DataFrame],
    search: Callable[[pa.Table], pa.Table],
    schema: str,
    capacity: int,
) -> DataFrame:
    """Apply `search` to shards of about `capacity` rows, without splitting any bucket across shards.

    `refine` replicates rows into the next level of buckets. It must set the 64-bit key `bucket`, and `is_finest` for
    buckets that are small by construction and cannot be refined further. `df` is read twice, so checkpoint it.
    """
    finalized_dfs = []
    n_rows = 0
    bucket_size = F.col("count")
    is_oversized = (bucket_size > capacity) & ~F.col("is_finest")
    while True:
        df = refine(df)
        oversized_df, metrics = run_with_metrics(
            lambda sizes_df: checkpoint(sizes_df.filter(is_oversized).select("bucket")),
            df.groupBy("bucket", "is_finest").count(),
            n_crowded=F.count_if(is_oversized),
            n_settled=F.sum(F.when(~is_oversized, bucket_size)),
        )
        n_rows += metrics["n_settled"] or 0
        if not metrics["n_crowded"]:
            break
        flagged_df = checkpoint(
            join_lookup(
                df,
                oversized_df.withColumn("is_crowded", F.lit(True)),
                ["bucket"],
                "left",
            )
        )
        finalized_dfs.append(
            flagged_df.filter(F.col("is_crowded").isNull()).drop("is_crowded")
        )
        df = flagged_df.filter("is_crowded").drop("is_crowded")

    n_partitions = get_partition_count(df.sparkSession)
    n_shards = n_partitions * max(ceil(n_rows / capacity / n_partitions), 1)
    sharded_df = reduce(DataFrame.unionByName, finalized_dfs, df).drop("is_finest")
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod("bucket", F.lit(n_shards)).cast("int")
    )
    return (
        sharded_df.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search, schema)
    )
