"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import group_minima
from panelhouse.llm.shards import buffer_tables, columns_to_numpy
from panelhouse.operators.joins import salted_join
from panelhouse.scratch import checkpoint, checkpoint_and_count, run_with_metrics

# Sized to fit in one buffer, so that a task can contract all of its edges at once.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's `root`, which is the smallest node id.

    Roots have no output row. Each iteration contracts every partition's edges into star graphs, then applies hooking
    and pointer jumping, until convergence. A node's edges never need to be collected into a single task.
    """
    edges_df, n_edges = checkpoint_and_count(edges_df.toDF("node", "root"))
    while True:
        n_partitions = max(ceil(n_edges / min(edges_per_task, EDGES_PER_TASK)), 1)
        partitioned_df = edges_df.repartitionById(
            n_partitions, F.pmod(F.hash("node", "root"), F.lit(n_partitions))
        )
        stars_df = checkpoint(
            partitioned_df.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        if n_partitions == 1:
            return stars_df
        edges_df, metrics = run_with_metrics(
            checkpoint,
            _hook_and_jump(stars_df),
            n_links=F.count("*"),
            n_new=F.count_if("is_new"),
        )
        edges_df = edges_df.drop("is_new")
        n_edges = metrics["n_links"]
        if not metrics["n_new"]:
            return edges_df


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by `edges` (shape 2 x n) and return the smallest node in each node's component.

    `roots` holds the same mapping before the merge. It may be modified in place and must not be reused.
    """
    endpoints = roots[edges]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        min_neighbors = group_minima(endpoints.max(axis=0), endpoints.min(axis=0))
        roots[: len(min_neighbors)] = np.minimum(
            roots[: len(min_neighbors)], min_neighbors
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return roots


def _hook_and_jump(stars_df: DataFrame) -> DataFrame:
    """Point each node to its grandparent and hook its other roots to its parent, which is its smallest root."""
    parents_df = checkpoint(stars_df.groupBy("node").agg(F.min("root").alias("parent")))
    joined_df = salted_join(
        stars_df, parents_df.toDF("root", "above"), ["root"], "left"
    )
    joined_df = salted_join(checkpoint(joined_df), parents_df, ["node"])
    is_parent = F.col("root") == F.col("parent")
    target = F.coalesce("above", "root")
    source = F.when(is_parent, F.col("node")).otherwise(F.col("parent"))
    updated_edges_df = joined_df.select(
        F.greatest(source, target).alias("node"),
        F.least(source, target).alias("root"),
        (~is_parent | F.col("above").isNotNull()).alias("is_new"),
    )
    return updated_edges_df.groupBy("node", "root").agg(F.max("is_new").alias("is_new"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in buffer_tables(pa.table(batch) for batch in batches):
        nodes, endpoints = np.unique(
            np.concatenate(columns_to_numpy(edges, "node", "root")), return_inverse=True
        )
        roots = union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
        )
