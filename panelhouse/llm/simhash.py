"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance.

Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more than one text.
Distinct fingerprints are matched with the `hamming_trie` self-join. To distribute the join, the bits are split into
`max_distance + 1` blocks. Any matching pair then agrees on at least one whole block, so a separate trie is built for
each value of each block. Oversized buckets are split recursively on their remaining bits.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import is_run_start
from panelhouse.llm.buckets import search_buckets_by_shard
from panelhouse.llm.components import connected_components, union_components
from panelhouse.llm.documents import (
    alias_input_columns,
    restore_input_columns,
    sanitized_text,
)
from panelhouse.llm.hamming_trie import build_tries, find_close_pairs
from panelhouse.llm.texts import apply_text_udf
from panelhouse.operators.joins import join_lookup
from panelhouse.scratch import checkpoint

N_BITS = 64
FINGERPRINTS_PER_SHARD = 250_000


def add_simhash(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Add a `fingerprint` column: the bitwise majority vote over the XXH64 hashes of all shingles in each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts, and ties
    resolve to 0. A text shorter than one shingle is treated as a single shingle; null or blank text has fingerprint 0.
    A very long text needs about 25 times its size in task memory. Empty input returns an empty result. Other columns
    are preserved, except that an existing `fingerprint` column is replaced.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text, shingle_words, seed)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return docs.withColumn(
        "fingerprint", apply_text_udf(compute_fingerprints, "bigint", sanitized_text())
    )


def cluster_fingerprints(
    docs: DataFrame, max_distance: int = 3, capacity: int = FINGERPRINTS_PER_SHARD
) -> DataFrame:
    """Add `component_id` and `component_size` to rows with a `doc_id` and a `fingerprint`.

    Two fingerprints match if their Hamming distance is at most `max_distance`; the search is exact. Each connected
    component is identified by its smallest `doc_id`, or null if all are null. Duplicate rows are counted separately
    and get the same result. Null fingerprints never match, and empty input returns an empty result. Other columns are
    preserved unless they collide with an output column. They are checkpointed once, so drop the text if it isn't needed.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"The distance must be from 0 to {N_BITS - 1}, not {max_distance}."
        )
    rows = checkpoint(
        alias_input_columns(
            docs,
            doc_id=F.col("doc_id").cast("bigint"),
            node=F.col("fingerprint").cast("bigint"),
        )
    )
    by_fingerprint = rows.filter(F.col("node").isNotNull()).groupBy("node")
    nodes = checkpoint(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )

    roots = connected_components(
        _find_spanning_edges(nodes.select("node"), max_distance, capacity)
    )
    nodes = checkpoint(
        join_lookup(nodes, roots, ["node"], "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("component_size")
    )
    duplicate_nodes = join_lookup(
        nodes, components.filter(F.col("component_size") > 1), ["root"]
    )

    clustered = join_lookup(
        rows,
        duplicate_nodes.select("node", "component_id", "component_size"),
        ["node"],
        "left",
    )
    clustered = clustered.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    ).fillna({"component_size": 1})
    return restore_input_columns(clustered, docs, "component_id", "component_size")


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def _majority_bits(text: bytes, shingle_words: int, seed: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
        > len(hashes) // 2
    )


def _find_spanning_edges(
    nodes: DataFrame, max_distance: int, capacity: int
) -> DataFrame:
    """Return edges with the same connectivity as all matching pairs. Each shard emits fewer edges than it has rows."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        buckets = shard["bucket"].to_numpy()
        keys = shard["node"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, buckets))
        order = order[is_run_start(buckets[order], keys[order])]
        unique_nodes, leaf_to_node = np.unique(
            keys[order].view(np.int64), return_inverse=True
        )
        roots = np.arange(len(unique_nodes))
        for leaf_pairs in find_close_pairs(
            build_tries(keys[order], is_run_start(buckets[order])), max_distance
        ):
            roots = union_components(roots, leaf_to_node[leaf_pairs])
        return pa.table({"node": unique_nodes, "root": unique_nodes[roots]}).filter(
            unique_nodes != unique_nodes[roots]
        )

    initial_bucket = nodes.withColumn("open_bits", F.lit(-1).cast("bigint"))
    refine = partial(_bucket_by_bit_blocks, n_blocks=max_distance + 1)
    return search_buckets_by_shard(
        initial_bucket, refine, find_shard_edges, "node bigint, root bigint", capacity
    )


def _bucket_by_bit_blocks(nodes: DataFrame, n_blocks: int) -> DataFrame:
    """Assign the bits that may differ within a bucket to blocks round-robin, then bucket by each block's value."""
    open_bits = F.col("open_bits")
    zero_mask = F.lit(0).cast("bigint")
    bit_masks = F.array(
        *(F.shiftleft(zero_mask + 1, position) for position in range(N_BITS))
    )
    open_bit_masks = F.filter(bit_masks, lambda bit: bit.bitwiseAND(open_bits) != 0)

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(
            open_bit_masks, lambda _, position: position % n_blocks == block_index
        )
        return F.aggregate(block_bits, zero_mask, lambda acc, bit: acc.bitwiseOR(bit))

    exploded = nodes.withColumn(
        "block", F.explode(F.array(*map(build_block_mask, range(n_blocks))))
    )
    return exploded.select(
        "node", open_bits.bitwiseXOR(F.col("block")).alias("open_bits")
    ).withColumns(
        {
            "bucket": F.xxhash64(open_bits, F.col("node").bitwiseOR(open_bits)),
            "is_finest": F.bit_count(open_bits) <= n_blocks,
        }
    )
