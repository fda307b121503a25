"""Cluster near-duplicate documents using Order MinHash for candidates and banded alignment for verification.

1. Deduplicate exact copies and compute Order MinHash sketches for each distinct text.
2. Group texts that share a sketch into an LSH bucket. Align each with the bucket's earliest text (its
   representative), which links even a very large group of near duplicates in linear time.
3. If a bucket's other members still span several clusters, links may be missing. Pair those texts on their
   rarest shingles, using a prefix filter with no false negatives, and align the resulting pairs too.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.llm.alignment import meets_alignment_threshold
from panelhouse.llm.components import connected_components
from panelhouse.llm.documents import (
    join_sparse_annotations,
    doc_rank,
    select_ranked_texts,
    alias_input_columns,
    restore_input_columns,
    sanitized_text,
)
from panelhouse.llm.order_minhash import (
    hash_shingle_occurrences,
    compute_order_sketches,
)
from panelhouse.llm.texts import split_into_blocks, apply_text_udf, hash_shingles
from panelhouse.operators.joins import join_lookup, salted_join
from panelhouse.scratch import checkpoint

_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Parameters for near-duplicate detection.

    Two texts are linked if their shingle sequences match in at least a `similarity` fraction of alignment columns.
    Without reordering or repetition, this equals the Jaccard similarity of their shingles. With the defaults, two
    long texts exactly at the threshold share a sketch with probability 1 - (1 - 0.8^4)^16 > 0.999.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 16
    sketch_size: int = 4


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add `class_id`, the id of the earliest document in each cluster, and flag later documents as `is_duplicate`.

    Words are split on whitespace and compared case-insensitively. A text shorter than one shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster. Rows with the same id are treated as
    versions of one document and share its cluster. See `documents` for the handling of missing ids and extra
    columns, and for memory usage on very long texts. Empty input produces empty output.
    """
    texts = select_ranked_texts(docs).select(F.col("doc_rank").alias("node"), "text")
    exact_edges, members = _build_lsh_buckets(texts, settings)
    candidates = checkpoint(
        join_lookup(texts, members.select("node").distinct(), ["node"], "left_semi")
    )

    bucket_pairs = members.filter(F.col("node") != F.col("other"))
    clusters = connected_components(
        _filter_aligned_pairs(
            bucket_pairs.select("node", "other").distinct(), candidates, settings
        )
    )
    unresolved_texts = join_lookup(
        candidates, _find_mixed_bucket_members(bucket_pairs, clusters), ["node"]
    )
    cross_cluster_edges = _filter_aligned_pairs(
        _find_cross_cluster_pairs(unresolved_texts, settings), candidates, settings
    )

    clusters = connected_components(
        clusters.union(cross_cluster_edges).union(exact_edges)
    )
    labelled = join_sparse_annotations(docs, clusters.toDF("doc_rank", "class_id"))
    canonical_id = F.col("class_id")
    return labelled.withColumns(
        {
            "class_id": F.coalesce(canonical_id, doc_rank()),
            "is_duplicate": canonical_id.isNotNull(),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the unmodified row of the earliest document in each cluster.

    If several rows have that document's id, ties are broken by text and then by the other values cast to string.
    """
    clustered = cluster_near_duplicates(
        alias_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")), settings
    )
    deduped = clustered.filter(~F.col("is_duplicate"))
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("class_id").orderBy(sanitized_text(), "values")
        )
        deduped = deduped.withColumn("values", F.struct("*").cast("string"))
        deduped = deduped.withColumn("place", row_number).filter(F.col("place") == 1)
    return restore_input_columns(deduped, docs)


def _build_lsh_buckets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the edges from exact duplicates to their originals, and the members of each non-singleton `bucket`.

    Each member row has its bucket's earliest node in `other`.
    """

    def compute_sketches(block: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(block, settings.shingle_words)
        occurrence_hashes = hash_shingle_occurrences(shingles, offsets)
        sketches = compute_order_sketches(
            occurrence_hashes, offsets, settings.n_sketches, settings.sketch_size
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * settings.n_sketches, sketches.ravel()
        )

    digest = F.unhex(F.md5("text")).alias("digest")
    sketches = apply_text_udf(compute_sketches, "array<bigint>", F.col("text")).alias(
        "sketches"
    )
    sketched = checkpoint(texts.select("node", digest, sketches))
    with_originals = checkpoint(
        join_lookup(
            sketched,
            _earliest_per_duplicate_key(sketched, "digest"),
            ["digest"],
            "left",
        )
    )
    is_exact_duplicate = F.coalesce(F.col("node") != F.col("other"), F.lit(False))
    members = with_originals.filter(~is_exact_duplicate).select(
        "node", F.explode("sketches").alias("bucket")
    )
    members = checkpoint(
        join_lookup(members, _earliest_per_duplicate_key(members, "bucket"), ["bucket"])
    )
    return with_originals.filter(is_exact_duplicate).select("node", "other"), members


def _earliest_per_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    return groups.filter(F.col("size") > 1).drop("size")


def _filter_aligned_pairs(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose texts meet the alignment threshold. Either join key may be skewed."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            hashed_columns = (
                hash_shingles(block[name], settings.shingle_words)
                for name in ("text", "shorter_text")
            )
            sequences = (
                np.split(shingles, offsets[1:-1])
                for shingles, offsets in hashed_columns
            )
            is_aligned = [
                meets_alignment_threshold(first, second, settings.similarity)
                for first, second in zip(*sequences)
            ]
            yield block.select(["node", "other"]).filter(is_aligned)

    pairs = salted_join(checkpoint(pairs), texts.toDF("other", "other_text"), ["other"])
    pairs = salted_join(pairs, texts, ["node"])
    is_longer = F.octet_length("text") >= F.octet_length("other_text")
    longer = (
        F.when(is_longer, F.col("text")).otherwise(F.col("other_text")).alias("text")
    )
    shorter = (
        F.when(is_longer, F.col("other_text"))
        .otherwise(F.col("text"))
        .alias("shorter_text")
    )
    return pairs.select("node", "other", longer, shorter).mapInArrow(
        verify_pairs, "node bigint, other bigint"
    )


def _find_mixed_bucket_members(
    bucket_pairs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each `node` and its cluster `root` for buckets whose non-representative members span several clusters."""
    bucket_pairs = join_lookup(bucket_pairs, clusters, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    buckets = bucket_pairs.groupBy("bucket").agg(
        _has_multiple_clusters().alias("is_divided")
    )
    mixed_buckets = buckets.filter("is_divided").select("bucket")
    return (
        join_lookup(bucket_pairs, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_cross_cluster_pairs(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return candidate pairs from different clusters, including every pair that shares enough shingles to align."""
    can_reach_overlap = F.least("left", "other_left") >= _min_shared_shingles(
        F.col("size") + F.col("other_size"), settings
    )
    candidates = prefix_filter_join(texts, settings).filter(
        (F.col("root") != F.col("other_root")) & can_reach_overlap
    )
    return (
        candidates.select(F.greatest("node", "other"), F.least("node", "other"))
        .toDF("node", "other")
        .distinct()
    )


def prefix_filter_join(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Self-join texts on their prefix shingles, which are those that could be a similar pair's rarest shared shingle.

    Each text is identified by `node` and its cluster by `root`. Shingles are ordered by frequency, and those found
    in only one cluster are skipped. A pair's overlap is bounded by `left`, the number of shingles remaining in each
    text from their rarest shared one onward. The smaller text must have enough remaining to match a text of its own
    size, so texts that share only a template are never paired. In each shingle's posting list, the largest cluster
    is indexed but never used as a probe, so its members are not paired with each other.
    """

    def compute_occurrence_hashes(block: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(block, settings.shingle_words)
        return pa.ListArray.from_arrays(
            offsets, hash_shingle_occurrences(shingles, offsets).view(np.int64)
        )

    shingles = apply_text_udf(
        compute_occurrence_hashes, "array<bigint>", F.col("text")
    ).alias("shingles")
    shingled = checkpoint(
        texts.select("node", "root", F.hash("text").alias("tag"), shingles)
    )
    postings = (
        shingled.withColumn("size", F.size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n_texts"), _has_multiple_clusters().alias("is_shared")
    )
    postings = salted_join(
        postings, counts.filter("is_shared").drop("is_shared"), ["shingle"]
    )
    n_remaining = F.dense_rank().over(
        Window.partitionBy("node", "tag").orderBy(F.desc("n_texts"), "shingle")
    )
    postings = postings.select(
        "shingle", "node", "root", "size", n_remaining.alias("left")
    )
    prefixes = checkpoint(
        postings.filter(
            F.col("left") >= settings.similarity * F.col("size") - _FLOAT_TOLERANCE
        )
    )

    cluster_counts = prefixes.groupBy("shingle", "root").count()
    largest = cluster_counts.groupBy("shingle").agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("n_classes")
    )
    probes = join_lookup(
        prefixes, largest.filter(F.col("n_classes") > 1).drop("n_classes"), ["shingle"]
    )
    probes = probes.filter(F.col("root") != F.col("largest")).select(*prefixes.columns)
    # At least one side must qualify as the smaller text, so a probe that doesn't joins only to postings that do.
    may_be_smaller = F.col("left") >= _min_shared_shingles(2 * F.col("size"), settings)
    probes = probes.withColumn("probe_may_be_smaller", may_be_smaller)
    probes = probes.toDF(
        "shingle",
        "other",
        "other_root",
        "other_size",
        "other_left",
        "probe_may_be_smaller",
    )
    accepted_probe_flags = F.explode(
        F.when(may_be_smaller, F.lit([True, False])).otherwise(F.lit([True]))
    )
    indexed = prefixes.withColumn("probe_may_be_smaller", accepted_probe_flags)
    return salted_join(indexed, probes, ["shingle", "probe_may_be_smaller"])


def _min_shared_shingles(
    combined_size: Column, settings: NearDuplicateSettings
) -> Column:
    """Return the minimum shingle overlap for two texts of this combined size to meet the similarity threshold."""
    return (
        combined_size * (settings.similarity / (1 + settings.similarity))
        - _FLOAT_TOLERANCE
    )


def _has_multiple_clusters() -> Column:
    return F.min("root") != F.max("root")
