"""Exact substring deduplication across documents, using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, but deduplication only requires equal windows to be co-located.
Texts are split into overlapping fragments, one per segment of windows with the same anchor, and the fragments are
partitioned by anchor. Each shard sorts all suffixes of its fragments, which makes equal windows adjacent.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.anchors import (
    Stretches,
    truncate_anchors,
    find_repeated_segments,
    group_windows_by_anchor,
)
from panelhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_grams,
    enumerate_items,
    group_minima,
    lengths_to_offsets,
    hash_ranges,
    run_offsets,
)
from panelhouse.llm.documents import (
    join_annotations,
    count_corpus_bytes,
    doc_rank,
    text_hash,
)
from panelhouse.llm.shards import (
    PACKED_SCHEMA,
    ShardLayout,
    buffer_tables,
    columns_to_numpy,
    factorize,
    apply_per_shard,
    shards_for,
)
from panelhouse.llm.spans import (
    SPAN_COLUMNS,
    pack_spans,
    with_removed_spans,
    remove_spans,
)
from panelhouse.llm.suffix_array import group_equal_windows
from panelhouse.llm.texts import split_into_blocks, to_byte_buffer
from panelhouse.scratch import checkpoint

# Estimated fragment size. An anchor is a hot key if its fragments alone would roughly fill one shard.
BYTES_PER_PIECE = 64
# Caps the broadcast list of hot anchors at 32 MiB. This only affects load balancing across tasks.
MAX_CROWDED_ANCHORS = 2**22
# Each shard's fragments are sorted in partitions of roughly this size.
BYTES_PER_SUFFIX_ARRAY = 2**19
ROUTES_PER_SHARD = 256


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs in an earlier document.

    Matching uses the UTF-8 bytes of the original input; repeats within a single document are kept. Adds
    `removed_spans`, the maximal removed ranges as byte offsets, and `kept_bytes`, which is binary because a span
    may end inside a multi-byte character. Hashes are only used for partitioning; matches are compared byte for byte.

    Nothing is removed from null or empty texts or those shorter than `min_bytes`, and null text gives empty
    `kept_bytes`. Rows with the same ID are not deduplicated against each other. See `documents` for the handling of
    missing IDs and other columns, and for memory usage on very long texts. Empty input returns an empty result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16.")
    spark = docs.sparkSession
    n_bytes = count_corpus_bytes(docs)
    shards = shards_for(spark, n_bytes)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    columns = (
        doc_rank().alias("doc_rank"),
        text_hash().alias("text_tag"),
        text_bytes.alias("text"),
    )

    skew_threshold = n_bytes / shards.count / BYTES_PER_PIECE
    repeats = checkpoint(
        find_repeated_segments(
            docs.select(*columns),
            partial(_find_segments, min_bytes),
            shards,
            skew_threshold,
        )
    )
    hot_anchors_df = repeats.select(F.explode("crowded").alias("anchor")).limit(
        MAX_CROWDED_ANCHORS
    )
    hot_anchors = spark.sparkContext.broadcast(
        np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy())
    )

    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in buffer_tables(
            _extract_fragments(block, min_bytes, shards, hot_anchors.value)
            for block in split_into_blocks(batches)
        ):
            yield from _pack_fragments(fragments, shards).to_batches()

    def search_shard(fragments: pa.Table) -> pa.Table:
        return pack_spans(_find_repeated_spans(fragments, min_bytes), shards)

    candidates = join_annotations(
        docs.select("doc_id", "text"), repeats.drop("crowded")
    ).filter(F.col("repeated").isNotNull())
    packed_fragments = candidates.select(*columns, "repeated").mapInArrow(
        emit_fragments, PACKED_SCHEMA
    )
    annotated = with_removed_spans(
        docs,
        apply_per_shard(packed_fragments, shards, search_shard, PACKED_SCHEMA),
        shards,
    )
    return annotated.withColumn(
        "kept_bytes", remove_spans(text_bytes, F.col("removed_spans"), "binary")
    )


def _find_segments(window: int, texts: pa.Array) -> Stretches:
    data, offsets = to_byte_buffer(texts)
    gram_size = window // 16 * 8
    eight_grams = byte_grams(data, gram_size)
    hashes = np.zeros(len(data), np.uint64)
    for offset in range(0, gram_size, 8):
        hashes += eight_grams[offset : offset + len(data)]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    return group_windows_by_anchor(hashes, offsets, gram_size, window)


def _extract_fragments(
    block: pa.RecordBatch, window: int, shards: ShardLayout, crowded: np.ndarray
) -> pa.Table:
    """Extract the text of repeated segments as fragments, with a partition key (`route`) that co-locates equal windows.

    To mitigate skew, the windows of a hot anchor (one listed in `crowded`) are emitted individually and keyed by
    their own hash, which spreads them across all shards.
    """
    data, offsets = to_byte_buffer(block["text"])
    segments = _find_segments(window, block["text"]).only(block["repeated"])
    partition_keys = truncate_anchors(segments.anchors, shards)
    is_hot_anchor = np.searchsorted(crowded, partition_keys, "left") < np.searchsorted(
        crowded, partition_keys, "right"
    )
    strides = np.where(is_hot_anchor, 1, window)
    segment_ids, positions = enumerate_items(-(-segments.n_windows // strides))
    window_offsets = positions * strides[segment_ids]
    rows = segments.rows[segment_ids]
    partition_keys = partition_keys[segment_ids]
    is_hot = is_hot_anchor[segment_ids]
    starts = segments.starts[segment_ids] + window_offsets
    lengths = (
        np.minimum(
            strides[segment_ids], segments.n_windows[segment_ids] - window_offsets
        )
        + window
        - 1
    )
    if is_hot.any():
        partition_keys[is_hot] = hash_ranges(
            data, starts[is_hot], starts[is_hot] + window
        ).view(np.int64)

    padded = sliding_window_view(
        np.append(data, np.zeros(2 * window, np.uint8)), 2 * window
    )
    content = padded[starts][np.arange(2 * window) < lengths[:, None]]
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(content)]
    return pa.table(
        {
            "doc_rank": block["doc_rank"].take(rows),
            "text_tag": block["text_tag"].take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "route": partition_keys,
            "piece": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        }
    )


def _pack_fragments(fragments: pa.Table, shards: ShardLayout) -> pa.Table:
    """Pack fragments for the shuffle. Copies in later documents are known duplicates, so only their spans are sent."""
    doc_ranks, partition_keys = columns_to_numpy(fragments, "doc_rank", "route")
    codes, uniques = factorize(fragments["piece"])
    is_duplicate = doc_ranks > group_minima(codes, doc_ranks)[codes]
    records = (
        fragments.select(SPAN_COLUMNS)
        .append_column(
            "route",
            pa.array(
                (partition_keys % ROUTES_PER_SHARD * ~is_duplicate).astype(np.uint8)
            ),
        )
        .append_column("piece", uniques.take(pa.array(codes, mask=is_duplicate)))
    )
    return shards.pack(records, np.where(is_duplicate, doc_ranks, partition_keys))


def _find_repeated_spans(records: pa.Table, window: int) -> pa.Table:
    fragments = records.filter(records["piece"].is_valid())
    n_partitions = min(
        ceil(fragments["piece"].nbytes / BYTES_PER_SUFFIX_ARRAY), ROUTES_PER_SHARD
    )
    partition_ids = fragments["route"].to_numpy().astype(np.int32) % max(
        n_partitions, 1
    )
    spans = [
        _find_duplicate_windows(fragments.filter(partition_ids == partition_id), window)
        for partition_id in np.unique(partition_ids)
    ]
    return pa.concat_tables(
        [records.filter(records["piece"].is_null()).select(SPAN_COLUMNS), *spans]
    )


def _find_duplicate_windows(fragments: pa.Table, window: int) -> pa.Table:
    """Use a suffix array to find the spans of windows that also occur in an earlier document."""
    doc_ranks, text_hashes, starts, lengths = columns_to_numpy(fragments, *SPAN_COLUMNS)
    codes, uniques = factorize(fragments["piece"])
    data, offsets = to_byte_buffer(uniques)
    min_ranks = np.repeat(group_minima(codes, doc_ranks), np.diff(offsets))
    positions, group_ids = group_equal_windows(data, offsets, window)
    min_ranks[positions] = group_minima(group_ids, min_ranks[positions])[group_ids]

    rows, window_offsets = enumerate_items(lengths - window + 1)
    is_duplicate = doc_ranks[rows] > min_ranks[offsets[codes][rows] + window_offsets]
    run_bounds = run_offsets(rows, is_duplicate)
    duplicate_runs = np.flatnonzero(is_duplicate[run_bounds[:-1]])
    rows = rows[run_bounds[duplicate_runs]]
    window_offsets = window_offsets[run_bounds[duplicate_runs]]
    spans = (starts[rows] + window_offsets).astype(np.int32), (
        np.diff(run_bounds)[duplicate_runs] + window - 1
    ).astype(np.int32)
    return pa.table([doc_ranks[rows], text_hashes[rows], *spans], SPAN_COLUMNS)
