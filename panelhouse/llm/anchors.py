"""A lossless prefilter that discards windows that cannot be duplicated in a corpus.

A window is a fixed number of consecutive bytes or words. Its anchor is the minimum hash of its n-grams
(winnowing), so equal windows have equal anchors. Adjacent windows usually share an anchor and are grouped into a
segment (see `Stretches`). Only segments are shuffled, and only those with a repeated anchor need verification.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelhouse.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    run_offsets,
    sliding_minima,
    is_run_start,
)
from panelhouse.llm.shards import (
    PACKED_SCHEMA,
    ShardLayout,
    buffer_tables,
    columns_to_numpy,
    factorize,
    apply_per_shard,
)
from panelhouse.llm.texts import split_into_blocks

_REPEATS_SCHEMA = "doc_rank bigint, repeated array<int>, crowded array<bigint>"


class Stretches(NamedTuple):
    """Segments of consecutive windows that share an anchor, in text order. `starts` are offsets into the block."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def only(self, segment_indices: pa.Array) -> "Stretches":
        """Select segments using a list column of segment indices within each row's text."""
        rows = np.repeat(
            np.arange(len(segment_indices)),
            segment_indices.value_lengths().fill_null(0).to_numpy(),
        )
        offsets = lengths_to_offsets(
            np.bincount(self.rows, minlength=len(segment_indices))
        )
        selected = offsets[rows] + segment_indices.flatten().to_numpy()
        # Rows with the same id share one index list, so some indices may be out of range for a given row.
        selected = selected[selected < offsets[rows + 1]]
        return Stretches(*(column[selected] for column in self))


def group_windows_by_anchor(
    gram_hashes: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> Stretches:
    """Group the windows of the texts at `offsets` into segments, given the n-gram hash at each position."""
    anchors = sliding_minima(gram_hashes, window_size - gram_size + 1)
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(window_ends)), np.diff(np.searchsorted(boundaries, offsets))
    )
    valid_indices = np.flatnonzero(boundaries[:-1] < window_ends[rows])
    starts = boundaries[valid_indices]
    return Stretches(
        rows[valid_indices],
        starts,
        boundaries[valid_indices + 1] - starts,
        anchors[starts],
    )


def truncate_anchors(anchors: np.ndarray, shards: ShardLayout) -> np.ndarray:
    """Truncate anchors to enough bits to distinguish them within a shard. Collisions only cause false positives."""
    return (mix_hash(anchors) >> max(64 - 30 - shards.count.bit_length(), 1)).astype(
        np.int64
    ) + 1


def find_repeated_segments(
    texts_df: DataFrame,
    find_segments: Callable[[pa.Array], Stretches],
    shards: ShardLayout,
    hot_threshold: float = float("inf"),
) -> DataFrame:
    """For each `doc_rank`, list the indices of the segments whose anchor occurs more than once in the corpus.

    The indices are returned in `repeated`. Each hot anchor (a `truncate_anchors` value that occurs more than
    `hot_threshold` times) is listed once, in the `crowded` column of an arbitrary row. Anchor counts are
    pre-aggregated within each task, so frequent anchors do not cause shard skew.
    """

    def emit_anchor_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in buffer_tables(
            _build_anchor_occurrences(block, find_segments(block["text"]), shards)
            for block in split_into_blocks(batches)
        ):
            yield from _pack_anchor_counts(occurrences, shards).to_batches()

    packed_df = texts_df.mapInArrow(emit_anchor_counts, PACKED_SCHEMA)
    repeats_df = apply_per_shard(
        packed_df,
        shards,
        lambda occurrences: _find_repeated_anchors(occurrences, shards, hot_threshold),
        PACKED_SCHEMA,
    )
    return apply_per_shard(repeats_df, shards, _group_by_document, _REPEATS_SCHEMA)


def _build_anchor_occurrences(
    block: pa.RecordBatch, segments: Stretches, shards: ShardLayout
) -> pa.Table:
    segment_indices = (
        np.arange(len(segments.rows))
        - lengths_to_offsets(np.bincount(segments.rows))[segments.rows]
    )
    return pa.table(
        {
            "doc_rank": block["doc_rank"].to_numpy()[segments.rows],
            "place": segment_indices.astype(np.int32),
            "anchor": truncate_anchors(segments.anchors, shards),
        }
    )


def _pack_anchor_counts(occurrences: pa.Table, shards: ShardLayout) -> pa.Table:
    """Pack occurrences for the shuffle, with the task-local count on one row per anchor.

    The remaining rows are known duplicates and get a count of 0.
    """
    doc_ranks, anchors = columns_to_numpy(occurrences, "doc_rank", "anchor")
    order = np.argsort(anchors)
    offsets = run_offsets(anchors[order])
    counts = np.zeros(len(anchors), np.int32)
    counts[order[offsets[:-1]]] = np.diff(offsets)
    columns = {
        "doc_rank": doc_ranks,
        "place": occurrences["place"],
        "anchor": anchors * (counts > 0),
        "count": counts,
    }
    return shards.pack(pa.table(columns), np.where(counts > 0, anchors, doc_ranks))


def _find_repeated_anchors(
    occurrences: pa.Table, shards: ShardLayout, hot_threshold: float
) -> pa.Table:
    anchors, counts = columns_to_numpy(occurrences, "anchor", "count")
    group_ids, _ = factorize(occurrences["anchor"])
    totals = np.bincount(group_ids, counts)[group_ids]
    hot_anchors = np.zeros_like(anchors)
    hot_rows = np.flatnonzero(totals > hot_threshold)
    first_hot_rows = hot_rows[np.unique(anchors[hot_rows], return_index=True)[1]]
    hot_anchors[first_hot_rows] = anchors[first_hot_rows]
    repeats = (
        occurrences.select(["doc_rank", "place"])
        .append_column("crowded", pa.array(hot_anchors))
        .filter(totals != 1)
    )
    return shards.pack(repeats, repeats["doc_rank"].to_numpy())


def _group_by_document(answers: pa.Table) -> pa.Table:
    answers = answers.sort_by([("doc_rank", "ascending"), ("place", "ascending")])
    doc_ranks, segment_indices, hot_anchors = columns_to_numpy(
        answers, "doc_rank", "place", "crowded"
    )
    offsets = run_offsets(doc_ranks)
    return pa.table(
        {
            "doc_rank": doc_ranks[offsets[:-1]],
            "repeated": pa.ListArray.from_arrays(offsets, segment_indices),
            "crowded": pa.ListArray.from_arrays(
                lengths_to_offsets(hot_anchors > 0)[offsets],
                hot_anchors[hot_anchors > 0],
            ),
        }
    )
