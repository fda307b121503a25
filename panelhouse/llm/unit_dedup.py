"""Deduplicate lines, paragraphs and passages by grouping on their digests."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.anchors import (
    Stretches,
    find_repeated_segments,
    group_windows_by_anchor,
)
from panelhouse.llm.arrays import enumerate_items, group_minima, mix_hash, hash_ranges
from panelhouse.llm.documents import (
    join_annotations,
    count_corpus_bytes,
    select_ranked_texts,
    sanitized_text,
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
from panelhouse.llm.spans import pack_spans, with_removed_spans, remove_spans
from panelhouse.llm.texts import (
    Characters,
    Words,
    split_into_blocks,
    decode_texts,
    split_words,
)

# Minimum number of line feeds between two words that starts a new unit.
LINE_FEEDS_BY_UNIT = {"line": 1, "paragraph": 2}
# Sentinel digest for a unit that a task has already identified as a duplicate.
_KNOWN_DUPLICATE_DIGEST = 0


def remove_repeated_units(
    docs: DataFrame, unit: str = "line", passage_words: int | None = 50
) -> DataFrame:
    """Deduplicate lines (or paragraphs) across the corpus, keeping the first occurrence of each.

    Units are compared by a 64-bit digest that ignores case and whitespace differences. Occurrences are ordered
    by `doc_id`, then by offset. Any unit with at least one word is eligible; blank lines are preserved.
    Line matching misses text pasted into the middle of a line, so every window of `passage_words` words is also a
    unit. Pass None to disable this. If a window overlaps its first occurrence, only the part after it is removed.

    Adds `removed_spans` (character offsets into the original text) and `kept_text`. A removed line includes its
    line feed. Null and empty texts are unchanged. Rows that share an id are ordered by offset only, so duplicate
    rows are not deduplicated against each other. See `documents` for the handling of missing ids and other columns,
    and for memory usage on very long texts. Empty input produces empty output.
    """
    if unit not in LINE_FEEDS_BY_UNIT:
        raise ValueError(f"unit must be one of {sorted(LINE_FEEDS_BY_UNIT)}.")
    shards = shards_for(docs.sparkSession, count_corpus_bytes(docs))
    texts = select_ranked_texts(docs)
    if passage_words:
        repeated_segments = find_repeated_segments(
            texts, partial(_segments_from_texts, passage_words), shards
        )
        texts = select_ranked_texts(
            join_annotations(
                docs.select("doc_id", "text"), repeated_segments.drop("crowded")
            ),
            "repeated",
        )

    def extract_units(block: pa.RecordBatch) -> pa.Table:
        characters = decode_texts(block["text"])
        words = split_words(characters)
        units = [_extract_lines(block, characters, words, LINE_FEEDS_BY_UNIT[unit])]
        if passage_words:
            units.append(_extract_passages(block, characters, words, passage_words))
        return pa.concat_tables(units)

    def emit_packed_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for units in buffer_tables(map(extract_units, split_into_blocks(batches))):
            yield from _pack_units(units, shards).to_batches()

    def find_duplicate_spans(units: pa.Table) -> pa.Table:
        return pack_spans(units.filter(_is_duplicate_unit(units)), shards)

    spans = apply_per_shard(
        texts.mapInArrow(emit_packed_units, PACKED_SCHEMA),
        shards,
        find_duplicate_spans,
        PACKED_SCHEMA,
    )
    text = F.when(F.col("text").isNotNull(), sanitized_text())
    annotated_docs = with_removed_spans(docs, spans, shards)
    return annotated_docs.withColumn(
        "kept_text", remove_spans(text, F.col("removed_spans"), "string")
    )


def _extract_lines(
    block: pa.RecordBatch, characters: Characters, words: Words, min_line_feeds: int
) -> pa.Table:
    line_starts = np.append(0, np.flatnonzero(characters.codes == ord("\n")) + 1)
    word_lines = np.repeat(
        np.arange(len(line_starts) - 1),
        np.diff(np.searchsorted(words.starts, line_starts)),
    )
    boundaries = np.union1d(
        np.flatnonzero(np.diff(word_lines) >= min_line_feeds) + 1, words.offsets
    )
    unit_starts = boundaries[:-1]
    unit_ends = boundaries[1:]
    char_ranges = (
        line_starts[word_lines[unit_starts]],
        line_starts[word_lines[unit_ends - 1] + 1],
    )
    return _build_unit_table(
        block,
        characters,
        *char_ranges,
        ~hash_ranges(words.hashes, unit_starts, unit_ends),
    )


def _extract_passages(
    block: pa.RecordBatch, characters: Characters, words: Words, n_words: int
) -> pa.Table:
    segments = _segments_from_words(n_words, words)
    window_starts = _window_starts(segments)
    rows = np.repeat(segments.rows, segments.n_windows)
    starts = words.starts[window_starts]
    ends = words.ends[window_starts + n_words - 1]
    digests = hash_ranges(words.hashes, window_starts, window_starts + n_words)
    # Compare all windows within each text: a short repeating phrase forms a single segment, so its anchor looks unique.
    group_ids, _ = factorize(pa.chunked_array([digests ^ mix_hash(rows)]))
    earliest_ends = group_minima(group_ids, ends)[group_ids]
    is_duplicate = ends > earliest_ends
    starts[is_duplicate], digests[is_duplicate] = (
        np.maximum(starts, earliest_ends)[is_duplicate],
        _KNOWN_DUPLICATE_DIGEST,
    )
    is_candidate = is_duplicate | np.isin(
        window_starts, _window_starts(segments.only(block["repeated"]))
    )
    return _build_unit_table(
        block,
        characters,
        starts[is_candidate],
        ends[is_candidate],
        digests[is_candidate],
    )


def _window_starts(segments: Stretches) -> np.ndarray:
    segment_indices, window_offsets = enumerate_items(segments.n_windows)
    return segments.starts[segment_indices] + window_offsets


def _segments_from_texts(n_words: int, texts: pa.Array) -> Stretches:
    return _segments_from_words(n_words, split_words(decode_texts(texts)))


def _segments_from_words(n_words: int, words: Words) -> Stretches:
    ngram_size = (n_words + 1) // 2
    starts = np.arange(len(words.hashes))
    ngram_hashes = hash_ranges(
        words.hashes, starts, np.minimum(starts + ngram_size, len(starts))
    )
    return group_windows_by_anchor(ngram_hashes, words.offsets, ngram_size, n_words)


def _build_unit_table(
    block: pa.RecordBatch,
    characters: Characters,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
) -> pa.Table:
    rows = np.searchsorted(characters.offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_rank": block["doc_rank"].take(rows),
            "text_tag": block["text_tag"].take(rows),
            "start": (starts - characters.offsets[rows]).astype(np.int32),
            "length": (
                np.minimum(ends, characters.offsets[rows + 1] - 1) - starts
            ).astype(np.int32),
            "digest": digests.view(np.int64),
        }
    )


def _pack_units(units: pa.Table, shards: ShardLayout) -> pa.Table:
    """Shard a task's first occurrences by digest and its duplicates by document, so frequent units cause no skew."""
    doc_ranks, digests = columns_to_numpy(units, "doc_rank", "digest")
    is_duplicate = _is_duplicate_unit(units)
    units = units.drop_columns("digest").append_column(
        "digest", pa.array(np.where(is_duplicate, _KNOWN_DUPLICATE_DIGEST, digests))
    )
    return shards.pack(units, np.where(is_duplicate, doc_ranks, digests))


def _is_duplicate_unit(units: pa.Table) -> np.ndarray:
    doc_ranks, starts, digests = columns_to_numpy(units, "doc_rank", "start", "digest")
    group_ids, _ = factorize(units["digest"])
    in_later_document = doc_ranks > group_minima(group_ids, doc_ranks)[group_ids]
    positions = np.where(in_later_document, np.iinfo(starts.dtype).max, starts)
    return (positions > group_minima(group_ids, positions)[group_ids]) | (
        digests == _KNOWN_DUPLICATE_DIGEST
    )
