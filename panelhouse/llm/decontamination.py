"""Detect benchmark questions in documents, including variants with changed numbers, names or units."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import enumerate_items, lengths_to_offsets, hash_ranges
from panelhouse.llm.documents import join_sparse_annotations, select_ranked_texts
from panelhouse.llm.templates import (
    LITERAL,
    NAME,
    NUMBER,
    Lexicon,
    Tokens,
    build_lexicon,
    tokenize,
)
from panelhouse.llm.texts import Characters, split_into_blocks, decode_texts
from panelhouse.operators.joins import join_by_size
from panelhouse.scratch import checkpoint, run_with_metrics

# Size cap for the Bloom filter of benchmark windows (32 MiB). Saturation affects performance, not correctness.
MAX_FILTER_BITS = 2**28
FILTER_BITS_PER_WINDOW = 512

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"
WEAK = "weak"

_WINDOWS = """
    doc_rank bigint, text_tag int, n_tokens bigint, place bigint, start bigint, end bigint, key bigint,
    slots array<bigint>
"""


@dataclass(frozen=True)
class MatchSettings:
    """Window size and thresholds for contamination matching. An item shorter than a window must match in full."""

    window: int = 13
    # A match with fewer tokens may be coincidental, unless it is verbatim and has at least `min_chars` characters.
    min_tokens: int = 6
    min_chars: int = 24
    lexicon: Lexicon = field(default_factory=build_lexicon)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings | None = None
) -> DataFrame:
    """Add `is_contaminated`, `n_leaks`, and `leak_kind`, `leak_start`, `leak_end` and `leak_consistency` of one leak.

    See `find_leaks`. The longest non-weak leak is reported. If all leaks are `weak`, the longest of them is reported
    and the document is not flagged. Null and empty texts are never flagged, nor is any document if the benchmark is
    empty. Empty input gives an empty result. See `documents` for the handling of null ids, duplicate rows, very long
    texts and other columns.
    """
    ranked_leak = F.struct(
        (F.col("kind") != WEAK).alias("is_contaminated"),
        (F.col("end") - F.col("start")).alias("length"),
        *(
            F.col(name).alias(f"leak_{name}")
            for name in ("kind", "start", "end", "consistency")
        ),
    )
    by_item = find_leaks(docs, benchmark, settings).groupBy(
        "doc_rank", "text_tag", "item_id"
    )
    leaks = by_item.agg(F.max(ranked_leak).alias("leak"))
    doc_leaks = leaks.groupBy("doc_rank", "text_tag").agg(
        F.count("*").alias("n_leaks"), F.max("leak").alias("leak")
    )
    flagged = join_sparse_annotations(
        docs,
        doc_leaks.select("doc_rank", "text_tag", "n_leaks", "leak.*").drop("length"),
    )
    is_contaminated = F.coalesce("is_contaminated", F.lit(False))
    return flagged.withColumns(
        {"n_leaks": F.zeroifnull("n_leaks"), "is_contaminated": is_contaminated}
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings | None = None
) -> DataFrame:
    """Return one row per document span that matches part of a benchmark item (`item_id`, `text`).

    Token windows are hashed and joined, both as literal text and as templates. Template windows that align with
    the same item form a leak if their slots are consistent: names and units that are equal in the item are equal in
    the document, and distinct names stay distinct. Numbers may be equal by chance, so they only affect the
    `consistency` score, which is 1 if each number in the item maps to a single number in the document.

    Returns `doc_rank`, `text_tag`, `item_id`, the character offsets `start` and `end`, `consistency`, and `kind`:
    `verbatim`, `reparameterised` or `weak`. Any item with at least one token can match. A leak is weak unless it has
    `min_tokens` literal tokens, has a window of that many tokens that is at least half literal, or is verbatim and
    either `min_chars` long or the whole document. A window that occurs several times in the benchmark is attributed
    to the smallest item id and evaluated on its own, so a shared instruction doesn't cause join fan-out.
    """
    settings = settings or MatchSettings()
    benchmark_windows, metrics = run_with_metrics(
        checkpoint,
        _build_benchmark_windows(benchmark, settings),
        n_rows=F.count("*"),
        widths=F.collect_set("width"),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, metrics["n_rows"])
    )
    widths = metrics["widths"]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield from _find_candidate_windows(
                block, settings.lexicon, widths, bloom_filter.value
            )

    max_bytes = (
        metrics["n_rows"] * 8 * (len(benchmark_windows.columns) + 3 + settings.window)
    )
    matches = join_by_size(
        select_ranked_texts(docs).mapInArrow(find_candidates, _WINDOWS),
        benchmark_windows,
        ["key"],
        max_bytes,
    )
    width = F.col("width")
    n_slots = F.size("slots")
    literals_before = F.col("literals_before")
    n_literals = F.max(literals_before + width - n_slots) - F.min(literals_before)
    has_strong_window = F.bool_or(
        (width >= min(settings.min_tokens, settings.window)) & (2 * n_slots <= width)
    )
    alignments = matches.groupBy(
        "doc_rank",
        "text_tag",
        "item_id",
        n_slots > 0,
        F.col("place") - F.col("item_place"),
        F.when(F.col("is_shared"), F.col("item_place")),
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.array_distinct(
            F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
        ).alias("fillings"),
        (has_strong_window | (n_literals >= settings.min_tokens)).alias(
            "has_enough_tokens"
        ),
        F.bool_or(F.col("n_tokens") == width).alias("is_whole_text"),
    )
    slot_pairs = F.col("fillings")
    is_verbatim = F.forall(slot_pairs, lambda pair: pair["item_slots"] == pair["slots"])
    is_distinctive = (F.col("end") - F.col("start") >= settings.min_chars) | F.col(
        "is_whole_text"
    )
    is_strong_match = F.col("has_enough_tokens") | (is_verbatim & is_distinctive)
    kind = (
        F.when(~is_strong_match, WEAK)
        .when(is_verbatim, VERBATIM)
        .otherwise(REPARAMETERISED)
    )
    number_pairs = _filter_by_slot_type(slot_pairs, NUMBER)
    consistency = F.coalesce(
        F.try_divide(_count_distinct(number_pairs["item_slots"]), F.size(number_pairs)),
        F.lit(1.0),
    )
    leaks = alignments.filter(_is_consistent_mapping(slot_pairs)).withColumns(
        {"consistency": consistency, "kind": kind}
    )
    return leaks.select(
        "doc_rank", "text_tag", "item_id", "start", "end", "consistency", "kind"
    ).distinct()


def _is_consistent_mapping(slot_pairs: Column) -> Column:
    """Check that each non-numeric item value maps to a single document value, and that names map one-to-one."""
    names = _filter_by_slot_type(slot_pairs, NAME)
    non_numeric = F.array_except(slot_pairs, _filter_by_slot_type(slot_pairs, NUMBER))
    return (_count_distinct(non_numeric["item_slots"]) == F.size(non_numeric)) & (
        _count_distinct(names["slots"]) == F.size(names)
    )


def _filter_by_slot_type(slot_pairs: Column, slot_type: int) -> Column:
    return F.filter(slot_pairs, lambda pair: pair["slots"].bitwiseAND(3) == slot_type)


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            characters = decode_texts(block["text"])
            for tokens in tokenize(characters, settings.lexicon):
                lengths = np.diff(tokens.words.offsets)
                widths = np.clip(lengths, 1, settings.window)
                rows, positions = enumerate_items(np.maximum(lengths - widths + 1, 0))
                starts = tokens.words.offsets[rows] + positions
                keys = hash_ranges(tokens.template(), starts, starts + widths[rows])
                window_batch = _build_window_batch(
                    block, characters, tokens, starts, starts + widths[rows], keys
                )
                literal_offsets = lengths_to_offsets(tokens.types == LITERAL)
                literals_before = pa.array(
                    literal_offsets[starts]
                    - literal_offsets[tokens.words.offsets[rows]]
                )
                yield window_batch.append_column(
                    "width", pa.array(widths[rows])
                ).append_column("literals_before", literals_before)

    items = select_ranked_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    windows = items.mapInArrow(
        extract_windows, f"{_WINDOWS}, width bigint, literals_before bigint"
    )
    # Drop slot-only templates, which don't identify an item. The item's literal windows can still match.
    windows = windows.filter(F.size("slots") < F.col("width"))
    pattern = F.transform("slots", lambda value: F.array_position("slots", value))
    origin = F.expr(
        "struct(doc_rank AS item_id, place AS item_place, slots AS item_slots)"
    )
    grouped = windows.groupBy("key", "width", pattern.alias("pattern"))
    deduplicated = grouped.agg(
        F.min(F.struct(origin.alias("origin"), "literals_before")).alias("first"),
        (F.min(origin) != F.max(origin)).alias("is_shared"),
    )
    return deduplicated.select(
        "key", "width", "is_shared", "first.literals_before", "first.origin.*"
    )


def _build_bloom_filter(benchmark_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits per window, one from each 32-bit half of its key."""
    n_bits = min(
        2 ** (FILTER_BITS_PER_WINDOW * max(n_windows, 1)).bit_length(), MAX_FILTER_BITS
    )
    bits = benchmark_windows.select(
        F.explode(F.array("key", F.shiftright("key", 32))).alias("bit")
    )
    word_index = F.shiftright(F.col("bit").bitwiseAND(n_bits - 1), 6).alias("cell")
    word_masks = (
        bits.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("mask"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[word_masks["cell"].to_numpy()] = word_masks["mask"].to_numpy()
    return words


def _find_candidate_windows(
    block: pa.RecordBatch,
    lexicon: Lexicon,
    widths: Sequence[int],
    bloom_filter: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    characters = decode_texts(block["text"])
    for tokens in tokenize(characters, lexicon):
        template = tokens.template()
        offsets = tokens.words.offsets
        for width in widths:
            rows, positions = enumerate_items(
                np.maximum(np.diff(offsets) - width + 1, 0)
            )
            starts = offsets[rows] + positions
            keys = hash_ranges(template, starts, starts + width).view(np.int64)
            for shift in (0, 32):
                bits = keys >> shift & 64 * len(bloom_filter) - 1
                hits = np.flatnonzero(bloom_filter[bits >> 6] >> (bits & 63) & 1)
                starts, keys = starts[hits], keys[hits]
            if len(keys):
                yield _build_window_batch(
                    block, characters, tokens, starts, starts + width, keys
                )


def _build_window_batch(
    block: pa.RecordBatch,
    characters: Characters,
    tokens: Tokens,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    words = tokens.words
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    window_ids, positions = enumerate_items(ends - starts)
    token_indices = starts[window_ids] + positions
    is_slot = tokens.types[token_indices] != LITERAL
    slot_offsets = lengths_to_offsets(
        np.bincount(window_ids[is_slot], minlength=len(starts))
    )
    return pa.record_batch(
        {
            "doc_rank": block["doc_rank"].take(rows),
            "text_tag": block["text_tag"].take(rows),
            "n_tokens": np.diff(words.offsets)[rows],
            "place": starts - words.offsets[rows],
            "start": words.starts[starts] - characters.offsets[rows],
            "end": words.ends[ends - 1] - characters.offsets[rows],
            "key": keys.view(np.int64),
            "slots": pa.ListArray.from_arrays(
                slot_offsets, tokens.slot_values(token_indices[is_slot])
            ),
        }
    )
