"""Group the spelling variants in a corpus under their canonical forms.

Neighbours (words at edit distance 1) are found with an `fm_index` of the vocabulary. The vocabulary grows with the
corpus, so the index is sharded: a single edit leaves one half of a word unchanged, and all words that share that half
go to the same shard. Oversized buckets are split recursively by halving the range that contains the edit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import is_run_start
from panelhouse.llm.buckets import search_buckets_by_shard
from panelhouse.llm.documents import sanitized_text
from panelhouse.llm.fm_index import WordIndex
from panelhouse.operators.joins import join_lookup
from panelhouse.scratch import checkpoint, run_with_metrics

# Matches runs of ASCII letters and U+00C0 to U+00FF, the range of Latin-1 that contains its accented letters.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
WORDS_PER_SHARD = 100_000

_NEIGHBOUR_COLUMNS = {
    "word": "string",
    "n_near": "bigint",
    "nearest": "string",
    "nearest_n": "bigint",
}


@dataclass(frozen=True)
class VariantRules:
    """Thresholds that determine which words are eligible and when one is a variant of another."""

    min_length: int = 6
    min_count: int = 5
    # Minimum frequency ratio of a preferred spelling to its variant.
    min_ratio: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "A word needs a letter, and a form must be more frequent than its variants."
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return one (`doc_id`, `word`) row per match of `pattern` in each full text, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate input rows produce duplicate words. Other columns are ignored.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(sanitized_text(), F.lit(pattern), 0)).alias(
            "word"
        ),
    )
    word = F.col("word")
    lowercased = F.when(
        word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return matches.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    capacity: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Count each `word` and map those that meet the length and frequency thresholds to their canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Returns per `word`:

    * `form` and `form_n`: its most frequent neighbour and that neighbour's count, if the count is at least
      `min_ratio` times the word's own; otherwise null. Ties are broken by code-point order.
    * `root`: the canonical spelling, found by following `form` transitively. A word with no `form` is its own root.
    * `n` and `n_near`: its count and its number of neighbours.

    Null words and other columns are ignored, and empty input returns no rows. Word length is unlimited; the search
    takes one step per character, but only for words that share a half with another word.
    """
    eligible = occurrences.select("word").filter(F.length("word") >= rules.min_length)
    words = checkpoint(
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= rules.min_count)
    )
    is_variant = F.col("nearest_n") >= rules.min_ratio * F.col("n")
    annotated = words.join(
        find_near_words(words, capacity).hint("merge"), "word", "left"
    ).select(
        "word",
        F.when(is_variant, F.col("nearest")).alias("form"),
        F.when(is_variant, F.col("nearest")).otherwise(F.col("word")).alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_variant, F.col("nearest_n")).alias("form_n"),
    )
    return _resolve_canonical_forms(checkpoint(annotated))


def find_near_words(words: DataFrame, capacity: int = WORDS_PER_SHARD) -> DataFrame:
    """Return each word's neighbour count (`n_near`) and most frequent neighbour (`nearest`, with count `nearest_n`).

    Expects distinct words with their counts in `n`. Words without neighbours are omitted. Pairs are aggregated
    within each shard and never shuffled.
    """
    # An insertion is detected as a deletion from the longer word, so also bucket each word with those one character longer.
    length = F.length("word")
    candidates = words.select(
        "word", "n", F.explode(F.array(length, length + 1)).alias("query_length")
    )
    candidates = candidates.withColumns(
        {"error_start": F.lit(0), "error_end": F.col("query_length")}
    )
    schema = ", ".join(map(" ".join, _NEIGHBOUR_COLUMNS.items()))
    best = F.min(F.struct(-F.col("nearest_n"), "nearest", "nearest_n")).alias("best")
    shard_results = search_buckets_by_shard(
        candidates, _halve_error_range, _search_shard, schema, capacity
    )
    totals = shard_results.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return totals.select("word", "n_near", "best.nearest", "best.nearest_n")


def _halve_error_range(words: DataFrame) -> DataFrame:
    """Split the range of possible edit positions in two, and bucket words by the prefix and suffix around each half."""
    start = F.col("error_start")
    end = F.col("error_end")
    length = F.col("query_length")
    middle = F.shiftright(start + end, 1)
    halves = F.array(
        F.struct(start, middle.alias("error_end")),
        F.struct(middle.alias("error_start"), end),
    )
    halved = words.select("word", "n", length, F.inline(halves)).filter(start < end)
    bucket = F.xxhash64(
        length, start, end, F.left("word", start), F.right("word", length - end)
    )
    return halved.withColumns({"bucket": bucket, "is_finest": end - start == 1})


def _search_shard(shard: pa.Table) -> pa.Table:
    _, bucket_ids, bucket_sizes = np.unique(
        shard["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    shard = shard.filter(bucket_sizes[bucket_ids] > 1).sort_by("word")
    is_new_word = is_run_start(shard["word"].to_numpy())
    words = shard["word"].filter(is_new_word)
    counts = shard["n"].to_numpy()[is_new_word]
    by_frequency = np.argsort(-counts, kind="stable")
    frequency_ranks = np.argsort(by_frequency)
    n_near = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words))
    for word_ids, neighbour_ids in _find_near_pairs(
        shard, words.to_pylist(), np.cumsum(is_new_word) - 1
    ):
        np.add.at(n_near, word_ids, 1)
        np.minimum.at(best_ranks, word_ids, frequency_ranks[neighbour_ids])
    matched = np.flatnonzero(n_near)
    nearest = by_frequency[best_ranks[matched]]
    return pa.table(
        [words.take(matched), n_near[matched], words.take(nearest), counts[nearest]],
        list(_NEIGHBOUR_COLUMNS),
    )


def _find_near_pairs(
    shard: pa.Table, words: list[str], row_to_word: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (word, neighbour) index pairs for this shard's edit ranges. Equal-length pairs are already symmetric."""
    if not words:
        return
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    is_query = shard["query_length"].to_numpy() == lengths[row_to_word]
    error_range = (
        shard[name].to_numpy()[is_query] for name in ("error_start", "error_end")
    )
    for pairs in WordIndex(words).search(row_to_word[is_query], *error_range):
        yield pairs
        yield pairs[::-1, lengths[pairs[0]] > lengths[pairs[1]]]


def _resolve_canonical_forms(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping. Counts grow geometrically along a chain, so this converges quickly."""
    columns = words.columns
    while True:
        next_roots = words.filter(F.col("form").isNotNull()).select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        updated = join_lookup(words, next_roots, ["root"], "left").withColumn(
            "root", F.coalesce("next", "root")
        )
        updated, metrics = run_with_metrics(
            checkpoint, updated, n_moved=F.count("next")
        )
        words = updated.select(*columns)
        if not metrics["n_moved"]:
            return words
