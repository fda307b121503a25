"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelhouse.llm.fm_index import Intervals, BurrowsWheelerTransform, WordIndex
from panelhouse.llm.spelling import VariantRules, group_variants, extract_words
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, with_conflicting_columns
from tests.test_task_failures import inject_task_failure


def make_occurrences_df(frame, counts):
    return frame("word string", [(word,) for word in Counter(counts).elements()])


def test_forward_and_reverse_intervals_match_sorted_rotation_ranks():
    cyclic_text = "#abab#abc#bab#c"
    bwt = BurrowsWheelerTransform(
        np.array(["#abc".index(letter) for letter in cyclic_text]), len(cyclic_text)
    )

    def count_smaller_rotations(text, pattern):
        return sum(
            (text * 2)[start : start + len(pattern)] < pattern
            for start in range(len(text))
        )

    intervals, pattern = Intervals(*np.array([[0], [0], [len(cyclic_text)]])), ""
    for letter, size in zip("#bab#", (4, 2, 2, 2, 1)):
        intervals, pattern = (
            bwt.extend(intervals, np.array(["#abc".index(letter)])),
            letter + pattern,
        )
        assert np.ravel(intervals).tolist() == [
            count_smaller_rotations(cyclic_text, pattern),
            count_smaller_rotations(cyclic_text[::-1], pattern[::-1]),
            size,
        ]


@settings(deadline=None, max_examples=200)
@given(st.sets(st.text("abé🌍", min_size=1, max_size=7), min_size=1, max_size=60))
@example({"a", "aa", "axaa"})
def test_search_schemes_find_each_word_within_one_edit_once(words):
    words = sorted(words)
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    lengths = np.array([len(word) for word in words])
    halves = [(0 * lengths, lengths // 2), (lengths // 2, lengths)]
    actual = [
        (words[a], words[b])
        for half in halves
        for pairs in index.search(word_ids, *half)
        for a, b in pairs.T
    ]
    assert sorted(actual) == [
        (a, b)
        for a in words
        for b in words
        if len(a) >= len(b) and brute_force.is_within_one_edit(a, b)
    ]


@pytest.mark.parametrize("capacity", [10_000, 12])
def test_variants_match_brute_force(frame, as_if_large, capacity):
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)]
    words += [f"internationally{word}" for word in words[:150]] + [
        f"{word}internationally" for word in words[:150]
    ]
    counts = {word: rng.choice([1, 2, 2, 3, 4, 9, 20, 45]) for word in words}
    rules = VariantRules(min_length=1, min_count=2, min_ratio=2)
    variants_df = group_variants(make_occurrences_df(frame, counts), rules, capacity)
    assert_rows_equal(variants_df, brute_force.find_spelling_variants(counts, 1, 2, 2))


def test_resolves_chains_breaks_ties_and_applies_thresholds(frame):
    counts = {
        "recieve": 5,
        "receve": 25,
        "receive": 125,
        "received": 625,
        "receiver": 625,
        "deceived": 3124,
    }
    counts |= {"recieved": 4, "eceve": 900, "unrelated": 5}
    assert_rows_equal(
        group_variants(make_occurrences_df(frame, counts)),
        [
            ("recieve", "receve", "received", 5, 1, 25),
            ("receve", "receive", "received", 25, 2, 125),
            ("receive", "received", "received", 125, 3, 625),
            ("received", None, "received", 625, 3, None),
            ("receiver", None, "receiver", 625, 2, None),
            ("deceived", None, "deceived", 3124, 1, None),
            ("unrelated", None, "unrelated", 5, 0, None),
        ],
    )


def test_only_ascii_letters_are_lowercased(frame):
    words_df = extract_words(frame(DOCS_SCHEMA, [(1, "ÉCOLE d'Été,x×y aĀb 4U")]))
    assert [row.word for row in words_df.collect()] == [
        "École",
        "d",
        "Été",
        "x×y",
        "a",
        "b",
        "u",
    ]


def test_handles_edge_case_rows_long_texts_and_long_words(frame):
    long_word = "ab" * 1500
    rows = [
        (1, "Colour " * 200_000),
        *[(2, "colours " * 3)] * 2,
        (None, f"{long_word} {long_word}c " * 5),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        inject_task_failure(frame(DOCS_SCHEMA, [*rows, (None, None)]))
    ).selectExpr("*", "1 AS word", "2 AS n")
    assert_rows_equal(
        group_variants(extract_words(docs)),
        [
            ("colour", None, "colour", 200_000, 1, None),
            ("colours", "colour", "colour", 6, 1, 200_000),
            *((word, None, word, 5, 1, None) for word in (long_word, f"{long_word}c")),
        ],
    )


def test_empty_or_null_input_returns_no_rows(frame):
    assert group_variants(extract_words(frame(DOCS_SCHEMA, []))).collect() == []
    assert group_variants(frame("word string, n int", [(None, 1)] * 9)).collect() == []


def test_min_ratio_must_exceed_one_to_prevent_cycles():
    with pytest.raises(ValueError, match="more frequent"):
        VariantRules(min_ratio=1)
