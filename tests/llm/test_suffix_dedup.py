"""Tests for suffix array construction and exact substring deduplication, checked against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelhouse.llm import suffix_array, suffix_dedup
from panelhouse.llm.arrays import lengths_to_offsets
from panelhouse.llm.shards import ShardLayout
from panelhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, generate_text, get_removed_spans


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes), max_size=6
    ),
    st.integers(1, 3),
)
def test_suffixes_are_sorted_with_ties_broken_by_position(strings, n_copies):
    strings, offsets = strings * n_copies, lengths_to_offsets(
        [len(string) for string in strings] * n_copies
    )
    expected = sorted(
        (string[i:], start + i)
        for string, start in zip(strings, offsets)
        for i in range(len(string))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "SLAB_SUFFIXES", 16)
        actual = suffix_array.build_suffix_array(
            np.frombuffer(b"".join(strings), np.uint8), offsets
        )
    assert actual.tolist() == [position for _, position in expected]


def make_overlapping_texts():
    """Build documents from overlapping substrings of one source, with duplicates, periodic runs and a common prefix."""
    rng = random.Random(1)
    source = generate_text(0, 300, "fr")
    prefix = generate_text(1, 12)
    starts_per_doc = [[rng.randrange(len(source)) for _ in range(3)] for _ in range(60)]
    texts = [
        prefix
        + "".join(source[start : start + rng.randint(30, 90)] for start in starts)
        for starts in starts_per_doc
    ]
    texts += [texts[3]] * 5 + [
        "ab" * 300,
        "b" + "ab" * 40,
        "\0" * 70,
        "\0" * 50,
        None,
        "",
        "x" * 49,
        "x" * 49,
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def assert_matches_brute_force(frame, docs, width=50):
    rows = remove_repeated_bytes(
        frame(DOCS_SCHEMA, docs).repartition(3), width
    ).collect()
    assert {
        row.doc_id: (get_removed_spans(row), row.kept_bytes) for row in rows
    } == brute_force.dedupe_bytes(docs, width)


@pytest.mark.parametrize("width", [16, 50])
def test_removes_exactly_the_substrings_seen_in_earlier_documents(frame, width):
    assert_matches_brute_force(frame, make_overlapping_texts(), width)


@pytest.mark.parametrize("bytes_per_piece", [1e-9, 1e9])
def test_result_is_independent_of_sharding_chunking_and_anchor_skew(
    frame, monkeypatch, as_if_large, bytes_per_piece
):
    monkeypatch.setattr(
        suffix_dedup, "shards_for", lambda *_: ShardLayout(7, fan_out=3)
    )
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_SUFFIX_ARRAY", 900)
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_PIECE", bytes_per_piece)
    assert_matches_brute_force(frame, make_overlapping_texts())


def test_removes_only_cross_document_matches_of_at_least_50_bytes(frame):
    shared_text = generate_text(2, 30)[:50]
    repeated_text = generate_text(3, 30)
    docs = [
        (1, f"<{shared_text}>"),
        (2, f"[{shared_text}]"),
        (3, f"({shared_text[:49]})"),
        (4, repeated_text * 2),
        (4, f"[{shared_text}]{repeated_text}"),
    ]
    rows = remove_repeated_bytes(frame(DOCS_SCHEMA, docs)).collect()
    removed_spans = sorted((row.doc_id, get_removed_spans(row)) for row in rows)
    assert removed_spans == [(1, []), (2, [(1, 51)]), (3, []), (4, []), (4, [(0, 52)])]
