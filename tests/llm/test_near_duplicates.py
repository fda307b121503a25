"""Tests for Order MinHash, banded alignment, connected components and near-duplicate clustering."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelhouse.llm import alignment
from panelhouse.llm.arrays import mix_hash, lengths_to_offsets
from panelhouse.llm.components import connected_components
from panelhouse.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    prefix_filter_join,
)
from panelhouse.llm.order_minhash import (
    hash_shingle_occurrences,
    compute_order_sketches,
)
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text, words

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=25)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 9), st.integers(0, 9))
def test_bit_parallel_banded_alignment_matches_brute_force(
    first, second, max_lag, max_lead
):
    expected = brute_force.max_alignment_matches(first, second, max_lag, max_lead)
    assert alignment.count_banded_matches(first, second, max_lag, max_lead) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.25, 0.5, 0.8, 1.0]))
def test_threshold_check_with_band_widening_is_exact(first, second, threshold):
    matches = brute_force.max_alignment_matches(first, second)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_FIRST_BAND", 1)
        meets_threshold = alignment.meets_alignment_threshold(
            np.array(first), np.array(second), threshold
        )
    assert meets_threshold == (
        matches / (len(first) + len(second) - matches) >= threshold
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    items = np.arange(400)
    sequences = [items, items, items[:320], items[::-1], np.tile(items, 4), items[:2]]
    offsets = lengths_to_offsets(list(map(len, sequences)))
    sketches = compute_order_sketches(
        hash_shingle_occurrences(mix_hash(np.concatenate(sequences)), offsets),
        offsets,
        500,
        4,
    )
    collision_rates = (sketches[1:] == sketches[0]).mean(axis=1)
    assert collision_rates == pytest.approx([1, 0.8**4, 0, 0.25**4, 0], abs=0.05)


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_of_chain_star_and_random_graphs(frame, links_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 90)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(-60, 0), rng.randrange(-60, 0)) for _ in range(40)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame("a bigint, b bigint", edges), links_per_task)
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_clusters_match_brute_force_on_transitive_near_duplicates(frame, as_if_large):
    rng = random.Random(4)
    texts = [generate_text(seed, 120) for seed in range(6)]
    for _ in range(70):
        texts.append(
            replace_words(rng.choice(texts), *rng.sample(range(120), rng.randint(0, 4)))
        )
    halves = generate_text(7, 60), generate_text(8, 60)
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        texts[0].upper().replace(" ", "\n"),
    ]
    texts += ["a b", "A  b", "a c", None, " "]
    docs = list(zip(rng.sample(range(999), len(texts)), texts))
    clusters = cluster_near_duplicates(frame(DOCS_SCHEMA, docs).repartition(3))
    expected = [
        (doc_id, root, doc_id != root)
        for doc_id, root in brute_force.near_duplicate_classes(docs).items()
    ]
    assert_rows_equal(clusters.drop("text"), expected)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(frame):
    first, second = words(1, 104), words(2, 104)
    docs = [
        (1, " ".join(first)),
        (2, " ".join(first[:84])),
        (3, " ".join(second)),
        (4, " ".join(second[:83])),
    ]
    assert_rows_equal(
        drop_near_duplicates(frame(DOCS_SCHEMA, [*docs, docs[0], (None, docs[2][1])])),
        [docs[0], *docs[2:]],
    )


def test_tie_break_is_deterministic_for_rows_with_same_id_and_text(frame):
    rows = [(1, "a", "web"), (1, "a", "books"), (1, "a", "news")]
    assert_rows_equal(
        drop_near_duplicates(frame(f"{DOCS_SCHEMA}, source string", rows)), [rows[1]]
    )


def test_prefix_filter_does_not_pair_texts_sharing_only_a_template(frame):
    template = generate_text(0, 175)
    texts = [
        f"{template} {' '.join(f'own{node}x{pos}' for pos in range(25))}"
        for node in range(300)
    ]
    rows = [
        (node, node, text)
        for node, text in enumerate([*texts, replace_words(texts[7], 190)])
    ]
    matches = prefix_filter_join(
        frame("node bigint, root bigint, text string", rows), NearDuplicateSettings()
    ).collect()
    assert all({row.node, row.other} & {7, 300} for row in matches)
    assert any({row.node, row.other} == {7, 300} for row in matches)
