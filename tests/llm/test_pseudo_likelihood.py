"""Tests for the masked language model, using a synthetic language in which each word determines the next."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm import pseudo_likelihood, window_network
from panelhouse.llm.pseudo_likelihood import (
    SHARED_CELL,
    score_documents,
    tokenize_texts,
    train_masked_model,
)
from panelhouse.llm.window_network import (
    BATCH_SIZE,
    EXTRA_TOKEN_WEIGHTS,
    N_SLOTS,
    N_WEIGHTS,
    log_probabilities,
)
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA

RANDOM_WEIGHTS = np.random.default_rng(0).normal(0, 0.3, N_WEIGHTS)


def make_sequential_tokens(start, count=300):
    return [f"w{(start + step) % 40}" for step in range(count)]


def train_test_model(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "MIN_TOKENS_PER_COPY", 60_000)
        return train_masked_model(docs, rounds_per_epoch=2)


@pytest.fixture(scope="module")
def corpus(frame):
    return frame(
        DOCS_SCHEMA,
        [(doc_id, " ".join(make_sequential_tokens(doc_id))) for doc_id in range(800)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_test_model(corpus)


@pytest.fixture(scope="module")
def varied(frame):
    """Return synthetic texts and their model: 3,000 words occur 100 times, 50 occur 99 times and 30,000 occur once."""
    texts = [
        " ".join(
            [
                *(f"w{n}" for n in range(3050 if doc_id else 3000)),
                *(f"r{doc_id}x{n}" for n in range(300)),
            ]
        )
        for doc_id in range(100)
    ]
    return texts, train_test_model(frame(DOCS_SCHEMA, list(enumerate(texts))))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    token_ids = rng.integers(0, N_SLOTS, 50)
    offsets = np.array([0, 1, 1, 50])
    step = rng.normal(0, 1e-6, N_WEIGHTS)
    loss_minus, loss_plus = (
        -log_probabilities(RANDOM_WEIGHTS + sign * step, token_ids, offsets).mean()
        for sign in (-1, 1)
    )
    gradient = window_network.compute_gradient(RANDOM_WEIGHTS, token_ids, offsets)
    assert gradient @ step == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-5)


def test_masked_token_distribution_depends_on_left_and_right_context():
    def predict_distribution(left, right):
        sequences = np.array([[left, token_id, right] for token_id in range(N_SLOTS)])
        return np.exp(
            log_probabilities(
                RANDOM_WEIGHTS, sequences.ravel(), np.arange(N_SLOTS + 1) * 3
            )[1::3]
        )

    assert predict_distribution(5, 6).sum() == pytest.approx(1)
    assert not np.allclose(predict_distribution(5, 6), predict_distribution(7, 6))
    assert not np.allclose(predict_distribution(5, 6), predict_distribution(5, 7))


@pytest.mark.parametrize("n_extras", [1, 512, 3001])
def test_extra_tokens_are_included_in_distribution_and_gradient(n_extras):
    rng = np.random.default_rng(2)
    vocab_size = N_SLOTS + n_extras
    weights = rng.normal(0, 0.3, N_WEIGHTS + n_extras * EXTRA_TOKEN_WEIGHTS)
    token_ids = np.array(
        [[vocab_size - 1, token_id, 6] for token_id in range(vocab_size)]
    ).ravel()
    offsets = np.arange(vocab_size + 1) * 3
    step = rng.normal(0, 1e-6, len(weights))
    assert np.exp(
        log_probabilities(weights, token_ids, offsets)[1::3]
    ).sum() == pytest.approx(1)
    loss_minus, loss_plus = (
        -log_probabilities(weights + sign * step, token_ids, offsets).mean()
        for sign in (-1, 1)
    )
    assert window_network.compute_gradient(
        weights, token_ids, offsets
    ) @ step == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-5)


def test_extra_tokens_start_at_unigram_frequency_and_learn_from_context():
    token_ids = np.tile(np.arange(40_000, 42_000), 200)
    counts = np.bincount(token_ids) + 0.1
    offsets = np.array([0, len(token_ids)])
    weights = window_network.initialize_weights(counts, 0)
    unigram_log_probs = np.log(counts[token_ids] / counts.sum())
    np.testing.assert_allclose(
        log_probabilities(weights, token_ids, offsets), unigram_log_probs, atol=1e-4
    )
    trained_weights = window_network.train(weights, token_ids, offsets, 0.01, 0)
    assert (
        log_probabilities(trained_weights, token_ids, offsets).mean()
        > unigram_log_probs.mean() / 2
    )


def test_frequent_words_get_unique_token_ids(varied):
    tokens, _ = tokenize_texts(pa.array([f"w{n}" for n in range(3050)]))
    token_ids = varied[1].vocabulary.cells_of(tokens)
    assert len(set(token_ids[:3000]) - {SHARED_CELL}) == 3000 and set(
        token_ids[3000:]
    ) == {SHARED_CELL}


def test_vocabulary_thresholds_apply_to_small_corpus(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a " * 6 + "b " * 3 + "c")])
    for min_count, min_share, vocab_size in [(2, 0, 2), (1, 0.5, 1)]:
        model = train_masked_model(
            docs, epochs=0, min_count=min_count, min_share=min_share
        )
        assert len(model.vocabulary.tokens) == vocab_size


def test_token_scores_match_brute_force():
    rng = np.random.default_rng(3)
    weights = rng.normal(0, 0.3, N_WEIGHTS + 2500 * EXTRA_TOKEN_WEIGHTS)
    token_ids = rng.integers(0, N_SLOTS + 2500, 300)
    expected = [
        score
        for sequence in np.split(token_ids, [1, 1, 4])
        for score in brute_force.masked_scores(weights, sequence)
    ]
    np.testing.assert_allclose(
        log_probabilities(weights, token_ids, np.array([0, 1, 1, 4, 300])), expected
    )


@pytest.mark.parametrize(
    "apply, bytes_per_token",
    [(log_probabilities, 750), (window_network.compute_gradient, 1600)],
)
def test_peak_memory_per_batch_is_bounded(apply, bytes_per_token):
    token_ids = np.arange(BATCH_SIZE, dtype=np.int32) // 4 * 2
    offsets = np.array([0, BATCH_SIZE])
    weights = window_network.initialize_weights(np.ones(N_SLOTS + 512), 0)
    apply(weights, token_ids, offsets)
    tracemalloc.start()
    try:
        apply(weights, token_ids, offsets)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak / BATCH_SIZE < bytes_per_token


def test_repeated_tokens_across_batches_match_brute_force_without_mutating_inputs():
    token_ids = (
        np.random.default_rng(4).zipf(1.2, BATCH_SIZE + 300) % 3000 * 701 % 3000
    ).astype(np.int32)
    inputs = (
        window_network.initialize_weights(np.bincount(token_ids) + 1, 0),
        token_ids,
        np.array([0, len(token_ids)]),
    )
    for array in inputs:
        array.setflags(write=False)
    trained_weights = window_network.train(*inputs, 0.01, 0).astype(float)
    trained_weights.setflags(write=False)
    expected = list(brute_force.masked_scores(trained_weights, token_ids))
    np.testing.assert_allclose(
        log_probabilities(trained_weights, *inputs[1:]), expected
    )


def test_word_counts_are_exact(varied):
    texts, model = varied
    counts = Counter(" ".join(texts).split())
    assert dict(model.counts.collect()) == dict(
        zip(tokenize_texts(pa.array(counts))[0].tolist(), counts.values())
    )
    assert model.counts.count() == len(counts)


def test_rare_words_split_shared_probability_mass_by_count(frame, varied):
    texts, model = varied
    counts = Counter(" ".join(texts).split())
    rare_words = [word for word, count in counts.items() if count < 100]
    docs = frame("words string", [(" ".join(rare_words),)]).selectExpr(
        "posexplode(split(words, ' ')) AS (doc_id, text)"
    )
    scores = [
        row.pseudo_log_likelihood
        for row in sorted(score_documents(docs, model).collect())
    ]
    shares = np.exp(
        scores
        - log_probabilities(model.weights, np.array([SHARED_CELL]), np.array([0, 1]))
    )
    rare_mass = sum(counts[word] for word in rare_words)
    unseen_mass = 30_000 + 1
    np.testing.assert_allclose(
        shares,
        [counts[word] / (rare_mass + unseen_mass) for word in rare_words],
        rtol=1e-4,
    )
    assert shares.sum() + model.unseen_mass / model.shared_mass == pytest.approx(
        1, rel=1e-4
    )


def test_identical_texts_get_same_score_regardless_of_doc_id(
    frame, varied, as_if_large
):
    text = "w1 r1x1 r1x1 w3001 unknown"
    docs = frame(
        DOCS_SCHEMA,
        [(1, text), (2, text), (2, text), (2, "r2x2"), (None, text), (None, text)],
    )
    rows = [
        row for row in score_documents(docs, varied[1]).collect() if row.text == text
    ]
    assert [row[2:4] for row in rows] == [
        (5, pytest.approx(rows[0].pseudo_log_likelihood, abs=1e-4))
    ] * 5


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    frame, model
):
    ordered_words = make_sequential_tokens(7, 120)
    texts = [
        " ".join(ordered_words),
        " ".join(random.Random(0).sample(ordered_words, 120)),
        "never seen before",
        None,
    ]
    rows = score_documents(frame(DOCS_SCHEMA, list(enumerate(texts))), model).collect()
    assert (
        rows[0].pseudo_perplexity
        < 3
        < 40
        < rows[1].pseudo_perplexity
        < rows[2].pseudo_perplexity
    )
    assert rows[3][2:] == (0, 0.0, None)
    tokens, offsets = tokenize_texts(pa.array(texts[:1]))
    token_log_probs = log_probabilities(
        model.weights, model.vocabulary.cells_of(tokens), offsets
    )
    assert (rows[0].n_tokens, rows[0].pseudo_log_likelihood) == (
        120,
        pytest.approx(token_log_probs.sum(), abs=1e-3),
    )


def test_model_is_independent_of_partitioning(corpus, model):
    np.testing.assert_array_equal(
        train_test_model(corpus.repartition(3)).weights, model.weights
    )
