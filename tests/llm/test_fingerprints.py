"""Tests for one-permutation MinHash against exact Jaccard similarity and a per-bin reference implementation."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelhouse.llm.arrays import mix_hash
from panelhouse.llm.fingerprints import (
    FingerprintFormat,
    add_fingerprints,
    fingerprint,
    estimate_jaccard,
)
from panelhouse.llm.texts import hash_shingles
from tests.llm import brute_force
from tests.llm.samples import generate_text


def estimate_similarities(frame, pairs, form=FingerprintFormat()):
    fingerprints = frame("a string, b string", pairs).select(
        *(fingerprint(F.col(name), form).alias(name) for name in "ab")
    )
    return np.array(
        fingerprints.select(estimate_jaccard(F.col("a"), F.col("b"), form)).collect()
    ).ravel()


def reference_fingerprint(text, form):
    def hash_int(value):
        return int(mix_hash(np.array([value % 2**64], np.uint64))[0])

    def hash_to_bin(hashed):
        return (hashed >> 32) * form.n_bins >> 32

    hashes, _ = hash_shingles(pa.array([text or ""]), form.shingle_words)
    min_hashes = {
        hash_to_bin(hashed): hashed for hashed in sorted(hashes.tolist(), reverse=True)
    }
    packed = 0
    for bin_index in range(form.n_bins):
        probes = (
            hash_to_bin(hash_int(attempt * form.n_bins + bin_index))
            for attempt in count()
        )
        source_bin = (
            bin_index
            if bin_index in min_hashes
            else next(probe for probe in probes if probe in min_hashes)
        )
        packed |= (
            hash_int(min_hashes[source_bin] + bin_index) % 2**form.n_bits
            << bin_index * form.n_bits
        )
    return packed.to_bytes(form.n_bins * form.n_bits // 8, "little")


@pytest.mark.parametrize(
    "form",
    [FingerprintFormat(), FingerprintFormat(96, 1, 2), FingerprintFormat(12, 8, 1)],
)
def test_fingerprints_match_reference_implementation(frame, form):
    texts = [
        None,
        "é 🌍",
        "again " * 40,
        *(generate_text(n_words, n_words) for n_words in (6, 30, 300, 5000)),
    ]
    actual = add_fingerprints(
        frame("text string", [(text,) for text in texts]), form
    ).collect()
    assert dict(actual) == {text: reference_fingerprint(text, form) for text in texts}


@pytest.mark.parametrize("n_bits", [1, 2, 4, 8])
@pytest.mark.parametrize("n_words", [12, 600])
def test_estimates_are_unbiased_with_and_without_empty_bins(frame, n_bits, n_words):
    def generate_with_suffix(seed, suffix_seed):
        return (
            f"{generate_text(seed, n_words)} {generate_text(suffix_seed, n_words // 3)}"
        )

    pairs = [
        (generate_with_suffix(seed, seed + 500), generate_with_suffix(seed, seed + 900))
        for seed in range(150)
    ]
    errors = estimate_similarities(frame, pairs, FingerprintFormat(n_bits=n_bits)) - [
        brute_force.jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(frame):
    assert (
        estimate_similarities(frame, [(f"a{i}", f"b{i}") for i in range(200)]).max()
        < 0.1
    )


def test_fingerprint_ignores_case_whitespace_and_other_rows_in_batch(frame):
    text = generate_text(1, 30)
    assert estimate_similarities(
        frame, [("x", "X"), (text, text.upper().replace(" ", "\n")), (None, " ")]
    ).tolist() == [1, 1, 1]
    single, batched = (
        add_fingerprints(frame("text string", rows)).tail(1)
        for rows in ([(text,)], [("x",), (text,)])
    )
    assert single == batched and len(single[0].fingerprint) == 128


def test_rejects_format_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        FingerprintFormat(n_bins=10, n_bits=2)
