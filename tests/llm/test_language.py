"""Tests for support vector machines and language identification, using synthetic languages."""

from collections import Counter
from math import exp, inf, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelhouse.llm.language import identify_languages, train_language_classifier
from panelhouse.llm.svm import fit_one_versus_one, fit_svm
from tests.comparison import assert_rows_equal
from tests.llm.samples import SYLLABLES, generate_text

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(200 if lang == "en" else 15)
]


@pytest.fixture(scope="module")
def classifier(frame):
    return train_language_classifier(
        frame(LABELLED_SCHEMA, [*EXAMPLES, ("123", "xx"), (None, "yy"), ("abc", None)]),
        120,
    )


def test_svm_converges_to_closed_form_optimum():
    """For the points 1 and -1, the objective w²/2 + 2c(1 - w)² has its minimum at w = 4c / (1 + 4c)."""
    assert fit_svm(
        np.array([[1.0], [-1.0]]), np.array([True, False]), cost=1.0
    ) == pytest.approx([0.8])


def test_svm_objective_matches_gradient_descent_on_overlapping_classes():
    is_positive = np.arange(60) < 15
    features = np.random.default_rng(0).normal(0, 1, (60, 5)) + is_positive[:, None]
    signed_features = np.where(is_positive[:, None], features, -features)
    costs = np.where(is_positive, 3 / 15, 3 / 45)

    def objective(weights):
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    gd_weights = np.zeros(5)
    for _ in range(5000):
        gd_weights -= 0.005 * (
            gd_weights
            - 2
            * (costs * np.maximum(1 - signed_features @ gd_weights, 0))
            @ signed_features
        )
    assert objective(fit_svm(features, is_positive, cost=3.0)) == pytest.approx(
        objective(gd_weights), rel=1e-3
    )


def reference_prediction(text, classifier):
    """Predict the language, family and score with unvectorized n-gram counting and one-versus-one voting."""
    codes = [ord(char.casefold()[0]) if char.isalpha() else 0 for char in f"  {text} "]
    ngram_counts = Counter()
    for ngram in (
        codes[end - size : end]
        for end in range(3, len(codes) + 1)
        for size in (1, 2, 3)
    ):
        hashed = 0
        for pos, code in enumerate(ngram):
            hashed = ((hashed ^ hashed >> 15) + code * 3**pos) * 0x9E3779B1 % 2**32
        ngram_counts[hashed >> 20] += 1
    del ngram_counts[0]
    total_ngrams = ngram_counts.total()

    def predict_class(model):
        margins = {label: [] for label in model.classes}
        for (first, second), weights in zip(model.classes[model.pairs], model.weights):
            margins[first].append(
                sum(
                    weights[bucket] * sqrt(n / total_ngrams)
                    for bucket, n in ngram_counts.items()
                )
            )
            margins[second].append(-margins[first][-1])
        _, min_margin, label = max(
            (sum(m > 0 for m in values), min(values, default=inf), label)
            for label, values in margins.items()
        )
        return label, 1 / (1 + exp(-4 * min_margin))

    family, family_confidence = predict_class(classifier.families)
    language, confidence = predict_class(classifier.languages[family])
    is_known_letter = [code in classifier.letters for code in codes if code]
    return (
        language,
        family,
        family_confidence * confidence * sum(is_known_letter) / len(is_known_letter),
    )


def test_predictions_match_reference_on_short_and_mixed_texts(frame, classifier):
    texts = [
        f"{generate_text(1, 3, first)}, 12 {generate_text(2, 4, second).upper()}"
        for first in SYLLABLES
        for second in SYLLABLES
    ]
    texts += ["a", "the мир", "\nque\n\nos"]
    for row in identify_languages(
        frame("text string", [(text,) for text in texts]), classifier
    ).collect():
        assert (row.lang_pred, row.family, row.score) == pytest.approx(
            reference_prediction(row.text, classifier), abs=1e-6
        )


def test_one_versus_one_separates_multiple_classes():
    labels = np.arange(200) % 4
    features = np.eye(4)[labels] + np.random.default_rng(0).normal(0, 0.1, (200, 4))
    predicted, margins = fit_one_versus_one(
        features[:100], labels[:100], 100.0
    ).predict(features[100:])
    assert (predicted == labels[100:]).all() and (margins > 0).all()


def test_predicts_family_and_language_of_held_out_texts(frame, classifier):
    held_out = [
        (generate_text(seed, 12, lang), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1050)
    ]
    counts = (
        identify_languages(frame(LABELLED_SCHEMA, held_out), classifier)
        .groupBy("lang", "lang_pred", "family")
        .count()
    )
    families = {"en": "germanic", "de": "germanic", "fr": "romance", "es": "romance"}
    assert_rows_equal(
        counts, [(lang, lang, family, 50) for lang, family in families.items()]
    )


def test_prediction_uses_full_text_and_unknown_scripts_score_low(frame, classifier):
    texts = [
        f"{generate_text(1, 500, 'en')} {generate_text(2, 5000, 'es')}",
        "привет мир " * 9,
        "12 + 3 = ?",
        "",
        None,
    ]
    rows = identify_languages(
        frame("text string", [(text,) for text in texts]), classifier
    ).collect()
    assert rows[0].lang_pred == "es" and rows[0].score > 0.8 > 0.4 > rows[1].score
    assert [(row.lang_pred, row.family, row.score) for row in rows[2:]] == [
        ("und", None, 0.0)
    ] * 3


def test_training_is_invariant_to_row_order_and_duplicates(frame, classifier):
    reordered = frame(
        LABELLED_SCHEMA, [*EXAMPLES[::-1] * 2, ("1", "xx"), ("2", "yy")]
    ).repartition(3)
    retrained = train_language_classifier(reordered, 120)
    np.testing.assert_allclose(
        retrained.families.weights, classifier.families.weights, atol=1e-5
    )


def test_training_samples_lowest_hashes_per_language_with_letters(frame, classifier):
    ordered = frame(LABELLED_SCHEMA, EXAMPLES).orderBy(F.xxhash64("text")).collect()
    sample = [
        tuple(row)
        for lang in SYLLABLES
        for row in [row for row in ordered if row.lang == lang][:30]
    ]
    sample_classifier = train_language_classifier(frame(LABELLED_SCHEMA, sample))
    np.testing.assert_allclose(
        sample_classifier.families.weights, classifier.families.weights, atol=1e-5
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [("xx", ("xx", 1.0)), (None, ("und", 0.0))]
)
def test_handles_one_or_zero_training_languages(frame, lang, expected):
    docs = frame(LABELLED_SCHEMA, [("some words", lang)])
    assert_rows_equal(
        identify_languages(docs, train_language_classifier(docs)).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_unknown_letters_lower_score_of_single_language_classifier(frame):
    classifier = train_language_classifier(
        frame(LABELLED_SCHEMA, [("some words", "xx")])
    )
    expected = [("More Rows, 12!", 1.0), ("row мир", 0.5), ("привет мир", 0.0)]
    texts = frame("text string", [(text,) for text, _ in expected])
    assert_rows_equal(
        identify_languages(texts, classifier).select("text", "score"), expected
    )
