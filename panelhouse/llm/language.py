"""Two-stage language identification: predict the language family, then the language within that family."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelhouse.functions.text import map_lookup
from panelhouse.llm.arrays import enumerate_items, run_offsets
from panelhouse.llm.documents import temp_column_name, sanitized_text
from panelhouse.llm.svm import OneVersusOne, fit_one_versus_one
from panelhouse.llm.texts import Characters, decode_texts, fold_case, apply_text_udf
from panelhouse.operators.ranking import first_per_key

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 3
# Slope of the sigmoid that maps an SVM margin to a confidence. A margin of 1 gives 0.98.
MARGIN_SLOPE = 4.0
# Each band of text hashes is wider than the previous one by this factor, which gives fewer than 900 bands.
BAND_GROWTH = 1.05
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
# One row per family for its language SVMs, plus a row with a null family for the SVMs that predict the family.
_SVM_SCHEMA = pa.schema(
    {
        "family": pa.string(),
        "letters": pa.list_(pa.int32()),
        "classes": pa.list_(pa.string()),
        "pairs": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)


class LanguageClassifier(NamedTuple):
    """The family classifier, a language classifier for each family, and the letters seen in training."""

    families: OneVersusOne | None
    languages: dict[str, OneVersusOne]
    letters: frozenset[int]


def train_language_classifier(
    docs: DataFrame,
    max_examples: int = 4000,
    cost: float = 1000.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from the full texts of a bounded, stratified sample.

    Each language gets an equal share of `max_examples` (at least one), filled with its distinct texts that have the
    lowest hashes, so row order and duplicates don't affect the result. Rows with a null language or no letters are
    ignored. The SVMs are fitted on an executor, so their weights are collected but the training texts are not.
    """
    examples, quota = _sample_training_examples(docs, max_examples)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            yield from _fit_classifiers(
                *_select_lowest_hash_examples(pa.Table.from_batches(batches), quota),
                cost,
                families,
            )

    model_rows = (
        examples.repartition(1)
        .mapInArrow(fit_partition, from_arrow_schema(_SVM_SCHEMA))
        .collect()
    )
    models = {row["family"]: _svm_from_row(row) for row in model_rows}
    letters = frozenset(letter for row in model_rows for letter in row["letters"])
    return LanguageClassifier(models.pop(None, None), models, letters)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Classify each full text independently, and add `lang_pred`, its `family` and a `score` from 0 to 1.

    The score is the product of both stages' confidences and the fraction of the text's letters seen in training.
    It is therefore low for mixed-language texts, and 0 for an unknown script even if a stage has only one class. Null
    texts and texts without letters get `und`, score 0 and a null family, as do all texts if there was no training data.
    """
    fields = ("lang_pred", "family", "score")
    temp_name = temp_column_name()
    prediction = apply_text_udf(
        lambda texts: pa.StructArray.from_arrays(_predict(classifier, texts), fields),
        "struct<lang_pred: string, family: string, score: double>",
        sanitized_text(),
    )
    return (
        docs.withColumn(temp_name, prediction)
        .withColumns({field: F.col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def extract_ngram_features(characters: Characters) -> np.ndarray:
    """Return the L2-normalized square roots of hashed letter n-gram counts, or zeros for a text without letters."""
    letters = characters.map(_letter_code, np.uint32)
    n_texts = len(characters.offsets) - 1
    row_offsets = np.repeat(
        np.arange(n_texts) << FEATURE_BITS, np.diff(characters.offsets)
    )
    counts = np.zeros(n_texts << FEATURE_BITS, np.int64)
    hashes = np.zeros_like(letters)
    for _ in range(MAX_NGRAM_LENGTH):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[characters.offsets[:-1]] = 0
        hashes = (
            (prev_hashes ^ (prev_hashes >> 15)) + letters
        ) * _NGRAM_HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets + (hashes >> 32 - FEATURE_BITS), minlength=len(counts)
        )
        letters = letters * 3
    counts = counts.reshape(n_texts, -1)
    # Ignore n-grams without any letters, which hash to 0.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _letter_code(character: str) -> int:
    return fold_case(character) if character.isalpha() else 0


def _sample_training_examples(
    docs: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Return the featurized texts in the lowest hash bands that cover each language's quota, along with that quota.

    The bands are selected from aggregate counts, so a language's remaining texts are never sent to a single task.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    )
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    band = F.floor(F.log1p(F.shiftright("draw", 1) + 2**62) / log(BAND_GROWTH))
    band_sizes = (
        labelled.select("lang", "draw")
        .distinct()
        .groupBy("lang", band)
        .count()
        .collect()
    )
    quota = max(max_examples // max(len({row["lang"] for row in band_sizes}), 1), 1)
    max_bands, n_sampled = {}, Counter()
    for language, band_id, size in sorted(band_sizes):
        if n_sampled[language] < quota:
            max_bands[language] = band_id
            n_sampled[language] += size

    sampled = labelled.where(band <= map_lookup(F.col("lang"), max_bands))
    example = apply_text_udf(
        _featurize, "struct<features: binary, letters: array<int>>", F.col("text")
    )
    featurized = first_per_key(sampled, ["lang", "draw"], ["text"]).select(
        "lang", "draw", example.alias("example")
    )
    return featurized.select("lang", "draw", "example.*"), quota


def _select_lowest_hash_examples(
    examples: pa.Table, quota: int
) -> tuple[np.ndarray, np.ndarray, frozenset[int]]:
    """Return the features, languages and letters of the `quota` lowest-hash examples per language."""
    order = pc.sort_indices(
        examples, [("lang", "ascending"), ("draw", "ascending")]
    ).to_numpy()
    languages = np.array(examples["lang"].to_pylist(), object)
    _, ranks = enumerate_items(np.diff(run_offsets(languages[order])))
    rows = order[ranks < quota]
    features = np.empty((len(rows), 2**FEATURE_BITS), np.float32)
    letters = set()
    for i, row in enumerate(rows.tolist()):
        features[i] = np.frombuffer(examples["features"][row].as_py(), np.float16)
        letters.update(examples["letters"][row].as_py())
    return features, languages[rows], frozenset(letters)


def _fit_classifiers(
    features: np.ndarray,
    languages: np.ndarray,
    letters: frozenset[int],
    cost: float,
    families: Mapping[str, Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [
            family_by_language.get(language, f"only {language}")
            for language in languages
        ],
        object,
    )
    for family in (None, *sorted(set(family_labels))):
        rows, labels = (
            (slice(None), family_labels)
            if family is None
            else (family_labels == family, languages)
        )
        model = fit_one_versus_one(features[rows], labels[rows], cost)
        arrays = {
            name: values.ravel().tolist() for name, values in model._asdict().items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"family": family, "letters": sorted(letters), **arrays}], _SVM_SCHEMA
        )


def _svm_from_row(row: Row) -> OneVersusOne:
    pairs = np.array(row["pairs"], np.int64).reshape(-1, 2)
    return OneVersusOne(
        np.array(row["classes"], object),
        pairs,
        np.reshape(row["weights"], (-1, 2**FEATURE_BITS)),
    )


def _featurize(texts: pa.Array) -> pa.Array:
    features = [
        row.tobytes()
        for row in extract_ngram_features(decode_texts(texts)).astype(np.float16)
    ]
    letters = [
        list(set(map(_letter_code, set(text))) - {0}) for text in texts.to_pylist()
    ]
    columns = pa.array(features, pa.binary()), pa.array(letters, pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(columns, ["features", "letters"])


def _predict(classifier: LanguageClassifier, texts: pa.Array) -> list[pa.Array]:
    languages = np.full(len(texts), UNDETERMINED, object)
    families = np.full(len(texts), None, object)
    scores = np.zeros(len(texts))
    if classifier.families is not None:
        characters = decode_texts(texts)
        features = extract_ngram_features(characters)
        predicted_families, family_margins = classifier.families.predict(features)
        has_letters = features.any(axis=1)
        for family in set(predicted_families[has_letters]):
            rows = has_letters & (predicted_families == family)
            languages[rows], margins = classifier.languages[family].predict(
                features[rows]
            )
            families[rows], scores[rows] = family, _margin_to_confidence(
                family_margins[rows]
            ) * _margin_to_confidence(margins)
        scores *= _known_letter_ratio(characters, classifier.letters)
    return [
        pa.array(languages, pa.string()),
        pa.array(families, pa.string()),
        pa.array(scores.round(6)),
    ]


def _known_letter_ratio(
    characters: Characters, known_letters: frozenset[int]
) -> np.ndarray:
    n_known, n_letters = (
        np.add.reduceat(
            characters.map(predicate, bool), characters.offsets[:-1], dtype=np.int64
        )
        for predicate in (
            lambda character: _letter_code(character) in known_letters,
            str.isalpha,
        )
    )
    return n_known / np.maximum(n_letters, 1)


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(MARGIN_SLOPE * margins / 2)) / 2
