import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelhouse.llm.infilling import (
    CHARACTER,
    LINE,
    InfillingSettings,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA

RESULT_COLUMNS = "n_units", "form", "prefix_chars", "middle_chars", "output"
TEXT_FRAGMENTS = [
    "word",
    "X",
    " ",
    "\n",
    "\r\n",
    "é",
    "e\u0301",
    "🌍",
    "7",
    "<",
    ">",
    "P",
    "S>",
    "<M",
    "\x00",
]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    return list(enumerate([*texts, None, "", "<P>", "a<S>b", "x<M>", "<p>"], -20))


def test_examples_match_brute_force(frame, docs):
    expected = [
        (doc_id, *brute_force.build_infilling_example(doc_id, text))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        fill_in_middle(frame(DOCS_SCHEMA, docs)).select("doc_id", *RESULT_COLUMNS),
        expected,
    )
    form_counts = Counter(form for _, _, form, *_ in expected)
    assert [
        form_counts[form] / len(docs) for form in ("psm", "spm", "plain")
    ] == pytest.approx([0.72, 0.18, 0.1], abs=0.05)


@pytest.mark.parametrize(
    "settings",
    [
        InfillingSettings(),
        InfillingSettings(
            CHARACTER, 2, 100, 50, Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
        ),
        InfillingSettings(LINE),
    ],
    ids=["words", "characters", "lines"],
)
def test_examples_round_trip_to_original_text(frame, docs, settings):
    restored = restore_text(F.col("output"), F.col("form"), settings.markers)
    examples = fill_in_middle(frame(DOCS_SCHEMA, docs), settings)
    assert_rows_equal(
        examples.select("doc_id", restored),
        [(doc_id, text or "") for doc_id, text in docs],
    )


def test_splits_fall_on_line_boundaries_and_vary_by_seed(frame):
    docs = frame(DOCS_SCHEMA, [(doc_id, "abc\n" * 9) for doc_id in range(50)])
    first, second = (
        fill_in_middle(docs, InfillingSettings(LINE, seed, 100))
        .select("prefix_chars", "middle_chars")
        .collect()
        for seed in (1, 2)
    )
    assert first != second and all(
        length % 4 == 0 for row in first + second for length in row
    )


def test_handles_text_with_millions_of_units(spark):
    examples = fill_in_middle(
        spark.range(1).selectExpr(
            "id AS doc_id", "repeat('a ', 3000000 + int(id)) AS text"
        )
    )
    is_restored = restore_text(F.col("output"), F.col("form")) == F.col("text")
    assert tuple(examples.select("n_units", is_restored).first()) == (6_000_000, True)


def test_examples_are_deterministic_for_duplicate_rows_and_null_ids(frame):
    text = "one two three four five six"
    rows = fill_in_middle(
        frame(DOCS_SCHEMA, [(1, text), (1, text), (None, text), (None, text)])
    ).collect()
    assert (
        rows[0] == rows[1]
        and rows[2] == rows[3]
        and {row.n_units for row in rows} == {11}
    )


def test_unit_pattern_must_cover_text_and_not_match_empty_string(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a1")])
    with pytest.raises(ValueError, match="may be empty"):
        fill_in_middle(docs, InfillingSettings("[a-z]*"))
    with pytest.raises(PythonException, match="doesn't cover"):
        fill_in_middle(docs, InfillingSettings("[a-z]")).collect()
