"""Edge-case tests for every operator: nulls, duplicate rows, very long text, column name conflicts, empty input and task failures."""

import pytest
from pyspark.sql import functions as F

from panelhouse.llm.capture_index import index_captures
from panelhouse.llm.decontamination import flag_contaminated
from panelhouse.llm.fingerprints import add_fingerprints
from panelhouse.llm.infilling import fill_in_middle
from panelhouse.llm.language import identify_languages, train_language_classifier
from panelhouse.llm.mixing import mix_sources
from panelhouse.llm.near_duplicates import cluster_near_duplicates
from panelhouse.llm.pseudo_likelihood import score_documents, train_masked_model
from panelhouse.llm.simhash import add_simhash, cluster_fingerprints
from panelhouse.llm.suffix_dedup import remove_repeated_bytes
from panelhouse.llm.unit_dedup import remove_repeated_units
from panelhouse.llm.url_filter import filter_urls
from panelhouse.llm.warc import read_archives, write_archives
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.test_task_failures import inject_task_failure

SCHEMA = (
    "tag string, doc_id bigint, text string, lang string, source string, url string"
)
SHARED = generate_text(1, 70)
OTHER = generate_text(2, 70, "fr")
EDGE_CASE_ROWS = [
    (
        "long",
        1,
        f"{generate_text(3, 90_000)} {SHARED}",
        "en",
        "a",
        "http://a.org/" + "x/" * 3,
    ),
    *[("repeated", 2, SHARED, "en", "a", "http://a.org/1")] * 2,
    ("same id", 2, OTHER, "fr", None, ""),
    ("no id", None, OTHER, None, "b", "://"),
    ("empty", 3, "", "en", "", "http://"),
    ("nothing", None, None, None, None, None),
]

# Maps each name to (operator, SQL predicate on its output, tags of the rows expected to satisfy the predicate).
OPERATORS = {
    "suffix_dedup": (
        remove_repeated_bytes,
        "length(kept_bytes) > 0",
        {"long", "same id"},
    ),
    "unit_dedup": (
        remove_repeated_units,
        "kept_text <=> text",
        {"long", "same id", "empty", "nothing"},
    ),
    "decontamination": (
        lambda docs: flag_contaminated(
            docs,
            docs.filter("tag = 'repeated'").selectExpr("doc_id AS item_id", "text"),
        ),
        "is_contaminated",
        {"long", "repeated"},
    ),
    "near_duplicates": (cluster_near_duplicates, "is_duplicate", {"no id", "nothing"}),
    "language": (
        lambda docs: identify_languages(docs, train_language_classifier(docs)),
        "lang_pred = 'fr'",
        {"same id", "no id"},
    ),
    "pseudo_likelihood": (
        lambda docs: score_documents(
            docs, train_masked_model(docs, rounds_per_epoch=1)
        ),
        "pseudo_perplexity IS NULL",
        {"empty", "nothing"},
    ),
    "fingerprints": (add_fingerprints, "length(fingerprint) <> 128", set()),
    "url_filter": (
        filter_urls,
        "host = 'a.org' AND verdict = 'allow'",
        {"long", "repeated"},
    ),
    "simhash": (
        lambda docs: cluster_fingerprints(add_simhash(docs)),
        "component_size = 1",
        {"long"},
    ),
    "infilling": (
        fill_in_middle,
        "n_units = 0 AND form = 'plain' AND output = ''",
        {"empty", "nothing"},
    ),
}


@pytest.fixture
def odd(frame):
    return with_conflicting_columns(inject_task_failure(frame(SCHEMA, EDGE_CASE_ROWS)))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_columns_and_handles_edge_case_rows(odd, name):
    operator, predicate, expected_tags = OPERATORS[name]
    result = operator(odd)
    assert result.columns[: len(odd.columns)] == odd.columns and len(
        set(result.columns)
    ) == len(result.columns)
    rows = result.select("tag", F.expr(predicate), *CONFLICTING_COLUMN_NAMES).collect()
    assert sorted(rows) == sorted(
        (tag, tag in expected_tags, *CONFLICTING_COLUMN_NAMES)
        for tag, *_ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(frame, name):
    assert OPERATORS[name][0](frame(SCHEMA, [])).collect() == []


def test_mixing_handles_edge_case_rows_and_empty_input(frame, odd, as_if_large):
    rows = mix_sources(
        odd.withColumn("text", F.left("text", F.lit(9))), epochs=30
    ).collect()
    assert {row.tag for row in rows} == {tag for tag, *_ in EDGE_CASE_ROWS} - {"empty"}
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert mix_sources(frame(SCHEMA, [])).collect() == []


@pytest.mark.parametrize("n_rows", [len(EDGE_CASE_ROWS), 0])
def test_archiving_handles_edge_case_rows_and_empty_input(spark, odd, tmp_path, n_rows):
    pages = odd.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).filter(
        F.lit(n_rows > 0)
    )
    write_archives(pages, str(tmp_path / "archives"))
    payload_sizes = (
        index_captures(read_archives(spark, str(tmp_path / "archives")))
        .select("payload_bytes")
        .collect()
    )
    assert sorted(payload_sizes) == sorted(
        (len((row[2] or "").encode()),) for row in EDGE_CASE_ROWS[:n_rows]
    )
