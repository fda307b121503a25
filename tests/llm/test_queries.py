"""Tests for the corpus jobs, run against the sample tables."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from panelhouse.llm import queries, sql
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.llm import brute_force


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(tables):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, sql.RULE_VERDICTS),
        (queries.archived_captures, sql.RECORD_TYPES),
        (queries.source_mixture, sql.REPETITION_RATES),
        (queries.infilling_examples, sql.INFILLING_EXAMPLES),
        (queries.spelling_variants, sql.SPELLING_VARIANTS),
    ],
    ids=["rules", "records", "rates", "infilling", "spelling"],
)
def test_job_matches_reference_sql(spark, tables, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = job(spark, tables).select(*expected.column_names).distinct()
    assert_tables_equal(
        result.dropna(subset="rule") if "rule" in result.columns else result, expected
    )


def test_repeated_bytes_report_matches_brute_force(spark, tables, docs):
    deduped = brute_force.dedupe_bytes(docs)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text in docs
        for spans, kept_bytes in [deduped[doc_id]]
    ]
    assert_rows_equal(queries.repeated_bytes(spark, tables), expected)


def test_language_detection_is_accurate_on_held_out_documents(spark, tables):
    predictions_df = queries.document_languages(spark, tables).join(
        queries.read_table(spark, tables, "documents"), "doc_id"
    )
    n_held_out, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert n_held_out > 30 and accuracy > 0.95


def test_simhash_components_match_brute_force(spark, tables, docs):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in docs]
    component_ids = brute_force.hamming_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints
    ]
    assert_rows_equal(
        queries.simhash_components(spark, tables).drop("component_size"), expected
    )
