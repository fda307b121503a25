"""End-to-end tests of the five pipeline stages, on synthetic documents with a test case for each stage."""

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.samples import generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(100, 20)


def write_benchmark_source(frame, data_dir):
    frame("item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows_and_preserves_schema(
    spark, frame, tmp_path
):
    passage = generate_text(101, 55)
    prefix = generate_text(102, 40)
    suffix = generate_text(103, 40)
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(8)} | {
        9: generate_text(9, 90_000)
    }
    texts |= {
        10: None,
        11: "",
        12: "12345",
        13: texts[0],
        14: f"{texts[1]} more",
        None: generate_text(104, 80),
    }
    texts |= {
        15: f"{generate_text(105, 90)} {passage}",
        16: f"{prefix} {passage} {suffix}",
        17: passage,
        18: f"{suffix} {QUESTION}",
    }
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        (20, generate_text(20, 80, "fr"), "fr", None, None),
        (21, "привет мир", None, "web", 10),
    ]
    removed_ids_by_stage = {
        "language_id": [10, 11, 12, 21],
        "near_dedup": [2, 13, 14],
        "substring_dedup": [17],
        "decontamination": [18],
    }
    data_dir = write_benchmark_source(frame, tmp_path)
    expected_ids = [row[0] for row in rows]
    docs = with_conflicting_columns(frame(SCHEMA, rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id in removed_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert docs.dtypes == input_dtypes
        assert_rows_equal(
            docs.select("doc_id", "score", "class_id"),
            [(doc_id, "?", "?") for doc_id in expected_ids],
        )
    assert_rows_equal(
        docs.filter("doc_id = 16").select("text", "n_chars"),
        [(f"{prefix}  {suffix}", len(prefix) + len(suffix) + 2)],
    )
    mixture = corpus_pipeline.resample_sources(spark, docs, data_dir).collect()
    assert mixture and {row.doc_id for row in mixture} <= set(expected_ids)


def test_empty_corpus_returns_empty_result(spark, frame, tmp_path):
    frame(SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, write_benchmark_source(frame, tmp_path)).collect()
        == []
    )
