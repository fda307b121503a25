"""Test that IDs, counts and files stay correct when tasks fail midway and are retried with a different row order."""

import pyarrow as pa
from pyspark import TaskContext

from panelhouse.operators.merge import upsert
from panelhouse.plans.steps import write_merged
from panelhouse.scratch import checkpoint_and_count
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.csv_files import CsvFile
from panelhouse.sources.tables import Table
from tests.comparison import assert_tables_equal


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch
                raise OSError("made-up executor loss")
            yield batch.take(pa.array(reversed(range(batch.num_rows))))

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_rows_from_failed_attempts_are_not_counted_or_written(
    spark, tmp_path, as_if_large
):
    df = spark.range(500).selectExpr("id", "string(id) AS name")
    checkpointed_df, n_rows = checkpoint_and_count(inject_task_failure(df))
    csv_file = CsvFile(spark, str(tmp_path), "names")
    assert n_rows == csv_file.write(inject_task_failure(df)) == 500
    assert_tables_equal(checkpointed_df, df)
    assert_tables_equal(csv_file.read(df.schema), df)


def test_upsert_ids_and_counts_are_deterministic_across_task_retries(
    spark, tmp_path, as_if_large
):
    existing_df = spark.range(300).selectExpr("id", "id AS key", "'old' AS name")
    incoming_df = spark.range(200, 900).selectExpr("id AS key", "'new' AS name")
    merge_result = upsert(
        inject_task_failure(existing_df),
        inject_task_failure(incoming_df),
        key=["key"],
        id_column="id",
        order=["key"],
        update=["name"],
    )
    table = Table(spark, str(tmp_path), existing_df.schema.toNullable())
    step_result = write_merged(table, merge_result, 700)
    assert step_result.counts == RowCounts(read=700, inserted=600, updated=100)
    step_result.write()
    expected_df = spark.range(900).selectExpr(
        "id", "id AS key", "if(id < 200, 'old', 'new') AS name"
    )
    assert_tables_equal(table.read(), expected_df)


def test_small_change_set_is_appended_without_rescanning_existing_rows(
    spark, tmp_path, as_if_large
):
    existing_df = spark.range(300).selectExpr("id", "id AS key", "'old' AS name")
    existing_df.write.parquet(str(tmp_path / "stored"))
    incoming_df = spark.range(280, 310).selectExpr(
        "id AS key", "if(id < 290, 'old', 'new') AS name"
    )
    options = {"key": ["key"], "id_column": "id", "order": ["key"], "update": ["name"]}
    merge_result = upsert(
        inject_task_failure(spark.read.parquet(str(tmp_path / "stored"))),
        incoming_df,
        **options
    )
    table = Table(
        spark, str(tmp_path / "changes"), existing_df.schema.toNullable(), key=["key"]
    )
    step_result = write_merged(table, merge_result, 30)
    assert step_result.counts == RowCounts(read=30, inserted=10, updated=10)
    # Corrupt the existing files so that any rescan fails.
    for part_file in (tmp_path / "stored").glob("part-*"):
        part_file.write_bytes(b"junk")
    step_result.write()
    assert_tables_equal(
        table.read(),
        spark.range(290, 310).selectExpr("id", "id AS key", "'new' AS name"),
    )
