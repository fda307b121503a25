"""Tests for CSV files, versioned tables, the audit log and the shared checkpoint directory."""

from collections import Counter
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelhouse import scratch
from panelhouse.concurrency import run_concurrently
from panelhouse.errors import InputError, MissingInputError
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.csv_files import CsvFile
from panelhouse.sources.schemas import BIGINT, DOUBLE, STRING, schema
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
ID_NAME_SCHEMA = "id bigint, name string"


@pytest.mark.parametrize("separator", ",;")
def test_csv_round_trips_special_characters(spark, frame, tmp_path, separator):
    special_chars = ' \t\r\n",;\\#\x00\N{ZERO WIDTH NO-BREAK SPACE}é🌍'
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    rows = [(text, i / 7, text) for i, text in enumerate(texts)]
    rows += [
        (None, None, None),
        ("first", 5e-324, "last"),
        ("null", -1.7976931348623157e308, "NaN"),
    ]
    df = frame("first string, number double, last string", rows)
    csv_file = CsvFile(spark, str(tmp_path), "texts", separator)
    assert csv_file.write(df) == len(rows)
    assert Counter(map(tuple, csv_file.read(df.schema).collect())) == Counter(rows)


def test_csv_write_uses_standard_quoting_and_overwrites(spark, frame, tmp_path):
    csv_file = CsvFile(spark, str(tmp_path), "names")
    csv_file.write(frame(ID_NAME_SCHEMA, [(9, "old")]))
    csv_file.write(
        frame(ID_NAME_SCHEMA, [(1, 'Añ,"o"'), (2, ""), (3, None)]).coalesce(1)
    )
    [part_file] = Path(csv_file.path).glob("*.csv")
    assert part_file.read_text("utf-8") == 'id,name\n1,"Añ,""o"""\n2,""\n3,\n'


def test_csv_survives_failed_write_and_supports_in_place_overwrite(
    spark, frame, tmp_path
):
    csv_file = CsvFile(spark, str(tmp_path / "files"), "names")
    original_df = csv_file.round_trip(frame(ID_NAME_SCHEMA, [(9, "old")]))
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_file.write(
            original_df.withColumn(
                "name", F.raise_error("made-up fault").cast("string")
            )
        )
    assert_rows_equal(
        csv_file.round_trip(original_df.union(original_df)), [(9, "old")] * 2
    )


def test_csv_round_trips_long_header_with_special_characters(spark, tmp_path):
    column_names = [" padded ", 'a,"b"\nc', "A", "a", "é" * 200_000, "#"]
    csv_file = CsvFile(spark, str(tmp_path / "files"), "names")
    csv_file.write(
        spark.range(1).select(*["id"] * len(column_names)).toDF(*column_names)
    )
    assert csv_file.header() == column_names


def test_csv_resolves_columns_by_name_and_reports_all_missing_columns(
    spark, frame, tmp_path
):
    csv_file = CsvFile(spark, str(tmp_path), "names")
    csv_file.write(frame(f"extra string, {ID_NAME_SCHEMA}", [("x", 1, "a")]))
    assert_rows_equal(csv_file.read_by_name(schema(name=STRING, id=BIGINT)), [("a", 1)])
    with pytest.raises(MissingInputError, match="year, value"):
        csv_file.read_by_name(schema(id=BIGINT, year=BIGINT, value=DOUBLE))


def test_csv_raises_on_missing_file_or_type_mismatch(spark, frame, tmp_path):
    csv_file = CsvFile(spark, str(tmp_path), "names")
    with pytest.raises(MissingInputError):
        csv_file.header()
    csv_file.write(frame(ID_NAME_SCHEMA, [(1, "a")]))
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_file.read(schema(id=BIGINT, name=DOUBLE)).collect()


@pytest.fixture
def table(spark, frame, tmp_path):
    frame(ID_NAME_SCHEMA, [(1, "seed")]).write.parquet(str(tmp_path / "seed"))
    return Table(
        spark,
        str(tmp_path / "table"),
        schema(id=BIGINT, name=STRING),
        ["id"],
        str(tmp_path / "seed"),
    )


def test_table_includes_seed_data_until_replaced(spark, frame, table):
    table.append(frame(ID_NAME_SCHEMA, [(2, "appended")]))
    previous_df = table.read()
    table.replace(previous_df.withColumn("name", F.upper("name")))
    assert_rows_equal(table.read(), [(1, "SEED"), (2, "APPENDED")])
    assert_rows_equal(previous_df, [(1, "seed"), (2, "appended")])
    assert_rows_equal(spark.read.parquet(table.seed), [(1, "seed")])


def test_failed_write_leaves_table_unchanged(spark, frame, table):
    failing_col = F.when(F.col("id") == 99, F.raise_error("made-up fault")).otherwise(
        "new"
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(spark.range(100).withColumn("name", failing_col))
    assert_rows_equal(table.read(), [(1, "seed")])
    table.append(frame(ID_NAME_SCHEMA, [(2, "later")]))
    assert_rows_equal(table.read(), [(1, "seed"), (2, "later")])


def test_read_ignores_uncommitted_write(table):
    uncommitted_dir = Path(table.folder) / "000001-snapshot"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"half a file")
    assert_rows_equal(table.read(), [(1, "seed")])


def test_read_returns_latest_version_per_key_before_and_after_compaction(frame, table):
    table.append(frame(ID_NAME_SCHEMA, [(1, "first"), (2, "first")]))
    table.append(frame(ID_NAME_SCHEMA, [(2, None), (3, "second")]))
    assert_rows_equal(table.read(), [(1, "first"), (2, None), (3, "second")])
    table.append(frame(ID_NAME_SCHEMA, [(3, "third")]))
    table.replace(table.read())
    assert [write.kind for write in table.live_writes()] == ["snapshot"]
    assert_rows_equal(table.read(), [(1, "first"), (2, None), (3, "third")])


def test_version_directory_with_unknown_write_kind_raises(table):
    Path(table.folder, "000001-upsert").mkdir(parents=True)
    with pytest.raises(InputError, match="000001-upsert"):
        table.read()


def test_truncate_preserves_parquet_schema(spark, table):
    table.truncate()
    [version] = table.live_writes()
    assert table.read().isEmpty()
    assert spark.read.parquet(version.path).schema == table.schema


def test_concurrent_steps_get_unique_audit_ids(spark, source, configure):
    configure({"spark.panelhouse.environment": "staging"})
    warehouse = Warehouse(spark, source())
    warehouse.audit.record("first", None, RowCounts(), opens_run=True)
    run_concurrently(
        spark,
        lambda step_name: warehouse.audit.record(step_name, "t", RowCounts(1, 2, 3, 4)),
        "abc",
    )
    new_entries_df = (
        warehouse.read("audit_log")
        .filter("audit_id > 5")
        .select("audit_id", "run_no", "env_name")
    )
    assert_rows_equal(
        new_entries_df, [(audit_id, 3, "staging") for audit_id in (6, 7, 8, 9)]
    )
    assert warehouse.audit.finished_steps(3) == {
        ("first", None),
        ("a", "t"),
        ("b", "t"),
        ("c", "t"),
    }


def test_missing_source_dir_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        Warehouse(spark, str(tmp_path / "nowhere"))


def test_checkpoints_and_dry_runs_use_configured_checkpoint_dir(
    spark, source, configure, tmp_path_factory
):
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )
    df, metrics = scratch.run_with_metrics(
        scratch.checkpoint, spark.range(10), n=F.count("*")
    )
    assert df.count() == metrics["n"] == 10
    assert any(checkpoint_dir.glob("*/rdd-*/part-*"))
    assert Path(Warehouse(spark, source()).folder).parent == checkpoint_dir


def make_session_without_shared_storage(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = make_session_without_shared_storage("local[4]")
    checkpoint_dir = scratch.ensure_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(make_session_without_shared_storage(master))
