"""Test that streaming jobs match the batch result despite late data, duplicate deliveries, crashes and new files."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelhouse import jobs
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse
from panelhouse.streaming import sql
from tests.comparison import assert_rows_equal, assert_tables_equal, run_sql
from tests.sources import NAN, to_arrow_table, march_datetime, make_sample_tables

REVISED_OBSERVATION = (
    1,
    "AAAAA",
    "GDP.PC",
    "YR2018",
    20.0,
    march_datetime(20),
    "revised",
)
UNMATCHED_OBSERVATION = (4, "BBBBB", "GDP.PC", "YR2021", 1.0, march_datetime(2), None)
AUDIT_ENTRY = (1, 1, None, "load_facts", None, 5, None, 1, 0, march_datetime(2, hour=2))

INPUT_BATCHES = {
    "observations": [
        [
            REVISED_OBSERVATION,
            (2, "AAAAA", "GDP.PC", "YR2020", 30.0, march_datetime(2), None),
            UNMATCHED_OBSERVATION,
            UNMATCHED_OBSERVATION,
        ],
        [
            (
                5,
                "AAAAA",
                "GDP.PC",
                "YR2018",
                19.0,
                march_datetime(1),
                "late and outdated",
            ),
            (6, "AAAAA", "GDP.PC", "YR2021", 31.0, march_datetime(2), None),
            (7, "AAAAA", "GDP.PC", "YR2022", 99.0, march_datetime(2), None),
            (8, None, "GDP.PC", "latest", 1.0, march_datetime(2, hour=23), None),
        ],
        [
            (9, "AAAAA", "GDP.PC", "YR2021", NAN, march_datetime(3), "withdrawn"),
            (10, "BBBBB", "GDP.PC", "YR2021", None, march_datetime(3), "withdrawn"),
            (11, "AAAAA", "GDP.PC", "YR2019", 25.0, march_datetime(3), None),
            (12, "AAAAA", "POP.URBAN", "YR2019", 0.0, march_datetime(3), None),
            *[REVISED_OBSERVATION] * 50,
            UNMATCHED_OBSERVATION,
        ],
    ],
    "audit_log": [
        [AUDIT_ENTRY, AUDIT_ENTRY],
        [
            (1, 2, "manual", "load_facts", None, 7, 1, 1, 1, march_datetime(1)),
            (2, 2, "manual", None, None, 1, 1, 1, 1, march_datetime(1)),
        ],
        [
            AUDIT_ENTRY,
            (
                3,
                3,
                None,
                "load_facts",
                None,
                None,
                None,
                None,
                None,
                march_datetime(2, hour=3),
            ),
        ],
    ],
}


@pytest.fixture
def landing(tmp_path):
    """Create a source directory with empty landing directories for the observations and the audit log."""
    source_dir = tmp_path / "source"
    for name in INPUT_BATCHES:
        (source_dir / f"{name}.parquet").mkdir(parents=True)
    for name, rows in make_sample_tables().items():
        if name not in INPUT_BATCHES:
            pq.write_table(to_arrow_table(name, rows), source_dir / f"{name}.parquet")
    return source_dir


def write_input_batches(landing, *batch_indices):
    for name, batches in INPUT_BATCHES.items():
        for batch_index in batch_indices:
            table_dir = landing / f"{name}.parquet"
            mtime = 1000 + len(list(table_dir.iterdir()))
            pq.write_table(
                to_arrow_table(name, batches[batch_index]),
                table_dir / f"{batch_index}.parquet",
            )
            os.utime(table_dir / f"{batch_index}.parquet", (mtime, mtime))


def crash_after_writes(patch, n_writes):
    """Patch Table.append to raise after n_writes successful writes, before Spark commits the micro-batch."""
    written_tables = []

    def append_and_count(table, rows, original_append=Table.append):
        original_append(table, rows)
        written_tables.append(table)
        if len(written_tables) == n_writes:
            raise OSError("made-up crash")

    patch.setattr(Table, "append", append_and_count)


@pytest.mark.parametrize(
    "name", [name for name in jobs.__all__ if name.startswith("stream_")]
)
def test_stream_recovers_from_crash_and_processes_new_files(
    spark, landing, warehouse_dir, monkeypatch, name
):
    job = getattr(jobs, name)
    write_input_batches(landing, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_writes(patch, 2)
        job(spark, str(landing), warehouse_dir)
    write_input_batches(landing, 2)
    result_df = job(spark, str(landing), warehouse_dir)
    assert_tables_equal(result_df, run_sql(getattr(sql, name.upper()), landing))


def test_annual_kpis_are_independent_of_arrival_order(spark, landing, as_if_large):
    write_input_batches(landing, 2, 1, 0)
    kpis_df = jobs.stream_annual_kpis(spark, str(landing))
    assert_rows_equal(
        kpis_df.filter("kpi = 'gdp'"), [("AAAAA", "gdp", 2020, 2019, 20.0, True)]
    )


def test_stream_upsert_preserves_fact_ids_and_quarantines_unknown_codes(
    spark, landing, warehouse_dir
):
    write_input_batches(landing, 0, 1, 2)
    jobs.stream_upsert_facts(spark, str(landing), warehouse_dir)
    facts_df = Warehouse(spark, str(landing), warehouse_dir).read("indicator_facts")
    assert_rows_equal(
        facts_df.select("fact_id", "obs_year", "obs_value"),
        [
            (10, 2016, 9.0),
            (11, 2017, 10.0),
            (12, 2018, 20.0),
            (13, 2020, 30.0),
            (14, 2021, None),
            (15, 2019, 25.0),
        ],
    )
    unresolved_df = spark.read.parquet(
        f"{warehouse_dir}/streams/upsert_facts/unresolved/*"
    )
    expected = [
        (4, "unknown_country"),
        (10, "unknown_country"),
        (12, "unknown_indicator"),
    ]
    assert_rows_equal(unresolved_df.select("obs_id", "reason").distinct(), expected)


def test_audit_stream_processes_rows_appended_by_jobs(spark, source, warehouse_dir):
    source_dir = source()
    assert jobs.stream_audit_steps(spark, source_dir, warehouse_dir).count() == 1
    jobs.extract_countries(spark, source_dir, warehouse_dir)
    jobs.compact_tables(spark, source_dir, warehouse_dir)
    totals_df = jobs.stream_audit_steps(spark, source_dir, warehouse_dir).select(
        "step_name", "n_entries", "rows_read"
    )
    assert_rows_equal(totals_df, [("load_classes", 1, 1), ("extract_countries", 1, 3)])


def test_audit_stream_resets_after_truncate_and_ignores_uncommitted_writes(
    spark, source, warehouse_dir
):
    source_dir = source()
    jobs.stream_audit_steps(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.table("audit_log").truncate()
    warehouse.audit.record("after_rebuild", None, RowCounts(7))
    uncommitted_dir = Path(warehouse_dir, "tables/audit_log/000003-append")
    uncommitted_dir.mkdir()
    pq.write_table(
        to_arrow_table("audit_log", [AUDIT_ENTRY]), uncommitted_dir / "part-0.parquet"
    )
    totals_df = jobs.stream_audit_steps(spark, source_dir, warehouse_dir)
    assert_rows_equal(
        totals_df.select("step_name", "n_entries", "rows_read"),
        [("after_rebuild", 1, 7)],
    )


def test_stream_upsert_skips_write_when_no_facts_change(spark, source, warehouse_dir):
    unchanged_observation = (
        1,
        "AAAAA",
        "GDP.PC",
        "YR2017",
        10.0,
        march_datetime(1),
        None,
    )
    assert (
        jobs.stream_upsert_facts(
            spark, source(observations=[unchanged_observation]), warehouse_dir
        ).count()
        == 3
    )
    assert not any(Path(warehouse_dir).rglob("*-append"))


def test_stream_upsert_ignores_stale_release_after_restart_without_state_store(
    spark, landing, warehouse_dir
):
    write_input_batches(landing, 0)
    jobs.stream_upsert_facts(spark, str(landing), warehouse_dir)
    write_input_batches(landing, 1)
    facts_df = jobs.stream_upsert_facts(spark, str(landing), warehouse_dir)
    assert_rows_equal(facts_df.filter("obs_year = 2018"), [(7, 4, 2018, 20.0, 12)])
    assert not Path(warehouse_dir, "streams/upsert_facts/checkpoint/state").exists()
