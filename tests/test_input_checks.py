"""Test that invalid inputs are detected from file metadata and fail a load before it writes. All errors are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelhouse import jobs
from panelhouse.errors import MissingInputError
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.inspection import DIRECT_FOOTER_LIMIT_SETTING, check_tables
from panelhouse.sources.schemas import (
    BIGINT,
    INPUT_SCHEMAS,
    LOAD_INPUTS,
    STRING,
    schema,
)
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.sources import to_arrow_table, make_sample_tables, write_source

ID_NAME_SCHEMA = schema(id=BIGINT, name=STRING)
VALID_TABLE = pa.table({"id": [1, None], "name": pa.array([None, None], pa.string())})


def write_input_files(folder, **files):
    """Write Arrow tables or raw bytes to files in a new folder. A double underscore in a name becomes a slash."""
    folder.mkdir(parents=True)
    for name, content in files.items():
        path = folder / name.replace("__", "/")
        path.parent.mkdir(exist_ok=True)
        (
            path.write_bytes(content)
            if isinstance(content, bytes)
            else pq.write_table(content, path)
        )
    return str(folder)


@pytest.fixture
def damaged(tmp_path):
    tables = {
        name: to_arrow_table(name, rows)
        for name, rows in make_sample_tables().items()
        if name != "country_catalog"
    }
    observations = tables.pop("observations")
    tables["indicator_catalog"] = tables["indicator_catalog"].drop_columns("topics")
    tables["dim_category"] = tables["dim_category"].select(["category_id"])
    tables["dim_class"] = tables["dim_class"].slice(0, 0)
    source_dir = write_input_files(
        tmp_path / "damaged",
        **{f"{name}.parquet": table for name, table in tables.items()},
    )
    write_input_files(
        Path(source_dir, "observations.parquet"),
        early=observations,
        late=observations.slice(0, 1).drop_columns("obs_value"),
    )
    return source_dir


def test_each_file_is_validated_from_its_own_parquet_footer(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.delattr(FileSystem, "read_end")
    compatible_table = pa.table(
        {
            "extra": [1],
            "NAME": pa.array(["a"]).dictionary_encode(),
            "Id": pa.array([1], pa.int32()),
        }
    )
    cases = {
        "sound é %20": (
            {"a": VALID_TABLE, "b": compatible_table, "_hidden": b"junk"},
            "ok",
            [],
            3,
        ),
        "parts": (
            {
                "a": VALID_TABLE,
                "b": VALID_TABLE.select([0]),
                "c": VALID_TABLE.select([1]),
            },
            "missing_columns",
            ["id", "name"],
            6,
        ),
        "rowless_part": (
            {"a": VALID_TABLE, "b": VALID_TABLE.select([0]).slice(0, 0)},
            "missing_columns",
            ["name"],
            2,
        ),
        "partitioned": (
            {
                "name=x__a": VALID_TABLE.select([0]),
                "name=y__a": VALID_TABLE.select([0]),
            },
            "ok",
            [],
            4,
        ),
        "mistyped": (
            {"a": VALID_TABLE, "b": pa.table({"id": ["1"], "name": ["a"]})},
            "wrong_types",
            [],
            3,
        ),
        "cut_off": (
            {"a": VALID_TABLE, "b": b"PAR1 and then nothing"},
            "unreadable",
            [],
            2,
        ),
        "no_rows": ({"a": VALID_TABLE.slice(0, 0)}, "empty", [], 0),
        "no_files": ({}, "empty", [], 0),
    }
    paths = {
        name: write_input_files(tmp_path / name, **files)
        for name, (files, *_) in cases.items()
    }
    readable_paths = {name: path for name, path in paths.items() if name != "cut_off"}
    checks = check_tables(spark, readable_paths, dict.fromkeys(paths, ID_NAME_SCHEMA))
    monkeypatch.undo()
    checks += check_tables(
        spark,
        {"cut_off": paths["cut_off"], "gone": str(tmp_path / "gone")},
        {"cut_off": ID_NAME_SCHEMA},
    )
    actual = {
        check.name: (check.status, check.missing_columns, check.n_rows)
        for check in checks
    }
    assert actual == {name: case[1:] for name, case in cases.items()} | {
        "gone": ("absent", None, None)
    }


def test_driver_side_validation_runs_no_spark_job_and_matches_distributed_results(
    spark, tmp_path, configure
):
    files = {
        "a": VALID_TABLE,
        "b": VALID_TABLE.select([0]),
        "c": VALID_TABLE.select([0]),
        "d": b"junk",
        "e": b"more junk",
    }
    paths = {
        "t": write_input_files(tmp_path / "é %20", **files),
        "p": write_input_files(
            tmp_path / "p", **{"name=x__a": VALID_TABLE.select([0])}
        ),
    }

    def run_checks():
        return [
            (
                check.status,
                Path(layout.first_path).name,
                layout.n_files,
                layout.n_rows,
                layout.faults,
            )
            for check in check_tables(
                spark, paths, dict.fromkeys(paths, ID_NAME_SCHEMA)
            )
            for layout in check.layouts
        ]

    job_ids_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    driver_results = run_checks()
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= job_ids_before
    assert driver_results == [
        ("missing_columns", "a", 1, 2, []),
        ("missing_columns", "b", 2, 4, ["lacks the columns name"]),
        ("missing_columns", "d", 2, None, ["is not readable as Parquet"]),
        ("ok", "a", 1, 2, []),
    ]
    configure({DIRECT_FOOTER_LIMIT_SETTING: "5"})
    assert run_checks() == driver_results


def test_nested_fields_in_arrays_are_required(spark, tmp_path):
    catalog = pa.table(
        {
            "indicator_code": ["A"],
            "description": ["a"],
            "topics": [[{"topic_name": "Aid"}]],
        }
    )
    [check] = check_tables(
        spark,
        {"indicator_catalog": write_input_files(tmp_path / "catalog", a=catalog)},
        INPUT_SCHEMAS,
    )
    assert check.missing_columns == ["topics.topic_id"]


@pytest.mark.parametrize("n_direct", [0, 32])
def test_files_accessible_only_through_spark_are_validated(
    spark, tmp_path, configure, n_direct
):
    configure({DIRECT_FOOTER_LIMIT_SETTING: str(n_direct)})
    write_input_files(tmp_path / "table", a=VALID_TABLE, b=VALID_TABLE.select(["id"]))
    configure({"fs.viewfs.mounttable.landing.link./data": tmp_path.as_uri()})
    [check] = check_tables(
        spark, {"table": "viewfs://landing/data/table"}, {"table": ID_NAME_SCHEMA}
    )
    assert (check.missing_columns, check.n_rows) == (["name"], 4)


def test_report_lists_every_table_with_overall_can_load_flag(spark, damaged, caplog):
    flagged_rows = [
        ("observations", "missing_columns", "obs_value", 26),
        ("country_catalog", "absent", None, None),
        ("indicator_catalog", "missing_columns", "topics", 2),
        ("dim_category", "missing_columns", "category_name,topic_no", 2),
        ("dim_class", "empty", "", 0),
    ]
    ok_rows = [
        (name, "ok", "", len(rows))
        for name, rows in make_sample_tables().items()
        if name not in next(zip(*flagged_rows))
    ]
    assert_rows_equal(
        jobs.check_landed_inputs(spark, damaged),
        [(*row, False) for row in flagged_rows + ok_rows],
    )
    assert (
        "observations.parquet/late" in caplog.text
        and "dim_class has no rows" in caplog.text
    )


@pytest.mark.parametrize(
    ("job", "named"),
    [
        (
            jobs.warehouse_load_run,
            {"obs_value", "country_catalog", "topics", "topic_no"},
        ),
        (jobs.full_refresh_run, {"obs_value", "country_catalog", "topics", "topic_no"}),
        (
            jobs.dashboard_refresh_run,
            {"obs_value", "country_catalog", "topics", "topic_no"},
        ),
        (jobs.rebuild_warehouse, {"obs_value", "country_catalog", "topics"}),
        (jobs.archive_run_files, {"obs_value", "country_catalog"}),
        (jobs.sync_indicator_categories, {"topics", "topic_no"}),
        (jobs.load_countries, {"country_catalog"}),
        (jobs.load_facts, {"obs_value"}),
        (jobs.snapshot_panel, {"obs_value"}),
        (jobs.stream_upsert_facts, {"obs_value"}),
    ],
)
def test_load_reports_all_errors_in_its_own_inputs_and_writes_nothing(
    spark, damaged, warehouse_dir, job, named
):
    with pytest.raises(MissingInputError) as exc_info:
        job(spark, damaged, warehouse_dir)
    assert {
        name
        for name in ("obs_value", "country_catalog", "topics", "topic_no")
        if name in str(exc_info.value)
    } == named
    assert not Path(warehouse_dir).exists()


def test_empty_table_and_errors_in_unused_tables_do_not_block_load(spark, damaged):
    assert_rows_equal(
        jobs.load_classes(spark, damaged).select("class_code", "change_type"),
        [(0, "insert"), (2, "insert")],
    )


def test_source_must_provide_all_or_no_stored_tables_until_warehouse_has_its_own(
    spark, tmp_path, warehouse_dir
):
    inputs = {name: make_sample_tables()[name] for name in LOAD_INPUTS}
    report_df = jobs.check_landed_inputs(
        spark, write_source(tmp_path / "fresh", **inputs)
    )
    assert_rows_equal(
        report_df.select("table_name", "can_load"),
        [(name, True) for name in LOAD_INPUTS],
    )

    partial_warehouse = Warehouse(
        spark,
        write_source(tmp_path / "partial", **inputs, indicator_facts=[]),
        warehouse_dir,
    )
    with pytest.raises(MissingInputError, match="dim_country is absent"):
        partial_warehouse.require("indicator_facts", "dim_country")
    partial_warehouse.table("dim_country").truncate()
    partial_warehouse.require("indicator_facts", "dim_country")
