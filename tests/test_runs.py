"""Tests for load and pipeline outputs, failure handling, idempotency and resumption."""

from datetime import date
from pathlib import Path

import pytest

from panelhouse import jobs
from panelhouse.errors import MissingInputError, UnresolvedCodesError
from panelhouse.operators.cleaning import CleaningRules
from panelhouse.plans.load.panel import write_panel_records
from panelhouse.plans.runs.refresh import LOADED_TABLES
from panelhouse.sources.audit import AuditLog
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal, assert_tables_equal, read_staged_csv
from tests.sources import (
    march_datetime,
    make_parameter_rows,
    make_sample_tables,
    write_source,
)

RULES = CleaningRules(thin_limit=0)

LOAD_STEPS = [
    ("check_parameters", None),
    ("dedupe_parameters", None),
    ("extract_countries", None),
    ("extract_panel", None),
    ("reshape_panel", None),
    ("load_continents", "dim_continent"),
    ("load_classes", "dim_class"),
    ("load_countries", "dim_country"),
    ("load_categories", "dim_category"),
    ("load_indicators", "dim_indicator"),
    ("load_indicators", "indicator_category"),
    ("load_facts", "indicator_facts"),
]

FIRST_LOAD_AUDIT_ROWS = [
    ("dim_continent", 3, 6, 0, 0, 6),
    ("dim_class", 3, 0, 0, 0, 2),
    ("dim_country", 3, 1, 1, 0, 2),
    ("dim_category", 3, 1, 0, 0, 3),
    ("dim_indicator", 3, 1, 1, 0, 2),
    ("indicator_category", 3, 1, 0, 1, 3),
    ("indicator_facts", 3, 13, 1, 0, 16),
]


def assert_audited_once(warehouse, run_no, steps):
    audit_df = warehouse.read("audit_log").filter(f"run_no = {run_no}")
    assert_rows_equal(audit_df.select("step_name", "target_table"), steps)
    assert (
        warehouse.read("audit_log")
        .groupBy("audit_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return a baseline warehouse built from the sample tables by one uninterrupted load."""
    base_dir = tmp_path_factory.mktemp("unbroken")
    warehouse = Warehouse(
        spark,
        write_source(base_dir / "source", **make_sample_tables()),
        str(base_dir / "warehouse"),
    )
    assert_rows_equal(
        jobs.warehouse_load_run(
            spark, warehouse.source_dir, warehouse.folder, rules=RULES
        ),
        FIRST_LOAD_AUDIT_ROWS,
    )
    return warehouse


@pytest.fixture
def break_writes(monkeypatch):
    """Return a function that makes the next `times` calls to `Table.replace` fail for a given table."""

    def inject_failures(table_name, times):
        failures = iter(range(times))
        original_replace = Table.replace

        def flaky_replace(table, *args):
            if table.folder.endswith(table_name) and next(failures, None) is not None:
                raise OSError("made-up storage fault")
            original_replace(table, *args)

        monkeypatch.setattr(Table, "replace", flaky_replace)

    return inject_failures


def test_load_resolves_fact_keys_for_new_countries_and_indicators(unbroken):
    existing_facts = [
        (10, 7, 4, 2016, 9.0),
        (11, 7, 4, 2017, 10.0),
        (12, 7, 4, 2018, 11.0),
    ]
    new_facts = [
        (7, 4, year, value) for year, value in enumerate([12.0, 13.0, 14.0], 2019)
    ]
    new_facts += [
        (8, 4, year, value)
        for year, value in enumerate([1.0, 2.0, 3.0, 4.0, 5.0], 2017)
    ]
    new_facts += [
        (7, 5, year, value)
        for year, value in enumerate([70.0, 73.0, 72.0, 73.0, 77.0], 2017)
    ]
    assert_rows_equal(
        unbroken.read("indicator_facts"),
        existing_facts + [(n, *fact) for n, fact in enumerate(new_facts, 13)],
    )
    countries_df = unbroken.read("dim_country").select(
        "country_id", "class_id", "country_name", "capital"
    )
    assert_rows_equal(countries_df, [(7, 3, "Aland", "New Town"), (8, 1, "Béland", "")])
    assert_audited_once(unbroken, 3, LOAD_STEPS)


def test_load_quarantines_invalid_rows(unbroken):
    rejected_classes_df = unbroken.rejected("classes").select(
        "entry", "step_name", "reason", "faults"
    )
    assert_rows_equal(
        rejected_classes_df,
        [("x", "load_classes", "bad_code", "class_code is missing")],
    )
    rejected_countries_df = unbroken.rejected("countries").select(
        "country_code", "reason", "faults"
    )
    assert_rows_equal(
        rejected_countries_df, [("NOCAP", "missing_field", "capital is missing")]
    )
    assert_rows_equal(
        unbroken.rejected("indicators").select("indicator_code", "run_no"),
        [("NO.SUCH", 3)],
    )
    assert_rows_equal(
        unbroken.rejected("facts").select("country_code", "reason"),
        [("NOCAP", "unknown_country")] * 5,
    )


def test_reports_read_loaded_tables_and_source_is_unchanged(spark, unbroken):
    distribution_df = jobs.class_distribution(
        spark, unbroken.source_dir, unbroken.folder
    )
    assert_rows_equal(distribution_df, [(1, "No Imputado", 1), (3, "Rentable", 1)])
    assert_rows_equal(
        jobs.class_distribution(spark, unbroken.source_dir), [(3, "Rentable", 1)]
    )


def test_failed_step_is_retried_and_rerun_is_idempotent(
    spark, source, warehouse_dir, unbroken, break_writes
):
    break_writes("indicator_facts", times=1)
    assert_rows_equal(
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES),
        FIRST_LOAD_AUDIT_ROWS,
    )
    rerun_df = jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES)
    assert_rows_equal(
        rerun_df,
        [
            (table, 4, 0, 0, 0, rows_after)
            for table, *_, rows_after in FIRST_LOAD_AUDIT_ROWS
        ],
    )
    warehouse = Warehouse(spark, source(), warehouse_dir)
    assert [
        write.number for write in warehouse.table("indicator_facts").live_writes()
    ] == [1]
    for name in LOADED_TABLES:
        assert_tables_equal(warehouse.read(name), unbroken.read(name))


def test_failed_run_resumes_with_same_run_number_and_skips_completed_steps(
    spark, source, warehouse_dir, unbroken, break_writes
):
    break_writes("dim_indicator", times=2)
    with pytest.raises(OSError):
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES)
    warehouse = Warehouse(spark, source(), warehouse_dir)
    assert_audited_once(warehouse, 3, LOAD_STEPS[:-3])
    staged_files = set(Path(warehouse_dir, "files").rglob("part-*"))

    assert_rows_equal(
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES),
        FIRST_LOAD_AUDIT_ROWS,
    )
    assert set(Path(warehouse_dir, "files").rglob("part-*")) == staged_files
    assert_audited_once(warehouse, 3, LOAD_STEPS)
    for name in LOADED_TABLES:
        assert_tables_equal(warehouse.read(name), unbroken.read(name))


@pytest.mark.parametrize(
    "job", [jobs.warehouse_load_run, jobs.rebuild_warehouse, jobs.full_refresh_run]
)
def test_all_missing_parameter_lists_are_reported_before_any_write(
    spark, source, warehouse_dir, job
):
    source_dir = source(
        run_parameters=make_parameter_rows(countries=["", None], Indicators=["GDP.PC"])
    )
    with pytest.raises(MissingInputError, match="countries, indicators"):
        job(spark, source_dir, warehouse_dir)
    assert not any(
        row.can_start
        for row in jobs.check_parameter_lists(
            spark, source_dir, warehouse_dir
        ).collect()
    )
    assert not Path(warehouse_dir).exists()


def test_strict_fact_load_raises_on_unknown_code(spark, source, warehouse_dir):
    with pytest.raises(UnresolvedCodesError):
        jobs.load_facts(spark, source(), warehouse_dir, rules=RULES, strict=True)
    assert not Path(warehouse_dir, "tables", "indicator_facts").exists()


def test_unassigned_class_is_required_only_for_new_countries(
    spark, source, warehouse_dir
):
    with pytest.raises(MissingInputError, match="No Imputado"):
        jobs.load_countries(spark, source(dim_class=[]), warehouse_dir)
    assert not Path(warehouse_dir, "tables", "dim_country").exists()
    existing_only_dir = source(
        dim_class=[], run_parameters=make_parameter_rows(countries=["AAAAA"])
    )
    assert_rows_equal(
        jobs.load_countries(spark, existing_only_dir).select(
            "country_id", "change_type"
        ),
        [(7, "update")],
    )


def test_reshape_requires_wide_panel_file(spark, source):
    with pytest.raises(MissingInputError, match="panel_wide.csv"):
        write_panel_records.run(Warehouse(spark, source()))


def test_missing_parameter_list_is_skipped_with_warning(
    spark, source, warehouse_dir, caplog
):
    source_dir = source(
        run_parameters=make_parameter_rows(
            countries=["A", "A", None, None], indicators=["I"]
        )
    )
    jobs.dedupe_parameter_lists(spark, source_dir, warehouse_dir)
    assert "classes is absent" in caplog.text
    assert {path.name for path in Path(warehouse_dir, "files").iterdir()} == {
        "countries.csv",
        "indicators.csv",
    }
    [part_file] = Path(warehouse_dir, "files", "countries.csv").glob("part-*")
    assert part_file.read_text() == "line_id,entry,detail\n1,A,\n3,,\n"


def test_rebuild_truncates_tables_and_resets_audit_log(
    spark, source, warehouse_dir, as_if_large
):
    facts_df = jobs.rebuild_warehouse(spark, source(), warehouse_dir, rules=RULES)
    assert_rows_equal(
        facts_df.select("fact_id"), [(fact_id,) for fact_id in range(1, 16)]
    )
    warehouse = Warehouse(spark, source(), warehouse_dir)
    assert_rows_equal(
        warehouse.read("dim_category"), [(1, "Output", 3), (2, "Health", 8)]
    )
    assert warehouse.read("audit_log").count() == len(LOAD_STEPS)
    assert_audited_once(warehouse, 1, LOAD_STEPS)


def test_full_refresh_resumes_after_segmentation_failure(
    spark, source, warehouse_dir, break_writes
):
    options = {"rules": RULES, "run_date": date(2024, 2, 1)}
    break_writes("segment_envelope", times=2)
    with pytest.raises(OSError):
        jobs.full_refresh_run(spark, source(), warehouse_dir, **options)
    assert not Path(warehouse_dir, "archive").exists()

    countries_df = jobs.full_refresh_run(spark, source(), warehouse_dir, **options)
    assert_rows_equal(
        countries_df, [(7, "AAAAA", 3, 11, 1, True, 3), (8, "BBBBB", 1, 5, 0, False, 1)]
    )
    post_load_steps = [
        ("export_extract", None),
        ("cluster_countries", "segment_envelope"),
    ]
    post_load_steps += [("label_countries", "dim_country"), ("archive_files", None)]
    assert_audited_once(
        Warehouse(spark, source(), warehouse_dir), 3, LOAD_STEPS + post_load_steps
    )
    assert len(list(Path(warehouse_dir, "archive").glob("*-01-02-2024.csv"))) == 8
    assert (
        spark.read.csv(f"{warehouse_dir}/files/audit_tail.csv", header=True)
        .first()
        .step_name
        == "archive_files"
    )


def test_archive_keeps_other_dates_skips_empty_files_and_adds_no_rows(
    spark, source, warehouse_dir
):
    source_dir = source(indicator_facts=[])
    row_counts = [
        ("countries", 3),
        ("indicators", 3),
        ("classes", 3),
        ("country_stage", 3),
    ]
    row_counts += [("panel_wide", 15), ("panel_long", 45)]
    for day in (5, 6, 6):
        archived_df = jobs.archive_run_files(
            spark, source_dir, warehouse_dir, run_date=date(2024, 1, day)
        )
        assert_rows_equal(
            archived_df,
            [
                (name, f"{name}-0{day}-01-2024.csv", n_rows)
                for name, n_rows in row_counts
            ],
        )
    assert len(list(Path(warehouse_dir, "archive").iterdir())) == 2 * len(row_counts)
    paths = ("files/country_stage.csv", "archive/country_stage-05-01-2024.csv")
    assert_tables_equal(*(spark.read.text(f"{warehouse_dir}/{path}") for path in paths))


def make_source_with_revision(source):
    return source(
        observations=[
            *make_sample_tables()["observations"],
            (99, "AAAAA", "GDP.PC", "YR2021", 15.0, march_datetime(2), None),
        ]
    )


def test_standalone_step_does_not_count_as_completed_step_of_failed_run(
    spark, source, warehouse_dir, break_writes
):
    break_writes("dim_country", times=2)
    with pytest.raises(OSError):
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES)
    assert jobs.load_facts(spark, source(), warehouse_dir, rules=RULES).count() == 11
    report_df = jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES)
    assert_rows_equal(
        report_df.filter("target_table = 'indicator_facts'"),
        [("indicator_facts", 4, 5, 0, 0, 16)],
    )


def test_load_with_newer_input_does_not_resume_failed_refresh_and_upserts_one_fact(
    spark, source, warehouse_dir, break_writes
):
    break_writes("segment_envelope", times=2)
    with pytest.raises(OSError):
        jobs.full_refresh_run(spark, source(), warehouse_dir, rules=RULES)
    source_dir = make_source_with_revision(source)
    report_df = jobs.warehouse_load_run(spark, source_dir, warehouse_dir, rules=RULES)
    assert_rows_equal(
        report_df.filter("target_table = 'indicator_facts'"),
        [("indicator_facts", 4, 0, 1, 0, 16)],
    )
    latest_write = (
        Warehouse(spark, source_dir, warehouse_dir)
        .table("indicator_facts")
        .live_writes()[-1]
    )
    assert_rows_equal(
        spark.read.parquet(latest_write.path).drop("version"), [(15, 7, 4, 2021, 15.0)]
    )

    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    appended_tables = (
        "indicator_facts",
        "audit_log",
        "dim_category",
        "dim_continent",
        "dim_indicator",
    )
    before_compaction = {name: warehouse.read(name) for name in appended_tables}
    compacted_df = jobs.compact_tables(spark, source_dir, warehouse_dir).filter(
        "was_compacted"
    )
    assert_rows_equal(
        compacted_df.select("table_name"), [(name,) for name in before_compaction]
    )
    for name, expected_df in before_compaction.items():
        assert len(warehouse.table(name).live_writes()) == 1
        assert_tables_equal(warehouse.read(name), expected_df)


def test_input_fingerprint_is_content_based(spark, source):
    def get_fingerprint(source_dir):
        return Warehouse(spark, source_dir).input_identity(["observations"])

    assert (
        get_fingerprint(source())
        == get_fingerprint(source())
        != get_fingerprint(make_source_with_revision(source))
    )


def test_crash_between_write_and_audit_preserves_row_counts(
    spark, source, warehouse_dir, monkeypatch
):
    def failing_record(
        audit_log, step, *args, original_record=AuditLog.record, **kwargs
    ):
        if step == "load_facts":
            raise OSError("made-up crash")
        original_record(audit_log, step, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AuditLog, "record", failing_record)
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES)
    assert_rows_equal(
        jobs.warehouse_load_run(spark, source(), warehouse_dir, rules=RULES),
        FIRST_LOAD_AUDIT_ROWS,
    )


def test_archive_preserves_selection_and_skips_file_of_missing_list(
    spark, source, warehouse_dir
):
    jobs.dedupe_parameter_lists(spark, source(), warehouse_dir)
    jobs.segment_countries(spark, source(), warehouse_dir)
    parameter_rows = make_parameter_rows(
        countries=["AAAAA"], indicators=["GDP.PC"], selected=["Twin", "Twin", None]
    )
    archived_df = jobs.archive_run_files(
        spark, source(run_parameters=parameter_rows), warehouse_dir
    )
    assert_rows_equal(
        archived_df.filter("dataset IN ('classes', 'selected')"),
        [("selected", "selected-05-01-2024.csv", 3)],
    )
    assert read_staged_csv(warehouse_dir, "selected") == (
        ["country_id", "country_name"],
        [["7", "Aland"]],
    )
    assert len(read_staged_csv(warehouse_dir, "classes")[1]) == 3
