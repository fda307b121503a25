"""Test the contents and row order of the files exported by the report and spreadsheet jobs."""

from pathlib import Path

from panelhouse import jobs
from tests.comparison import assert_rows_equal, assert_tables_equal, read_staged_csv
from tests.sources import (
    march_datetime,
    make_parameter_rows,
    make_sheet_row,
    make_sample_tables,
)


def test_each_population_sheet_is_exported_separately_with_its_own_country_years(
    spark, source, warehouse_dir
):
    sheets = [
        make_sheet_row("age", "AAAAA", "POP.CHILD", ["1", ".."]),
        make_sheet_row("zone", "X", "POP.URBAN", ["", "2", ""]),
    ]
    jobs.prepare_population_sheets(spark, source(year_sheets=sheets), warehouse_dir)
    header, rows = read_staged_csv(warehouse_dir, "prepared_age")
    assert header == [
        "country_code",
        "obs_year",
        "continent",
        "pop_child",
        "pop_adult",
        "pop_senior",
    ]
    assert rows == [["AAAAA", "1987", "Europe", "1.0", "", ""]]
    assert read_staged_csv(warehouse_dir, "prepared_zone")[1] == [
        ["X", "1988", "", "", "2.0", ""]
    ]


def test_stacked_topics_are_sorted_by_country(
    spark, source, warehouse_dir, as_if_large
):
    countries = ["M", "Z", "A", "a", *"M" * 20]
    sheets = [
        make_sheet_row("health", country, "HEALTH.PUBLIC", ["1", ".."])
        for country in countries
    ]
    jobs.stack_topic_sheets(spark, source(year_sheets=sheets), warehouse_dir)
    assert [
        row[1] for row in read_staged_csv(warehouse_dir, "stacked_topics")[1]
    ] == sorted(countries * 36)


def test_year_summary_rounds_half_to_even_only_in_csv_export(
    spark, source, warehouse_dir
):
    source_dir = source(
        year_sheets=[make_sheet_row("gdp", "A", "GDP.PC", ["0.125", "0.375", ".."])]
    )
    summary_df = jobs.sheet_year_summary(spark, source_dir, warehouse_dir)
    assert_rows_equal(
        summary_df.filter("n_values > 0").select("median"), [(0.125,), (0.375,)]
    )
    header, rows = read_staged_csv(warehouse_dir, "sheet_year_summary")
    assert sorted(row[header.index("median")] for row in rows) == [
        *[""] * 34,
        "0.12",
        "0.38",
    ]


def test_ml_extract_is_semicolon_delimited_and_audited(spark, source, warehouse_dir):
    jobs.export_ml_extract(
        spark, source(indicator_facts=[(1, 7, 4, None, 0.1)]), warehouse_dir
    )
    [part_file] = Path(warehouse_dir, "files", "ml_extract.csv").glob("part-*")
    assert part_file.read_text().splitlines()[1:] == [
        "Aland;Europa;;0.1;Output, old wording"
    ]
    audit_df = jobs.audit_tail(spark, source(), warehouse_dir, n_rows=1)
    assert_rows_equal(
        audit_df.select("audit_id", "run_no", "step_name", "rows_read"),
        [(6, 2, "export_extract", 1)],
    )


def test_indicator_partition_is_readable_standalone_and_overwritten_on_rerun(
    spark, source, warehouse_dir
):
    jobs.split_by_indicator(spark, source(), warehouse_dir)
    record = (1, "A", "GDP.PC", "YR2020", 1.0, march_datetime(1), "note")
    report_df = jobs.split_by_indicator(
        spark, source(observations=[record]), warehouse_dir
    )
    assert_rows_equal(report_df, [("GDP.PC", 1, 1, 1, 1, 4)])
    assert_rows_equal(
        spark.read.parquet(f"{warehouse_dir}/feed_by_indicator/indicator=GDP.PC"),
        [record],
    )


def test_series_are_returned_sorted(spark, odd_source, as_if_large):
    fact_ids = [
        row.fact_id
        for row in jobs.facts_for_indicator(
            spark, odd_source, indicator_code="GDP.PC"
        ).collect()
    ]
    assert fact_ids and fact_ids == sorted(fact_ids)
    sort_keys = [
        (row.country_code, row.obs_year)
        for row in jobs.continent_series(spark, odd_source).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    assert jobs.facts_for_indicator(
        spark, odd_source, indicator_code="NO.SUCH"
    ).isEmpty()


def test_countries_with_duplicate_codes_keep_separate_series(
    spark, source, as_if_large
):
    source_dir = source(
        dim_country=[
            (n, 4, 1, code, "Land", "", "", 0.0, 0.0)
            for n, code in [(1, "Z"), (9, "A"), (2, "A")]
        ],
        indicator_facts=[
            (n * year, n, 4, year, float(n)) for n in (9, 1, 2) for year in (2021, 2020)
        ],
    )
    series_df = jobs.continent_series(spark, source_dir, indicator_code="GDP.PC")
    assert series_df.columns == [
        "country_id",
        "country_code",
        "country_name",
        "obs_year",
        "obs_value",
    ]
    expected = [
        (n, code, "Land", year, n)
        for n, code in [(2, "A"), (9, "A"), (1, "Z")]
        for year in (2020, 2021)
    ]
    assert list(map(tuple, series_df.collect())) == expected


def test_description_headers_fall_back_to_codes_and_are_made_unique(
    spark, source, warehouse_dir
):
    descriptions = {
        "GDP.PC": "Same",
        "B": "Same",
        "C": "Same [B]",
        "D": None,
        "E": "",
        "F": "Year",
        "G": ' é, "x" ',
    }
    source_dir = source(
        indicator_catalog=[
            (code, description, None) for code, description in descriptions.items()
        ]
        * 2,
        run_parameters=make_parameter_rows(
            countries=["AAAAA"], indicators=[*descriptions, "H"]
        ),
    )
    report_df = jobs.export_described_panel(spark, source_dir, warehouse_dir)
    header, rows = read_staged_csv(warehouse_dir, "panel_described")
    assert header[:6] == ["Country", "Year", "Same [B] [B]", "Same [B] [C]", "D", "E"]
    assert header[6:] == ["Year [F]", ' é, "x" ', "Same [GDP.PC]", "H"]
    assert sorted(rows)[0] == ["AAAAA", "2017", *[""] * 6, "10.0", ""]
    assert_rows_equal(report_df.select("header"), [(name,) for name in header[2:]])
    assert_rows_equal(
        report_df.filter("n_values > 0"),
        [("GDP.PC", "Same [GDP.PC]", 5, 5, 2017, 2021, 12.0)],
    )


def test_reports_and_export_handle_more_indicators_than_csv_column_limit(
    spark, source, warehouse_dir
):
    codes = ["GDP.PC", *(f"I{i}" for i in range(20_500))]
    parameter_rows = make_parameter_rows(countries=["AAAAA"], indicators=codes)
    source_dir = source(
        run_parameters=parameter_rows,
        observations=make_sample_tables()["observations"][:1],
    )
    for report_job in (jobs.indicator_coverage, jobs.sparse_series_report):
        assert report_job(spark, source_dir).count() == len(codes)
    jobs.wide_panel_to_records(spark, source_dir, warehouse_dir)
    _, records = read_staged_csv(warehouse_dir, "panel_long")
    assert len(records) == len(codes) and ["AAAAA", "2017", "GDP.PC", "10.0"] in records


def test_spreadsheet_run_writes_all_datasets_and_both_correlation_tables(
    spark, odd_source, warehouse_dir
):
    jobs.spreadsheet_run(spark, odd_source, warehouse_dir)
    jobs_by_output = {
        "merged": jobs.merge_prepared_sheets,
        "merged_records": jobs.merged_sheets_to_records,
        "life_correlations": jobs.life_correlations,
        "topic_correlations": jobs.topic_correlation_matrix,
    }
    for name, job in jobs_by_output.items():
        df = job(spark, odd_source)
        assert read_staged_csv(warehouse_dir, name)[0] == df.columns
        assert_tables_equal(
            spark.read.csv(f"{warehouse_dir}/files/{name}.csv", df.schema, header=True),
            df,
        )


def test_chart_series_can_be_filtered_by_country_continent_and_series_code(
    spark, source
):
    sheets = [
        make_sheet_row("life", country, "LIFE.MALE", ["60", "..", "62"])
        for country in ("AAAAA", "BBBBB")
    ]
    source_dir = source(year_sheets=sheets)
    unfiltered_df = jobs.sheet_chart_series(spark, source_dir)
    assert unfiltered_df.count() == 2 * (36 + 3 * 34)
    asia_df = jobs.sheet_chart_series(spark, source_dir, continent="Asia")
    assert_tables_equal(asia_df, unfiltered_df.filter("country_code = 'BBBBB'"))
    rows = jobs.sheet_chart_series(
        spark, source_dir, country_code="AAAAA", series_code="LIFE.TOTAL"
    ).collect()
    assert [row.obs_year for row in rows if row.obs_value is None] == [
        1987,
        *range(1989, 2022),
    ]


def test_feature_files_contain_yearly_mean_and_scaled_values(
    spark, source, warehouse_dir
):
    jobs.country_features(spark, source(), warehouse_dir)
    jobs.standardized_features(spark, source(), warehouse_dir)
    for name, expected in {
        "yearly_features": ["10.0", "99.0"],
        "features": ["54.5"],
        "scaled_features": ["0.0"],
    }.items():
        header, rows = read_staged_csv(warehouse_dir, name)
        assert sorted(row[header.index("gdp_pc")] for row in rows) == expected
