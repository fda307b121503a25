"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import datetime

import pytest

from panelhouse import jobs
from tests.comparison import assert_rows_equal, read_staged_csv
from tests.sources import INF, NAN, march_datetime, make_parameter_rows, make_sheet_row

GDP, INFLATION, URBAN = 1, 2, 3


@pytest.fixture
def markets(source):
    """Create a source with five European countries. All but the fourth are profitable, and the last has no facts."""
    series = {
        (1, GDP): [400.0, 401.0],
        (2, GDP): [1000.0, 1002.4],
        (3, GDP): [0.0, 5.0],
        (4, GDP): [-10.0, -5.0],
        (1, INFLATION): [3.0, 1.0, 2.0, 3.0, 4.0, 5.0],
        (2, INFLATION): [2.0, 3.0, 3.0, 3.0, 3.0, 3.0],
        (3, INFLATION): [4.0, 3.0, None, 3.0, NAN, 3.0],
        (2, URBAN): [50.0, 51.0],
        (3, URBAN): [50.0],
    }
    facts = [
        (*series_key, year, value)
        for series_key, values in series.items()
        for year, value in enumerate(values, 2010)
    ]
    return source(
        indicator_facts=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
        dim_indicator=[
            (GDP, "GDP.PC", ""),
            (INFLATION, "INFL.CONSUMER", ""),
            (URBAN, "POP.URBAN", ""),
        ],
        dim_country=[
            (n, 3, 1 if n == 4 else 3, f"C{n}", f"N{n}", "", "", 0.0, 0.0)
            for n in range(1, 6)
        ],
    )


def test_kpi_scorecard_handles_threshold_boundaries_and_zero_or_negative_baselines(
    spark, markets
):
    assert_rows_equal(
        jobs.kpi_scorecard(spark, markets),
        [
            (1, "gdp", 401.0, 400.0, 0.25, True),
            (2, "gdp", 1002.4, 1000.0, 0.24, False),
            (3, "gdp", 5.0, 0.0, None, None),
            (4, "gdp", -5.0, -10.0, 50.0, True),
            (1, "inflation", 3.0, 3.0, 0.0, True),
            (2, "inflation", 3.0, 2.0, 50.0, False),
            (3, "inflation", 3.0, 4.0, -25.0, True),
            (2, "urban_population", 51.0, 50.0, 2.0, True),
            (3, "urban_population", 50.0, None, None, None),
        ],
    )


def test_kpi_by_continent_excludes_null_results_from_share_and_median(spark, markets):
    assert_rows_equal(
        jobs.kpi_by_continent(spark, markets),
        [
            ("Europe", "Rentable", "gdp", 1, 1, 1, 0.5, 0.245),
            ("Europe", "Rentable", "inflation", 2, 1, 0, 2 / 3, 0.0),
            ("Europe", "Rentable", "urban_population", 1, 0, 1, 1.0, 2.0),
            ("Europe", "No Imputado", "gdp", 1, 0, 0, 1.0, 50.0),
        ],
    )


def test_shortlist_ranks_ties_equally_and_includes_countries_without_facts(
    spark, markets
):
    assert_rows_equal(
        jobs.launch_shortlist(spark, markets),
        [
            (1, "C1", "N1", "Europe", 2, 2, "gdp,inflation", 1),
            (2, "C2", "N2", "Europe", 1, 3, "urban_population", 2),
            (3, "C3", "N3", "Europe", 1, 1, "inflation", 2),
            (5, "C5", "N5", "Europe", 0, 0, "", 4),
        ],
    )


def test_run_summary_counts_retries_and_id_collisions_but_not_exact_duplicates(
    spark, source
):
    duplicated_entry = (1, 1, "e", "load_facts", "t", 10, 1, None, 0, march_datetime(1))
    entries = [
        duplicated_entry,
        duplicated_entry,
        (2, 1, "e", "load_facts", "t", 10, 2, 3, 0, march_datetime(1)),
        (
            2,
            1,
            "e",
            "archive_files",
            None,
            None,
            0,
            0,
            4,
            datetime(2023, 3, 1, 12, 1, 30, 900_000),
        ),
        (3, 2, None, None, None, None, None, None, None, None),
    ]
    assert_rows_equal(
        jobs.audit_run_summary(spark, source(audit_log=entries)),
        [(1, 3, 1, 1, 20, 3, 3, 4, 90, True), (2, 1, 0, 0, 0, 0, 0, 0, None, False)],
    )


def test_schema_violations_measure_length_in_characters_and_treat_infinity_as_missing(
    spark, source
):
    source_dir = source(
        country_catalog=[
            ("A", "é" * 30 + ", more", "ABCD", NAN, 1.0, "", None),
            *[("B", "x" * 31, None, 1.0, INF, "c" * 51, "Asia")] * 2,
        ],
        indicator_catalog=[
            ("I" * 31, None, None),
            ("J", "d" * 200, [("1", None), ("2", "t" * 61), ("3", "")]),
        ],
    )
    assert_rows_equal(
        jobs.schema_violations(spark, source_dir).drop("source_table"),
        [
            ("country_name", 3, 0, 2),
            ("capital", 3, 0, 2),
            ("region_code", 3, 2, 1),
            ("latitude", 3, 1, 0),
            ("longitude", 3, 2, 0),
            ("continent", 3, 1, 0),
            ("indicator_code", 2, 0, 1),
            ("description", 2, 1, 0),
            ("topic_name", 3, 1, 1),
        ],
    )


def test_country_names_use_last_non_null_alias_without_chaining(spark, source):
    countries = [
        ("AAAAA", "Old"),
        ("AAAAA", "Old"),
        ("OTHER", "old"),
        ("BBBBB", None),
        (None, "Old"),
    ]
    source_dir = source(
        year_sheets=[
            make_sheet_row("gdp", code, "GDP.PC", ["1"], name)
            for code, name in countries
        ],
        run_parameters=make_parameter_rows(
            aliases=[("Old", "First"), ("Old", "New"), ("Old", None), ("New", "Newer")]
        ),
    )
    assert_rows_equal(
        jobs.sheet_country_names(spark, source_dir),
        [
            ("AAAAA", "Old", "New", "Europe", 2),
            ("OTHER", "old", "old", "Sin Continente", 1),
        ],
    )


def test_continent_mean_counts_duplicate_cells_once(spark, source):
    facts = [
        (1, 2020, 1.0),
        (1, 2020, 3.0),
        (2, 2020, 8.0),
        (2, 2021, NAN),
        (2, None, 5.0),
        (9, 2020, 99.0),
    ]
    source_dir = source(
        indicator_facts=[
            (n, country, 4, year, value)
            for n, (country, year, value) in enumerate(facts)
        ],
        dim_country=[(n, 3, 1, f"C{n}", "", "", "", 0.0, 0.0) for n in (1, 2)],
    )
    assert_rows_equal(
        jobs.continent_year_means(spark, source_dir), [(3, 4, 2020, 2, 5.0)]
    )


@pytest.fixture
def sheets(source):
    """Create a source in which one country is in all sheets, but only for 1987, and the other has a missing GDP value."""
    return source(
        year_sheets=[
            make_sheet_row("gdp", "AAAAA", "GDP.PC", ["10"]),
            make_sheet_row("gdp", "AAAAA", "GDP.PC", [" 2e1 "]),
            make_sheet_row("gdp", "AAAAA", "GDP.GROWTH", ["3"], name=None),
            make_sheet_row("gdp", "BBBBB", "GDP.PC", ["..", "7"]),
            make_sheet_row("growth", "AAAAA", "POP.GROWTH", ["1", ".."]),
            make_sheet_row("age", "AAAAA", "POP.CHILD", ["2", ".."]),
            make_sheet_row("age", "BBBBB", "POP.CHILD", ["4", "12", ".."]),
            make_sheet_row("zone", "AAAAA", "POP.TOTAL", ["5", ".."]),
            make_sheet_row("life", "AAAAA", "LIFE.MALE", ["60", *["1,5"] * 34, "99"]),
        ]
    )


def test_gdp_sheet_drops_incomplete_rows_and_averages_duplicates(spark, sheets):
    expected = [("AAAAA", year, "Europe", 15.0, None) for year in range(1987, 2023)]
    assert_rows_equal(jobs.prepare_gdp_sheet(spark, sheets), expected)


def test_life_expectancy_sheet_drops_last_year_and_does_not_impute(spark, sheets):
    assert_rows_equal(
        jobs.prepare_life_sheet(spark, sheets), [("AAAAA", 1987, None, None, 60.0)]
    )


def test_sheet_merge_keeps_country_years_present_in_all_sheets(
    spark, sheets, warehouse_dir
):
    expected_values = (15.0, None, 1.0, 0.0, 0.0, 2.0, None, None, 5.0, None, None)
    assert_rows_equal(
        jobs.merge_prepared_sheets(spark, sheets),
        [("AAAAA", 1987, *expected_values, None, None, 60.0)],
    )
    coverage_df = jobs.merged_year_coverage(spark, sheets).filter("obs_year < 1989")
    assert_rows_equal(coverage_df, [(1987, 1, 1, 2, 1, 1, 1), (1988, 1, 0, 1, 0, 0, 0)])
    jobs.merged_sheets_to_records(spark, sheets, warehouse_dir)
    header, rows = read_staged_csv(warehouse_dir, "merged_records")
    assert header == ["country_code", "obs_year", "measure", "obs_value"]
    assert [row[-1] for row in rows] == [
        "" if value is None else str(value) for value in expected_values
    ]


def test_prepared_sheet_continent_means_summary_and_histograms(spark, sheets):
    means_df = jobs.sheet_continent_means(spark, sheets).filter("obs_year = 1987")
    assert_rows_equal(
        means_df.select("continent", "gdp_pc", "pop_child"),
        [("Europe", 15.0, 2.0), ("Asia", None, 4.0)],
    )
    summary_df = jobs.prepared_sheet_summary(spark, sheets).filter(
        "measure = 'pop_child'"
    )
    assert_rows_equal(
        summary_df, [("pop_child", 3, 6.0, 28**0.5, 2.0, 3.0, 4.0, 8.0, 12.0)]
    )
    histogram_df = jobs.prepared_sheet_histograms(spark, sheets, bins=2).filter(
        "measure = 'pop_child'"
    )
    assert_rows_equal(
        histogram_df, [("pop_child", 0, 2.0, 7.0, 2), ("pop_child", 1, 7.0, 12.0, 1)]
    )


def test_topic_statistics_and_correlations_are_computed_after_imputation(spark, source):
    health = {"A": ["0", "2", ".."], "B": ["2"], "C": ["3"]}
    education = {"A": ["4"], "B": ["2"], "C": [".."]}
    rows = [
        make_sheet_row("health", country, "H", cells)
        for country, cells in health.items()
    ]
    rows += [
        make_sheet_row("education", country, "E", cells)
        for country, cells in education.items()
    ]
    source_dir = source(year_sheets=rows)
    summary_df = jobs.topic_summary(spark, source_dir).select(
        "series_code", "n_values", "mean_value", "min_value"
    )
    assert_rows_equal(summary_df, [("H", 108, 2.0, 0.0), ("E", 108, 2.0, 0.0)])
    box_stats_df = jobs.topic_box_stats(spark, source_dir).select(
        "series_code", "q1", "median", "q3", "n_outliers"
    )
    assert_rows_equal(box_stats_df, [("H", 1.0, 2.0, 3.0, 0), ("E", 0.0, 2.0, 4.0, 0)])
    correlation_df = jobs.topic_correlation_matrix(spark, source_dir).filter(
        "indicator_a < indicator_b"
    )
    assert_rows_equal(correlation_df, [("education/E", "health/H", 3, -1.0)])


def test_wide_panel_has_one_row_per_requested_country_and_year(spark, source):
    panel_df = jobs.extract_wide_panel(spark, source(), n_years=2)
    assert_rows_equal(
        panel_df.drop("pop_total"),
        [
            ("AAAAA", "YR2020", 1, None, 13.0),
            ("AAAAA", "YR2021", 2, 77.0, 14.0),
            ("BBBBB", "YR2020", 1, None, 4.0),
            ("BBBBB", "YR2021", 2, 61.0, 5.0),
            ("NOCAP", "YR2020", 1, None, 5.0),
            ("NOCAP", "YR2021", 1, None, 5.0),
        ],
    )


def test_category_links_are_synced_only_for_requested_indicators(spark, source):
    expected = [(4, 1, "keep"), (4, 2, "delete"), (5, 3, "insert"), (9, 2, "keep")]
    assert_rows_equal(jobs.sync_indicator_categories(spark, source()), expected)


def test_derived_indicator_is_inserted_unless_description_exists(spark, source):
    indicators_df = jobs.register_derived_indicators(
        spark, source(dim_indicator=[(6, "ANY", "senior_ratio")])
    )
    assert_rows_equal(
        indicators_df,
        [
            (6, "ANY", "senior_ratio", "keep"),
            (7, "ML.OPS.CLUSTER", "urban_ratio", "insert"),
        ],
    )
