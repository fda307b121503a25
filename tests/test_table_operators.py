"""Test the join, row numbering, merge, duplicate detection, validation and reshaping operators."""

import pytest
from pyspark.sql import functions as F

from panelhouse.operators import cleaning, duplicates, joins, merge, recency, validation
from panelhouse.operators.cleaning import CleaningRules, Override
from panelhouse.operators.imputation import interpolate_single_gaps
from panelhouse.operators.numbering import add_row_numbers
from panelhouse.operators.ranking import value_counts
from panelhouse.operators.reshape import SeriesPanel, build_dense_panel, pivot_to_array
from panelhouse.operators.revisions import get_current_cells
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.sources import NAN, march_datetime

RECORD_SCHEMA = (
    "country_code string, obs_year bigint, indicator_code string, obs_value double"
)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 1 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 1).when(
        F.col("id") % 101 != 0, F.col("id") % 500
    )
    return spark.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_above_broadcast_limit(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "string(id) AS name")
    assert_tables_equal(
        joins.join_lookup(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_join_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(500).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(joins.join_lookup(skewed, lookup_df, ["key"])) < 0.25


def test_prefilter_is_skipped_above_broadcast_limit(spark, configure):
    assert joins.prefilter(spark.range(100), spark.range(10)).count() == 10
    configure({"spark.panelhouse.broadcastLimitBytes": "100"})
    assert joins.prefilter(spark.range(100), spark.range(10)).count() == 100


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(5000).repartition(5).withColumn("same", F.lit("x"))
    numbered_df, n_rows = add_row_numbers(df, ["same", F.desc("id")], "number")
    assert n_rows == 5000
    assert numbered_df.filter("number <> 4999 - id").isEmpty()
    assert largest_partition_share(numbered_df) < 0.25


def test_value_counts_ranks_by_frequency_then_byte_order(frame, as_if_large):
    df = frame("a string, b string", [("x", None), ("x", ""), ("a", None), ("B", None)])
    expected = [
        ("a", "x", 2, 1, 3),
        ("a", "B", 1, 2, 3),
        ("a", "a", 1, 3, 3),
        ("b", "", 1, 1, 1),
    ]
    assert_rows_equal(value_counts(df, ["a", "b"]), expected)


def test_upsert_preserves_ids_and_non_updated_columns_and_is_idempotent(frame):
    schema = "id bigint, code string, label string, name string"
    existing_df = frame(
        schema,
        [(7, "A", "mine", "old"), (2, "B", "mine", None), (3, None, "mine", "keyless")],
    )
    incoming_df = frame(schema, [(0, code, "new", None) for code in "DBAC"])
    options = {
        "key": ["code"],
        "id_column": "id",
        "order": ["code"],
        "update": ["name"],
    }
    first_result = merge.upsert(existing_df, incoming_df, **options)
    assert_rows_equal(
        first_result.rows,
        [
            (2, "B", "mine", None, "keep"),
            (3, None, "mine", "keyless", "keep"),
            (7, "A", "mine", None, "update"),
            (8, "C", "new", None, "insert"),
            (9, "D", "new", None, "insert"),
        ],
    )
    second_result = merge.upsert(
        first_result.rows.drop("change_type"), incoming_df, **options
    )
    assert_tables_equal(
        second_result.rows, first_result.rows.withColumn("change_type", F.lit("keep"))
    )


def test_upsert_compares_each_row_of_duplicate_key_with_tolerance(frame):
    schema = "id bigint, key bigint, value double"
    existing_df = frame(
        schema,
        [(n, 1, value) for n, value in enumerate([100 + 1e-8, 100 + 1e-6, None, NAN])],
    )
    options = {"key": ["key"], "id_column": "id", "order": ["key"], "update": ["value"]}
    result = merge.upsert(
        existing_df,
        frame(schema, [(0, 1, 100.0)]),
        differs=merge.differs_beyond_tolerance,
        **options,
    )
    assert_rows_equal(
        result.rows.select("id", "change_type"),
        [(0, "keep"), (1, "update"), (2, "update"), (3, "update")],
    )


def test_sync_links_deletes_only_for_owners_in_scope(frame):
    schema = "owner bigint, target bigint"
    existing_df = frame(schema, [(1, 10), (1, 11), (1, 11), (2, 10), (3, 10)])
    links_df = merge.sync_links(
        existing_df,
        frame(schema, [(1, 11), (1, 12)]),
        frame("owner bigint", [(1,), (3,)]),
    )
    expected = [
        (1, 10, "delete"),
        (1, 11, "keep"),
        (1, 12, "insert"),
        (2, 10, "keep"),
        (3, 10, "delete"),
    ]
    assert_rows_equal(links_df, expected)


def test_duplicates_of_one_row_are_spread_across_partitions(spark):
    df = spark.range(100_003).selectExpr("if(id < 100001, NULL, id) AS value")
    duplicates_df = duplicates.get_duplicate_rows(df)
    assert_rows_equal(duplicates_df.groupBy("value").count(), [(None, 100_000)])
    assert largest_partition_share(duplicates_df) < 0.25


def test_rejected_rows_list_all_validation_errors(frame):
    df = frame(
        "name string, size double",
        [("🌍🌍", 1.0), ("", 1.0), ("abc", NAN), (None, 1.0)],
    )
    valid_df, rejected_df = validation.split_by_validity(df, {"name": 2, "size": None})
    assert_rows_equal(valid_df, [("🌍🌍", 1.0), ("", 1.0)])
    assert_rows_equal(
        rejected_df.select("faults"),
        [("name exceeds 2 characters; size is missing",), ("name is missing",)],
    )


def test_current_cells_use_latest_release_even_if_value_is_null(spark, source):
    observations = [
        (9, "A", "I", "YR2020", 1.0, march_datetime(1), None),
        (2, "A", "I", "YR2020", None, march_datetime(2), None),
        (3, "A", "I", "YR2021", 3.0, march_datetime(1), None),
        (4, "A", "I", "YR2021", 2.0, march_datetime(1), None),
        (5, "A", "I", "2021", 5.0, march_datetime(9), None),
        (6, None, "I", "YR2021", 6.0, march_datetime(9), None),
    ]
    cells_df = get_current_cells(
        Warehouse(spark, source(observations=observations)).read("observations")
    )
    assert_rows_equal(cells_df, [("A", "I", 2020, 2, None), ("A", "I", 2021, 4, 2.0)])


def test_dense_panel_covers_latest_years_with_values_for_requested_series(frame):
    cells = [("A", 2010, "I", 1.0), ("A", 2015, "I", 2.0), ("A", 2018, "i", 3.0)]
    ignored_cells = [
        ("A", 2019, "I", None),
        ("A", 2020, "UNLISTED", 1.0),
        ("UNLISTED", 2021, "I", 1.0),
    ]
    countries_df = frame("country_code string", [("A",), ("B",)])
    panel = build_dense_panel(
        frame(RECORD_SCHEMA, cells + ignored_cells), countries_df, ["I", "i"], n_years=2
    )
    null_cells = [("A", 2015, "i", None), ("A", 2018, "I", None)]
    null_cells += [("B", year, code, None) for year in (2015, 2018) for code in "Ii"]
    assert_rows_equal(panel.to_records(), cells[1:] + null_cells)
    assert panel.to_columns().columns == ["country_code", "period_label", "I", "i"]


@pytest.mark.parametrize("n_labels", [5, 500])
def test_pivot_to_array_places_values_at_label_index(frame, n_labels):
    values_by_key = {
        "ends": {0: 1.0, n_labels - 1: 2.0},
        "middle": {1: 3.0, 2: None, 3: 4.0},
    }
    cells_df = frame(
        RECORD_SCHEMA,
        [
            (key, year, "I", value)
            for key in values_by_key
            for year, value in values_by_key[key].items()
        ],
    )
    expected = [
        (key, [values_by_key[key].get(year) for year in range(n_labels)], 2)
        for key in values_by_key
    ]
    assert (
        sorted(
            pivot_to_array(
                cells_df, ["country_code"], "obs_year", range(n_labels)
            ).collect()
        )
        == expected
    )


def series(country, indicator, values, first_year=1987):
    return [
        (country, year, indicator, value)
        for year, value in enumerate(values, first_year)
    ]


def test_indicator_coverage_requires_more_than_1000_values(frame):
    records = series("A", "THIN", [1.0] * 1000, 0) + series(
        "A", "KEPT", [1.0] * 1001, 0
    )
    records.append(("A", 2022, "THIN", 1.0))
    coverage_df = cleaning.compute_indicator_coverage(
        SeriesPanel.from_records(frame(RECORD_SCHEMA, records))
    )
    assert_rows_equal(
        coverage_df.select("n_values", "is_kept"), [(1000, False), (1001, True)]
    )


def test_clean_drops_series_with_more_than_40_percent_missing(frame):
    records = series("STAYS", "I", [None] * 14 + [1.0] * 21) + series(
        "GOES", "I", [None] * 15 + [1.0] * 20
    )
    cleaned_df = cleaning.clean(
        SeriesPanel.from_records(frame(RECORD_SCHEMA, records)),
        CleaningRules(thin_limit=0),
    )
    assert_rows_equal(cleaned_df.groupBy("country_code").count(), [("STAYS", 35)])


def test_clean_imputes_series_mean_and_override_retains_sparse_series_but_not_sparse_indicator(
    frame,
):
    records = series("A", "I", [1.0, None, 3.0, None, 8.0]) + series(
        "B", "I", [None] * 4 + [7.0]
    )
    panel = SeriesPanel.from_records(
        frame(RECORD_SCHEMA, records + series("B", "THIN", [None] * 5))
    )
    rules = CleaningRules(
        thin_limit=3, overrides=(Override("B", "I", 0), Override("B", "THIN", 0))
    )
    imputed = zip(
        series("A", "I", [1.0, 4.0, 3.0, 4.0, 8.0]), [False, True, False, True, False]
    )
    overridden = [(*record, False) for record in series("B", "I", [0.0] * 5)]
    assert_rows_equal(
        cleaning.clean(panel, rules),
        [(*record, is_imputed) for record, is_imputed in imputed] + overridden,
    )
    assert_rows_equal(
        cleaning.classify_series(panel, rules),
        [
            ("A", "I", 5, 2, "imputed"),
            ("B", "I", 5, 4, "overridden"),
            ("A", "THIN", 5, 5, "thin_indicator"),
            ("B", "THIN", 5, 5, "thin_indicator"),
        ],
    )


def test_interpolates_only_single_interior_gaps(frame):
    df = frame(
        "cells array<double>", [([None, 2.0, None, 6.0, None, None, 9.0, None],)]
    )
    assert df.select(interpolate_single_gaps(F.col("cells"))).first()[0] == [
        None,
        2,
        4,
        6,
        None,
        None,
        9,
        None,
    ]


def test_compare_periods_uses_row_based_windows_and_allows_partial_periods(frame):
    facts = [
        (year, size, 1, year, float(year))
        for size in (12, 7, 1)
        for year in range(1, size + 1)
    ]
    facts = frame(
        "fact_id long, country_id long, indicator_id long, obs_year long, obs_value double",
        facts,
    )
    assert_rows_equal(
        recency.compare_periods(recency.get_latest_facts(facts, 10), 5),
        [
            (12, 1, 8, 12, 3, 7, 10.0, 5.0),
            (7, 1, 3, 7, 1, 2, 5.0, 1.5),
            (1, 1, 1, 1, None, None, 1.0, None),
        ],
    )
