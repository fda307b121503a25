"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelhouse import jobs
from panelhouse.operators.cleaning import CleaningRules
from panelhouse.operators.joins import join_lookup
from panelhouse.plans.segments.features import yearly_features
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_tables_equal


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.001")


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [jobs.latest_vs_previous, jobs.five_year_blocks, jobs.kpi_scorecard]
)
def test_window_group_limit_is_applied_before_the_only_shuffle(
    spark, tables, plan, job
):
    plan_text = plan(job(spark, tables))
    assert count_shuffles(plan_text) == 1
    assert re.search(r"row_number\(\), \d+, Partial", plan_text)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (jobs.kpi_scorecard, "In(indicator_id"),
        (jobs.facts_for_indicator, "GreaterThanOrEqual(indicator_id"),
        (jobs.extreme_gdp_years, "EqualTo(sheet_name,gdp)"),
        (jobs.top_countries_per_indicator, "In(sheet_name"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tables, plan, job, pushed):
    assert any(
        pushed in filters
        for filters in re.findall("PushedFilters: .*", plan(job(spark, tables)))
    )


def test_year_filter_on_features_is_pushed_down_to_scan(spark, tables, plan):
    recent_df = yearly_features(Warehouse(spark, tables)).filter(
        F.col("obs_year") >= 2017
    )
    assert "GreaterThanOrEqual(obs_year,2017)" in plan(recent_df)


@pytest.mark.parametrize(
    "job",
    [jobs.current_observations, jobs.orphan_codes, jobs.approx_reporting_countries],
)
def test_feed_is_partially_aggregated_before_shuffle_and_footnote_column_is_pruned(
    spark, tables, plan, job
):
    plan_text = plan(job(spark, tables))
    assert "partial_" in plan_text and "footnote" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        jobs.merged_country_means,
        jobs.top_countries_recent,
        jobs.sheet_incomplete_rows,
        jobs.sheet_null_profile,
    ],
)
def test_sheets_are_scanned_once_and_each_cell_is_parsed_once(spark, tables, plan, job):
    plan_text = plan(job(spark, tables))
    assert plan_text.count("ReadSchema") == plan_text.count("RLIKE") == 1
    assert "Join" not in plan_text


def test_small_lookup_joins_do_not_shuffle_facts(spark, tables, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_shuffles(plan(jobs.facts_by_category(spark, tables))) == 0


def test_tables_above_broadcast_threshold_are_not_broadcast(
    spark, tables, plan, as_if_large
):
    assert "Broadcast" not in plan(jobs.facts_by_category(spark, tables))
    assert "Broadcast" not in plan(
        join_lookup(spark.range(100), spark.range(10), ["id"])
    )


def test_dashboard_views_read_base_tables_without_materializing(spark, tables, plan):
    jobs.dashboard_views(spark, tables)
    for name in (
        "latest_vs_previous",
        "five_year_blocks",
        "country_profiles",
        "facts_by_category",
    ):
        view_df = spark.sql(f"SELECT * FROM {name}")
        assert not re.search("ExistingRDD|InMemoryRelation", plan(view_df))
        assert_tables_equal(view_df, getattr(jobs, name)(spark, tables))


def test_highly_compressed_bridge_table_with_many_rows_is_not_broadcast(
    spark, source, plan
):
    source_dir = Path(source())
    repeated_ids = np.full(3_000_000, 4)
    pq.write_table(
        pa.table({"indicator_id": repeated_ids, "category_id": repeated_ids}),
        source_dir / "indicator_category.parquet",
    )
    assert (source_dir / "indicator_category.parquet").stat().st_size < 100_000
    warehouse = Warehouse(spark, str(source_dir))
    joined_df = warehouse.look_up(
        warehouse.read("indicator_facts"), "indicator_category", "indicator_id"
    )
    assert "Broadcast" not in plan(joined_df)


def test_dashboard_ranks_facts_only_once(spark, tables, plan):
    overview_df = jobs.dashboard_views(spark, tables)
    overview_df.collect()
    executed_plan = plan(overview_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange .*\n.*WindowGroupLimit", executed_plan)) == 1


def test_dynamic_pruning_skips_partitions_between_non_contiguous_indicator_ids(
    spark, source, warehouse_dir, plan
):
    codes = {1: "WANTED", 50: "OTHER", 99: "WANTED"}
    source_dir = source(
        dim_indicator=[
            (indicator_id, code, "") for indicator_id, code in codes.items()
        ],
        indicator_facts=[
            (indicator_id, 7, indicator_id, 2020, 1.0) for indicator_id in codes
        ],
    )
    fact_table = Warehouse(spark, source_dir, warehouse_dir).table("indicator_facts")
    fact_table.replace(fact_table.read())
    fact_table.append(
        fact_table.read().filter("fact_id = 99").withColumn("obs_value", F.lit(2.0))
    )
    # Corrupt the partition between the two matching IDs so that the job fails if it is read.
    [pruned_file] = Path(fact_table.snapshot().path, "indicator_id=50").glob(
        "*.parquet"
    )
    pruned_file.write_bytes(b"not Parquet")
    result_df = jobs.facts_for_indicator(
        spark, source_dir, warehouse_dir, indicator_code="WANTED"
    )
    assert re.search("PartitionFilters: .*dynamicpruning", plan(result_df))
    assert [(row.fact_id, row.obs_value) for row in result_df.collect()] == [
        (1, 1.0),
        (99, 2.0),
    ]


def test_clean_panel_does_not_pivot_or_shuffle(spark, tables, plan):
    plan_text = plan(jobs.clean_panel(spark, tables, rules=CleaningRules(overrides=())))
    assert count_shuffles(plan_text) == 0 and "Aggregate" not in plan_text
