"""Test the jobs' output compression, shuffle volume and partition sizes. All test data is synthetic."""

import gzip
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelhouse import jobs
from panelhouse.operators import joins
from panelhouse.operators.cleaning import CleaningRules
from panelhouse.operators.merge import differs_exactly, upsert
from panelhouse.operators.snapshots import compare_snapshots
from panelhouse.plans.load.facts import FACT_KEYS, upsert_facts
from panelhouse.plans.load.panel import extract_panel
from panelhouse.plans.segments.features import yearly_features
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.sources import march_datetime, make_parameter_rows, make_sheet_row

LENIENT_RULES = CleaningRules(thin_limit=0)


@pytest.fixture
def shuffled_rows(spark, configure):
    """Return a function that runs an action and sums a stage metric, by default the shuffle records written.

    Automatic broadcast joins are disabled, so only explicit broadcast hints apply.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm_context = spark.sparkContext._jsc.sc()

    def measure_shuffle(action, metric="shuffleWriteRecords"):
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        tracked_stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        return sum(
            getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in tracked_stage_ids
        )

    return measure_shuffle


@pytest.fixture
def feed(source):
    """Create a source with 8000 values: 100 countries, 4 indicators and 20 years.

    Four more indicators are requested but have no values. One cell has 3000 revisions.
    """
    countries = [f"C{i}" for i in range(100)]
    cells = list(
        product(countries, "ABCD", (f"YR{year}" for year in range(2000, 2020)))
    )
    cells += cells[:1] * 3000
    return source(
        observations=[
            (obs_id, *cell, 1.0, march_datetime(1), None)
            for obs_id, cell in enumerate(cells)
        ],
        run_parameters=make_parameter_rows(
            countries=countries, indicators=list("ABCDEFGH")
        ),
    )


def read_gzipped_records(directory):
    part_files = Path(directory).glob("part-*")
    return [
        line
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).decode().splitlines()[1:]
    ]


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_full_refresh_compresses_files_that_scale_with_facts(
    spark, source, warehouse_dir
):
    jobs.full_refresh_run(spark, source(), warehouse_dir, rules=LENIENT_RULES)
    warehouse = Warehouse(spark, source(), warehouse_dir)
    expected_counts = {"panel_wide": 15, "panel_long": 45, "ml_extract": 16}
    assert {
        name: len(read_gzipped_records(warehouse.file(name).path))
        for name in expected_counts
    } == expected_counts
    assert warehouse.file("panel_long").header() == [
        "country_code",
        "obs_year",
        "indicator_code",
        "obs_value",
    ]


def test_repartition_by_key_splits_hot_key_and_preserves_rows(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, NULL, id % 500) AS key")
    repartitioned_df = joins.repartition_by_key(df, "key")
    assert max_partition_size(repartitioned_df) < 5000
    assert_tables_equal(
        repartitioned_df.groupBy("key").count(), df.groupBy("key").count()
    )


def test_chart_series_partition_size_is_bounded(spark, source, configure):
    configure({"spark.panelhouse.rowsPerTask": "720"})
    sheet_rows = [
        make_sheet_row("health", f"C{i}", "HEALTH.PUBLIC", ["1", ".."])
        for i in range(480)
    ]
    points_df = jobs.sheet_chart_series(spark, source(year_sheets=sheet_rows))
    assert max_partition_size(points_df) <= 2 * 720
    assert [point.obs_year for point in points_df.collect()] == [
        *range(1987, 2023)
    ] * 480


def test_compare_snapshots_partition_size_is_bounded(spark, configure):
    configure({"spark.panelhouse.rowsPerTask": "1000"})
    dates = [date(2023, 3, 1), date(2023, 3, 2)]
    history_df = (
        spark.range(6000)
        .withColumn("snapshot_date", F.explode(F.lit(dates)))
        .withColumn("value", F.lit(1.0))
    )
    diff_df = compare_snapshots(history_df, ["id"], "value", dates)
    assert max_partition_size(diff_df) <= 1000
    assert_rows_equal(
        diff_df.groupBy("snapshot_date", "change").count(),
        [(dates[0], "added", 6000), (dates[1], None, 6000)],
    )


def test_table_read_after_large_append_does_not_shuffle_unchanged_rows(
    spark, tmp_path, configure, shuffled_rows
):
    configure({"spark.panelhouse.broadcastLimitBytes": "3200"})
    existing_df = spark.range(20_000).selectExpr("id", "'old' AS name")
    expected_df = spark.range(25_000).selectExpr(
        "id", "if(id % 50 = 49 OR id >= 20000, 'new', 'old') AS name"
    )
    table = Table(spark, str(tmp_path), existing_df.schema.toNullable(), ["id"])
    table.replace(existing_df)
    table.append(expected_df.filter("name = 'new'"))
    assert 0 < shuffled_rows(table.read().collect) < 4000
    assert_tables_equal(table.read(), expected_df)


def test_archived_files_are_compressed_and_contain_all_records(
    spark, source, warehouse_dir
):
    archives = jobs.archive_run_files(spark, source(), warehouse_dir).collect()
    records = {
        dataset: read_gzipped_records(f"{warehouse_dir}/archive/{name}")
        for dataset, name, _ in archives
    }
    assert [len(records[archive.dataset]) for archive in archives] == [
        archive.n_rows for archive in archives
    ]
    for name in ("panel_long", "ml_extract"):
        assert sorted(records[name]) == sorted(
            read_gzipped_records(f"{warehouse_dir}/files/{name}.csv")
        )


def test_extract_panel_shuffles_observations_once_despite_skew(
    spark, feed, shuffled_rows
):
    assert 8000 <= shuffled_rows(lambda: extract_panel(Warehouse(spark, feed))) < 9000


def test_upsert_above_broadcast_limit_does_not_shuffle_unchanged_rows(
    spark, configure, shuffled_rows
):
    configure({"spark.panelhouse.broadcastLimitBytes": "3200"})
    existing_df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 7) AS key", "'old' AS name"
    )
    incoming_df = spark.range(0, 20_000, 50).selectExpr("id AS key", "'new' AS name")
    merge_result = upsert(
        existing_df,
        incoming_df,
        key=["key"],
        id_column="id",
        order=["key"],
        update=["name"],
    )
    assert 0 < shuffled_rows(merge_result.rows.collect) < 4000
    expected_exprs = (
        "if(id % 50 = 0, 'new', 'old') AS name",
        "if(id % 50 = 0, 'update', 'keep') AS change_type",
    )
    assert_tables_equal(
        merge_result.rows, existing_df.selectExpr("id", "key", *expected_exprs)
    )


def make_facts_and_cells(spark):
    id_exprs = (
        "id AS fact_id",
        "xxhash64(id DIV 30) AS country_id",
        "id DIV 30000 AS indicator_id",
    )
    facts_df = spark.range(0, 60_000, 1, 2).selectExpr(
        *id_exprs, "1990 + id % 30 AS obs_year", "1D AS obs_value"
    )
    code_columns = {"country_code": F.hex("country_id"), "indicator_code": F.lit("A")}
    return facts_df, facts_df.drop("fact_id").withColumns(code_columns)


def test_series_level_upsert_shuffles_fewer_bytes_than_row_level_upsert(
    spark, configure, shuffled_rows
):
    configure({"spark.sql.shuffle.partitions": "32"})
    existing_df, cells_df = make_facts_and_cells(spark)
    options = {
        "key": FACT_KEYS,
        "id_column": "fact_id",
        "order": FACT_KEYS,
        "update": ["obs_value"],
    }
    row_level_bytes = shuffled_rows(
        lambda: upsert(existing_df, cells_df, **options), "shuffleWriteBytes"
    )
    assert (
        shuffled_rows(
            lambda: upsert_facts(existing_df, cells_df, differs_exactly),
            "shuffleWriteBytes",
        )
        < 0.6 * row_level_bytes
    )


def test_initial_fact_load_shuffles_only_to_assign_ids(spark, shuffled_rows):
    facts_df, cells_df = make_facts_and_cells(spark)
    empty_df = facts_df.filter("fact_id < 0")
    merge_results = []
    assert (
        shuffled_rows(
            lambda: merge_results.append(
                upsert_facts(empty_df, cells_df, differs_exactly)
            )
        )
        < 61_000
    )
    assert_tables_equal(
        merge_results[0].rows.select("fact_id"), spark.range(1, 60_001).toDF("fact_id")
    )


def test_densifying_panel_does_not_shuffle_populated_rows(spark, feed, shuffled_rows):
    panel = extract_panel(Warehouse(spark, feed))
    assert shuffled_rows(panel.rows.collect) < 500
    assert panel.rows.count() == 2000


def test_yearly_features_partition_size_is_bounded(spark, source, configure):
    configure({"spark.panelhouse.rowsPerTask": "200"})
    source_dir = source(
        dim_country=[
            (country_id, 4, 1, f"C{country_id}", "Land", "", "", 0.0, 0.0)
            for country_id in range(1200)
        ],
        indicator_facts=[
            (fact_id, fact_id // 4, 4, 2018 + fact_id % 4, 2.0)
            for fact_id in range(4800)
        ],
    )
    features_df = yearly_features(Warehouse(spark, source_dir))
    assert max_partition_size(features_df) <= 2 * 200
    assert_rows_equal(features_df.groupBy("gdp_pc").count(), [(2.0, 4800)])


def test_snapshot_diff_does_not_shuffle_null_cells(
    spark, feed, warehouse_dir, shuffled_rows
):
    changes_df = jobs.snapshot_panel(spark, feed, warehouse_dir)
    assert shuffled_rows(changes_df.collect) == changes_df.count() == 8000
    assert spark.read.parquet(f"{warehouse_dir}/history/panel").count() == 16_000
