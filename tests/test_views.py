"""Test that registered views stay in sync with the warehouse tables."""

import pytest

from panelhouse import jobs
from panelhouse.operators.cleaning import CleaningRules
from panelhouse.plans.reports.views import register_views
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.sources import make_parameter_rows, make_sample_tables

OLD = "Output, old wording"
OUTPUT = "Output per head"
LIFE = "Life span"


def test_all_views_reflect_load_and_labelling_without_reregistration(
    spark, source, warehouse_dir
):
    source_dir = source(
        run_parameters=[
            *make_sample_tables()["run_parameters"],
            *make_parameter_rows(99, selected=["Béland"]),
        ]
    )
    summary_df = jobs.dashboard_refresh_run(
        spark, source_dir, warehouse_dir, rules=CleaningRules(thin_limit=0)
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM latest_vs_previous"),
        [
            (7, 4, OUTPUT, 2021, 14.0, 2020, 13.0),
            (8, 4, OUTPUT, 2021, 5.0, 2020, 4.0),
            (7, 5, LIFE, 2021, 77.0, 2020, 73.0),
        ],
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM five_year_blocks"),
        [
            (7, 4, OUTPUT, 2017, 2021, 2016, 2016, 12.0, 9.0),
            (8, 4, OUTPUT, 2017, 2021, None, None, 3.0, None),
            (7, 5, LIFE, 2017, 2021, None, None, 73.0, None),
        ],
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM country_profiles"),
        [
            (7, "Aland", "AAAAA", "EEX", "Europe", "Rentable"),
            (8, "Béland", "BBBBB", "ALX", "Asia", "Rentable"),
        ],
    )
    assert_rows_equal(
        spark.sql(
            "SELECT country_id, category_name, count(*), sum(obs_value) FROM facts_by_category GROUP BY ALL"
        ),
        [(7, "Output", 6, 69.0), (8, "Output", 5, 15.0), (7, "Health", 5, 365.0)],
    )
    assert_rows_equal(
        summary_df.filter(
            "view_name IN ('country_profiles', 'latest_vs_previous')"
        ).drop("view_name"),
        [
            ("stored", "Rentable", 1, 1, None),
            ("stored", OLD, 1, 1, 99.0),
            ("loaded", "Rentable", 1, 1, None),
            ("loaded", "No Imputado", 1, 1, None),
            ("labelled", "Rentable", 2, 2, None),
            *(
                (stage, *row)
                for stage in ("loaded", "labelled")
                for row in [(OUTPUT, 2, 2, 9.5), (LIFE, 1, 1, 77.0)]
            ),
        ],
    )


def test_views_refresh_only_on_successful_writes_to_same_warehouse(
    spark, frame, source, warehouse_dir
):
    def query_current_values():
        return spark.sql("SELECT current_value FROM latest_vs_previous")

    register_views(Warehouse(spark, source(), warehouse_dir))
    before_append_df = query_current_values()
    facts_table = Warehouse(spark, source(), warehouse_dir).table("indicator_facts")
    facts_table.append(frame(facts_table.schema.toDDL(), [(12, 7, 4, 2018, 1.0)]))
    assert_rows_equal(query_current_values(), [(1.0,)])
    assert_rows_equal(before_append_df, [(99.0,)])

    with pytest.raises(Exception, match="made-up fault"):
        facts_table.replace(
            facts_table.read().filter("raise_error('made-up fault') IS NULL")
        )
    Warehouse(spark, source()).table("indicator_facts").truncate()
    assert_rows_equal(query_current_values(), [(1.0,)])
    facts_table.truncate()
    assert_rows_equal(query_current_values(), [])


def test_lookup_is_not_broadcast_after_exceeding_limit(
    spark, source, warehouse_dir, configure, capsys
):
    def count_broadcast_joins():
        spark.sql("SELECT * FROM facts_by_category").explain()
        return capsys.readouterr().out.count("BroadcastHashJoin")

    configure({"spark.panelhouse.broadcastLimitBytes": "10000"})
    warehouse = Warehouse(spark, source(), warehouse_dir)
    register_views(warehouse)
    assert count_broadcast_joins() == 3
    warehouse.table("indicator_category").append(
        spark.range(999).selectExpr("4L AS indicator_id", "1L AS category_id")
    )
    assert count_broadcast_joins() == 2
