"""Summaries of the dashboard views at each stage of a warehouse refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from panelhouse.plans.reports.views import register_views
from panelhouse.plans.runs.refresh import run_full_load
from panelhouse.plans.segments.labels import label_listed_countries
from panelhouse.scratch import checkpoint
from panelhouse.sources.schemas import SOURCE_DATASETS
from panelhouse.sources.warehouse import Warehouse

# Maps each view to its grouping column and the metric to average.
_VIEW_GROUPS = {
    "latest_vs_previous": ("indicator_name", "current_value"),
    "five_year_blocks": ("indicator_name", "current_mean"),
    "country_profiles": ("class_name", "double(NULL)"),
    "facts_by_category": ("category_name", "obs_value"),
}

_VIEW_SUMMARY = " UNION ALL ".join(f"""
    SELECT :stage AS stage, '{view}' AS view_name, {group_col} AS group_name, count(*) AS n_rows,
           count(DISTINCT country_id) AS n_countries,
           avg(if(abs({metric}) < double('inf'), {metric}, NULL)) AS mean_value
    FROM {view} GROUP BY {group_col}
    """ for view, (group_col, metric) in _VIEW_GROUPS.items())


def dashboard_refresh_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Register the dashboard views once, load and label the warehouse, and summarize the views after each stage.

    The stages are `stored`, `loaded` and `labelled`. Each reports every view's row count, country count and mean
    metric per indicator, class or category, showing what the refresh changed for dashboard users.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require(*SOURCE_DATASETS)
    stages = {
        "stored": lambda: register_views(warehouse),
        "loaded": lambda: run_full_load(warehouse, rules),
        "labelled": lambda: label_listed_countries.run(warehouse),
    }
    summaries = []
    for stage, run_stage in stages.items():
        run_stage()
        summaries.append(checkpoint(spark.sql(_VIEW_SUMMARY, {"stage": stage})))
    return reduce(DataFrame.union, summaries)
