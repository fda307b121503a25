"""Job registry. Each job takes `(spark, source_dir, warehouse_dir=None)` and returns a DataFrame."""

from panelhouse.plans.load.classes import load_classes
from panelhouse.plans.load.countries import (
    extract_countries,
    load_continents,
    load_countries,
)
from panelhouse.plans.load.facts import load_facts
from panelhouse.plans.load.imports import (
    check_landed_inputs,
    import_parameter_files,
    import_saved_csv,
)
from panelhouse.plans.load.indicators import (
    load_categories,
    load_indicators,
    sync_indicator_categories,
)
from panelhouse.plans.load.panel import (
    clean_panel,
    export_described_panel,
    extract_wide_panel,
    indicator_coverage,
    sparse_series_report,
    wide_panel_to_records,
)
from panelhouse.plans.load.parameters import (
    check_parameter_lists,
    dedupe_parameter_lists,
)
from panelhouse.plans.reports.audit import audit_run_summary, audit_tail
from panelhouse.plans.reports.dashboard import (
    class_distribution,
    country_profiles,
    dashboard_views,
    facts_by_category,
    five_year_blocks,
    latest_vs_previous,
)
from panelhouse.plans.reports.feed import (
    approx_indicator_quartiles,
    approx_reporting_countries,
    current_observations,
    feed_value_counts,
    orphan_codes,
    schema_violations,
    split_by_indicator,
)
from panelhouse.plans.reports.kpis import (
    kpi_by_continent,
    kpi_scorecard,
    launch_shortlist,
)
from panelhouse.plans.reports.series import (
    continent_series,
    continent_year_means,
    facts_for_indicator,
    indicators_per_country,
)
from panelhouse.plans.reports.statistics import (
    indicator_box_stats,
    indicator_correlation_matrix,
    indicator_histogram,
    indicator_outliers,
    indicator_summary,
)
from panelhouse.plans.runs.archive import archive_run_files
from panelhouse.plans.runs.dashboard import dashboard_refresh_run
from panelhouse.plans.runs.history import panel_snapshot_history, snapshot_panel
from panelhouse.plans.runs.refresh import (
    compact_tables,
    full_refresh_run,
    load_rejections,
    rebuild_warehouse,
    resume_load_run,
    reviewed_relabel_run,
    segmentation_run,
    warehouse_load_run,
)
from panelhouse.plans.segments.clusters import (
    assign_country_years,
    cluster_box_stats,
    cluster_histograms,
    cluster_profiles,
    kmeans_fixed_start,
    segment_members,
    silhouette_estimate,
)
from panelhouse.plans.segments.curves import elbow_curve, silhouette_curve
from panelhouse.plans.segments.features import (
    country_features,
    export_ml_extract,
    population_ratios,
    standardized_features,
)
from panelhouse.plans.segments.labels import (
    label_from_selection,
    label_profitable_countries,
    reset_profitable_labels,
)
from panelhouse.plans.segments.publish import (
    envelope_screening,
    register_derived_indicators,
    segment_countries,
    segment_envelope,
)
from panelhouse.plans.sheets.insights import (
    extreme_gdp_years,
    prepared_sheet_histograms,
    prepared_sheet_summary,
    sheet_continent_means,
    top_countries_recent,
)
from panelhouse.plans.sheets.merged import (
    life_correlations,
    merge_prepared_sheets,
    merged_country_means,
    merged_sheets_to_records,
    merged_year_coverage,
)
from panelhouse.plans.sheets.prepared import (
    prepare_gdp_sheet,
    prepare_growth_sheet,
    prepare_life_sheet,
    prepare_population_sheets,
)
from panelhouse.plans.sheets.quality import (
    sheet_country_names,
    sheet_duplicate_rows,
    sheet_incomplete_rows,
    sheet_missing_by_series,
    sheet_null_profile,
    sheet_year_summary,
)
from panelhouse.plans.sheets.records import sheet_to_records
from panelhouse.plans.sheets.study import sheet_chart_series, spreadsheet_run
from panelhouse.plans.sheets.topics import (
    stack_topic_sheets,
    top_countries_per_indicator,
    topic_box_stats,
    topic_correlation_matrix,
    topic_summary,
)
from panelhouse.streaming.audit import stream_audit_steps
from panelhouse.streaming.facts import stream_upsert_facts
from panelhouse.streaming.kpis import stream_annual_kpis

__all__ = [
    "approx_indicator_quartiles",
    "approx_reporting_countries",
    "archive_run_files",
    "assign_country_years",
    "audit_run_summary",
    "audit_tail",
    "check_landed_inputs",
    "check_parameter_lists",
    "class_distribution",
    "clean_panel",
    "cluster_box_stats",
    "cluster_histograms",
    "cluster_profiles",
    "compact_tables",
    "continent_series",
    "continent_year_means",
    "country_features",
    "country_profiles",
    "current_observations",
    "dashboard_refresh_run",
    "dashboard_views",
    "dedupe_parameter_lists",
    "elbow_curve",
    "envelope_screening",
    "export_described_panel",
    "export_ml_extract",
    "extract_countries",
    "extract_wide_panel",
    "extreme_gdp_years",
    "facts_by_category",
    "facts_for_indicator",
    "feed_value_counts",
    "five_year_blocks",
    "full_refresh_run",
    "import_parameter_files",
    "import_saved_csv",
    "indicator_box_stats",
    "indicator_correlation_matrix",
    "indicator_coverage",
    "indicator_histogram",
    "indicator_outliers",
    "indicator_summary",
    "indicators_per_country",
    "kmeans_fixed_start",
    "kpi_by_continent",
    "kpi_scorecard",
    "label_from_selection",
    "label_profitable_countries",
    "latest_vs_previous",
    "launch_shortlist",
    "life_correlations",
    "load_categories",
    "load_classes",
    "load_continents",
    "load_countries",
    "load_facts",
    "load_indicators",
    "load_rejections",
    "merge_prepared_sheets",
    "merged_country_means",
    "merged_sheets_to_records",
    "merged_year_coverage",
    "orphan_codes",
    "panel_snapshot_history",
    "population_ratios",
    "prepare_gdp_sheet",
    "prepare_growth_sheet",
    "prepare_life_sheet",
    "prepare_population_sheets",
    "prepared_sheet_histograms",
    "prepared_sheet_summary",
    "rebuild_warehouse",
    "register_derived_indicators",
    "reset_profitable_labels",
    "resume_load_run",
    "reviewed_relabel_run",
    "schema_violations",
    "segment_countries",
    "segment_envelope",
    "segment_members",
    "segmentation_run",
    "sheet_chart_series",
    "sheet_continent_means",
    "sheet_country_names",
    "sheet_duplicate_rows",
    "sheet_incomplete_rows",
    "sheet_missing_by_series",
    "sheet_null_profile",
    "sheet_to_records",
    "sheet_year_summary",
    "silhouette_curve",
    "silhouette_estimate",
    "snapshot_panel",
    "sparse_series_report",
    "split_by_indicator",
    "spreadsheet_run",
    "stack_topic_sheets",
    "standardized_features",
    "stream_annual_kpis",
    "stream_audit_steps",
    "stream_upsert_facts",
    "sync_indicator_categories",
    "top_countries_per_indicator",
    "top_countries_recent",
    "topic_box_stats",
    "topic_correlation_matrix",
    "topic_summary",
    "warehouse_load_run",
    "wide_panel_to_records",
]
