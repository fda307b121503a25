"""DuckDB reference queries for the pipeline runs, over views named after the tables."""

from panelhouse.plans.load import sql as load
from panelhouse.plans.reports import sql as reports
from panelhouse.plans.segments.sql import EXPORT_ML_EXTRACT, LABEL_PROFITABLE_COUNTRIES

# The fact load, evaluated against the newly loaded dimension tables.
LOADED_FACTS = f"""
    WITH loaded_countries AS ({load.LOAD_COUNTRIES}), loaded_indicators AS ({load.LOAD_INDICATORS})
    SELECT * FROM (
        WITH dim_country AS (FROM loaded_countries), dim_indicator AS (FROM loaded_indicators)
        SELECT * FROM ({load.LOAD_FACTS})
    )
"""

WAREHOUSE_LOAD_RUN = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS target_table, (SELECT coalesce(max(run_no), 0) + 1 FROM audit_log) AS run_no,
           count(*) FILTER (change_type = 'insert') AS rows_inserted,
           count(*) FILTER (change_type = 'update') AS rows_updated,
           count(*) FILTER (change_type = 'delete') AS rows_deleted,
           count(*) FILTER (change_type <> 'delete') AS rows_after
    FROM ({changes})
    """
    for table, changes in {
        "dim_continent": f"SELECT 'insert' AS change_type FROM ({load.CONTINENTS})",
        "dim_class": load.LOAD_CLASSES,
        "dim_country": load.LOAD_COUNTRIES,
        "dim_category": load.LOAD_CATEGORIES,
        "dim_indicator": load.LOAD_INDICATORS,
        "indicator_category": load.SYNC_INDICATOR_CATEGORIES,
        "indicator_facts": LOADED_FACTS,
    }.items()
)

LOAD_REJECTIONS = f"""
    WITH judged AS (
        SELECT 'load_classes' AS step_name,
               CASE WHEN NOT regexp_full_match(coalesce(entry, ''), '[0-9]{{1,18}}') THEN 'bad_code'
                    WHEN detail IS NULL THEN 'missing_description'
                    WHEN length(detail) > 50 THEN 'description_too_long' END AS reason
        FROM ({load.DEDUPE_PARAMETER_LISTS}) WHERE list_name = 'classes'
        UNION ALL
        SELECT 'load_countries',
               if(continent_no IS NOT NULL AND country_name || capital || region_code IS NOT NULL
                  AND isfinite(latitude) AND isfinite(longitude), 'field_too_long', 'missing_field')
        FROM ({load.EXTRACT_COUNTRIES}) ANTI JOIN ({load.ACCEPTED_COUNTRIES}) USING (country_code)
        UNION ALL
        SELECT 'load_indicators',
               CASE WHEN length(entry) > 30 THEN 'code_too_long' WHEN indicator_code IS NULL THEN 'not_in_catalog'
                    WHEN description IS NULL THEN 'missing_description'
                    WHEN length(description) > 200 THEN 'description_too_long' END
        FROM (SELECT DISTINCT entry, indicator_code, description
              FROM run_parameters LEFT JOIN indicator_catalog ON entry = indicator_code
              WHERE list_name = 'indicators' AND entry IS NOT NULL)
        UNION ALL
        SELECT 'load_facts',
               CASE WHEN country_code NOT IN (SELECT country_code FROM ({load.LOAD_COUNTRIES})) THEN 'unknown_country'
                    WHEN indicator_code NOT IN (SELECT indicator_code FROM ({load.LOAD_INDICATORS}))
                        THEN 'unknown_indicator' END
        FROM ({load.CLEAN_PANEL})
    ), causes AS (
        SELECT step_name, unnest(reasons) AS reason
        FROM (VALUES ('load_classes', ['bad_code', 'missing_description', 'description_too_long']),
                     ('load_countries', ['missing_field', 'field_too_long']),
                     ('load_indicators',
                      ['code_too_long', 'not_in_catalog', 'missing_description', 'description_too_long']),
                     ('load_facts', ['unknown_country', 'unknown_indicator'])) AS steps(step_name, reasons)
    )
    SELECT step_name, reason, (SELECT coalesce(max(run_no), 0) + 1 FROM audit_log) AS run_no,
           count(judged.reason) AS n_rows
    FROM causes LEFT JOIN judged USING (step_name, reason)
    GROUP BY step_name, reason
"""

RESUME_LOAD_RUN = f"""
    SELECT indicator_id, count(*) AS n_facts, count(DISTINCT country_id) AS n_countries,
           min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
           avg(obs_value) FILTER (isfinite(obs_value)) AS mean_value
    FROM ({LOADED_FACTS}) GROUP BY indicator_id
"""

REBUILD_WAREHOUSE = f"""
    SELECT row_number() OVER (ORDER BY indicator_code, country_code, obs_year) AS fact_id,
           country_id, country_code, indicator_id, indicator_code, obs_year, obs_value
    FROM ({load.CLEAN_PANEL})
    JOIN (SELECT country_code, row_number() OVER (ORDER BY country_code) AS country_id
          FROM ({load.ACCEPTED_COUNTRIES})) USING (country_code)
    JOIN (SELECT indicator_code, row_number() OVER (ORDER BY first_line) AS indicator_id
          FROM ({load.ACCEPTED_INDICATORS})) USING (indicator_code)
"""

ARCHIVE_RUN_FILES = f"""
    SELECT dataset, dataset || '-05-01-2024.csv' AS archive_name, count(*) AS n_rows
    FROM (
        SELECT list_name AS dataset FROM ({load.DEDUPE_PARAMETER_LISTS})
        UNION ALL SELECT 'country_stage' FROM ({load.EXTRACT_COUNTRIES})
        UNION ALL SELECT 'panel_wide' FROM ({load.EXTRACT_WIDE_PANEL})
        UNION ALL SELECT 'panel_long' FROM ({load.WIDE_PANEL_TO_RECORDS})
        UNION ALL SELECT 'ml_extract' FROM ({EXPORT_ML_EXTRACT})
        UNION ALL SELECT list_name FROM run_parameters WHERE list_name = 'selected'
    )
    GROUP BY dataset
"""


def _with_table_overrides(query: str, **overrides: str) -> str:
    """Wrap a query in CTEs that shadow the given tables. An override may read from the original tables."""
    materialized_ctes = ", ".join(
        f"next_{name} AS MATERIALIZED ({sql})" for name, sql in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM next_{name})" for name in overrides)
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


_VIEW_SUMMARY = f"""
    SELECT view_name, group_name, count(*) AS n_rows, count(DISTINCT country_id) AS n_countries,
           avg(figure) FILTER (isfinite(figure)) AS mean_value
    FROM (
        SELECT 'latest_vs_previous' AS view_name, indicator_name AS group_name, country_id, current_value AS figure
        FROM ({reports.LATEST_VS_PREVIOUS})
        UNION ALL SELECT 'five_year_blocks', indicator_name, country_id, current_mean FROM ({reports.FIVE_YEAR_BLOCKS})
        UNION ALL SELECT 'country_profiles', class_name, country_id, NULL FROM ({reports.COUNTRY_PROFILES})
        UNION ALL SELECT 'facts_by_category', category_name, country_id, obs_value FROM ({reports.FACTS_BY_CATEGORY})
    )
    GROUP BY view_name, group_name
"""

_LABELLED_COUNTRIES = f"""
    SELECT stored.* REPLACE (labelled.class_id AS class_id)
    FROM dim_country stored JOIN ({LABEL_PROFITABLE_COUNTRIES}) labelled USING (country_id)
"""

_LATER_STAGES = _with_table_overrides(
    f"""
    SELECT 'loaded', * FROM ({_VIEW_SUMMARY})
    UNION ALL SELECT 'labelled', * FROM ({_with_table_overrides(_VIEW_SUMMARY, dim_country=_LABELLED_COUNTRIES)})
    """,
    dim_class=load.LOAD_CLASSES,
    dim_country=_with_table_overrides(load.LOAD_COUNTRIES, dim_class=load.LOAD_CLASSES),
    dim_category=load.LOAD_CATEGORIES,
    dim_indicator=load.LOAD_INDICATORS,
    indicator_category=f"SELECT * FROM ({load.SYNC_INDICATOR_CATEGORIES}) WHERE change_type <> 'delete'",
    indicator_facts=LOADED_FACTS,
)

DASHBOARD_REFRESH_RUN = f"SELECT 'stored' AS stage, * FROM ({_VIEW_SUMMARY}) UNION ALL SELECT * FROM ({_LATER_STAGES})"


def _panel_as_of(as_of_date: str) -> str:
    return _with_table_overrides(
        load.WIDE_PANEL_TO_RECORDS,
        observations=f"FROM observations WHERE released_at < '{as_of_date}'",
    )


PANEL_SNAPSHOT_HISTORY = f"""
    WITH history AS (
        SELECT 1 AS run, * FROM ({_panel_as_of("2023-05-01")})
        UNION ALL SELECT 2, * FROM ({_panel_as_of("2023-09-01")})
        UNION ALL SELECT 3, * FROM ({load.WIDE_PANEL_TO_RECORDS})
    )
    SELECT ['2023-05-01', '2023-09-01', '2024-01-05'][run] AS snapshot_date, indicator_code,
           count(is_present) AS n_rows, count(obs_value) AS n_values,
           count(obs_value) FILTER (earlier IS NULL) AS n_added, count(*) FILTER (obs_value <> earlier) AS n_revised,
           count(earlier) FILTER (obs_value IS NULL) AS n_lost
    FROM (SELECT *, true AS is_present FROM history)
    FULL JOIN (SELECT run + 1 AS run, country_code, indicator_code, obs_year, obs_value AS earlier FROM history)
        USING (run, country_code, indicator_code, obs_year)
    GROUP BY ALL HAVING n_rows > 0
"""

# The initial snapshot, in which every value is reported as added.
SNAPSHOT_PANEL = f"""
    SELECT country_code, indicator_code, obs_year, obs_value, NULL::DOUBLE AS previous_value, 'added' AS change
    FROM ({load.WIDE_PANEL_TO_RECORDS}) WHERE obs_value IS NOT NULL
"""
