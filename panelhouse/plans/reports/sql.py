"""DuckDB SQL equivalents of the reports, written against views named after the tables."""

from panelhouse.operators import sql as operators
from panelhouse.plans.load.sql import CONTINENTS, CURRENT_CELLS, INDICATOR_IDS

AUDIT_TAIL = """
    WITH numbered AS (
        SELECT *, logged_at - INTERVAL 3 HOURS AS local_time,
               row_number() OVER (ORDER BY audit_id DESC, run_no DESC, logged_at DESC, env_name DESC,
                                  step_name DESC, target_table DESC, rows_read DESC, rows_inserted DESC,
                                  rows_updated DESC, rows_deleted DESC) AS row_no
        FROM audit_log
    )
    SELECT row_no, audit_id, run_no, coalesce(env_name, '') AS env_name, coalesce(step_name, '') AS step_name,
           coalesce(target_table, '') AS target_table, rows_read, rows_inserted, rows_updated, rows_deleted,
           coalesce(strftime(local_time, '%Y-%m-%d'), '') AS log_date,
           coalesce(strftime(local_time, '%H:%M:%S'), '') AS log_time
    FROM numbered WHERE row_no <= 50
"""

AUDIT_TOTALS = ", ".join(
    f"coalesce(sum({column}), 0)::BIGINT AS {column}"
    for column in ("rows_read", "rows_inserted", "rows_updated", "rows_deleted")
)

AUDIT_RUN_SUMMARY = f"""
    SELECT run_no, count(*) AS n_entries, count(*) - count(DISTINCT [step_name, target_table]) AS n_retries,
           count(*) - count(DISTINCT audit_id) AS n_id_clashes, {AUDIT_TOTALS},
           (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000000 AS elapsed_seconds,
           coalesce(bool_or(step_name = 'archive_files'), false) AS is_finished
    FROM (SELECT DISTINCT * FROM audit_log) GROUP BY run_no
"""

_RANKED_FACTS = """
    SELECT country_id, indicator_id, description AS indicator_name, obs_year,
           if(isfinite(obs_value), obs_value, NULL) AS v,
           row_number() OVER (PARTITION BY country_id, indicator_id
                              ORDER BY obs_year DESC NULLS LAST, fact_id DESC) AS place
    FROM indicator_facts JOIN dim_indicator USING (indicator_id)
"""

LATEST_VS_PREVIOUS = f"""
    SELECT country_id, indicator_id, indicator_name,
           max(obs_year) FILTER (place = 1) AS current_year, max(v) FILTER (place = 1) AS current_value,
           max(obs_year) FILTER (place = 2) AS previous_year, max(v) FILTER (place = 2) AS previous_value
    FROM ({_RANKED_FACTS}) GROUP BY ALL
"""

FIVE_YEAR_BLOCKS = f"""
    SELECT country_id, indicator_id, indicator_name,
           min(obs_year) FILTER (place <= 5) AS current_start,
           max(obs_year) FILTER (place <= 5) AS current_end,
           min(obs_year) FILTER (place > 5) AS previous_start,
           max(obs_year) FILTER (place > 5) AS previous_end,
           avg(v) FILTER (place <= 5) AS current_mean, avg(v) FILTER (place > 5) AS previous_mean
    FROM ({_RANKED_FACTS}) WHERE place <= 10 GROUP BY ALL
"""

COUNTRY_PROFILES = f"""
    SELECT country_id, country_name, country_code, region_code, continent_en AS continent,
           description AS class_name
    FROM dim_country JOIN ({CONTINENTS}) USING (continent_no) JOIN dim_class USING (class_id)
"""

FACTS_BY_CATEGORY = """
    SELECT country_id, obs_year, obs_value, indicator_id, description AS indicator_name, category_name
    FROM indicator_facts JOIN dim_indicator USING (indicator_id)
    JOIN indicator_category USING (indicator_id) JOIN dim_category USING (category_id)
"""

CLASS_DISTRIBUTION = """
    SELECT class_id, description AS class_name, count(*) AS n_countries
    FROM dim_country JOIN dim_class USING (class_id) GROUP BY ALL
"""

DASHBOARD_VIEWS = f"""
    SELECT continent, class_name, category_name, count(*) AS n_facts,
           count(DISTINCT (country_id, indicator_id)) AS n_series, count(DISTINCT country_id) AS n_countries,
           count(DISTINCT (country_id, indicator_id)) FILTER (current_value > previous_value) AS n_rising,
           count(DISTINCT (country_id, indicator_id))
               FILTER (current_mean - previous_mean > 1e-9 * abs(previous_mean)) AS n_rising_blocks
    FROM ({FACTS_BY_CATEGORY})
    JOIN ({LATEST_VS_PREVIOUS}) USING (country_id, indicator_id)
    JOIN ({FIVE_YEAR_BLOCKS}) USING (country_id, indicator_id)
    JOIN ({COUNTRY_PROFILES}) USING (country_id)
    GROUP BY continent, class_name, category_name
"""

KPI_SCORECARD = f"""
    WITH targets(kpi, indicator_code, years, lowest, highest) AS (VALUES
        ('senior_population', 'POP.SENIOR', 1, 1, NULL), ('urban_population', 'POP.URBAN', 1, 2, NULL),
        ('gdp', 'GDP.PC', 1, 0.25, NULL), ('life_expectancy', 'LIFE.TOTAL', 5, 0.1, NULL),
        ('inflation', 'INFL.CONSUMER', 5, NULL, 0)
    ), comparisons AS (
        SELECT 1 AS years, country_id, indicator_id, current_value, previous_value FROM ({LATEST_VS_PREVIOUS})
        UNION ALL
        SELECT 5, country_id, indicator_id, current_mean, previous_mean FROM ({FIVE_YEAR_BLOCKS})
    ), changes AS (
        SELECT *, 100 * (current_value - previous_value) / nullif(abs(previous_value), 0) AS change
        FROM targets JOIN ({INDICATOR_IDS}) USING (indicator_code) JOIN comparisons USING (years, indicator_id)
    )
    SELECT country_id, kpi, current_value, previous_value, if(abs(change) < 1e-9, 0, change) AS pct_change,
           coalesce(round(change, 6) >= lowest, round(change, 6) <= highest) AS is_met
    FROM changes
"""

KPI_BY_CONTINENT = f"""
    SELECT continent, class_name, kpi, count(*) FILTER (is_met) AS n_met,
           count(*) FILTER (NOT is_met) AS n_missed, count(*) FILTER (is_met IS NULL) AS n_unknown,
           n_met / nullif(n_met + n_missed, 0) AS met_share, quantile_cont(pct_change, 0.5) AS median_change
    FROM ({KPI_SCORECARD}) JOIN ({COUNTRY_PROFILES}) USING (country_id)
    GROUP BY continent, class_name, kpi
"""

LAUNCH_SHORTLIST = f"""
    SELECT *, rank() OVER (ORDER BY n_met DESC) AS launch_rank
    FROM (
        SELECT country_id, country_code, country_name, continent, count(*) FILTER (is_met) AS n_met,
               count(is_met) AS n_scored,
               coalesce(string_agg(kpi, ',' ORDER BY kpi) FILTER (is_met), '') AS met_kpis
        FROM ({COUNTRY_PROFILES}) LEFT JOIN ({KPI_SCORECARD}) USING (country_id)
        WHERE class_name = 'Rentable' GROUP BY ALL
    )
"""

FACTS_FOR_INDICATOR = """
    SELECT fact_id, country_id, indicator_id, obs_year, obs_value, country_code, indicator_code
    FROM indicator_facts JOIN dim_indicator USING (indicator_id) JOIN dim_country USING (country_id)
    WHERE indicator_code = 'LIFE.TOTAL' ORDER BY fact_id
"""

CONTINENT_SERIES = """
    SELECT country_id, country_code, country_name, obs_year, avg(obs_value) FILTER (isfinite(obs_value)) AS obs_value
    FROM indicator_facts JOIN dim_indicator USING (indicator_id) JOIN dim_country USING (country_id)
    WHERE indicator_code = 'GDP.GROWTH' AND continent_no = 4 AND obs_year IS NOT NULL
    GROUP BY ALL ORDER BY country_code, country_id, obs_year
"""

CONTINENT_YEAR_MEANS = """
    SELECT continent_no, indicator_id, obs_year, count(*) AS n_countries, avg(v) AS mean_value
    FROM (SELECT country_id, indicator_id, obs_year, avg(obs_value) AS v FROM indicator_facts
          WHERE obs_year IS NOT NULL AND isfinite(obs_value) GROUP BY ALL)
    JOIN dim_country USING (country_id) GROUP BY ALL
"""

INDICATORS_PER_COUNTRY = """
    SELECT country_id, country_code, count(DISTINCT indicator_code) AS n_indicators,
           coalesce(string_agg(DISTINCT indicator_code, ',' ORDER BY indicator_code), '') AS indicator_codes
    FROM dim_country LEFT JOIN indicator_facts USING (country_id) LEFT JOIN dim_indicator USING (indicator_id)
    GROUP BY ALL
"""

_FACT_VALUES = ("FROM indicator_facts", "indicator_id", "obs_value")

INDICATOR_SUMMARY = f"""
    SELECT * EXCLUDE (description)
    FROM dim_indicator JOIN ({operators.describe(*_FACT_VALUES)}) USING (indicator_id)
"""

INDICATOR_HISTOGRAM = operators.histogram(*_FACT_VALUES)

INDICATOR_BOX_STATS = operators.box_stats(*_FACT_VALUES)

INDICATOR_OUTLIERS = f"""
    SELECT fact_id, country_id, indicator_id, obs_year, obs_value, side
    FROM ({operators.outlier_sides(*_FACT_VALUES)}) WHERE side IS NOT NULL
"""

_SERIES_MEANS = """
    SELECT country_id, indicator_id, avg(obs_value) AS mean_value
    FROM indicator_facts WHERE isfinite(obs_value) GROUP BY ALL
"""

INDICATOR_CORRELATION_MATRIX = f"""
    SELECT variable_a AS indicator_a, variable_b AS indicator_b, n_countries, pearson_r
    FROM ({operators.correlation_matrix(_SERIES_MEANS, "country_id", "indicator_id")})
"""

CURRENT_OBSERVATIONS = f"""
    SELECT cells.*, n_versions
    FROM ({CURRENT_CELLS}) cells
    JOIN (SELECT country_code, indicator_code, period_label, count(DISTINCT obs_id) AS n_versions
          FROM observations GROUP BY ALL) versions
      ON versions.country_code = cells.country_code AND versions.indicator_code = cells.indicator_code
     AND period_label = printf('YR%04d', obs_year)
"""

ORPHAN_CODES = """
    SELECT 'country' AS code_kind, country_code AS code, count(*) AS n_rows, min(obs_id) AS first_obs_id
    FROM observations ANTI JOIN dim_country USING (country_code) GROUP BY country_code
    UNION ALL
    SELECT 'indicator', indicator_code, count(*), min(obs_id)
    FROM observations ANTI JOIN dim_indicator USING (indicator_code) GROUP BY indicator_code
"""

SCHEMA_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{field}' AS field_name, count(*) AS n_checked,
           count(*) - count(v) AS n_null, count(*) FILTER (length(v) > {max_length}) AS n_too_long
    FROM (SELECT {value_expr} AS v FROM {table})
    """
    for table, field, value_expr, max_length in (
        ("country_catalog", "country_name", "string_split(full_name, ',')[1]", 30),
        ("country_catalog", "capital", "capital", 50),
        ("country_catalog", "region_code", "region_code", 3),
        (
            "country_catalog",
            "latitude",
            "if(isfinite(latitude), 'finite', NULL)",
            "NULL",
        ),
        (
            "country_catalog",
            "longitude",
            "if(isfinite(longitude), 'finite', NULL)",
            "NULL",
        ),
        ("country_catalog", "continent", "continent", "NULL"),
        ("indicator_catalog", "indicator_code", "indicator_code", 30),
        ("indicator_catalog", "description", "description", 200),
        ("indicator_catalog", "topic_name", "unnest(topics).topic_name", 60),
    )
)

FEED_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS column_value, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, {column}) AS rank_no, count(*) OVER () AS n_distinct
    FROM observations WHERE {column} IS NOT NULL GROUP BY {column}
    """ for column in ("country_code", "indicator_code", "period_label"))

SPLIT_BY_INDICATOR = """
    SELECT indicator_code, count(*) AS n_rows, count(*) FILTER (isfinite(obs_value)) AS n_values,
           min(obs_id) AS first_obs_id, max(obs_id) AS last_obs_id,
           coalesce(sum(length(footnote)), 0)::BIGINT AS footnote_chars
    FROM observations WHERE indicator_code <> '' GROUP BY indicator_code
"""
