"""DuckDB reference queries for the final output of the streaming jobs, run against views named after the tables."""

from panelhouse.plans.load.sql import CURRENT_CELLS, INDICATOR_IDS
from panelhouse.plans.reports.sql import AUDIT_TOTALS

STREAM_CURRENT_OBSERVATIONS = CURRENT_CELLS

STREAM_UPSERT_FACTS = f"""
    WITH incoming AS (
        SELECT * FROM ({CURRENT_CELLS})
        JOIN dim_country USING (country_code) JOIN ({INDICATOR_IDS}) USING (indicator_code)
        WHERE obs_year <> 2022
    )
    SELECT country_id, indicator_id, obs_year, if(obs_id IS NULL, s.obs_value, i.obs_value) AS obs_value,
           fact_id AS stored_fact_id
    FROM indicator_facts s FULL JOIN incoming i USING (country_id, indicator_id, obs_year)
"""

STREAM_VALIDATE_FEED = """
    SELECT * FROM (
        SELECT DISTINCT obs_id, country_code, indicator_code, period_label,
               CASE WHEN coalesce(country_code, '') = '' OR coalesce(indicator_code, '') = ''
                         OR coalesce(period_label, '') = '' THEN 'missing_key'
                    WHEN NOT regexp_full_match(period_label, 'YR[0-9]{4}') THEN 'bad_period'
                    WHEN country_code NOT IN (SELECT country_code FROM dim_country) THEN 'unknown_country'
                    WHEN indicator_code NOT IN (SELECT indicator_code FROM dim_indicator)
                         THEN 'unknown_indicator' END AS reason
        FROM observations
    )
    WHERE reason IS NOT NULL
"""

STREAM_DAILY_RELEASES = """
    SELECT released_at::DATE AS release_date, indicator_code, count(DISTINCT obs_id) AS n_records,
           count(DISTINCT obs_id) FILTER (isfinite(obs_value)) AS n_values
    FROM observations WHERE indicator_code IS NOT NULL GROUP BY ALL
"""

STREAM_ANNUAL_KPIS = f"""
    WITH latest AS (
        SELECT *, lead(obs_year) OVER series AS previous_year, lead(obs_value) OVER series AS previous_value
        FROM ({CURRENT_CELLS})
        JOIN (VALUES ('POP.SENIOR', 'senior_population', 1), ('POP.URBAN', 'urban_population', 2),
                     ('GDP.PC', 'gdp', 0.25)) AS targets(indicator_code, kpi, target) USING (indicator_code)
        WHERE obs_value IS NOT NULL AND obs_year <> 2022
        WINDOW series AS (PARTITION BY country_code, kpi ORDER BY obs_year DESC)
        QUALIFY row_number() OVER series = 1
    )
    SELECT country_code, kpi, obs_year AS current_year, previous_year,
           100 * (obs_value - previous_value) / nullif(abs(previous_value), 0) AS pct_change,
           round(pct_change, 6) >= target AS is_met
    FROM latest
"""

STREAM_AUDIT_STEPS = f"""
    SELECT (logged_at - INTERVAL 3 HOURS)::DATE AS log_date, step_name, count(*) AS n_entries, {AUDIT_TOTALS},
           max(run_no) AS last_run_no
    FROM (SELECT DISTINCT * FROM audit_log) WHERE logged_at IS NOT NULL AND step_name IS NOT NULL
    GROUP BY 1, 2
"""
