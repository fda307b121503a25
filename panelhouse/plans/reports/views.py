"""Dashboard views, defined in Spark SQL over the registered warehouse tables.

Spark stores only the SQL text of these views and resolves it on every query. The views are therefore not
materialized, and reflect any writes made by jobs in the same session after registration.
"""

from panelhouse.functions.continents import CONTINENTS
from panelhouse.sources.warehouse import Warehouse

PERIOD_YEARS = 5

# Both comparisons derive from the same window ranking, so querying both shuffles the facts only once.
SERIES_TRENDS = f"""
    WITH ranked AS (
        SELECT country_id, indicator_id, obs_year, if(abs(obs_value) < double('inf'), obs_value, NULL) AS obs_value,
               row_number() OVER (
                   PARTITION BY country_id, indicator_id ORDER BY obs_year DESC NULLS LAST, fact_id DESC
               ) AS recency
        FROM indicator_facts
    ), series AS (
        SELECT country_id, indicator_id,
               max(obs_year) FILTER (WHERE recency = 1) AS current_year,
               max(obs_value) FILTER (WHERE recency = 1) AS current_value,
               max(obs_year) FILTER (WHERE recency = 2) AS previous_year,
               max(obs_value) FILTER (WHERE recency = 2) AS previous_value,
               min(obs_year) FILTER (WHERE recency <= {PERIOD_YEARS}) AS current_start,
               max(obs_year) FILTER (WHERE recency <= {PERIOD_YEARS}) AS current_end,
               avg(obs_value) FILTER (WHERE recency <= {PERIOD_YEARS}) AS current_mean,
               min(obs_year) FILTER (WHERE recency > {PERIOD_YEARS}) AS previous_start,
               max(obs_year) FILTER (WHERE recency > {PERIOD_YEARS}) AS previous_end,
               avg(obs_value) FILTER (WHERE recency > {PERIOD_YEARS}) AS previous_mean
        FROM ranked
        WHERE recency <= {2 * PERIOD_YEARS}
        GROUP BY country_id, indicator_id
    )
    SELECT series.*, description AS indicator_name FROM series JOIN dim_indicator USING (indicator_id)
"""

LATEST_VS_PREVIOUS = """
    SELECT country_id, indicator_id, indicator_name, current_year, current_value, previous_year, previous_value
    FROM series_trends
"""

FIVE_YEAR_BLOCKS = """
    SELECT country_id, indicator_id, indicator_name, current_start, current_end, previous_start, previous_end,
           current_mean, previous_mean
    FROM series_trends
"""

COUNTRY_PROFILES = f"""
    SELECT country_id, country_name, country_code, region_code, continent, description AS class_name
    FROM dim_country
    JOIN (VALUES {", ".join(f"({continent.number}L, '{continent.english}')" for continent in CONTINENTS)})
        AS continents(continent_no, continent) USING (continent_no)
    JOIN dim_class USING (class_id)
"""

FACTS_BY_CATEGORY = """
    SELECT country_id, obs_year, obs_value, indicator_id, description AS indicator_name, category_name
    FROM indicator_facts
    JOIN dim_indicator USING (indicator_id)
    JOIN indicator_category USING (indicator_id)
    JOIN dim_category USING (category_id)
"""

VIEWS = {
    "series_trends": SERIES_TRENDS,
    "latest_vs_previous": LATEST_VS_PREVIOUS,
    "five_year_blocks": FIVE_YEAR_BLOCKS,
    "country_profiles": COUNTRY_PROFILES,
    "facts_by_category": FACTS_BY_CATEGORY,
}


def register_views(warehouse: Warehouse) -> None:
    """Register the warehouse tables and dashboard views for SQL queries. Only needed once per session."""
    warehouse.name_tables()
    for name, query in VIEWS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
