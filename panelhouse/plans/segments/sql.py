"""DuckDB reference queries for the feature and label jobs, over views named after the tables.

The clustering jobs are iterative, so the tests check them against a brute-force implementation instead.
"""

from panelhouse.plans.load.sql import CONTINENTS

EXPORT_ML_EXTRACT = f"""
    SELECT country_name, continent_es AS continent, obs_year,
           if(isfinite(obs_value), obs_value, NULL) AS obs_value, description AS indicator_name
    FROM indicator_facts JOIN dim_indicator USING (indicator_id) JOIN dim_country USING (country_id)
    JOIN ({CONTINENTS}) USING (continent_no)
"""


def _mean(code: str) -> str:
    return f"avg(obs_value) FILTER (indicator_code = '{code}')"


POPULATION_RATIOS = f"""
    SELECT country_id, obs_year, {_mean("POP.TOTAL")} AS pop_total, {_mean("POP.SENIOR")} AS pop_senior,
           {_mean("POP.URBAN")} AS pop_urban, pop_senior / nullif(pop_total, 0) AS senior_ratio,
           pop_urban / nullif(pop_total, 0) AS urban_ratio
    FROM indicator_facts JOIN dim_indicator USING (indicator_id)
    WHERE obs_year IS NOT NULL AND isfinite(obs_value)
      AND indicator_code IN ('POP.TOTAL', 'POP.SENIOR', 'POP.URBAN')
    GROUP BY country_id, obs_year
"""

_FEATURES = {
    "gdp_pc": _mean("GDP.PC"),
    "infl_deflator": _mean("INFL.DEFLATOR"),
    "infl_consumer": _mean("INFL.CONSUMER"),
    "life_total": _mean("LIFE.TOTAL"),
    "pop_growth": _mean("POP.GROWTH"),
    "senior_ratio": f"{_mean('POP.SENIOR')} / nullif({_mean('POP.TOTAL')}, 0)",
    "urban_ratio": f"{_mean('POP.URBAN')} / nullif({_mean('POP.TOTAL')}, 0)",
    "urban_growth": _mean("URBAN.GROWTH"),
}

YEARLY_FEATURES = f"""
    SELECT country_id, continent_no, obs_year,
           {", ".join(f"coalesce({expr}, 0) AS {name}" for name, expr in _FEATURES.items())}
    FROM indicator_facts JOIN dim_indicator USING (indicator_id) JOIN dim_country USING (country_id)
    WHERE obs_year IS NOT NULL AND isfinite(obs_value) AND continent_no BETWEEN 1 AND 6
    GROUP BY country_id, continent_no, obs_year
"""

COUNTRY_FEATURES = f"""
    SELECT country_id, continent_no, count(*) AS n_years,
           {", ".join(f"avg({name}) AS {name}" for name in _FEATURES)}
    FROM ({YEARLY_FEATURES}) WHERE obs_year BETWEEN 2017 AND 2021
    GROUP BY country_id, continent_no
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in _FEATURES
)

STANDARDIZED_FEATURES = f"SELECT country_id, {_Z_SCORES} FROM ({COUNTRY_FEATURES})"

REGISTER_DERIVED_INDICATORS = """
    SELECT *, 'keep' AS change_type FROM dim_indicator
    UNION ALL
    SELECT (SELECT coalesce(max(indicator_id), 0) FROM dim_indicator) + row_number() OVER (ORDER BY place),
           'ML.OPS.CLUSTER', description, 'insert'
    FROM (VALUES (1, 'senior_ratio'), (2, 'urban_ratio')) AS derived(place, description)
    ANTI JOIN dim_indicator USING (description)
"""

LABEL_PROFITABLE_COUNTRIES = """
    SELECT country_id, country_name, class_before,
           if(is_matched, (SELECT min(class_id) FROM dim_class WHERE description = 'Rentable'), class_before)
               AS class_id,
           is_matched
    FROM (
        SELECT country_id, country_name, class_id AS class_before,
               EXISTS (FROM run_parameters WHERE list_name = 'selected' AND entry = country_name) AS is_matched
        FROM dim_country
    )
"""

RESET_PROFITABLE_LABELS = """
    SELECT country_id, country_code, if(stored.class_id = 3, 1, stored.class_id) AS class_id,
           stored.class_id = 3 AS was_reset
    FROM dim_country stored
"""
