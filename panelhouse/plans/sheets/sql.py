"""DuckDB SQL equivalents of the spreadsheet jobs, run against views named after the source tables."""

from panelhouse.operators import sql as operators

_YEARS = ", ".join(f"yr{year}" for year in range(1987, 2023))
_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

_ALL_CELLS = f"""
    SELECT *, if(regexp_full_match(cell, '{_NUMBER}') AND isfinite(TRY_CAST(cell AS DOUBLE)),
                 TRY_CAST(cell AS DOUBLE), NULL) AS obs_value
    FROM (
        SELECT row_no, sheet_name, country_name, country_code, series_name, series_code,
               unnest(range(1987, 2023)) AS obs_year, unnest([{_YEARS}]) AS cell
        FROM (SELECT *, row_number() OVER () AS row_no FROM year_sheets)
    )
"""
_CELLS = f"SELECT * FROM ({_ALL_CELLS}) WHERE country_code IS NOT NULL"
_CONTINENTS = "SELECT DISTINCT country_code, continent FROM country_catalog"

SHEET_TO_RECORDS = (
    f"SELECT sheet_name, country_code, series_code, obs_year, obs_value FROM ({_CELLS})"
)


def _pivot(cells: str, sheet_name: str, *codes: str) -> str:
    mean_exprs = (
        f"avg(obs_value) FILTER (series_code = '{c}') AS {c.lower().replace('.', '_')}"
        for c in codes
    )
    return f"""
        SELECT country_code, obs_year, {", ".join(mean_exprs)} FROM ({cells})
        WHERE sheet_name = '{sheet_name}' AND series_code IN {codes} AND obs_value IS NOT NULL
        GROUP BY country_code, obs_year
    """


def _with_continent(table: str) -> str:
    return f"""
        SELECT country_code, obs_year, continent, * EXCLUDE (country_code, obs_year, continent)
        FROM ({table}) LEFT JOIN ({_CONTINENTS}) USING (country_code)
    """


_COMPLETE_CELLS = f"""
    SELECT * FROM ({_CELLS}) WHERE country_name IS NOT NULL AND series_name IS NOT NULL
    QUALIFY count(obs_value) OVER (PARTITION BY row_no) = 36
"""
_BRIDGED_CELLS = f"""
    SELECT * REPLACE (coalesce(obs_value, (lag(obs_value) OVER w + lead(obs_value) OVER w) / 2) AS obs_value)
    FROM ({_CELLS}) WINDOW w AS (PARTITION BY row_no ORDER BY obs_year)
"""
_GDP = _pivot(_COMPLETE_CELLS, "gdp", "GDP.PC", "GDP.GROWTH")
_GROWTH = f"""
    SELECT country_code, obs_year, coalesce(pop_growth, 0) AS pop_growth,
           coalesce(urban_growth, 0) AS urban_growth, coalesce(rural_growth, 0) AS rural_growth
    FROM ({_pivot(_BRIDGED_CELLS, "growth", "POP.GROWTH", "URBAN.GROWTH", "RURAL.GROWTH")})
"""
_AGE = _pivot(_CELLS, "age", "POP.CHILD", "POP.ADULT", "POP.SENIOR")
_ZONE = _pivot(_CELLS, "zone", "POP.TOTAL", "POP.URBAN", "POP.RURAL")
_POPULATION = (
    f"SELECT * FROM ({_AGE}) FULL JOIN ({_ZONE}) USING (country_code, obs_year)"
)

PREPARE_GDP_SHEET = _with_continent(_GDP)

PREPARE_GROWTH_SHEET = _with_continent(_GROWTH)

PREPARE_POPULATION_SHEETS = _with_continent(_POPULATION)

PREPARE_LIFE_SHEET = _pivot(
    f"{_CELLS} AND obs_year < 2022", "life", "LIFE.TOTAL", "LIFE.FEMALE", "LIFE.MALE"
)

EXTREME_GDP_YEARS = f"""
    SELECT *, coalesce(gdp_growth > 20, false) AS high_growth, coalesce(gdp_pc > 70000, false) AS high_level
    FROM ({PREPARE_GDP_SHEET}) WHERE gdp_growth > 20 OR gdp_pc > 70000
"""


def _measure_records(table: str) -> str:
    return f"""
        SELECT country_code, obs_year, measure, obs_value FROM ({table})
        UNPIVOT INCLUDE NULLS (obs_value FOR measure IN (COLUMNS(* EXCLUDE (country_code, obs_year))))
    """


_PREPARED_RECORDS = " UNION ALL ".join(
    map(_measure_records, (_GDP, _GROWTH, _AGE, _ZONE))
)

TOP_COUNTRIES_RECENT = f"""
    SELECT measure,
           row_number() OVER (PARTITION BY measure ORDER BY round(mean_value, 6) DESC, country_code) AS rank_no,
           country_code, mean_value
    FROM (
        SELECT measure, country_code, avg(obs_value) AS mean_value FROM ({_PREPARED_RECORDS})
        WHERE obs_year >= 2018 AND obs_value IS NOT NULL
          AND measure IN ('gdp_growth', 'pop_growth', 'pop_senior', 'pop_urban')
        GROUP BY ALL
    )
    QUALIFY rank_no <= 10
"""

_ECONOMY_AND_POPULATION = f"""
    SELECT * FROM ({_GDP}) JOIN ({_GROWTH}) USING (country_code, obs_year)
    JOIN ({_AGE}) USING (country_code, obs_year) JOIN ({_ZONE}) USING (country_code, obs_year)
"""

MERGE_PREPARED_SHEETS = f"""
    SELECT * FROM ({_ECONOMY_AND_POPULATION}) JOIN ({PREPARE_LIFE_SHEET}) USING (country_code, obs_year)
"""

MERGED_SHEETS_TO_RECORDS = _measure_records(_ECONOMY_AND_POPULATION)

_TARGETS = ("life_total", "life_female", "life_male")
_MEASURES = (
    *("obs_year", "gdp_pc", "gdp_growth", "pop_growth", "urban_growth", "rural_growth"),
    *("pop_child", "pop_adult", "pop_senior", "pop_total", "pop_urban", "pop_rural"),
    *_TARGETS,
)

LIFE_CORRELATIONS = f"WITH merged AS MATERIALIZED ({MERGE_PREPARED_SHEETS}) " + " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, '{target}' AS target, count({measure} + {target}) AS n_pairs,
           {operators.pearson(measure, target)} AS pearson_r
    FROM merged
    """ for measure in _MEASURES for target in _TARGETS
)

MERGED_COUNTRY_MEANS = f"""
    SELECT country_code, count(*) AS n_years, avg(COLUMNS(* EXCLUDE (country_code, obs_year)))
    FROM ({MERGE_PREPARED_SHEETS}) WHERE obs_year BETWEEN 2015 AND 2021 GROUP BY country_code
"""

STACK_TOPIC_SHEETS = f"""
    SELECT sheet_name, country_code, series_code, obs_year, coalesce(obs_value, mean, zero) AS obs_value,
           CASE WHEN obs_value IS NOT NULL THEN 'none' WHEN mean IS NOT NULL THEN 'mean'
                WHEN zero IS NOT NULL THEN 'zero' ELSE 'missing' END AS fill_kind
    FROM (
        SELECT *, avg(obs_value) OVER (PARTITION BY sheet_name, country_code, series_code) AS mean,
               if(sheet_name IN ('education', 'inflation'), 0, NULL) AS zero
        FROM ({SHEET_TO_RECORDS})
        WHERE series_code IS NOT NULL AND sheet_name IN ('education', 'life', 'health', 'inflation')
    )
"""

TOP_COUNTRIES_PER_INDICATOR = f"""
    SELECT sheet_name, series_code,
           row_number() OVER (PARTITION BY sheet_name, series_code
                              ORDER BY round(mean_value, 6) DESC, country_code) AS rank_no,
           country_code, mean_value
    FROM (SELECT sheet_name, series_code, country_code, avg(obs_value) AS mean_value
          FROM ({STACK_TOPIC_SHEETS}) WHERE obs_value IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= CASE sheet_name WHEN 'life' THEN 7 WHEN 'health' THEN 10 ELSE 5 END
"""

SHEET_COUNTRY_NAMES = f"""
    SELECT country_code, country_name, coalesce(alias, country_name) AS display_name,
           coalesce(continent, 'Sin Continente') AS continent, count(*) AS n_rows
    FROM year_sheets
    LEFT JOIN ({_CONTINENTS}) USING (country_code)
    LEFT JOIN (SELECT entry AS country_name, arg_max(detail, line_id) AS alias FROM run_parameters
               WHERE list_name = 'aliases' AND detail IS NOT NULL GROUP BY entry) USING (country_name)
    WHERE country_code IS NOT NULL AND country_name IS NOT NULL
    GROUP BY ALL
"""

SHEET_DUPLICATE_ROWS = """
    SELECT * FROM year_sheets WHERE country_code IS NOT NULL EXCEPT ALL SELECT DISTINCT * FROM year_sheets
"""

SHEET_NULL_PROFILE = f"""
    SELECT sheet_name, 'yr' || obs_year AS column_name, 'number' AS column_kind, count(obs_value) AS n_valid,
           count(*) - count(cell) AS n_null, count(cell) - count(obs_value) AS n_unreadable
    FROM ({_ALL_CELLS}) GROUP BY sheet_name, obs_year
    UNION ALL
    SELECT sheet_name, column_name, 'text', count(content), count(*) - count(content), 0
    FROM year_sheets
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (country_name, country_code, series_name, series_code))
    GROUP BY sheet_name, column_name
"""

_ROW_GAPS = f"""
    SELECT sheet_name, country_code, series_code, count(*) - count(obs_value) AS n_missing,
           string_agg(obs_year, ',' ORDER BY obs_year) FILTER (obs_value IS NULL) AS missing_years
    FROM ({_CELLS}) GROUP BY row_no, sheet_name, country_code, series_code
"""

SHEET_MISSING_BY_SERIES = f"""
    SELECT sheet_name, series_code, count(*) AS n_rows, count(DISTINCT country_code) AS n_countries,
           sum(n_missing)::BIGINT AS n_missing_cells, count(*) FILTER (n_missing > 0) AS n_incomplete_rows,
           count(*) FILTER (n_missing = 36) AS n_empty_rows
    FROM ({_ROW_GAPS}) WHERE series_code IS NOT NULL GROUP BY ALL
"""

SHEET_INCOMPLETE_ROWS = f"SELECT * FROM ({_ROW_GAPS}) WHERE n_missing > 0"

_SERIES_CELLS = f"{_CELLS} AND series_code IS NOT NULL"

SHEET_YEAR_SUMMARY = f"""
    SELECT * EXCLUDE (n_null)
    FROM ({operators.describe(_SERIES_CELLS, "sheet_name, series_code, obs_year", "obs_value")})
"""

_CONTINENT_MEANS = ", ".join(
    f"avg(obs_value) FILTER (measure = '{measure}') AS {measure}"
    for measure in _MEASURES[1 : -len(_TARGETS)]
)

SHEET_CONTINENT_MEANS = f"""
    SELECT continent, obs_year, count(DISTINCT country_code) AS n_countries, {_CONTINENT_MEANS}
    FROM ({_PREPARED_RECORDS}) JOIN ({_CONTINENTS}) USING (country_code)
    WHERE continent IS NOT NULL GROUP BY continent, obs_year
"""

_PREPARED_VALUES = f"""
    FROM ({_PREPARED_RECORDS} UNION ALL {_measure_records(PREPARE_LIFE_SHEET)}) WHERE obs_value IS NOT NULL
"""

PREPARED_SHEET_SUMMARY = f"""
    SELECT * EXCLUDE (n_null) FROM ({operators.describe(_PREPARED_VALUES, "measure", "obs_value")})
"""

PREPARED_SHEET_HISTOGRAMS = operators.histogram(
    _PREPARED_VALUES, "measure", "obs_value"
)

_COVERED_TABLES = {
    "gdp": _GDP,
    "growth": _GROWTH,
    "age": _AGE,
    "zone": _ZONE,
    "life": PREPARE_LIFE_SHEET,
    "merged": MERGE_PREPARED_SHEETS,
}
_COVERED_YEARS = " UNION ALL ".join(
    f"SELECT obs_year, '{name}' AS source FROM ({table})"
    for name, table in _COVERED_TABLES.items()
)
_COVERAGE_COUNTS = ", ".join(
    f"count(*) FILTER (source = '{name}') AS n_{name}" for name in _COVERED_TABLES
)

MERGED_YEAR_COVERAGE = (
    f"SELECT obs_year, {_COVERAGE_COUNTS} FROM ({_COVERED_YEARS}) GROUP BY obs_year"
)

TOPIC_SUMMARY = operators.describe(
    STACK_TOPIC_SHEETS, "sheet_name, series_code", "obs_value"
)

TOPIC_BOX_STATS = operators.box_stats(
    STACK_TOPIC_SHEETS, "sheet_name, series_code", "obs_value"
)

_TOPIC_MEANS = f"""
    SELECT country_code, sheet_name || '/' || series_code AS topic, avg(obs_value) AS mean_value
    FROM ({STACK_TOPIC_SHEETS}) WHERE obs_value IS NOT NULL GROUP BY ALL
"""

TOPIC_CORRELATION_MATRIX = f"""
    SELECT variable_a AS indicator_a, variable_b AS indicator_b, n_countries, pearson_r
    FROM ({operators.correlation_matrix(_TOPIC_MEANS, "country_code", "topic")})
"""

_TABLE_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, * FROM ({_measure_records(table)})"
    for name, table in _COVERED_TABLES.items()
)

SHEET_CHART_SERIES = f"""
    SELECT source, sheet_name, country_code, series_code, obs_year, continent, obs_value
    FROM (
        SELECT 'topic' AS source, sheet_name, country_code, series_code, obs_year, avg(obs_value) AS obs_value
        FROM ({STACK_TOPIC_SHEETS}) GROUP BY ALL
        UNION ALL
        SELECT 'prepared', dataset, country_code, upper(replace(measure, '_', '.')), obs_year, obs_value
        FROM ({_TABLE_CELLS}) WHERE dataset <> 'merged'
    ) LEFT JOIN ({_CONTINENTS}) USING (country_code)
"""

SPREADSHEET_RUN = f"""
    SELECT dataset, measure, count(obs_value) AS n_values, count(*) - count(obs_value) AS n_missing,
           count(DISTINCT country_code) FILTER (obs_value IS NOT NULL) AS n_countries,
           min(obs_year) FILTER (obs_value IS NOT NULL) AS first_year,
           max(obs_year) FILTER (obs_value IS NOT NULL) AS last_year, avg(obs_value) AS mean_value
    FROM (
        {_TABLE_CELLS}
        UNION ALL SELECT 'merged_records', * FROM ({MERGED_SHEETS_TO_RECORDS})
        UNION ALL SELECT 'topics', country_code, obs_year, series_code, obs_value FROM ({STACK_TOPIC_SHEETS})
    )
    GROUP BY dataset, measure
"""
