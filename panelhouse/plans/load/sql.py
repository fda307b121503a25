"""Reference DuckDB SQL for the load jobs' results. Queries run against views named after the tables."""

from panelhouse.sources.schemas import SOURCE_DATASETS

# Expected input validation result, assuming no source tables or columns are missing.
CHECK_LANDED_INPUTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, if(count(*) = 0, 'empty', 'ok') AS status, '' AS missing_columns,
           count(*) AS n_rows, true AS can_load
    FROM {name}
    """ for name in SOURCE_DATASETS)

CONTINENTS = """
    SELECT continent_no::BIGINT AS continent_no, continent_es, continent_en
    FROM (VALUES (1, 'América del Norte', 'North America'), (2, 'Sudamérica', 'South America'),
                 (3, 'Europa', 'Europe'), (4, 'Asia', 'Asia'), (5, 'Oceanía', 'Oceania'),
                 (6, 'África', 'Africa')) AS t(continent_no, continent_es, continent_en)
"""

CHECK_PARAMETER_LISTS = """
    WITH sizes AS (
        SELECT list_name, list_name <> 'classes' AS is_required, count(line_id) AS n_lines,
               count(line_id) FILTER (coalesce(entry, '') = '') AS n_blank, n_lines > n_blank AS is_present
        FROM (VALUES ('countries'), ('indicators'), ('classes')) AS lists(list_name)
        LEFT JOIN run_parameters USING (list_name)
        GROUP BY list_name
    )
    SELECT *, (SELECT coalesce(max(run_no), 0) + 1 FROM audit_log) AS run_no,
           bool_and(is_present OR NOT is_required) OVER () AS can_start
    FROM sizes
"""

DEDUPE_PARAMETER_LISTS = """
    SELECT min(line_id) AS first_line_id, list_name, entry, detail, count(*) - 1 AS n_removed
    FROM run_parameters
    WHERE list_name IN ('countries', 'indicators', 'classes')
    GROUP BY list_name, entry, detail
"""

LOAD_CONTINENTS = f"""
    SELECT continent_no, continent_es, continent_en, count(country_id) AS n_countries
    FROM ({CONTINENTS}) LEFT JOIN dim_country USING (continent_no)
    GROUP BY ALL
"""

LOAD_CLASSES = """
    WITH incoming AS (
        SELECT TRY_CAST(entry AS BIGINT) AS class_code, arg_max(detail, line_id) AS description,
               min(line_id) AS first_line
        FROM run_parameters
        WHERE list_name = 'classes' AND regexp_full_match(entry, '[0-9]{1,18}') AND length(detail) <= 50
        GROUP BY 1
    )
    SELECT class_id, class_code, coalesce(i.description, s.description) AS description,
           if(i.description <> s.description, 'update', 'keep') AS change_type
    FROM dim_class s LEFT JOIN incoming i USING (class_code)
    UNION ALL
    SELECT (SELECT coalesce(max(class_id), 0) FROM dim_class) + row_number() OVER (ORDER BY first_line),
           class_code, description, 'insert'
    FROM incoming ANTI JOIN dim_class USING (class_code)
"""

EXTRACT_COUNTRIES = f"""
    SELECT DISTINCT country_code, continent_no, string_split(full_name, ',')[1] AS country_name,
           region_code, latitude, longitude, capital
    FROM country_catalog LEFT JOIN ({CONTINENTS}) ON continent = continent_en
    WHERE country_code IN (SELECT entry FROM run_parameters WHERE list_name = 'countries')
"""

ACCEPTED_COUNTRIES = f"""
    SELECT * FROM ({EXTRACT_COUNTRIES})
    WHERE continent_no IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
      AND length(country_name) <= 30 AND length(capital) <= 50 AND length(region_code) <= 3
"""

LOAD_COUNTRIES = f"""
    WITH incoming AS ({ACCEPTED_COUNTRIES})
    SELECT *, 'keep' AS change_type FROM dim_country ANTI JOIN incoming USING (country_code)
    UNION ALL BY NAME
    SELECT s.country_id, s.class_id, i.*,
           if((s.continent_no, s.country_name, s.capital, s.region_code, s.latitude, s.longitude)
              = (i.continent_no, i.country_name, i.capital, i.region_code, i.latitude, i.longitude),
              'keep', 'update') AS change_type
    FROM dim_country s JOIN incoming i ON s.country_code = i.country_code
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(country_id), 0) FROM dim_country)
               + row_number() OVER (ORDER BY country_code) AS country_id,
           (SELECT min(class_id) FROM dim_class WHERE description = 'No Imputado') AS class_id,
           *, 'insert' AS change_type
    FROM incoming ANTI JOIN dim_country USING (country_code)
"""

LISTED_TOPICS = """
    SELECT indicator_code, topic.topic_name, TRY_CAST(topic.topic_id AS BIGINT) AS topic_no
    FROM (SELECT indicator_code, unnest(topics) AS topic FROM indicator_catalog)
    WHERE regexp_full_match(topic.topic_id, '[0-9]{1,2}') AND topic_no BETWEEN 1 AND 21
      AND indicator_code IN (SELECT entry FROM run_parameters WHERE list_name = 'indicators')
"""

LOAD_CATEGORIES = f"""
    WITH offered AS (
        SELECT topic_name AS category_name, min(topic_no) AS topic_no
        FROM ({LISTED_TOPICS}) WHERE length(topic_name) <= 60 GROUP BY 1
    )
    SELECT *, 'keep' AS change_type FROM dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM dim_category)
               + row_number() OVER (ORDER BY topic_no, category_name),
           category_name, topic_no, 'insert'
    FROM offered ANTI JOIN dim_category USING (category_name)
"""

ACCEPTED_INDICATORS = """
    SELECT indicator_code, description, min(line_id) AS first_line
    FROM run_parameters JOIN indicator_catalog ON entry = indicator_code
    WHERE list_name = 'indicators' AND length(indicator_code) <= 30 AND length(description) <= 200
    GROUP BY ALL
"""

INDICATOR_IDS = "SELECT indicator_code, min(indicator_id) AS indicator_id FROM dim_indicator GROUP BY 1"

LOAD_INDICATORS = f"""
    WITH incoming AS (SELECT * FROM ({ACCEPTED_INDICATORS}) LEFT JOIN ({INDICATOR_IDS}) USING (indicator_code))
    SELECT indicator_id, s.indicator_code, coalesce(i.description, s.description) AS description,
           if(i.description <> s.description, 'update', 'keep') AS change_type
    FROM dim_indicator s LEFT JOIN incoming i USING (indicator_id)
    UNION ALL
    SELECT (SELECT coalesce(max(indicator_id), 0) FROM dim_indicator)
               + row_number() OVER (ORDER BY first_line),
           indicator_code, description, 'insert'
    FROM incoming WHERE indicator_id IS NULL
"""

SYNC_INDICATOR_CATEGORIES = f"""
    WITH in_scope AS (
        SELECT indicator_code, min(indicator_id) AS indicator_id FROM ({LOAD_INDICATORS})
        WHERE indicator_code IN (SELECT entry FROM run_parameters WHERE list_name = 'indicators')
        GROUP BY 1
    ), wanted AS (
        SELECT DISTINCT indicator_id, category_id, true AS is_wanted
        FROM ({LISTED_TOPICS}) JOIN in_scope USING (indicator_code) JOIN ({LOAD_CATEGORIES}) USING (topic_no)
    )
    SELECT indicator_id, category_id,
           CASE WHEN is_stored IS NULL THEN 'insert'
                WHEN is_wanted IS NULL AND indicator_id IN (SELECT indicator_id FROM in_scope) THEN 'delete'
                ELSE 'keep' END AS change_type
    FROM (SELECT DISTINCT *, true AS is_stored FROM indicator_category)
    FULL JOIN wanted USING (indicator_id, category_id)
"""

CURRENT_CELLS = """
    SELECT country_code, indicator_code, TRY_CAST(period_label[3:] AS BIGINT) AS obs_year, obs_id,
           if(isfinite(obs_value), obs_value, NULL) AS obs_value
    FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
      AND regexp_full_match(period_label, 'YR[0-9]{4}')
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, period_label
                               ORDER BY released_at DESC, obs_id DESC) = 1
"""

_EXTRACT = f"""
    countries AS (
        SELECT DISTINCT entry AS country_code FROM run_parameters WHERE list_name = 'countries' AND entry <> ''
    ), indicators AS (
        SELECT DISTINCT entry AS indicator_code FROM run_parameters
        WHERE list_name = 'indicators' AND entry <> ''
    ), cells AS (
        SELECT * FROM ({CURRENT_CELLS})
        JOIN countries USING (country_code) JOIN indicators USING (indicator_code)
    ), years AS (
        SELECT DISTINCT obs_year FROM cells WHERE obs_value IS NOT NULL ORDER BY obs_year DESC LIMIT 36
    )
"""

EXTRACT_WIDE_PANEL = f"""
    WITH {_EXTRACT}
    SELECT country_code, printf('YR%04d', obs_year) AS period_label, count(obs_value) AS n_values,
           max(obs_value) FILTER (indicator_code = 'POP.TOTAL') AS pop_total,
           max(obs_value) FILTER (indicator_code = 'LIFE.TOTAL') AS life_total,
           max(obs_value) FILTER (indicator_code = 'GDP.PC') AS gdp_pc
    FROM (SELECT * FROM countries, years) LEFT JOIN cells USING (country_code, obs_year)
    GROUP BY country_code, obs_year
"""

WIDE_PANEL_TO_RECORDS = f"""
    WITH {_EXTRACT}
    SELECT country_code, obs_year, indicator_code, obs_value
    FROM (SELECT * FROM countries, years, indicators)
    LEFT JOIN cells USING (country_code, obs_year, indicator_code)
"""

EXPORT_DESCRIBED_PANEL = f"""
    WITH RECURSIVE naming AS (
        SELECT DISTINCT 0 AS pass, entry AS indicator_code, coalesce(nullif(description, ''), entry) AS header
        FROM run_parameters LEFT JOIN indicator_catalog ON entry = indicator_code
        WHERE list_name = 'indicators' AND entry <> ''
        UNION ALL
        SELECT pass + 1, indicator_code, if(clashes, header || ' [' || indicator_code || ']', header)
        FROM (SELECT *, header IN ('Country', 'Year') OR count(*) OVER (PARTITION BY header) > 1 AS clashes FROM naming)
        QUALIFY bool_or(clashes) OVER ()
    )
    SELECT indicator_code, header, count(obs_year) AS n_rows, count(obs_value) AS n_values,
           min(obs_year) FILTER (obs_value IS NOT NULL) AS first_year,
           max(obs_year) FILTER (obs_value IS NOT NULL) AS last_year, avg(obs_value) AS mean_value
    FROM (SELECT indicator_code, arg_max(header, pass) AS header FROM naming GROUP BY indicator_code)
    LEFT JOIN ({WIDE_PANEL_TO_RECORDS}) USING (indicator_code)
    GROUP BY indicator_code, header
"""

_FINISHED_RECORDS = f"SELECT * FROM ({WIDE_PANEL_TO_RECORDS}) WHERE obs_year <> 2022"

INDICATOR_COVERAGE = f"""
    SELECT indicator_code, count(*) AS n_cells, count(obs_value) AS n_values,
           count(DISTINCT country_code) FILTER (obs_value IS NOT NULL) AS n_countries,
           n_values > 1000 AS is_kept
    FROM ({_FINISHED_RECORDS}) GROUP BY indicator_code
"""

SPARSE_SERIES_REPORT = f"""
    WITH series AS (
        SELECT country_code, indicator_code, count(*) AS n_years, count(*) - count(obs_value) AS n_missing
        FROM ({_FINISHED_RECORDS}) GROUP BY ALL
    )
    SELECT *,
           CASE WHEN sum(n_years - n_missing) OVER (PARTITION BY indicator_code) <= 1000 THEN 'thin_indicator'
                WHEN country_code = 'ULMIQ' AND indicator_code = 'RURAL.GROWTH' THEN 'overridden'
                WHEN 5 * n_missing > 2 * n_years THEN 'sparse'
                WHEN n_missing > 0 THEN 'imputed'
                ELSE 'complete' END AS verdict
    FROM series
"""

CLEAN_PANEL = f"""
    WITH records AS ({_FINISHED_RECORDS}), overridden AS (
        SELECT country_code, obs_year, indicator_code,
               if(country_code = 'ULMIQ' AND indicator_code = 'RURAL.GROWTH', 0, obs_value) AS known
        FROM records
        QUALIFY count(obs_value) OVER (PARTITION BY indicator_code) > 1000
    )
    SELECT country_code, obs_year, indicator_code, coalesce(known, avg(known) OVER series) AS obs_value,
           known IS NULL AS is_imputed
    FROM overridden
    WINDOW series AS (PARTITION BY country_code, indicator_code)
    QUALIFY 5 * sum((known IS NULL)::INT) OVER series <= 2 * (SELECT count(DISTINCT obs_year) FROM records)
"""

LOAD_FACTS = f"""
    WITH incoming AS (
        SELECT * FROM ({CLEAN_PANEL})
        JOIN (SELECT country_code, min(country_id) AS country_id FROM dim_country GROUP BY 1) USING (country_code)
        JOIN ({INDICATOR_IDS}) USING (indicator_code)
    ), compared AS (
        SELECT s.*, i.obs_value AS offered,
               offered IS NOT NULL AND (s.obs_value IS NULL OR NOT isfinite(s.obs_value)
                                        OR abs(s.obs_value - offered) > 1e-9 * abs(offered)) AS differs
        FROM indicator_facts s LEFT JOIN incoming i USING (country_id, indicator_id, obs_year)
    )
    SELECT fact_id, country_id, indicator_id, obs_year, if(differs, offered, obs_value) AS obs_value,
           if(differs, 'update', 'keep') AS change_type
    FROM compared
    UNION ALL
    SELECT (SELECT coalesce(max(fact_id), 0) FROM indicator_facts)
               + row_number() OVER (ORDER BY indicator_code, country_code, obs_year),
           country_id, indicator_id, obs_year, obs_value, 'insert'
    FROM incoming ANTI JOIN indicator_facts USING (country_id, indicator_id, obs_year)
"""
