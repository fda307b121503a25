"""DuckDB SQL equivalents of the statistical operators, used to build the jobs' reference queries."""

_QUARTILES = """
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
"""


def describe(query: str, keys: str, value: str) -> str:
    return f"""
        SELECT {keys}, count(v) AS n_values, count(*) - count(v) AS n_null, avg(v) AS mean_value,
               stddev_samp(v) AS std_value, min(v) AS min_value, {_QUARTILES}, max(v) AS max_value
        FROM (SELECT *, if(isfinite({value}), {value}, NULL) AS v FROM ({query}))
        GROUP BY {keys}
    """


def outlier_sides(query: str, keys: str, value: str) -> str:
    return f"""
        WITH finite AS (SELECT *, {value} AS v FROM ({query}) WHERE isfinite({value}))
        SELECT *, CASE WHEN q1 - v > (1.5 + 1e-9) * (q3 - q1) THEN 'low'
                       WHEN v - q3 > (1.5 + 1e-9) * (q3 - q1) THEN 'high' END AS side
        FROM finite JOIN (SELECT {keys}, {_QUARTILES} FROM finite GROUP BY {keys}) USING ({keys})
    """


def box_stats(query: str, keys: str, value: str) -> str:
    return f"""
        SELECT {keys}, count(*) AS n_values, q1, median, q3, min(v) FILTER (side IS NULL) AS whisker_low,
               max(v) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
        FROM ({outlier_sides(query, keys, value)}) GROUP BY ALL
    """


def binned(query: str, keys: str, value: str) -> str:
    return f"""
        SELECT *, if(hi = lo, 0, least(floor((20 * ({value} - lo)) / (hi - lo)), 19))::BIGINT AS bin_no
        FROM (SELECT *, min({value}) OVER g AS lo, max({value}) OVER g AS hi
              FROM ({query}) WHERE isfinite({value}) WINDOW g AS (PARTITION BY {keys}))
    """


def histogram(query: str, keys: str, value: str) -> str:
    return f"""
        WITH placed AS ({binned(query, keys, value)})
        SELECT {keys}, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start,
               lo + (bin_no + 1) * (hi - lo) / 20 AS bin_end, count({value}) AS n_values
        FROM (SELECT *, unnest(range(20)) AS bin_no FROM (SELECT DISTINCT {keys}, lo, hi FROM placed))
        LEFT JOIN placed USING ({keys}, lo, hi, bin_no)
        GROUP BY {keys}, lo, hi, bin_no
    """


def pearson(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"if(min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}, corr({x}, {y}), NULL)"


def correlation_matrix(means_query: str, entity: str, variable: str) -> str:
    return f"""
        WITH means AS ({means_query}), variables AS (SELECT DISTINCT {variable} FROM means)
        SELECT variable_a, variable_b, coalesce(n, 0) AS n_countries, pearson_r
        FROM (SELECT a.{variable} AS variable_a, b.{variable} AS variable_b FROM variables a, variables b)
        LEFT JOIN (
            SELECT a.{variable} AS variable_a, b.{variable} AS variable_b, count(*) AS n,
                   {pearson("a.mean_value", "b.mean_value")} AS pearson_r
            FROM means a JOIN means b USING ({entity}) GROUP BY 1, 2
        ) USING (variable_a, variable_b)
    """
