"""Period-over-period comparison of the latest stored facts in each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import finite_or_null
from panelhouse.operators.ranking import top_k_per_key

FACT_SERIES_KEYS = ("country_id", "indicator_id")


def get_latest_facts(facts: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest `n_rows` facts per series, with a one-based `recency` rank and non-finite values set to null.

    Null years sort last. Duplicate years are ranked separately, highest `fact_id` first.
    """
    newest_first = [F.desc_nulls_last("obs_year"), F.desc("fact_id")]
    ranked = top_k_per_key(facts, FACT_SERIES_KEYS, newest_first, n_rows, "recency")
    return ranked.withColumn("obs_value", finite_or_null("obs_value"))


def compare_periods(
    ranked: DataFrame, period_size: Column | int, *aggregates: Column
) -> DataFrame:
    """Aggregate the current and previous period of each series from the output of `get_latest_facts`.

    Returns `<period>_start` and `<period>_end` (the period's first and last year), `<period>_mean`
    and any additional `aggregates`. Periods are measured in rows, not calendar years. The aggregation
    reuses the ranking's shuffle.
    """
    recency = F.col("recency")
    periods = {
        "current": recency <= period_size,
        "previous": recency.between(period_size + 1, period_size * 2),
    }
    year_bounds, means = [], []
    for period, in_period in periods.items():
        year = F.when(in_period, F.col("obs_year"))
        year_bounds += [
            F.min(year).alias(f"{period}_start"),
            F.max(year).alias(f"{period}_end"),
        ]
        means.append(
            F.avg(F.when(in_period, F.col("obs_value"))).alias(f"{period}_mean")
        )
    return ranked.groupBy(*FACT_SERIES_KEYS).agg(*year_bounds, *means, *aggregates)
