"""Deduplicate revised and redelivered observations to get the current value of each cell.

A cell is one (country, indicator, year) combination. These operators support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import finite_or_null
from panelhouse.functions.periods import is_year_label, parse_year_label

SERIES_KEYS = ("country_code", "indicator_code")
CELL_KEYS = (*SERIES_KEYS, "obs_year")
RELEASE_ORDER = ("released_at", "obs_id", "obs_value")
VERSION = "version"


def yearly_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a valid cell key, add `obs_year` and set non-finite values to null."""
    label = F.col("period_label")
    has_codes = F.col("country_code").isNotNull() & F.col("indicator_code").isNotNull()
    return observations.filter(has_codes & is_year_label(label)).withColumns(
        {"obs_year": parse_year_label(label), "obs_value": finite_or_null("obs_value")}
    )


def get_current_cells(observations: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each cell with the `obs_id` and `obs_value` of its latest release, plus any additional aggregates.

    Ties on release time go to the highest `obs_id`, and a null value retracts earlier values. Using a max aggregate
    makes the result independent of arrival order and combines heavily revised cells before the shuffle. Spark uses
    sort-based aggregation for a struct max, which beats a hash aggregation that would need a 128-bit decimal key.
    """
    latest = F.max(F.struct(*RELEASE_ORDER)).alias("_latest")
    return (
        yearly_observations(observations)
        .groupBy(*CELL_KEYS)
        .agg(latest, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*CELL_KEYS, "_latest.obs_id", "_latest.obs_value", *aggregates)
    )


def drop_superseded(observations: DataFrame) -> DataFrame:
    """Deduplicate observations that differ only in their release, keeping the one `get_current_cells` would select."""
    group_columns = [name for name in observations.columns if name not in RELEASE_ORDER]
    latest = F.max(F.struct(*RELEASE_ORDER)).alias("_latest")
    cleaned = observations.withColumn("obs_value", finite_or_null("obs_value"))
    return (
        cleaned.groupBy(*group_columns).agg(latest).select(*group_columns, "_latest.*")
    )


def get_latest_versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest `version` for each key. Versions must be unique within a key."""
    return df.groupBy(*key).agg(
        *(F.max_by(name, VERSION).alias(name) for name in df.columns if name not in key)
    )
