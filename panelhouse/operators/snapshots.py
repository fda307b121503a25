"""Change detection between consecutive dated snapshots of a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.text import map_lookup
from panelhouse.operators.joins import repartition_by_key

SNAPSHOT_DATE = "snapshot_date"
ADDED, REVISED, LOST = "added", "revised", "lost"


def compare_snapshots(
    history_df: DataFrame, key: Sequence[str], value: str, dates: Sequence[date]
) -> DataFrame:
    """Compare each key's value in every snapshot in `dates` with its value in the previous snapshot.

    `dates` must be ascending and `key` must be unique within a snapshot. Returns `snapshot_date`, the key, `value`,
    `previous_value`, `is_present` (whether the key exists on that date) and `change` (`added`, `revised`, `lost` or
    null). A missing key is treated as null, so a removed key that had a value still gets a row. All dates share one
    shuffle on the first key column, which keeps adjacent stored rows together so that they compress well.
    """
    date_col = F.col(SNAPSHOT_DATE)
    value_col = F.col(value)
    next_date = map_lookup(date_col, dict(zip(dates, dates[1:]))).cast("date")
    comparison_date = F.explode(
        F.array(date_col, F.when(value_col.isNotNull(), next_date))
    ).alias("_seen_on")
    snapshots_df = repartition_by_key(
        history_df.filter(date_col.isin(*dates)).select(date_col, *key, value),
        key[0],
        fan_out=2,
    )
    exploded_df = snapshots_df.select("*", comparison_date).dropna(subset=["_seen_on"])
    is_current = F.col("_seen_on") == date_col
    compared_df = exploded_df.groupBy(F.col("_seen_on").alias(SNAPSHOT_DATE), *key).agg(
        F.max(F.when(is_current, value_col)).alias(value),
        F.max(F.when(~is_current, value_col)).alias("previous_value"),
        F.bool_or(is_current).alias("is_present"),
    )
    previous_value = F.col("previous_value")
    change = (
        F.when(previous_value.isNull(), ADDED)
        .when(value_col.isNull(), LOST)
        .otherwise(REVISED)
    )
    return compared_df.withColumn(
        "change", F.when(~value_col.eqNullSafe(previous_value), change)
    )
