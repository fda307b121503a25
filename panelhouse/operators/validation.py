"""Checks for constraints that Parquet cannot enforce: required fields, string lengths and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelhouse.functions.numbers import finite_or_null

# Maps each required field to its maximum length in characters, or None for no limit.
FieldLimits = Mapping[str, int | None]


def split_by_validity(
    df: DataFrame, max_lengths: FieldLimits
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows have a `faults` column listing every violated rule."""
    violations = []
    for name, max_length in max_lengths.items():
        violations.append(F.when(is_missing(df, name), f"{name} is missing"))
        if max_length is not None:
            violations.append(
                F.when(
                    _is_too_long(name, max_length),
                    f"{name} exceeds {max_length} characters",
                )
            )
    checked_df = df.withColumn("faults", F.concat_ws("; ", *violations))
    return checked_df.filter(F.col("faults") == "").drop("faults"), checked_df.filter(
        F.col("faults") != ""
    )


def violation_counts(df: DataFrame, max_lengths: FieldLimits) -> DataFrame:
    """Return one row per `field_name` with `n_checked`, `n_null` and `n_too_long`, computed in a single scan."""
    counts = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("n_checked"),
            F.count_if(is_missing(df, name)).alias("n_null"),
            F.count_if(_is_too_long(name, max_length)).alias("n_too_long"),
        )
        for name, max_length in max_lengths.items()
    )
    return df.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))


def find_orphan_keys(
    df: DataFrame, dimension_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the `key` values, including null, that have no match in the dimension, with aggregates over their rows."""
    return (
        df.groupBy(key)
        .agg(*aggregates)
        .join(dimension_df.select(key), key, "left_anti")
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a condition that is true where the field is null or a non-finite double."""
    is_double = isinstance(df.schema[name].dataType, DoubleType)
    return (finite_or_null(name) if is_double else F.col(name)).isNull()


def _is_too_long(name: str, max_length: int | None) -> Column:
    return F.lit(False) if max_length is None else F.length(name) > max_length
