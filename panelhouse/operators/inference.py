"""Schema inference over all rows of string columns, and profiling of typed columns.

Spark's built-in inference would parse `NaN`, `7.5f` and `1e999` as numbers. Columns are referenced by position, so
any column name is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_finite

INTEGER, FLOAT, TEXT = "integer", "float", "text"
# Maps each inferred type to its Spark type, ordered from narrowest to widest.
SPARK_TYPES = {INTEGER: "bigint", FLOAT: "double", TEXT: "string"}


def infer_types(raw_df: DataFrame) -> list[str]:
    """Infer the narrowest type that fits all non-null values of each column, ignoring leading and trailing spaces.

    An `integer` is optionally signed ASCII digits that fit in 64 bits, and a `float` is any finite decimal. A column
    with no values is `text`. Each task shuffles only one number per column.
    """
    type_names = list(SPARK_TYPES)
    field = F.col("field")
    type_rank = (
        F.when(
            field.rlike(INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(),
            type_names.index(INTEGER),
        )
        .when(
            field.rlike(DECIMAL_PATTERN) & is_finite(field.try_cast("double")),
            type_names.index(FLOAT),
        )
        .otherwise(type_names.index(TEXT))
    )
    exploded_df = (
        _with_positional_names(raw_df)
        .select(F.posexplode(F.array("*")).alias("position", "field"))
        .filter(field.isNotNull())
    )
    max_ranks = dict(exploded_df.groupBy("position").agg(F.max(type_rank)).collect())
    return [
        type_names[max_ranks[position]] if position in max_ranks else TEXT
        for position in range(len(raw_df.columns))
    ]


def cast_to_inferred_types(raw_df: DataFrame, type_names: Sequence[str]) -> DataFrame:
    """Cast each column to its inferred type."""
    cast_exprs = (
        f"CAST(_{position} AS {SPARK_TYPES[type_name]})"
        for position, type_name in enumerate(type_names)
    )
    return _with_positional_names(raw_df).selectExpr(*cast_exprs).toDF(*raw_df.columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, keyed by its zero-based `position`.

    Each row has `n_values`, `n_null`, and `mean_value` for a numeric column or `n_chars` for a string column.
    An empty input produces no rows.
    """

    def build_metrics_struct(position: int, dtype: str) -> Column:
        column = F.col(f"_{position}")
        number, length = (
            (F.lit(None), F.length(column))
            if dtype == "string"
            else (column, F.lit(None))
        )
        return F.struct(
            number.cast("double").alias("number"), length.cast("bigint").alias("length")
        )

    metrics = F.array(
        *(
            build_metrics_struct(position, dtype)
            for position, (_, dtype) in enumerate(df.dtypes)
        )
    )
    n_values = F.count("cell.number") + F.count("cell.length")
    return (
        _with_positional_names(df)
        .select(F.posexplode(metrics).alias("position", "cell"))
        .groupBy("position")
        .agg(
            n_values.alias("n_values"),
            (F.count("*") - n_values).alias("n_null"),
            F.avg("cell.number").alias("mean_value"),
            F.sum("cell.length").alias("n_chars"),
        )
    )


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))
