"""Mean imputation and analysis of the education, life expectancy, health and inflation spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.text import map_lookup
from panelhouse.operators.correlation import correlation_matrix
from panelhouse.operators.distributions import box_stats, describe
from panelhouse.operators.imputation import series_means
from panelhouse.operators.joins import RowFilter, join_lookup, repartition_by_key
from panelhouse.plans.sheets.insights import top_countries
from panelhouse.plans.sheets.records import (
    SHEET_SERIES_KEYS,
    read_series_rows,
    explode_year_records,
)
from panelhouse.scratch import checkpoint
from panelhouse.sources.schemas import SHEET_YEARS
from panelhouse.sources.warehouse import Warehouse

# Maps each topic sheet to the number of top-ranked countries shown in its reports.
TOP_N_BY_TOPIC = {"education": 5, "life": 7, "health": 10, "inflation": 5}

# All-null series are filled with 0 in these sheets and remain null in the others.
ZERO_FILLED_TOPICS = ("education", "inflation")

TOPIC_INDICATOR_KEYS = ("sheet_name", "series_code")


def stack_topic_sheets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the topic sheets and write them as one long-format table, sorted by country.

    `fill_kind` records the imputation method: `none` for a reported value, `mean` for the series
    mean, and `zero` or `missing` if the entire series is null.
    """
    return write_stacked_topics(Warehouse(spark, source_dir, warehouse_dir))


def top_countries_per_indicator(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top countries for each topic indicator, ranked by their mean over all years."""
    means_df = _topic_means(Warehouse(spark, source_dir, warehouse_dir))
    ranked_df = top_countries(
        means_df, TOPIC_INDICATOR_KEYS, max(TOP_N_BY_TOPIC.values())
    )
    return ranked_df.filter(
        F.col("rank_no") <= map_lookup(F.col("sheet_name"), TOP_N_BY_TOPIC)
    )


def topic_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each topic indicator across all countries and years, after imputation."""
    return describe(
        topic_records(Warehouse(spark, source_dir, warehouse_dir)),
        TOPIC_INDICATOR_KEYS,
        "obs_value",
    )


def topic_box_stats(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for each topic indicator, after imputation."""
    return box_stats(
        topic_records(Warehouse(spark, source_dir, warehouse_dir)),
        TOPIC_INDICATOR_KEYS,
        "obs_value",
    )


def topic_correlation_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate education, life expectancy, health spending and inflation across countries.

    Each country is represented by its mean over all years. Indicators are named `<sheet>/<series code>`.
    """
    return correlate_topics(_topic_means(Warehouse(spark, source_dir, warehouse_dir)))


def write_stacked_topics(warehouse: Warehouse) -> DataFrame:
    """Write the imputed records of all topic sheets, and return the data read back from the file."""
    # Sort before exploding each row into 36 records: the order is preserved and far less data is shuffled.
    sorted_df = _with_series_means(_topic_rows(warehouse)).orderBy(
        "country_code", *TOPIC_INDICATOR_KEYS, "row_id"
    )
    return warehouse.file("stacked_topics").round_trip(_impute_records(sorted_df))


def topic_records(
    warehouse: Warehouse, row_filter: RowFilter = lambda df: df
) -> DataFrame:
    """Return one imputed record per row and year for the series passing `row_filter`, in bounded-size partitions."""
    series_df = _with_series_means(row_filter(_topic_rows(warehouse)))
    return _impute_records(
        repartition_by_key(series_df, *SHEET_SERIES_KEYS, fan_out=len(SHEET_YEARS))
    )


def correlate_topics(means_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the topic indicators from each series' `mean_value`."""
    indicators_df = means_df.withColumn(
        "indicator", F.concat_ws("/", *TOPIC_INDICATOR_KEYS)
    )
    matrix_df = correlation_matrix(
        indicators_df, "country_code", "indicator", "mean_value"
    )
    return matrix_df.toDF("indicator_a", "indicator_b", "n_countries", "pearson_r")


def _topic_means(warehouse: Warehouse) -> DataFrame:
    """Return each series' post-imputation `mean_value`. Mean imputation leaves it unchanged, so is skipped."""
    means_df = series_means(_topic_rows(warehouse), SHEET_SERIES_KEYS)
    return means_df.withColumn(
        "mean_value", F.coalesce("mean_value", _empty_series_default())
    )


def _topic_rows(warehouse: Warehouse) -> DataFrame:
    is_topic = (
        F.col("sheet_name").isin(*TOP_N_BY_TOPIC) & F.col("series_code").isNotNull()
    )
    return (
        read_series_rows(warehouse).filter(is_topic).select(*SHEET_SERIES_KEYS, "cells")
    )


def _with_series_means(df: DataFrame) -> DataFrame:
    # row_id distinguishes duplicate rows so that joins and sorts can distribute them across tasks.
    df = checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))
    return join_lookup(df, series_means(df, SHEET_SERIES_KEYS), SHEET_SERIES_KEYS)


def _impute_records(df: DataFrame) -> DataFrame:
    value = F.col("obs_value")
    mean = F.col("mean_value")
    default = _empty_series_default()
    fill_kind = (
        F.when(value.isNotNull(), "none")
        .when(mean.isNotNull(), "mean")
        .when(default.isNotNull(), "zero")
        .otherwise("missing")
    )
    return explode_year_records(df, *SHEET_SERIES_KEYS, "mean_value").select(
        *SHEET_SERIES_KEYS,
        "obs_year",
        F.coalesce(value, mean, default).alias("obs_value"),
        fill_kind.alias("fill_kind"),
    )


def _empty_series_default() -> Column:
    return F.when(F.col("sheet_name").isin(*ZERO_FILLED_TOPICS), 0.0)
