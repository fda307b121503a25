"""Data profiling and data quality reports for the spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.continents import NO_CONTINENT
from panelhouse.operators.distributions import STATISTICS, describe
from panelhouse.operators.duplicates import get_duplicate_rows
from panelhouse.plans.load.parameters import read_list_lines
from panelhouse.plans.sheets.prepared import catalog_continents
from panelhouse.plans.sheets.records import (
    LABEL_COLUMNS,
    SHEET_SERIES_KEYS,
    read_country_rows,
    read_series_rows,
    year_values_array,
    explode_year_records,
)
from panelhouse.scratch import checkpoint
from panelhouse.sources.schemas import SHEET_YEAR_COLUMNS, SHEET_YEARS
from panelhouse.sources.warehouse import Warehouse

REPORT_DECIMALS = 2


def sheet_country_names(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the countries in the spreadsheets with their display name, continent and row count.

    The last matching entry in the `aliases` list sets the display name; aliases are not resolved recursively.
    The continent is joined on country code, so aliasing does not affect it.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    aliases_df = (
        read_list_lines(warehouse, "aliases")
        .filter(F.col("detail").isNotNull())
        .groupBy(F.col("entry").alias("country_name"))
        .agg(F.max_by("detail", "line_id").alias("alias"))
    )
    return (
        read_country_rows(warehouse)
        .filter(F.col("country_name").isNotNull())
        .groupBy("country_code", "country_name")
        .agg(F.count("*").alias("n_rows"))
        .join(aliases_df, "country_name", "left")
        .join(catalog_continents(warehouse), "country_code", "left")
        .select(
            "country_code",
            "country_name",
            F.coalesce("alias", "country_name").alias("display_name"),
            F.coalesce("continent", F.lit(NO_CONTINENT)).alias("continent"),
            "n_rows",
        )
    )


def sheet_duplicate_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List duplicate spreadsheet rows, excluding first occurrences. All columns are compared as raw text."""
    return get_duplicate_rows(
        read_country_rows(Warehouse(spark, source_dir, warehouse_dir))
    )


def sheet_null_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the valid, null and unparseable values in each column of each spreadsheet.

    Blank and comment rows are included. Only year columns can contain unparseable values.
    """
    columns = [*LABEL_COLUMNS, *SHEET_YEAR_COLUMNS]
    is_label = F.col("position") < len(LABEL_COLUMNS)
    parsed_value = F.get("numbers", F.col("position") - len(LABEL_COLUMNS))
    n_valid = F.when(is_label, F.col("n_filled")).otherwise(F.col("n_numbers"))
    return (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("year_sheets")
        .withColumn("numbers", year_values_array())
        .select(
            "sheet_name",
            "numbers",
            F.posexplode(F.array(*columns)).alias("position", "text"),
        )
        .groupBy("sheet_name", "position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("text").alias("n_filled"),
            F.count(parsed_value).alias("n_numbers"),
        )
        .select(
            "sheet_name",
            F.lit(columns)[F.col("position")].alias("column_name"),
            F.when(is_label, "text").otherwise("number").alias("column_kind"),
            n_valid.alias("n_valid"),
            (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
            (F.col("n_filled") - n_valid).alias("n_unreadable"),
        )
    )


def sheet_missing_by_series(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the missing cells, incomplete rows and empty rows for each spreadsheet indicator."""
    n_missing = F.col("n_missing")
    return (
        read_series_rows(Warehouse(spark, source_dir, warehouse_dir))
        .filter(F.col("series_code").isNotNull())
        .withColumn("n_missing", len(SHEET_YEARS) - F.size(F.array_compact("cells")))
        .groupBy("sheet_name", "series_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("country_code").alias("n_countries"),
            F.sum(n_missing).alias("n_missing_cells"),
            F.count_if(n_missing > 0).alias("n_incomplete_rows"),
            F.count_if(n_missing == len(SHEET_YEARS)).alias("n_empty_rows"),
        )
    )


def sheet_incomplete_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the spreadsheet rows with missing values, along with the years that are missing."""
    missing_years = F.transform(
        "cells",
        lambda cell, position: F.when(cell.isNull(), position + SHEET_YEARS.start),
    )
    return (
        read_series_rows(Warehouse(spark, source_dir, warehouse_dir))
        .withColumn("years", F.array_compact(missing_years))
        # Filter via explode: Spark would push a plain filter below the parsing step and parse every cell twice.
        .withColumn("years", F.explode(F.when(F.size("years") > 0, F.array("years"))))
        .select(
            *SHEET_SERIES_KEYS,
            F.size("years").cast("bigint").alias("n_missing"),
            F.array_join(F.col("years").cast("array<string>"), ",").alias(
                "missing_years"
            ),
        )
    )


def sheet_year_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics per spreadsheet indicator and year: count, mean, spread and exact quartiles.

    Also writes a report file with the statistics rounded half-to-even to two decimal places.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    indicator_keys = ["sheet_name", "series_code"]
    series_df = (
        read_series_rows(warehouse)
        .filter(F.col("series_code").isNotNull())
        .select(*indicator_keys, "cells")
    )
    records_df = explode_year_records(checkpoint(series_df), *indicator_keys)
    summary_df = checkpoint(
        describe(records_df, [*indicator_keys, "obs_year"], "obs_value").drop("n_null")
    )
    report_df = summary_df.withColumns(
        {name: F.bround(name, REPORT_DECIMALS) for name in STATISTICS}
    )
    warehouse.file("sheet_year_summary").write(report_df)
    return summary_df
