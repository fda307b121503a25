"""Join the prepared spreadsheet tables on their common country-years."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators.correlation import target_correlations
from panelhouse.plans.sheets.prepared import (
    ALL_RECIPES,
    COUNTRY_YEAR_KEYS,
    ECONOMY_AND_POPULATION,
    LIFE,
    Recipe,
    build_country_year_table,
    get_measure_columns,
    write_prepared_files,
)
from panelhouse.sources.warehouse import Warehouse


def merge_prepared_sheets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Prepare all five spreadsheets and inner join the output files on country and year."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    write_prepared_files(warehouse, ALL_RECIPES)
    return join_prepared_files(warehouse, ALL_RECIPES)


def merged_sheets_to_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the merged economic and population measures as one record per country, year and measure.

    Returns the data read back from the output file. Records with null values are retained.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return write_merged_records(
        warehouse, _common_country_years(warehouse, ECONOMY_AND_POPULATION)
    )


def life_correlations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate the year and each merged measure with the three life expectancy measures, across country-years."""
    return correlate_with_life_expectancy(
        _common_country_years(Warehouse(spark, source_dir, warehouse_dir), ALL_RECIPES)
    )


def merged_country_means(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int = 2015,
    last_year: int = 2021,
) -> DataFrame:
    """Average each merged measure per country from `first_year` to `last_year` inclusive, ignoring nulls."""
    mean_exprs = (
        F.avg(measure).alias(measure) for measure in get_measure_columns(ALL_RECIPES)
    )
    return (
        _common_country_years(Warehouse(spark, source_dir, warehouse_dir), ALL_RECIPES)
        .filter(F.col("obs_year").between(first_year, last_year))
        .groupBy("country_code")
        .agg(F.count("*").alias("n_years"), *mean_exprs)
    )


def merged_year_coverage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count countries per year in each prepared table and the merged table, to show which sheet limits coverage."""
    sheet_count_exprs = (
        F.count_if(recipe.has_value()).alias(f"n_{recipe.sheet}")
        for recipe in ALL_RECIPES
    )
    return (
        build_country_year_table(
            Warehouse(spark, source_dir, warehouse_dir), ALL_RECIPES
        )
        .groupBy("obs_year")
        .agg(
            *sheet_count_exprs,
            F.count_if(_has_value_in_all(ALL_RECIPES)).alias("n_merged"),
        )
    )


def join_prepared_files(warehouse: Warehouse, recipes: Sequence[Recipe]) -> DataFrame:
    """Read each recipe's prepared file and inner join the measures on country and year."""
    prepared_dfs = (
        recipe.file(warehouse).read(recipe.schema).drop("continent")
        for recipe in recipes
    )
    return reduce(lambda acc, df: acc.join(df, list(COUNTRY_YEAR_KEYS)), prepared_dfs)


def write_merged_records(warehouse: Warehouse, merged_df: DataFrame) -> DataFrame:
    """Unpivot and write the economic and population measures, and return the data read back from the file."""
    records_df = merged_df.unpivot(
        list(COUNTRY_YEAR_KEYS),
        get_measure_columns(ECONOMY_AND_POPULATION),
        "measure",
        "obs_value",
    )
    return warehouse.file("merged_records").round_trip(records_df)


def correlate_with_life_expectancy(merged_df: DataFrame) -> DataFrame:
    """Correlate the year and each measure of the merged table with its life expectancy columns."""
    return target_correlations(
        merged_df, ["obs_year", *get_measure_columns(ALL_RECIPES)], list(LIFE.measures)
    )


def _common_country_years(warehouse: Warehouse, recipes: Sequence[Recipe]) -> DataFrame:
    """Return the equivalent of inner joining the prepared files, without intermediate files or joins."""
    return build_country_year_table(warehouse, recipes).filter(
        _has_value_in_all(recipes)
    )


def _has_value_in_all(recipes: Sequence[Recipe]) -> Column:
    return reduce(and_, (recipe.has_value() for recipe in recipes))
