"""Transform the economic, population and life expectancy spreadsheets into country-year tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelhouse.concurrency import run_concurrently
from panelhouse.functions.periods import INCOMPLETE_YEAR
from panelhouse.functions.text import map_lookup
from panelhouse.operators.imputation import interpolate_single_gaps
from panelhouse.operators.joins import RowFilter
from panelhouse.plans.sheets.records import read_series_rows, explode_year_records
from panelhouse.scratch import checkpoint
from panelhouse.sources.csv_files import CsvFile
from panelhouse.sources.schemas import BIGINT, DOUBLE, SHEET_YEARS, STRING, schema
from panelhouse.sources.warehouse import Warehouse

COUNTRY_YEAR_KEYS = ("country_code", "obs_year")


@dataclass(frozen=True)
class Recipe:
    """Configuration for transforming one sheet into a country-year table."""

    sheet: str
    # Maps each output measure column to its source series code.
    measures: Mapping[str, str]
    # Drop rows with a null label or a null value in any year.
    complete_rows_only: bool = False
    # Interpolate single-year gaps in a row with the mean of the adjacent years.
    bridges_gaps: bool = False
    # Fill a null measure with 0 if another measure from the sheet is non-null for that country-year.
    fills_with_zero: bool = False
    last_year: int = SHEET_YEARS[-1]
    has_continent: bool = True

    @property
    def schema(self) -> StructType:
        continent_field = {"continent": STRING} if self.has_continent else {}
        return schema(
            country_code=STRING,
            obs_year=BIGINT,
            **continent_field,
            **dict.fromkeys(self.measures, DOUBLE),
        )

    def only(self, measure_names: Sequence[str]) -> "Recipe":
        """Return the recipe pruned to the series that the given measures depend on."""
        if self.fills_with_zero:
            return self
        return replace(
            self,
            measures={
                name: code
                for name, code in self.measures.items()
                if name in measure_names
            },
        )

    def has_value(self) -> Column:
        """Return a predicate that is true when at least one of this sheet's measures is non-null."""
        return F.coalesce(*self.measures).isNotNull()

    def file(self, warehouse: Warehouse) -> CsvFile:
        return warehouse.file(f"prepared_{self.sheet}")


GDP = Recipe(
    "gdp", {"gdp_pc": "GDP.PC", "gdp_growth": "GDP.GROWTH"}, complete_rows_only=True
)
GROWTH = Recipe(
    "growth",
    {
        "pop_growth": "POP.GROWTH",
        "urban_growth": "URBAN.GROWTH",
        "rural_growth": "RURAL.GROWTH",
    },
    bridges_gaps=True,
    fills_with_zero=True,
)
AGE = Recipe(
    "age",
    {"pop_child": "POP.CHILD", "pop_adult": "POP.ADULT", "pop_senior": "POP.SENIOR"},
)
ZONE = Recipe(
    "zone",
    {"pop_total": "POP.TOTAL", "pop_urban": "POP.URBAN", "pop_rural": "POP.RURAL"},
)
LIFE = Recipe(
    "life",
    {
        "life_total": "LIFE.TOTAL",
        "life_female": "LIFE.FEMALE",
        "life_male": "LIFE.MALE",
    },
    last_year=INCOMPLETE_YEAR - 1,
    has_continent=False,
)
ECONOMY_AND_POPULATION = (GDP, GROWTH, AGE, ZONE)
ALL_RECIPES = (*ECONOMY_AND_POPULATION, LIFE)


def prepare_gdp_sheet(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write GDP per capita and GDP growth per country and year, using only complete series."""
    return write_prepared_files(Warehouse(spark, source_dir, warehouse_dir), [GDP])


def prepare_growth_sheet(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write population growth per country and year, interpolating single-year gaps and filling other nulls with 0."""
    return write_prepared_files(Warehouse(spark, source_dir, warehouse_dir), [GROWTH])


def prepare_population_sheets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write population by age and by zone per country and year, and return both in one wide table."""
    return write_prepared_files(
        Warehouse(spark, source_dir, warehouse_dir), [AGE, ZONE]
    )


def prepare_life_sheet(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write life expectancy per country and year, excluding the incomplete final year."""
    return write_prepared_files(Warehouse(spark, source_dir, warehouse_dir), [LIFE])


def get_measure_columns(recipes: Sequence[Recipe]) -> list[str]:
    """Return the measure column names of all the recipes, in order."""
    return [measure for recipe in recipes for measure in recipe.measures]


def build_country_year_table(
    warehouse: Warehouse,
    recipes: Sequence[Recipe],
    row_filter: RowFilter = lambda df: df,
) -> DataFrame:
    """Pivot the recipes' measures into one row per country-year with data, using one scan and one shuffle.

    Duplicate series are averaged. `row_filter` may exclude entire countries.
    """
    sheet = F.col("sheet_name")
    measure = F.col("measure")
    last_year = map_lookup(
        sheet, {recipe.sheet: recipe.last_year for recipe in recipes}
    )
    series_df = row_filter(_recipe_rows(warehouse, recipes)).withColumn(
        "last_year", last_year
    )
    means_df = (
        explode_year_records(series_df, "country_code", "measure", "last_year")
        .filter(
            F.col("obs_value").isNotNull() & (F.col("obs_year") <= F.col("last_year"))
        )
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(
            *(
                F.avg(F.when(measure == name, F.col("obs_value"))).alias(name)
                for name in get_measure_columns(recipes)
            )
        )
    )
    for recipe in recipes:
        if recipe.fills_with_zero:
            fill_value = F.when(recipe.has_value(), 0.0)
            means_df = means_df.withColumns(
                {name: F.coalesce(name, fill_value) for name in recipe.measures}
            )
    return means_df


def with_continent(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Left join the catalog's continent onto a country-year table, placing it after the key columns."""
    joined_df = df.join(catalog_continents(warehouse), "country_code", "left")
    return joined_df.select(
        *COUNTRY_YEAR_KEYS, "continent", *df.columns[len(COUNTRY_YEAR_KEYS) :]
    )


def catalog_continents(warehouse: Warehouse) -> DataFrame:
    """Return the geocoded continent for each country code in the catalog."""
    return (
        warehouse.read("country_catalog").select("country_code", "continent").distinct()
    )


def write_prepared_files(warehouse: Warehouse, recipes: Sequence[Recipe]) -> DataFrame:
    """Write one prepared file per recipe and return the combined country-year table."""
    country_year_df = build_country_year_table(warehouse, recipes)
    if any(recipe.has_continent for recipe in recipes):
        country_year_df = with_continent(warehouse, country_year_df)
    country_year_df = checkpoint(country_year_df)

    def write_file(recipe: Recipe) -> None:
        recipe.file(warehouse).write(
            country_year_df.filter(recipe.has_value()).select(*recipe.schema.names)
        )

    run_concurrently(warehouse.spark, write_file, recipes)
    return country_year_df


def _recipe_rows(warehouse: Warehouse, recipes: Sequence[Recipe]) -> DataFrame:
    """Return the sheet rows that map to a `measure`, with each recipe's row-level cleaning rules applied."""
    sheet, cells = F.col("sheet_name"), F.col("cells")

    def lookup_measure(recipe: Recipe) -> Column:
        measure_by_code = {code: name for name, code in recipe.measures.items()}
        return F.when(
            sheet == recipe.sheet, map_lookup(F.col("series_code"), measure_by_code)
        )

    has_labels = F.col("country_name").isNotNull() & F.col("series_name").isNotNull()
    is_complete = has_labels & F.forall(cells, lambda cell: cell.isNotNull())
    requires_complete = sheet.isin(
        *(recipe.sheet for recipe in recipes if recipe.complete_rows_only)
    )
    should_interpolate = sheet.isin(
        *(recipe.sheet for recipe in recipes if recipe.bridges_gaps)
    )
    cleaned_cells = (
        F.when(requires_complete & ~is_complete, None)
        .when(should_interpolate, interpolate_single_gaps(cells))
        .otherwise(cells)
    )
    return (
        read_series_rows(warehouse)
        .filter(sheet.isin(*(recipe.sheet for recipe in recipes)))
        .withColumns(
            {
                "measure": F.coalesce(*map(lookup_measure, recipes)),
                "cells": cleaned_cells,
            }
        )
        .filter(F.col("measure").isNotNull())
    )
