"""Read spreadsheet rows and parse their year columns into numeric values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import parse_decimals
from panelhouse.sources.schemas import SHEET_YEAR_COLUMNS, SHEET_YEARS
from panelhouse.sources.warehouse import Warehouse

SHEET_SERIES_KEYS = ("sheet_name", "country_code", "series_code")
LABEL_COLUMNS = ("country_name", "country_code", "series_name", "series_code")


def sheet_to_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all spreadsheets into one typed record per row and year. Unparseable cells become null."""
    return explode_year_records(
        read_series_rows(Warehouse(spark, source_dir, warehouse_dir)),
        *SHEET_SERIES_KEYS
    )


def read_country_rows(warehouse: Warehouse) -> DataFrame:
    """Read the sheet rows that have a country code, which excludes blank and comment rows."""
    return warehouse.read("year_sheets").filter(F.col("country_code").isNotNull())


def read_series_rows(warehouse: Warehouse) -> DataFrame:
    """Read the country rows with their labels and a `cells` array holding one nullable number per year."""
    return read_country_rows(warehouse).select(
        "sheet_name", *LABEL_COLUMNS, year_values_array().alias("cells")
    )


def year_values_array() -> Column:
    """Parse the year columns of a sheet row into a numeric array."""
    return parse_decimals(F.array(*SHEET_YEAR_COLUMNS))


def explode_year_records(df: DataFrame, *id_columns: str) -> DataFrame:
    """Explode each row's `cells` into one record per year with `id_columns`, `obs_year` and `obs_value`."""
    # posexplode_outer stops Spark from inferring a non-empty filter that would parse the cells twice.
    exploded_df = df.select(
        *id_columns, F.posexplode_outer("cells").alias("position", "obs_value")
    )
    year = F.col("position").cast("bigint") + SHEET_YEARS.start
    return exploded_df.select(*id_columns, year.alias("obs_year"), "obs_value")
