"""Schemas of all inputs and warehouse tables, and field length constraints."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

SHEET_YEARS = range(1987, 2023)
SHEET_YEAR_COLUMNS = tuple(f"yr{year}" for year in SHEET_YEARS)
AUDIT_COUNT_COLUMNS = ("rows_read", "rows_inserted", "rows_updated", "rows_deleted")


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "observations": schema(
        obs_id=BIGINT,
        country_code=STRING,
        indicator_code=STRING,
        period_label=STRING,
        obs_value=DOUBLE,
        released_at=TIMESTAMP_NTZ,
        footnote=STRING,
    ),
    "country_catalog": schema(
        country_code=STRING,
        full_name=STRING,
        region_code=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        capital=STRING,
        continent=STRING,
    ),
    "indicator_catalog": schema(
        indicator_code=STRING,
        description=STRING,
        topics=ArrayType(schema(topic_id=STRING, topic_name=STRING)),
    ),
    "run_parameters": schema(
        line_id=BIGINT, list_name=STRING, entry=STRING, detail=STRING
    ),
    "year_sheets": schema(
        sheet_name=STRING,
        country_name=STRING,
        country_code=STRING,
        series_name=STRING,
        series_code=STRING,
        **dict.fromkeys(SHEET_YEAR_COLUMNS, STRING),
    ),
}

TABLE_SCHEMAS = {
    "run_parameters": INPUT_SCHEMAS["run_parameters"],
    "dim_continent": schema(
        continent_no=BIGINT, continent_es=STRING, continent_en=STRING
    ),
    "dim_class": schema(class_id=BIGINT, class_code=BIGINT, description=STRING),
    "dim_country": schema(
        country_id=BIGINT,
        continent_no=BIGINT,
        class_id=BIGINT,
        country_code=STRING,
        country_name=STRING,
        capital=STRING,
        region_code=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "dim_category": schema(category_id=BIGINT, category_name=STRING, topic_no=BIGINT),
    "dim_indicator": schema(
        indicator_id=BIGINT, indicator_code=STRING, description=STRING
    ),
    "indicator_category": schema(indicator_id=BIGINT, category_id=BIGINT),
    "indicator_facts": schema(
        fact_id=BIGINT,
        country_id=BIGINT,
        indicator_id=BIGINT,
        obs_year=BIGINT,
        obs_value=DOUBLE,
    ),
    "country_segments": schema(
        country_id=BIGINT, class_before=BIGINT, cluster_no=INT, is_selected=BOOLEAN
    ),
    "segment_envelope": schema(
        feature=STRING, indicator_id=BIGINT, min_value=DOUBLE, max_value=DOUBLE
    ),
    "audit_log": schema(
        audit_id=BIGINT,
        run_no=BIGINT,
        env_name=STRING,
        step_name=STRING,
        target_table=STRING,
        **dict.fromkeys(AUDIT_COUNT_COLUMNS, BIGINT),
        logged_at=TIMESTAMP_NTZ,
    ),
}

# Datasets a load reads from the source directory: raw inputs and optional seed tables from earlier runs.
LOAD_INPUTS = ("observations", "run_parameters", "country_catalog", "indicator_catalog")
SEED_TABLES = (
    "dim_country",
    "dim_indicator",
    "dim_category",
    "indicator_category",
    "dim_class",
    "indicator_facts",
    "audit_log",
)
SOURCE_DATASETS = (*LOAD_INPUTS, *SEED_TABLES)

# Lookup tables for facts and countries. Their size does not grow with either.
LOOKUP_TABLES = ("dim_class", "dim_indicator", "dim_category", "indicator_category")

# Primary keys of the tables that receive row-level upserts.
TABLE_KEYS = {"indicator_facts": ("fact_id",)}
# Clustering columns of the large tables, chosen to match the filters used by reports.
CLUSTER_COLUMNS = {"indicator_facts": ("indicator_id", "obs_year")}

# Required fields, mapped to their maximum length in characters (None for non-string fields).
COUNTRY_MAX_LENGTHS = {
    "country_name": 30,
    "capital": 50,
    "region_code": 3,
    "latitude": None,
    "longitude": None,
}
INDICATOR_MAX_LENGTHS = {"indicator_code": 30, "description": 200}
TOPIC_MAX_LENGTHS = {"topic_name": 60}
CLASS_MAX_LENGTHS = {"class_code": None, "description": 50}
