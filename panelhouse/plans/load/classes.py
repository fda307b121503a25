"""Load the dimension of profitability classes used to label countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import parse_digits
from panelhouse.operators.joins import find_ids
from panelhouse.operators.merge import upsert
from panelhouse.plans.load.parameters import read_list_lines
from panelhouse.plans.steps import (
    StepResult,
    load_step,
    quarantine_invalid_rows,
    write_merged,
)
from panelhouse.sources.schemas import CLASS_MAX_LENGTHS
from panelhouse.sources.warehouse import Warehouse

# Descriptions of the two classes that the jobs assign automatically.
UNASSIGNED_CLASS = "No Imputado"
PROFITABLE_CLASS = "Rentable"

MAX_CODE_DIGITS = 18


def load_classes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the `classes` list into `dim_class` and return every class with its `change_type`.

    For each code, the last valid line supplies the description and the first determines the order of new ids.
    Lines with a missing or non-numeric code, or a missing or overlong description, are quarantined.
    """
    return merge_classes.run(Warehouse(spark, source_dir, warehouse_dir))


@load_step("load_classes", "dim_class", reads=["run_parameters"])
def merge_classes(warehouse: Warehouse) -> StepResult:
    lines_df = (
        read_list_lines(warehouse, "classes")
        .groupBy("entry", F.col("detail").alias("description"))
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .withColumn("class_code", parse_digits(F.col("entry"), MAX_CODE_DIGITS))
    )
    reason = (
        F.when(F.col("class_code").isNull(), "bad_code")
        .when(F.col("description").isNull(), "missing_description")
        .otherwise("description_too_long")
    )
    valid_df, n_read = quarantine_invalid_rows(
        warehouse, "classes", lines_df, CLASS_MAX_LENGTHS, reason
    )
    incoming_df = valid_df.groupBy("class_code").agg(
        F.max_by("description", "last_line_id").alias("description"),
        F.min("first_line_id").alias("first_line_id"),
    )
    table = warehouse.table("dim_class")
    merge_result = upsert(
        table.read(),
        incoming_df,
        key=["class_code"],
        id_column="class_id",
        order=["first_line_id"],
        update=["description"],
    )
    return write_merged(table, merge_result, n_read)


def find_class_id(warehouse: Warehouse, description: str) -> int | None:
    """Return the lowest class id with the given description, or None if there is no match."""
    return find_ids(
        warehouse.read("dim_class"), "description", "class_id", [description]
    ).get(description)
