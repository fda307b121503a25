"""Jobs that set and reset the profitable label in the country dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import InputError, MissingInputError
from panelhouse.operators.joins import join_lookup
from panelhouse.plans.load.classes import PROFITABLE_CLASS, find_class_id
from panelhouse.plans.load.parameters import read_list_lines, read_listed_codes
from panelhouse.plans.segments.publish import SELECTED_FILE
from panelhouse.plans.steps import StepResult, step
from panelhouse.scratch import checkpoint, run_with_metrics
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.warehouse import Warehouse

# A reset changes `class_id` from PROFITABLE_ID to UNASSIGNED_ID.
PROFITABLE_ID, UNASSIGNED_ID = 3, 1

# Some tools store nullable integer columns as floats, so the id 7 may be saved as `7.0`.
_SAVED_ID_PATTERN = r"^ *([+-]?[0-9]+)(?:\.0*)? *\z"


def label_profitable_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Label every country whose name is in the `selected` list as profitable, even if several share a name.

    Returns all countries with their previous and new class. Existing labels are never reset.
    """
    labelled = label_listed_countries.run(Warehouse(spark, source_dir, warehouse_dir))
    return labelled.select(
        "country_id", "country_name", "class_before", "class_id", "is_matched"
    )


def label_from_selection(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    reset: bool = False,
) -> DataFrame:
    """Label the countries in the published selection file as profitable, including any manual edits.

    Rows with a `country_id` match by id; rows without one match every country with that name. The file may be
    saved from any editor, and a line containing only a name is also accepted. Existing labels are cleared only
    if `reset` is true. The file must exist and is not modified.
    """
    labelled = label_published_selection.using(reset=reset).run(
        Warehouse(spark, source_dir, warehouse_dir)
    )
    return labelled.select(
        "country_id", "country_name", "class_before", "class_id", "is_matched"
    )


def reset_profitable_labels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    profitable_id: int = PROFITABLE_ID,
    unassigned_id: int = UNASSIGNED_ID,
) -> DataFrame:
    """Reset all profitable countries to unassigned, in preparation for a new segmentation."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require("dim_country")
    table = warehouse.table("dim_country")
    countries = (
        table.read()
        .withColumn("was_reset", F.col("class_id") == profitable_id)
        .withColumn(
            "class_id",
            F.when(F.col("was_reset"), unassigned_id).otherwise(F.col("class_id")),
        )
    )
    table.replace(countries)
    return countries.select("country_id", "country_code", "class_id", "was_reset")


@step("label_countries", "dim_country", reads=["run_parameters", "dim_class"])
def label_listed_countries(warehouse: Warehouse) -> StepResult:
    names = read_listed_codes(warehouse, "selected", "country_name")
    return _label_matched_countries(
        warehouse,
        _flag_matches(
            warehouse.read("dim_country"), names, "country_name", "is_matched"
        ),
    )


@step("label_countries", "dim_country", reads=["dim_class"])
def label_selected_segment(warehouse: Warehouse, reset: bool = False) -> StepResult:
    members = warehouse.read("country_segments").filter("is_selected")
    return _label_matched_countries(
        warehouse,
        _flag_matches(
            warehouse.read("dim_country"), members, "country_id", "is_matched"
        ),
        reset,
    )


@step("label_countries", "dim_country", reads=["dim_class"])
def label_published_selection(warehouse: Warehouse, reset: bool = False) -> StepResult:
    selection, n_rows = read_selection(warehouse)
    countries = _flag_matches(
        warehouse.read("dim_country"), selection, "country_id", "has_line"
    )
    countries = _flag_matches(
        countries,
        selection.filter(F.col("country_id").isNull()),
        "country_name",
        "is_added",
    )
    result = _label_matched_countries(
        warehouse,
        countries.withColumn("is_matched", F.expr("has_line OR is_added")),
        reset,
    )
    return StepResult(result.rows, result.counts._replace(read=n_rows))


def read_selection(warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Parse the published selection into `country_id` and `country_name`, and return it with its row count.

    Raises `InputError` if a row has both a name and a non-integer id, because such a row is ambiguous.
    """
    raw = (
        warehouse.file(SELECTED_FILE)
        .as_saved()
        .columns(["country_id", "country_name"], keep_empty_text=True)
    )
    raw_id = F.when(F.trim("country_id") != "", F.col("country_id"))
    name = F.col("country_name")
    country_id = F.regexp_extract(raw_id, _SAVED_ID_PATTERN, 1).try_cast("bigint")
    is_ambiguous = raw_id.isNotNull() & country_id.isNull() & name.isNotNull()
    raw, metrics = run_with_metrics(
        checkpoint,
        raw,
        n_lines=F.count("*"),
        unclear=F.min(F.when(is_ambiguous, raw_id)),
    )
    if metrics["unclear"]:
        raise InputError(
            f"The selection has {metrics['unclear']!r} as a country_id. Quote names that hold a comma."
        )
    fallback_name = F.when(country_id.isNull(), raw_id)
    selection = raw.select(
        country_id.alias("country_id"),
        F.coalesce(name, fallback_name).alias("country_name"),
    )
    return selection, metrics["n_lines"]


def add_listed_names(warehouse: Warehouse) -> None:
    """Append the names in the `selected` list to the published selection, as rows with a null id."""
    selection, _ = read_selection(warehouse)
    names = (
        read_list_lines(warehouse, "selected")
        .select(F.col("entry").alias("country_name"))
        .dropna()
    )
    warehouse.file(SELECTED_FILE).write(
        selection.unionByName(names, allowMissingColumns=True)
    )


def require_profitable_class_id(warehouse: Warehouse) -> int:
    """Return the id of the profitable class, or raise `MissingInputError` if it is not in `dim_class`."""
    class_id = find_class_id(warehouse, PROFITABLE_CLASS)
    if class_id is None:
        raise MissingInputError(
            f"Labelling needs the class '{PROFITABLE_CLASS}', which dim_class lacks."
        )
    return class_id


def _flag_matches(
    countries: DataFrame, selection: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    lookup = selection.select(join_key).distinct().withColumn(flag_column, F.lit(True))
    return join_lookup(countries, lookup, [join_key], "left").fillna(
        {flag_column: False}
    )


def _label_matched_countries(
    warehouse: Warehouse, countries: DataFrame, reset: bool = False
) -> StepResult:
    """Overwrite `dim_country`, assigning the profitable class to rows flagged `is_matched`."""
    previous_class_id = F.col("class_id")
    class_id = (
        F.when(F.col("is_matched"), require_profitable_class_id(warehouse))
        .when(F.lit(reset) & (previous_class_id == PROFITABLE_ID), UNASSIGNED_ID)
        .otherwise(previous_class_id)
    )
    table = warehouse.table("dim_country")
    countries = countries.withColumns(
        {"class_before": previous_class_id, "class_id": class_id}
    )
    _, counts = run_with_metrics(
        table.replace, countries, read=F.count("*"), updated=F.count_if("is_matched")
    )
    return StepResult(countries, RowCounts(**counts))
