"""The hand-kept lists that say which countries, indicators and classes a run loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import MissingInputError
from panelhouse.functions.text import is_null_or_empty
from panelhouse.operators.duplicates import deduplicate_with_counts
from panelhouse.plans.steps import StepResult, load_step
from panelhouse.scratch import checkpoint
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, BOOLEAN, STRING, schema
from panelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REQUIRED_LISTS = ("countries", "indicators")
LOAD_LISTS = (*REQUIRED_LISTS, "classes")

_CHECK_SCHEMA = schema(
    list_name=STRING,
    is_required=BOOLEAN,
    n_lines=BIGINT,
    n_blank=BIGINT,
    is_present=BOOLEAN,
    run_no=BIGINT,
    can_start=BOOLEAN,
)


def check_parameter_lists(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the status of each parameter list, and start a load run if the required lists are present.

    A list is present if it has at least one non-blank entry. The run is assigned the next run number.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require("run_parameters", "audit_log")
    list_check = ParameterListCheck(warehouse)
    run_no = warehouse.audit.run_no + 1
    try:
        list_check.open_run()
    except MissingInputError as error:
        logger.error("Run %d cannot start. %s", run_no, error)
    report = [
        (
            name,
            name in REQUIRED_LISTS,
            n_lines,
            n_blank,
            n_lines > n_blank,
            run_no,
            not list_check.absent,
        )
        for name, (n_lines, n_blank) in list_check.sizes.items()
    ]
    return create_literal_df(spark, report, _CHECK_SCHEMA)


def dedupe_parameter_lists(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the three parameter lists and write each list to a file.

    Returns each distinct line with its first `line_id` and the number of duplicates removed. Lines
    with the same `entry` but a different `detail` are not duplicates.
    """
    return write_parameter_files.run(Warehouse(spark, source_dir, warehouse_dir))


class ParameterListCheck:
    """Pre-run validation of the parameter lists, based on their total and blank line counts."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._audit = warehouse.audit
        by_list = read_list_lines(warehouse, *LOAD_LISTS).groupBy("list_name")
        counts = by_list.agg(
            F.count("*"), F.count_if(is_null_or_empty("entry"))
        ).collect()
        self.sizes = dict.fromkeys(LOAD_LISTS, (0, 0)) | {
            row[0]: row[1:] for row in counts
        }
        self.absent = [
            name
            for name in REQUIRED_LISTS
            if self.sizes[name][0] == self.sizes[name][1]
        ]

    def require(self) -> None:
        """Raise `MissingInputError` naming all missing required lists, if there are any."""
        if self.absent:
            raise MissingInputError(
                f"Required parameter lists are absent: {', '.join(self.absent)}."
            )

    def open_run(self) -> None:
        """Validate the lists and start the next run by writing its first audit row."""
        self.require()
        n_lines = sum(n_lines for n_lines, _ in self.sizes.values())
        self._audit.record("check_parameters", None, RowCounts(n_lines), opens_run=True)


@load_step("dedupe_parameters", reads=["run_parameters"])
def write_parameter_files(warehouse: Warehouse) -> StepResult:
    dedup_keys = ["list_name", "entry", "detail"]
    lines = checkpoint(
        deduplicate_with_counts(
            read_list_lines(warehouse, *LOAD_LISTS), dedup_keys, "line_id"
        )
    )
    totals = lines.groupBy("list_name").agg(F.count("*"), F.sum("n_removed")).collect()
    removed_by_list = {name: n_removed for name, _, n_removed in totals}

    def write_list(name: str) -> None:
        list_lines = lines.filter(F.col("list_name") == name).sortWithinPartitions(
            "first_line_id"
        )
        if name in removed_by_list:
            warehouse.file(name).write(
                list_lines.select(
                    F.col("first_line_id").alias("line_id"), "entry", "detail"
                )
            )
            logger.info(
                "Removed %d repeated lines from the list %s.",
                removed_by_list[name],
                name,
            )
        else:
            logger.warning("The parameter list %s is absent and was skipped.", name)

    run_concurrently(warehouse.spark, write_list, LOAD_LISTS)
    n_distinct = sum(row[1] for row in totals)
    n_removed = sum(removed_by_list.values())
    counts = RowCounts(read=n_distinct + n_removed, deleted=n_removed)
    return StepResult(lines.select("first_line_id", *dedup_keys, "n_removed"), counts)


def read_list_lines(warehouse: Warehouse, *list_names: str) -> DataFrame:
    """Read all lines of the given parameter lists."""
    return warehouse.read("run_parameters").filter(F.col("list_name").isin(*list_names))


def read_listed_codes(warehouse: Warehouse, list_name: str, column: str) -> DataFrame:
    """Read the distinct non-null entries of a list as `column`, each with its `first_line_id`."""
    entries = read_list_lines(warehouse, list_name).filter(F.col("entry").isNotNull())
    return entries.groupBy(F.col("entry").alias(column)).agg(
        F.min("line_id").alias("first_line_id")
    )
