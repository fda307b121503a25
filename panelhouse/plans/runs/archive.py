"""Date-stamped archival of a run's input and output files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.concurrency import run_concurrently
from panelhouse.plans.load.countries import STAGE_FILE, stage_countries
from panelhouse.plans.load.panel import (
    RECORDS_FILE,
    WIDE_FILE,
    write_panel_records,
    write_wide_panel,
)
from panelhouse.plans.load.parameters import (
    LOAD_LISTS,
    ParameterListCheck,
    read_list_lines,
    write_parameter_files,
)
from panelhouse.plans.segments.features import (
    EXTRACT_FILE,
    MODEL_INPUTS,
    facts_with_names,
)
from panelhouse.plans.segments.publish import SELECTED_FILE
from panelhouse.plans.steps import StepResult, step
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, STRING, schema
from panelhouse.sources.warehouse import Warehouse

RUN_FILES = (
    *LOAD_LISTS,
    STAGE_FILE,
    WIDE_FILE,
    RECORDS_FILE,
    EXTRACT_FILE,
    SELECTED_FILE,
)

# The analysts' `selected` list is staged under a separate name to avoid overwriting the model's selection.
SELECTED_LIST_FILE = "selected_list"

# Default date for a standalone archive. A full refresh passes its own run date.
DEFAULT_RUN_DATE = date(2024, 1, 5)


def archive_run_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the parameter, staging and model files without loading any tables, and archive date-stamped copies.

    Returns each archived file's name and its row count when read back. Files with no rows are skipped.
    The originals and archives for other dates are left unchanged.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require(*write_wide_panel.reads, *stage_countries.reads, *MODEL_INPUTS)
    selection = read_list_lines(warehouse, "selected").drop("list_name")
    write_tasks = [
        lambda: [
            panel_step.run(warehouse)
            for panel_step in (write_wide_panel, write_panel_records)
        ],
        lambda: write_parameter_files.run(warehouse),
        lambda: stage_countries.run(warehouse),
        lambda: warehouse.file(EXTRACT_FILE).write(
            facts_with_names(warehouse), compress=True
        ),
        lambda: warehouse.file(SELECTED_LIST_FILE).write(selection),
    ]
    run_concurrently(spark, lambda task: task(), write_tasks)
    return archive_files.using(
        run_date=run_date, selection_file=SELECTED_LIST_FILE
    ).run(warehouse)


@step("archive_files")
def archive_files(
    warehouse: Warehouse, run_date: date, selection_file: str = SELECTED_FILE
) -> StepResult:
    # If a parameter list is missing from this run, any existing file for it is left over from an earlier run.
    stale_files = [
        name
        for name, (n_lines, _) in ParameterListCheck(warehouse).sizes.items()
        if not n_lines
    ]
    source_files = {name: name for name in RUN_FILES if name not in stale_files} | {
        SELECTED_FILE: selection_file
    }

    def archive_dataset(dataset: str) -> tuple[str, str, int]:
        name = f"{dataset}-{run_date:%d-%m-%Y}"
        return (
            dataset,
            f"{name}.csv",
            warehouse.file(source_files[dataset]).copy_to(
                f"{warehouse.folder}/archive", name
            ),
        )

    report_rows = [
        row
        for row in run_concurrently(warehouse.spark, archive_dataset, source_files)
        if row[-1]
    ]
    report = create_literal_df(
        warehouse.spark,
        report_rows,
        schema(dataset=STRING, archive_name=STRING, n_rows=BIGINT),
    )
    return StepResult(report, RowCounts(sum(n_rows for *_, n_rows in report_rows)))
