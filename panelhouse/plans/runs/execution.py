"""Step execution for pipeline runs, with retries and support for resuming interrupted runs."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import InputError
from panelhouse.plans.load.parameters import ParameterListCheck
from panelhouse.plans.steps import Step, clear_open_run, open_run_marker_path
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import (
    AUDIT_COUNT_COLUMNS,
    BIGINT,
    SOURCE_DATASETS,
    LOAD_INPUTS,
    schema,
)
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_COUNTS_SCHEMA = schema(**dict.fromkeys(AUDIT_COUNT_COLUMNS, BIGINT))

# A stage is a group of step chains. Its chains are independent of each other and depend only on earlier stages.
Stage = Sequence[Sequence[Step]]


@dataclass(frozen=True)
class Run:
    """An open (in-progress) pipeline run.

    A marker file in the warehouse folder stores the run number, job and input fingerprint until the run is closed
    or a step is run standalone. While it exists, all audit rows with that run number are this run's completed steps.
    """

    warehouse: Warehouse
    run_no: int
    token: str
    finished: set[tuple[str, str | None]]

    @classmethod
    def open(cls, warehouse: Warehouse, job: str, resume: bool = True) -> "Run":
        """Resume the open run if its `job` and inputs match; otherwise start a new run.

        `job` identifies the entry point and the options that affect results. Nothing is written if an input is
        invalid or a required parameter list is missing.
        """
        warehouse.require(*SOURCE_DATASETS)
        list_check = ParameterListCheck(warehouse)
        list_check.require()
        fs = FileSystem(warehouse.spark)
        latest_run_no = warehouse.audit.run_no
        fingerprint = f"{warehouse.input_identity(LOAD_INPUTS)} {job}"
        token, _, open_run_key = fs.read_text(
            open_run_marker_path(warehouse)
        ).partition(" ")
        if resume and open_run_key == f"{latest_run_no} {fingerprint}":
            logger.info("Resuming run %d.", latest_run_no)
            return cls(
                warehouse,
                latest_run_no,
                token,
                warehouse.audit.finished_steps(latest_run_no),
            )
        token = uuid.uuid4().hex
        fs.write_text(
            open_run_marker_path(warehouse),
            f"{token} {latest_run_no + 1} {fingerprint}",
        )
        list_check.open_run()
        return cls(warehouse, latest_run_no + 1, token, set())

    def perform(self, *stages: Stage) -> None:
        """Execute the pending steps. A failure aborts its own chain and all later stages."""
        for stage in stages:
            run_concurrently(self.warehouse.spark, self._perform_chain, stage)

    def close(self) -> None:
        """Mark the run as complete so that it is not resumed."""
        clear_open_run(self.warehouse)

    def _perform_chain(self, chain: Sequence[Step]) -> None:
        for step in chain:
            step_key = (step.name, step.target_table)
            if step_key not in self.finished:
                counts = _retry_once(step, partial(self._attempt, step))
                _retry_once(
                    step, partial(self.warehouse.audit.record, *step_key, counts)
                )
                self.finished.add(step_key)
                logger.info("Run %d finished %s: %s", self.run_no, step.name, counts)

    def _attempt(self, step: Step) -> RowCounts:
        """Execute a step. Reuse the first attempt's row counts, as a retry may find the changes already written."""
        result = step.action(self.warehouse)
        counts_dir = (
            f"{self.warehouse.folder}/runs/{self.token}/{step.name}-{step.target_table}"
        )
        counts_table = Table(self.warehouse.spark, counts_dir, _COUNTS_SCHEMA)
        counts = result.counts
        if counts_table.snapshot():
            counts = RowCounts(*counts_table.read().first())
        elif step.target_table and counts != RowCounts(counts.read):
            counts_table.replace(
                create_literal_df(counts_table.spark, [counts], counts_table.schema)
            )
        result.write()
        return counts


def _retry_once(step: Step, operation: Callable[[], Result]) -> Result:
    """Call `operation`, retrying once on failure. `InputError` is not retried, since it would fail again."""
    try:
        return operation()
    except InputError:
        raise
    except Exception:
        logger.exception("The step %s failed and is tried once more.", step.name)
        return operation()
