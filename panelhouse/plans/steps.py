"""Audited pipeline steps, which can run as standalone jobs or be chained into a run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.operators.merge import INSERT, UPDATE, MergeResult, has_change_type
from panelhouse.operators.validation import FieldLimits, split_by_validity
from panelhouse.scratch import checkpoint_and_count, run_with_metrics
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.filesystem import FileSystem
from panelhouse.sources.tables import Table
from panelhouse.sources.warehouse import Warehouse

# Appended changes are merged on read, so write a full snapshot when more than this fraction of rows changes.
MAX_APPEND_RATIO = 0.5


class StepResult(NamedTuple):
    """A step's output rows, its row counts for the audit log, and its deferred table write.

    Rerunning a merge after its write reports no changes, so the write is deferred to let the caller record the counts
    first.
    """

    rows: DataFrame
    counts: RowCounts
    write: Callable[[], None] = lambda: None


@dataclass(frozen=True)
class Step:
    """An idempotent warehouse action, with its audit name, target table and input tables (`reads`)."""

    name: str
    target_table: str | None
    reads: Sequence[str]
    action: Callable[..., StepResult]

    def using(self, **options: Any) -> "Step":
        """Return a copy of this step with `options` bound to its action."""
        return replace(self, action=partial(self.action, **options))

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Validate the inputs, run the step standalone, append an audit row and return the output rows.

        This invalidates the progress of any interrupted run, which will restart from the beginning instead of resuming.
        """
        require_inputs(warehouse, self)
        clear_open_run(warehouse)
        result = self.action(warehouse)
        result.write()
        warehouse.audit.record(self.name, self.target_table, result.counts)
        return result.rows


def step(
    name: str, target_table: str | None = None, reads: Sequence[str] = ()
) -> Callable[[Callable], Step]:
    """Return a decorator that wraps a function taking a warehouse in a `Step`."""
    return partial(
        Step, name, target_table, (*reads, target_table) if target_table else reads
    )


def load_step(
    name: str, target_table: str | None = None, reads: Sequence[str] = ()
) -> Callable[[Callable], Step]:
    """Return a decorator for a load step, which also depends on the audit log for run numbers."""
    return step(name, target_table, (*reads, "audit_log"))


def require_inputs(warehouse: Warehouse, *steps: Step) -> None:
    """Validate the inputs of all steps before any of them writes, reporting all errors together."""
    warehouse.require(*(table_name for s in steps for table_name in s.reads))


def run_steps(warehouse: Warehouse, *steps: Step) -> DataFrame:
    """Validate the inputs of all steps, run them in order and return the last step's output."""
    require_inputs(warehouse, *steps)
    return [s.run(warehouse) for s in steps][-1]


def open_run_marker_path(warehouse: Warehouse) -> str:
    """Return the path of the marker file for the run in progress. The file is empty or missing if no run is open."""
    return f"{warehouse.folder}/runs/open"


def clear_open_run(warehouse: Warehouse) -> None:
    """Clear the open-run marker so that the next run starts from the beginning."""
    fs = FileSystem(warehouse.spark)
    if fs.exists(open_run_marker_path(warehouse)):
        fs.write_text(open_run_marker_path(warehouse), "")


def quarantine_invalid_rows(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    limits: FieldLimits,
    reason: Column,
) -> tuple[DataFrame, int]:
    """Quarantine rows that violate `limits`, tagged with `reason`. Return the valid rows and the input row count."""
    rows, n_read = checkpoint_and_count(rows)
    valid_df, invalid_df = split_by_validity(rows, limits)
    warehouse.set_aside(name, invalid_df.withColumn("reason", reason))
    return valid_df, n_read


def append_inserts(table: Table, merge: MergeResult, n_read: int) -> StepResult:
    """Build the result of an insert-only merge. Its deferred write appends the new rows, if any."""
    result = StepResult(merge.rows, RowCounts(n_read, merge.n_inserted))
    return (
        result._replace(write=partial(table.append, merge.inserted))
        if merge.n_inserted
        else result
    )


def write_merged(table: Table, merge: MergeResult, n_read: int) -> StepResult:
    """Build the result of an upsert. Its deferred write is a no-op if nothing changed.

    For a keyed table, only the changed rows are appended, up to `MAX_APPEND_RATIO`. Updated rows are checkpointed in
    the pass that counts them, so the append doesn't rescan the existing rows.
    """
    if table.key:
        (updated_df, n_updated), metrics = run_with_metrics(
            _checkpoint_updated_rows, merge.stored, n_rows=F.count("*")
        )
        max_append_rows = MAX_APPEND_RATIO * metrics["n_rows"]
    else:
        updated_df = merge.stored.filter(has_change_type(UPDATE))
        n_updated, max_append_rows = updated_df.count(), 0
    n_changed = merge.n_inserted + n_updated

    def write() -> None:
        if 0 < n_changed <= max_append_rows:
            table.append(updated_df.unionByName(merge.inserted))
        elif n_changed:
            table.replace(merge.rows)

    return StepResult(merge.rows, RowCounts(n_read, merge.n_inserted, n_updated), write)


def _checkpoint_updated_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    return checkpoint_and_count(rows.filter(has_change_type(UPDATE)))
