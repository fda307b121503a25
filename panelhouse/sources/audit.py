"""Audit log with one row per run, completed step and target table."""

import threading
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.tables import Table


class RowCounts(NamedTuple):
    read: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class AuditLog:
    """Thread-safe audit log writer. Concurrent steps share one instance to keep audit IDs unique."""

    def __init__(self, table: Table, environment: str) -> None:
        self._table = table
        self._environment = environment
        self._lock = threading.Lock()
        self._highest: tuple[int, int] | None = None

    @property
    def run_no(self) -> int:
        """The latest run number, or 0 if the log is empty."""
        with self._lock:
            return self._highest_id_and_run()[1]

    def record(
        self,
        step_name: str,
        target_table: str | None,
        counts: RowCounts,
        opens_run: bool = False,
    ) -> None:
        """Append a row with the next audit ID. Increment the run number if `opens_run` is set or the log is empty."""
        with self._lock:
            audit_id, run_no = self._highest_id_and_run()
            if opens_run or run_no == 0:
                run_no += 1
            now = datetime.now(UTC).replace(tzinfo=None)
            row = (
                audit_id + 1,
                run_no,
                self._environment,
                step_name,
                target_table,
                *counts,
                now,
            )
            self._table.append(
                create_literal_df(self._table.spark, [row], self._table.schema)
            )
            self._highest = (audit_id + 1, run_no)

    def finished_steps(self, run_no: int) -> set[tuple[str, str | None]]:
        """Return the (step name, target table) pairs completed in the given run."""
        run_df = self._table.read().filter(F.col("run_no") == run_no)
        return {
            tuple(row)
            for row in run_df.select("step_name", "target_table").distinct().collect()
        }

    def _highest_id_and_run(self) -> tuple[int, int]:
        if self._highest is None:
            audit_id, run_no = (
                self._table.read().agg(F.max("audit_id"), F.max("run_no")).first()
            )
            self._highest = (audit_id or 0, run_no or 0)
        return self._highest
