"""Snapshot history of the extracted panel, used to track source changes between runs."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators.revisions import CELL_KEYS
from panelhouse.operators.snapshots import (
    ADDED,
    LOST,
    REVISED,
    SNAPSHOT_DATE,
    compare_snapshots,
)
from panelhouse.plans.load.panel import PANEL_INPUTS, RECORD_SCHEMA, extract_panel
from panelhouse.plans.runs.archive import DEFAULT_RUN_DATE
from panelhouse.sources.history import SnapshotTable
from panelhouse.sources.warehouse import Warehouse


class SnapshotRunSpec(NamedTuple):
    """Parameters of a snapshot run. A backdated run only includes data released before 00:00 UTC on `run_date`."""

    run_date: date
    is_backdated: bool = False


# Two backfills and a current run, followed by a rerun of a past date to exercise recovery.
DEFAULT_RUNS = (
    SnapshotRunSpec(date(2023, 5, 1), is_backdated=True),
    SnapshotRunSpec(date(2023, 9, 1), is_backdated=True),
    SnapshotRunSpec(DEFAULT_RUN_DATE),
    SnapshotRunSpec(date(2023, 9, 1), is_backdated=True),
)


def snapshot_panel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    backdated: bool = False,
) -> DataFrame:
    """Write a snapshot of the extracted panel and diff it against the previous snapshot.

    A rerun overwrites only its own date. If `backdated`, the panel is extracted as of the start of `run_date`.
    Returns every `added`, `revised` or `lost` cell with its old and new values. Only two snapshots are read.
    """
    history = _write_snapshots(
        Warehouse(spark, source_dir, warehouse_dir),
        [SnapshotRunSpec(run_date, backdated)],
    )
    last_two_dates = [day for day in history.dates() if day <= run_date][-2:]
    # A null value compares the same as a missing row, so drop nulls before the shuffle.
    non_null_records = history.read().filter(F.col("obs_value").isNotNull())
    changes = compare_snapshots(
        non_null_records, CELL_KEYS, "obs_value", last_two_dates
    ).dropna(subset=["change"])
    return changes.filter(F.col(SNAPSHOT_DATE) == run_date).drop(
        SNAPSHOT_DATE, "is_present"
    )


def panel_snapshot_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: Sequence[SnapshotRunSpec] = DEFAULT_RUNS,
) -> DataFrame:
    """Write a panel snapshot for each run, and count added, revised and lost values per date and indicator.

    The counts cover the full stored history, so an empty `runs` reports without writing. Each snapshot has its own
    year range, and a value whose year falls out of that range counts as lost.
    """
    history = _write_snapshots(Warehouse(spark, source_dir, warehouse_dir), runs)
    change_counts = (
        F.count_if(F.col("change") == change).alias(f"n_{change}")
        for change in (ADDED, REVISED, LOST)
    )
    return (
        compare_snapshots(history.read(), CELL_KEYS, "obs_value", history.dates())
        .groupBy(SNAPSHOT_DATE, "indicator_code")
        .agg(
            F.count_if("is_present").alias("n_rows"),
            F.count("obs_value").alias("n_values"),
            *change_counts,
        )
        .filter(F.col("n_rows") > 0)
        .withColumn(SNAPSHOT_DATE, F.col(SNAPSHOT_DATE).cast("string"))
    )


def panel_history(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of extracted records, including those with null values."""
    return SnapshotTable(
        warehouse.spark, f"{warehouse.folder}/history/panel", RECORD_SCHEMA
    )


def _write_snapshots(
    warehouse: Warehouse, runs: Sequence[SnapshotRunSpec]
) -> SnapshotTable:
    warehouse.require(*PANEL_INPUTS)
    history = panel_history(warehouse)
    for run_date, is_backdated in runs:
        panel = extract_panel(
            warehouse, released_before=run_date if is_backdated else None
        )
        history.write(panel.to_records(), run_date)
    return history
