"""Streaming aggregation of the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import total
from panelhouse.functions.periods import audit_date
from panelhouse.sources.schemas import AUDIT_COUNT_COLUMNS
from panelhouse.sources.warehouse import Warehouse
from panelhouse.streaming.feeds import StreamJob, first_deliveries


def stream_audit_steps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals per load step, in the operators' time zone. Duplicate log entries are counted once.

    After a rebuild truncates the log or a compaction rewrites it, the totals are recomputed from its current contents.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    audit_table = warehouse.table("audit_log")
    snapshot = audit_table.snapshot()
    job = StreamJob(warehouse, f"audit_steps/from-{snapshot.number if snapshot else 0}")
    entries_df = job.follow(audit_table).dropna(subset=["logged_at", "step_name"])
    totals_df = (
        first_deliveries(entries_df, entries_df.columns)
        .groupBy(audit_date(F.col("logged_at")).alias("log_date"), "step_name")
        .agg(
            F.count("*").alias("n_entries"),
            *map(total, AUDIT_COUNT_COLUMNS),
            F.max("run_no").alias("last_run_no"),
        )
    )
    return job.maintain("daily_totals", totals_df, ["log_date", "step_name"])
