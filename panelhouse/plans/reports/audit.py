"""Run history reports based on the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numbers import total
from panelhouse.functions.periods import audit_date, audit_time
from panelhouse.sources.schemas import AUDIT_COUNT_COLUMNS
from panelhouse.sources.warehouse import Warehouse

TAIL_LENGTH = 50
LAST_STEP = "archive_files"

_TEXT_COLUMNS = ("env_name", "step_name", "target_table")


def audit_tail(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    n_rows: int = TAIL_LENGTH
) -> DataFrame:
    """Return the latest audit rows, newest first, with date and time in the operations team's time zone."""
    return get_latest_entries(
        Warehouse(spark, source_dir, warehouse_dir).read("audit_log"), n_rows
    )


def audit_run_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each run: row counts, step retries, audit ID collisions, duration and completion status.

    Exact duplicate rows are counted once. A run is finished if it reached the archive step.
    """
    entries = Warehouse(spark, source_dir, warehouse_dir).read("audit_log").distinct()
    n_entries = F.count("*")
    return entries.groupBy("run_no").agg(
        n_entries.alias("n_entries"),
        (n_entries - F.count_distinct(F.struct("step_name", "target_table"))).alias(
            "n_retries"
        ),
        (n_entries - F.count_distinct("audit_id")).alias("n_id_clashes"),
        *map(total, AUDIT_COUNT_COLUMNS),
        (F.max("logged_at") - F.min("logged_at"))
        .cast("bigint")
        .alias("elapsed_seconds"),
        F.bool_or(F.col("step_name").eqNullSafe(LAST_STEP)).alias("is_finished"),
    )


def get_latest_entries(audit_log: DataFrame, n_rows: int = TAIL_LENGTH) -> DataFrame:
    """Return the latest audit rows, numbered and formatted for display."""
    sort_columns = (
        "audit_id",
        "run_no",
        "logged_at",
        *_TEXT_COLUMNS,
        *AUDIT_COUNT_COLUMNS,
    )
    latest_entries = (
        audit_log.orderBy(*map(F.desc_nulls_last, sort_columns))
        .limit(n_rows)
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_columns)), asc=False).alias(
                "entries"
            )
        )
        .select(F.posexplode("entries").alias("position", "entry"))
        .select("position", "entry.*")
    )
    return latest_entries.select(
        (F.col("position") + 1).cast("bigint").alias("row_no"),
        "audit_id",
        "run_no",
        *_TEXT_COLUMNS,
        *AUDIT_COUNT_COLUMNS,
        audit_date(F.col("logged_at")).cast("string").alias("log_date"),
        audit_time(F.col("logged_at")).alias("log_time"),
    ).fillna("")
