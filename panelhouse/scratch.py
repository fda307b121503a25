"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_folder_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir` and direct checkpoints to it.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or current_dir
            or _create_temp_dir(sc.master)
        )
        if (
            current_dir is None
            or urlparse(checkpoint_dir).path.rstrip("/") + "/" not in current_dir + "/"
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and return a DataFrame that reads from the checkpoint."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    action: Callable[[DataFrame], Result], rows: DataFrame, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action that consumes all of `rows`, and collect aggregate metrics in the same pass."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count `rows` in a single pass."""
    rows, metrics = run_with_metrics(checkpoint, rows, n_rows=F.count("*"))
    return rows, metrics["n_rows"]


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="panelhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
