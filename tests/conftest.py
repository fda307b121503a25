import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelhouse.session import build_session
from panelhouse.sources.literals import create_literal_df
from tests.sources import make_sample_tables, write_source_with_edge_cases, write_source

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once, to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest dataset with edge-case rows added to every table, and return its path."""
    return write_source_with_edge_cases(
        data_dir / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the sample tables to a source directory, with optional table overrides."""
    return lambda **overrides: write_source(
        tmp_path / "source", **(make_sample_tables() | overrides)
    )


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: create_literal_df(
        spark, rows, StructType.fromDDL(schema)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force small inputs through the large-data code paths: many partitions and no broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.panelhouse.broadcastLimitBytes": "-1",
            "spark.panelhouse.directFooterLimit": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
