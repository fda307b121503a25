"""Test dated panel snapshots and change detection between them."""

from datetime import date
from pathlib import Path

import pytest

from panelhouse import jobs
from panelhouse.operators.snapshots import compare_snapshots
from panelhouse.plans.runs.history import SnapshotRunSpec
from panelhouse.sources.history import SnapshotTable
from panelhouse.sources.schemas import BIGINT, schema
from tests.comparison import assert_rows_equal
from tests.sources import NAN, march_datetime, make_parameter_rows

FIRST, SECOND, THIRD = (date(2023, 3, day) for day in (2, 4, 9))


@pytest.fixture
def feed(source):
    releases = [
        ("A", 2020, 1.0, march_datetime(1, hour=23)),
        ("A", 2021, 2.0, march_datetime(1)),
        ("B", 2019, 3.0, march_datetime(1)),
        ("A", 2020, 1.5, march_datetime(2, hour=0)),
        ("A", 2021, 2.0, march_datetime(3)),
        ("B", 2019, NAN, march_datetime(3)),
        ("B", 2021, 4.0, march_datetime(20)),
    ]
    return source(
        observations=[
            (n, code, "X", f"YR{year}", *rest, None)
            for n, (code, year, *rest) in enumerate(releases)
        ],
        run_parameters=make_parameter_rows(
            countries=["A", "B"], indicators=["X", "UNREPORTED"]
        ),
    )


def test_each_snapshot_has_its_own_years_and_is_compared_with_previous_snapshot(
    spark, feed
):
    runs = [
        SnapshotRunSpec(THIRD),
        *(
            SnapshotRunSpec(day, is_backdated=True)
            for day in (FIRST, SECOND, date(2023, 1, 1))
        ),
    ]
    assert_rows_equal(
        jobs.panel_snapshot_history(spark, feed, runs=runs),
        [
            ("2023-03-02", "X", 6, 3, 3, 0, 0),
            ("2023-03-04", "X", 4, 2, 0, 1, 1),
            ("2023-03-09", "X", 4, 3, 1, 0, 0),
            *(
                (str(day), "UNREPORTED", n_rows, 0, 0, 0, 0)
                for day, n_rows in [(FIRST, 6), (SECOND, 4), (THIRD, 4)]
            ),
        ],
    )


def test_snapshot_panel_returns_values_changed_since_previous_run(
    spark, feed, warehouse_dir
):
    jobs.snapshot_panel(spark, feed, warehouse_dir, run_date=FIRST, backdated=True)
    assert_rows_equal(
        jobs.snapshot_panel(spark, feed, warehouse_dir, run_date=THIRD).drop(
            "indicator_code"
        ),
        [
            ("A", 2020, 1.5, 1.0, "revised"),
            ("B", 2019, None, 3.0, "lost"),
            ("B", 2021, 4.0, None, "added"),
        ],
    )


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    def get_file_mtimes(snapshot_date):
        return {
            path: path.stat().st_mtime_ns
            for path in Path(history.folder, f"snapshot_date={snapshot_date}").iterdir()
        }

    history = SnapshotTable(spark, str(tmp_path / "history"), schema(id=BIGINT))
    assert_rows_equal(history.read(), [])
    assert [history.write(spark.range(2), day) for day in (SECOND, FIRST)] == [2, 2]
    original_mtimes = get_file_mtimes(FIRST)
    history.write(spark.range(7, 8), SECOND)
    with pytest.raises(Exception, match="made-up fault"):
        history.write(
            spark.range(9).filter("raise_error('made-up fault') IS NULL"), SECOND
        )
    assert_rows_equal(
        spark.read.parquet(history.folder), [(0, FIRST), (1, FIRST), (7, SECOND)]
    )
    history.write(spark.range(0), SECOND)
    assert_rows_equal(history.read(), [(0, FIRST), (1, FIRST)])
    assert get_file_mtimes(FIRST) == original_mtimes and history.dates() == [
        FIRST,
        SECOND,
    ]


def test_value_is_marked_lost_then_added_across_empty_snapshot(frame):
    history_df = frame(
        "snapshot_date date, id bigint, value double",
        [(FIRST, 1, 5.0), (THIRD, 1, 5.0)],
    )
    changes_df = compare_snapshots(history_df, ["id"], "value", [FIRST, SECOND, THIRD])
    assert_rows_equal(
        changes_df.select("snapshot_date", "change"),
        [(FIRST, "added"), (SECOND, "lost"), (THIRD, "added")],
    )
    assert compare_snapshots(history_df, ["id"], "value", []).isEmpty()
