"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, source_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def read_staged_csv(warehouse_dir: str, name: str) -> tuple[list[str], list[list[str]]]:
    """Return the header of a staged CSV and the rows of all its part files, in file order."""
    part_files = sorted(Path(warehouse_dir, "files", f"{name}.csv").glob("part-*"))
    contents = [
        list(csv.reader(part_file.read_text("utf-8").splitlines()))
        for part_file in part_files
    ]
    return contents[0][0], [row for _, *rows in contents for row in rows]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats are compared with a tolerance; null and NaN differ."""
    actual, expected = (
        _sort_for_comparison(_to_arrow(table)) for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_table = actual.toArrow()
    expected_rows = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert_tables_equal(
        actual_table, pa.Table.from_pylist(expected_rows, actual_table.schema)
    )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the floats cast to float32 to mask rounding error."""
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float32_columns = [
        column.cast("float32")
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate([*non_float_columns, *float32_columns])
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
