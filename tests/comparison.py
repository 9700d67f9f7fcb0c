"""Helpers for comparing query results, ignoring row order but not duplicates."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.plans.statements import load_statement

TOLERANCE = 1e-9


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def same_value(left, right) -> bool:
    """Compare values with floating-point tolerance. NaN equals NaN, but not null."""
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(result, statement_name: str, folder) -> int:
    """Assert that a Spark or Arrow result matches the named SQL statement run over ``folder``.

    Return the row count.
    """
    expected = (
        connect_duckdb(folder).sql(load_statement(statement_name)).to_arrow_table()
    )
    assert_same_rows(
        result if isinstance(result, pa.Table) else result.toArrow(), expected
    )
    return expected.num_rows
