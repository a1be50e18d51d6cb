"""Compare Spark results with each other and with DuckDB, ignoring row order."""

import math
from datetime import UTC, datetime

import duckdb

from chaintally.plans import sql
from chaintally.schemas import INPUT_SCHEMAS


def connect_duckdb(dataset_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(table)
    return connection


def _rows(table) -> list[tuple]:
    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    rows = [tuple(map(normalize_timestamp, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows in sorted order, with timestamps as naive UTC."""
    return _rows(df.toArrow())


def count_scanned_rows(df) -> int:
    """Execute a single-table query that has no shuffle and return the Parquet scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(table, query_name: str, dataset_dir) -> None:
    """Assert that the Arrow table has the same columns and rows as the named SQL query run on the dataset."""
    expected = (
        connect_duckdb(dataset_dir)
        .sql(sql.build_statement(query_name))
        .to_arrow_table()
    )
    assert table.column_names == expected.column_names
    assert_same_rows(_rows(table), _rows(expected))
