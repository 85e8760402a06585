"""Helpers for comparing results against DuckDB queries and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_ERROR = 1e-9
ABSOLUTE_ERROR = 1e-10


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC.

    Floating-point columns come last in the sort key because their values may differ by rounding.
    """
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    columns = list(zip(*rows))
    sort_indices = sorted(
        range(len(columns)),
        key=lambda index: any(isinstance(value, float) for value in columns[index]),
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_same_rows(actual, expected, absolute_error: float = ABSOLUTE_ERROR) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(
                left, right, rel_tol=RELATIVE_ERROR, abs_tol=absolute_error
            )
        return left == right

    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
