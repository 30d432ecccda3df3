"""Helpers for comparing a job's result with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from canvass.sources.schemas import SCHEMAS


def run_statement(statement: str, folder: str) -> pa.Table:
    """Run SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as hashable tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _kind(field: pa.Field) -> str:
    if pa.types.is_list(field.type):
        return f"list of {field.type.value_type}"
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    schemas = [
        [(field.name, _kind(field)) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    rows_match = len(actual_rows) == len(expected_rows) and all(
        actual_value == expected_value
        or (
            isinstance(actual_value, float)
            and actual_value == pytest.approx(expected_value, rel=1e-9)
        )
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if actual_row != expected_row
        for actual_value, expected_value in zip(actual_row, expected_row)
    )
    if not rows_match:
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected_rows)}; "
            f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
        )


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that `result` equals the output of `statement` run on the tables in `folder`."""
    assert_same_table(result.toArrow(), run_statement(statement, folder))
