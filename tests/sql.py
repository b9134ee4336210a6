"""Helpers for running SQL on a dataset in DuckDB and comparing the results with Spark's."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from starloom.plans.catalog import with_shared_sql
from tests.feed import DATASET_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the library's shared relations and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_sql(query)).to_pylist()
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match regardless of order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} are not {_get_column_types(expected)}"
    actual_rows, expected_rows = (
        Counter(tuple(map(_normalize_value, row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"
