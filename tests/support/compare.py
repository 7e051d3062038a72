"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from repotide.plans.catalog import load_reference_sql, with_shared_views
from repotide.sources.schemas import TABLES
from repotide.sources.tables import get_table_path


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect sorted rows, optionally selecting `columns`. Nested values become tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        (_normalize_value(row) for row in table.to_pylist()), key=_nulls_first_key
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB on the tables in `data_dir`, with shared views available."""
    with duckdb.connect() as conn:
        conn.execute("set TimeZone = 'UTC'")
        for table in TABLES:
            conn.execute(
                f"create view {table} as from '{get_table_path(data_dir, table)}'"
            )
        return conn.sql(with_shared_views(statement)).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for `query_name` on the tables in `data_dir`."""
    return run_sql(load_reference_sql()[query_name], data_dir)


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that `result` has the same columns, types and rows as the reference SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(_normalize_value(field) for field in value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return round(value, 12) if isinstance(value, float) else value


def _nulls_first_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return (True, tuple(_nulls_first_key(item) for item in value))
    return (value is not None, value)
