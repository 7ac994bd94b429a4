"""Helpers for comparing an entry point's output with its DuckDB reference SQL."""

import importlib
import importlib.util
import math
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from kitledger.entry_points import discover_entry_points
from kitledger.sources.datasets import SCHEMAS


def _get_reference_sql(function: Callable) -> str | None:
    module_name = f"{function.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{function.__name__.upper()}_SQL"
    )


ENTRY_POINTS = discover_entry_points()
REFERENCE_SQL = {
    name: sql
    for name, function in ENTRY_POINTS.items()
    if (sql := _get_reference_sql(function))
}


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> tuple[list, list[tuple]]:
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    sorted_rows = sorted(
        rows,
        key=lambda row: [(v is None, 0 if isinstance(v, float) else v) for v in row],
    )
    return [
        (name, column.type)
        for name, column in zip(table.column_names, columns, strict=True)
    ], sorted_rows


def _same(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_matches_sql(name: str, spark: SparkSession, data_dir: str) -> int:
    """Assert that the entry point's schema and rows match its reference SQL, and return the row count."""
    schema, rows = _normalize_table(ENTRY_POINTS[name](spark, data_dir).toArrow())
    expected_schema, expected_rows = _normalize_table(
        query(data_dir, REFERENCE_SQL[name])
    )
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, expected in zip(rows, expected_rows, strict=True):
        assert all(map(_same, row, expected)), f"{row} != {expected}"
    return len(rows)
