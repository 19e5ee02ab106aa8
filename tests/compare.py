"""Helpers for comparing Spark and DuckDB results on the same input files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "**/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as conn:
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns in order and the same rows in any order.

    Doubles are compared with a tolerance, because floating-point sums depend on summation order.
    """
    assert actual.column_names == expected.column_names
    assert [_normalize_type(f.type) for f in actual.schema] == [
        _normalize_type(f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _normalize_type(data_type: pa.DataType) -> str:
    return str(data_type).removeprefix("large_").partition("[")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def floats_last_sort_key(row: tuple) -> list:
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
