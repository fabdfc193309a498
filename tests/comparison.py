"""Helpers for comparing a DataFrame with a job's reference SQL definition."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rookhouse.definitions import build_definition_sql
from rookhouse.sources.schemas import TABLES


def compute_reference_table(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.sql(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(build_definition_sql(name)))


def compute_reference_rows(name: str, data_dir: str) -> list[dict]:
    return compute_reference_table(name, data_dir).to_pylist()


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sorted_rows(table: pa.Table, json_column: str | None) -> list[tuple]:
    columns = [
        (
            list(map(_canonical_json, column.to_pylist()))
            if name == json_column
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*columns), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, converting timestamps to naive UTC."""

    def to_naive_utc(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return [tuple(map(to_naive_utc, row)) for row in _sorted_rows(table, None)]
