"""Projection, filtering, grouping and unions over SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rookhouse.functions.text import identifier, literal

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Return an ``expression AS name`` string for each column."""
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select ``kept`` followed by ``derived``. Derived expressions may reference earlier aliases."""
    return rows.selectExpr(*kept, *alias_exprs(derived))


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, alias_exprs(aggregates)))


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f" ORDER BY {', '.join(order_by)} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def repartition_for_compute(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE won't coalesce it."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def select_except(rows: DataFrame, excluded_cols: Sequence[str]) -> DataFrame:
    """Select all but the excluded columns, preserving order. Unlike ``drop``, raise on unknown columns."""
    unknown_cols = set(excluded_cols) - set(rows.columns)
    if unknown_cols:
        raise ValueError(f"Cannot exclude unknown columns: {sorted(unknown_cols)}.")
    return rows.drop(*excluded_cols)


def filter_valid(
    rows: DataFrame, required_cols: Sequence[str] = (), flag: str = "true"
) -> DataFrame:
    """Keep rows where all required columns are non-null and ``flag`` is true."""
    return rows.filter(
        " AND ".join(
            [f"({flag})", *(f"{column} IS NOT NULL" for column in required_cols)]
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_selected(
    dfs_by_name: Mapping[str, DataFrame], columns: Sequence[str], source_col: str
) -> DataFrame:
    """Union the selected columns of all DataFrames, recording each one's name in ``source_col``."""
    return union_by_name(
        project(df, *columns, **{source_col: literal(name)})
        for name, df in dfs_by_name.items()
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and deduplicate the result."""
    return union_by_name(dfs).distinct()


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str | float]]
) -> DataFrame:
    """Create a small DataFrame from literals, such as report rows that must appear even without data."""

    def to_sql_literal(value: str | float) -> str:
        return literal(value) if isinstance(value, str) else repr(value)

    values = ", ".join(f"({', '.join(map(to_sql_literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS stated({', '.join(columns)})").coalesce(1)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) WHERE false"
    )
