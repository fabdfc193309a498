"""Helpers for selecting operator input columns and generating unique column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.operators.frames import project


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return project(
        documents_df,
        doc_id="CAST(doc_id AS BIGINT)",
        text="coalesce(CAST(text AS STRING), '')",
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column name ends with it, so existing columns are not overwritten."""
    existing_columns = [column.lower() for column in df.columns]
    while any(column.endswith(name) for column in existing_columns):
        name += "_"
    return name
