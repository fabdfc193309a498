"""Apply filtering and replication plans computed on narrow projections to the full document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.text import identifier
from rookhouse.llm.columns import unique_column_name
from rookhouse.operators.frames import project, repartition_for_compute, summarize
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup

_COPIES_PER_BATCH = 1000


def row_hash(*columns: str) -> str:
    """Return a SQL expression hashing the columns a plan depends on, to distinguish rows with the same ``doc_id``."""
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in map(identifier, columns))})"


def repeat_rows(
    documents: DataFrame,
    plan: DataFrame,
    hash_expr: str,
    default_copies_col: str | None = None,
) -> DataFrame:
    """Emit each row, with all its columns, zero or more times as specified by ``plan``.

    The plan has ``doc_id``, ``row_hash`` (computed by ``hash_expr``) and ``copies`` for every input row.
    Only rows whose copy count differs from the default are joined. The default is 1 or, if given, the value
    of ``default_copies_col``, which must exist in both DataFrames and is dropped from the result.

    Rows with the same id and hash are interchangeable, so one is replicated for all of them, across many tasks.
    """
    default_copies = default_copies_col or "1"
    totals = summarize(
        plan,
        ["doc_id", "row_hash"],
        given="count(*)",
        wanted="sum(copies)",
        usual=f"sum({default_copies})",
    )
    is_retained_duplicate = "given > 1 AND wanted > 0"
    overrides, metrics = materialize_iteration(
        totals.filter("usual != wanted"),
        listed="count(*)",
        repeats=f"any({is_retained_duplicate})",
    )
    counts_col, key_col, offset_col = (
        unique_column_name(documents, name) for name in ("_order", "_key", "_turn")
    )
    columns = [
        identifier(column)
        for column in documents.columns
        if column != default_copies_col
    ]
    keyed = project(
        documents,
        "*",
        **{
            key_col: f"struct(CAST(doc_id AS BIGINT) AS doc_id, {hash_expr} AS row_hash)"
        },
    )

    def join_copy_counts(override_rows: DataFrame, how: str) -> DataFrame:
        copy_counts = project(
            override_rows,
            **{
                key_col: "struct(doc_id, row_hash)",
                counts_col: "struct(given, wanted)",
            },
        )
        return lookup(
            keyed, broadcast_if_small(copy_counts, metrics["listed"]), [key_col], how
        )

    def replicate(df: DataFrame, copies_expr: str) -> DataFrame:
        return project(
            df,
            *columns,
            **{key_col: f"explode(array_repeat(0, CAST({copies_expr} AS INT)))"},
        ).drop(key_col)

    copies_expr = f"CASE WHEN {counts_col} IS NULL THEN {default_copies} WHEN {counts_col}.given = 1 THEN {counts_col}.wanted ELSE 0 END"
    result = replicate(join_copy_counts(overrides, "left"), copies_expr)
    if not metrics["repeats"]:
        return result
    representatives = join_copy_counts(
        overrides.filter(is_retained_duplicate), "inner"
    ).dropDuplicates([key_col])
    batches = project(
        representatives,
        "*",
        **{
            offset_col: f"explode(sequence(0L, {counts_col}.wanted - 1, {_COPIES_PER_BATCH}))"
        },
    )
    return result.union(
        replicate(
            repartition_for_compute(batches, [key_col, offset_col]),
            f"least({counts_col}.wanted - {offset_col}, {_COPIES_PER_BATCH})",
        )
    )
