"""Declarative data quality checks. All checks share one scan per table, plus a second to confirm duplicate keys."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from rookhouse.functions.logic import safe_ratio
from rookhouse.functions.text import literal
from rookhouse.operators.frames import (
    filter_valid,
    create_literal_df,
    project,
    summarize,
    union_by_name,
)
from rookhouse.operators.joins import is_broadcastable
from rookhouse.quality.screening import screen
from rookhouse.session import stage_as_parquet
from rookhouse.sources.store import Table

_log = logging.getLogger(__name__)


class ChecksFailedError(RuntimeError):
    """Raised when at least one check of severity ``error`` fails."""


@dataclass(frozen=True)
class Check:
    """A data quality rule for a model, applied to the rows that match ``where``.

    ``not_null`` fails once per row with a null in the column. ``unique`` fails once per
    duplicated non-null value. ``ratio`` fails once if the fraction of rows that match ``condition``
    is strictly above ``max_ratio``; its column is only a label.
    """

    model: str
    kind: Literal["not_null", "unique", "ratio"]
    column: str
    severity: Literal["error", "warn"] = "error"
    condition: str | None = None
    max_ratio: float = 0.01
    where: str = "true"

    def __post_init__(self) -> None:
        if self.kind not in ("not_null", "unique", "ratio") or self.severity not in (
            "error",
            "warn",
        ):
            raise ValueError(f"Unknown kind or severity in {self}.")
        if (self.kind == "ratio") != bool(self.condition):
            raise ValueError(f"Ratio checks, and only they, take a condition: {self}.")

    def evidence(self, number: int) -> str:
        """Build the per-row SQL expressions for the check's index, in-scope flag, failure flag and key."""
        in_scope = (
            f"({self.where}) AND {self.column} IS NULL"
            if self.kind == "not_null"
            else f"({self.where})"
        )
        is_bad = {"not_null": "true", "unique": "false", "ratio": self.condition}[
            self.kind
        ]
        key = f"CAST({self.column if self.kind == 'unique' else 'NULL'} AS STRING)"
        return f"{number}, {in_scope}, ({is_bad}), {key}"

    def description(self) -> str:
        """Build a SQL struct of the check's metadata for use in a report."""
        metadata = {
            "model": self.model,
            "check_name": self.kind,
            "column_name": self.column,
            "severity": self.severity,
        }
        fields = ", ".join(
            f"'{name}', {literal(value)}" for name, value in metadata.items()
        )
        return f"named_struct({fields}, 'max_ratio', {float(self.max_ratio)}D)"


def _select_check_rows(
    tables: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Select the rows in scope for each numbered check, scanning each table once."""
    dfs = []
    for model in dict.fromkeys(check.model for check in checks.values()):
        check_exprs = [
            check.evidence(number)
            for number, check in checks.items()
            if check.model == model
        ]
        stack_expr = f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (number, counted, bad, key)"
        dfs.append(tables[model].selectExpr(stack_expr).filter("counted"))
    return union_by_name(dfs)


def _find_duplicate_keys(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], candidates: DataFrame
) -> list[DataFrame]:
    """Find each duplicate key and its ``surplus`` row count. Duplicates are confirmed by full key, never by hash."""
    counts = dict(summarize(candidates, ["number"], hashes="count(*)").collect())
    broadcast_checks = {
        number: checks[number]
        for number in sorted(counts)
        if is_broadcastable(counts[number] * len(counts))
    }
    shuffle_checks = {
        number: checks[number]
        for number in sorted(counts)
        if number not in broadcast_checks
    }
    dfs = [_select_check_rows(tables, shuffle_checks)] if shuffle_checks else []
    if broadcast_checks:
        hashed = project(
            _select_check_rows(tables, broadcast_checks), "*", hash="xxhash64(key)"
        )
        candidate_hashes = candidates.filter(
            f"number IN ({', '.join(map(str, broadcast_checks))})"
        )
        dfs.append(
            hashed.join(broadcast(candidate_hashes), ["number", "hash"], "left_semi")
        )
    return [
        project(check_unique(df, ["number", "key"]), "number", surplus="row_count - 1")
        for df in dfs
    ]


def tally(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Compute one row of metrics per check: ``total_count``, ``bad_count``, ``bad_ratio`` and key counts."""
    if not checks:
        raise ValueError("There are no checks to run.")
    spark = tables[checks[0].model].sparkSession
    screened = stage_as_parquet(
        screen(_select_check_rows(tables, dict(enumerate(checks))))
    )
    candidates = project(screened.filter("hash IS NOT NULL"), "number", "hash")
    # Zero-valued rows leave the totals unchanged and ensure that a check on an empty table is still reported.
    zeros = [(number, 0, 0, 0, 0) for number in range(len(checks))]
    defaults = create_literal_df(
        spark, ["number", "seen", "bad", "filled", "surplus"], zeros
    )
    counts = summarize(
        union_by_name(
            [
                defaults,
                screened.filter("hash IS NULL"),
                *_find_duplicate_keys(tables, checks, candidates),
            ]
        ),
        ["number"],
        total_count="sum(seen)",
        bad_count="sum(bad)",
        bad_ratio=safe_ratio("sum(bad)", "sum(seen)"),
        distinct_keys="sum(filled) - sum(surplus)",
        repeated_keys="count_if(surplus > 0)",
        rule=f"array({', '.join(check.description() for check in checks)})[number]",
    )
    return project(counts, "rule.*", "CAST(number AS INT)", "* EXCEPT (rule, number)")


def build_check_report(metrics: DataFrame) -> DataFrame:
    """Build a report from :func:`tally` metrics, with ``failures`` and a ``status`` of pass or the check's severity."""
    failures = (
        "CASE check_name WHEN 'not_null' THEN bad_count WHEN 'unique' THEN repeated_keys"
        " ELSE IF(bad_ratio > max_ratio, 1L, 0L) END"
    )
    columns = ["model", "check_name", "column_name", "severity"]
    return project(
        metrics,
        *columns,
        failures=failures,
        status="IF(failures = 0, 'pass', severity)",
    )


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row for each, including those that pass."""
    return build_check_report(tally(tables, checks))


def check_ratios(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return the label and counts of each ratio check that exceeds its threshold."""
    return project(
        tally(tables, checks).filter("bad_ratio > max_ratio"),
        "column_name AS check_name",
        "CAST(bad_count AS DOUBLE)",
        "CAST(total_count AS DOUBLE)",
        "bad_ratio",
    )


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(f"{column} IS NULL")


def check_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``."""
    return summarize(filter_valid(rows, columns), columns, row_count="count(*)").filter(
        "row_count > 1"
    )


def write_check_report(
    report: DataFrame, table: Table, strict: bool = False
) -> DataFrame:
    """Write a report and log each failed check. With ``strict``, errors raise; warnings never do."""
    observation = Observation()
    failed_expr = "collect_list(IF(status = 'pass', NULL, array(status, model, check_name, column_name, string(failures))))"
    saved_report = table.replace(
        report.observe(observation, expr(f"to_json({failed_expr}) AS failed"))
    )
    errors = []
    for status, model, kind, column, failures in sorted(
        json.loads(observation.get["failed"])
    ):
        message = f"{model}: {kind} on {column} has {failures} failure(s)"
        _log.log(logging.ERROR if status == "error" else logging.WARNING, message)
        if status == "error":
            errors.append(message)
    if strict and errors:
        raise ChecksFailedError("; ".join(errors))
    return saved_report
