"""Conditional and comparison expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from rookhouse.functions.text import literal


def conditional(condition: str, if_true: str, otherwise: str = "NULL") -> str:
    """Return ``if_true`` when the condition is true, and ``otherwise`` when it is false or null."""
    return f"IF({condition}, {if_true}, {otherwise})"


def let_binding(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Unlike ``transform``, this makes no copy."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def is_distinct_from(left: str, right: str) -> str:
    """Check null-safe inequality: null equals null and differs from every non-null value."""
    return f"(NOT (({left}) <=> ({right})))"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether the value exactly matches one of the given Python strings."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def greatest_or_least(operation: str, values: Sequence[str | None]) -> str:
    """Return the row-wise ``greatest`` or ``least`` non-null value of one or more expressions.

    Blank and ``None`` entries are skipped, so callers can pass optional columns without filtering them.
    """
    if operation.lower() not in ("greatest", "least"):
        raise ValueError(f"Expected 'greatest' or 'least', got {operation!r}.")
    if not values:
        raise ValueError("There are no values to compare.")
    operands = [value for value in values if value and value.strip()]
    padding = ["NULL"] * (2 - len(operands))
    return f"{operation.lower()}({', '.join(operands + padding)})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
