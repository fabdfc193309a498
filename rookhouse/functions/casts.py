"""Casts from raw document strings to their declared types."""

from __future__ import annotations

from rookhouse.functions.logic import conditional
from rookhouse.functions.text import literal
from rookhouse.functions.times import epoch_to_timestamp

EPOCH = "epoch"
"""Type name for epoch seconds, which are converted to a UTC timestamp."""
JSON = "json"
"""Type name for an arbitrary JSON value, which is read as a variant and stored as a JSON string."""


def lenient_cast(text: str, type_name: str) -> str:
    """Cast ``text`` to the given type, returning null if the cast fails."""
    if type_name == JSON:
        return f"nullif(to_json({text}), 'null')"
    return (
        epoch_to_timestamp(text)
        if type_name == EPOCH
        else f"try_cast({text} AS {type_name})"
    )


def strict_cast(text: str, type_name: str) -> str:
    """Cast ``text`` to the given type, failing the job on an invalid value. Nulls pass through."""
    error_expr = f"raise_error(concat({literal(f'Not a valid {type_name}: ')}, CAST({text} AS STRING)))"
    return f"coalesce({lenient_cast(text, type_name)}, {conditional(f'{text} IS NOT NULL', error_expr)})"
