"""String quoting, cleaning and hashing."""

from __future__ import annotations

import re

# Replaces nulls in surrogate keys. Keys already stored elsewhere depend on this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def literal(value: str) -> str:
    """Quote a Python string as a SQL literal. Braces are escaped to prevent ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def identifier(name: str) -> str:
    """Quote a column or field name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex. Unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def strip_or_null(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return rf"nullif(regexp_replace({text}, r'\A\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', ''), '')"


def last_path_segment(url: str) -> str:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return f"substring_index({url}, '/', -1)"


def surrogate_key(*values: str) -> str:
    """Build a surrogate key: the MD5 hex digest of the values cast to strings and joined with dashes."""
    parts = ", ".join(
        f"coalesce(CAST({value} AS STRING), '{NULL_KEY_PLACEHOLDER}')"
        for value in values
    )
    return f"md5(concat_ws('-', {parts}))"
