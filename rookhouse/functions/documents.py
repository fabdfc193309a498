"""Expressions for parsing unvalidated JSON."""

from __future__ import annotations

import secrets

from rookhouse.functions.logic import let_binding
from rookhouse.functions.text import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
_END_SENTINEL = secrets.token_hex(8)


def parse_document(text: str, schema: str) -> str:
    """Parse a JSON string with ``schema``. Malformed documents and values of the wrong type become null.

    Spark's parsers ignore trailing content and return partial results for truncated input, so the text is
    wrapped between two random sentinel keys. It is a single complete value only if those keys are adjacent.
    ``from_json`` skips undeclared fields and is the fast path. A single type mismatch makes it discard a
    whole array or map, so the few affected documents are reparsed as variants and cast value by value.
    """
    wrapped_json = f"""concat('{{"sealed":{{"a{_END_SENTINEL}":', {text}, ',"z{_END_SENTINEL}":null}}}}')"""

    def unwrap(map_expr: str) -> str:
        return f"IF(map_keys({map_expr}) = array('a{_END_SENTINEL}', 'z{_END_SENTINEL}'), map_values({map_expr})[0], NULL)"

    parsed = f"from_json({wrapped_json}, {literal(f'sealed MAP<STRING, {schema}>, misfit STRING')}, {_STRICT_JSON_OPTIONS})"
    variant_map = json_path(
        f"try_parse_json({wrapped_json})", "$.sealed", "MAP<STRING, VARIANT>"
    )
    variant_fallback = json_path(
        let_binding(variant_map, "members", unwrap("members")), "$", schema
    )
    result_expr = (
        f"IF(parsed.misfit IS NULL, {unwrap('parsed.sealed')}, {variant_fallback})"
    )
    return let_binding(parsed, "parsed", result_expr)


def deduplicate_keys(map_expr: str, key_type: str = "STRING") -> str:
    """Deduplicate a parsed object's keys, compared as ``key_type``, keeping the last entry for each."""
    typed_keys = f"try_cast(map_keys(members) AS ARRAY<{key_type}>)"
    has_later_duplicate = f"array_contains(slice({typed_keys}, place + 2, size(members)), try_cast(member.key AS {key_type}))"
    deduplicated = f"map_from_entries(filter(map_entries(members), (member, place) -> {has_later_duplicate} IS NOT TRUE))"
    has_duplicates = f"size(array_distinct({typed_keys})) < size(members)"
    return let_binding(
        map_expr, "members", f"IF({has_duplicates}, {deduplicated}, members)"
    )


def json_path(variant: str, path: str, type_name: str = "STRING") -> str:
    """Extract the value at ``path`` from a variant, or null if it is missing or cannot be cast."""
    return f"try_variant_get({variant}, {literal(path)}, {literal(type_name)})"


def is_json_object(variant: str) -> str:
    """Check whether a variant is a JSON object. The result is never null."""
    return f"({json_path(variant, '$', 'STRUCT<>')} IS NOT NULL)"


def json_type(variant: str) -> str:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``number`` or ``null`` (also for SQL NULL)."""
    return (
        f"CASE WHEN {variant} IS NULL THEN 'null' WHEN {is_json_object(variant)} THEN 'object'"
        f" ELSE decode(substring_index(schema_of_variant({variant}), '<', 1),"
        " 'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'VOID', 'null', 'number') END"
    )
