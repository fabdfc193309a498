"""Parse a JSON string column into typed columns and rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rookhouse.functions.casts import EPOCH, JSON, lenient_cast, strict_cast
from rookhouse.functions.documents import deduplicate_keys, parse_document
from rookhouse.functions.text import identifier
from rookhouse.operators.frames import project

_SCALAR_TYPE = re.compile(
    f"string|boolean|int|bigint|double|date|timestamp_ntz|{EPOCH}|{JSON}"
)
_DECIMAL_TYPE = re.compile(r"decimal\(\d+, ?\d+\)")
_NESTED_TYPE = re.compile(r"(array|map|struct)<.*>")


class MappingError(ValueError):
    """A field mapping is missing or malformed."""


class Field(NamedTuple):
    """An output column's name, dotted JSON path and type (a Spark SQL type, ``epoch`` or ``json``)."""

    name: str
    path: str
    type: str = "string"


class FieldMapping:
    """An ordered, validated list of fields that defines both the parse schema and the projection.

    Excluded fields are not parsed at all. With ``strict``, a value that cannot be cast fails the
    job instead of becoming null.
    """

    def __init__(
        self,
        fields: Sequence[Sequence[str]],
        exclude: Sequence[str] = (),
        strict: bool = False,
    ):
        if not isinstance(fields, (list, tuple)) or not fields:
            raise MappingError("A mapping is a non-empty list of (name, path, type).")
        validated_fields = [self._checked(field) for field in fields]
        names = [field.name for field in validated_fields]
        if len({name.lower() for name in names}) < len(names):
            raise MappingError(f"A name is used twice in {names}.")
        if isinstance(exclude, str) or not set(exclude) <= set(names):
            raise MappingError(
                f"Can only exclude a list of names out of {names}, got {exclude!r}."
            )
        self.fields = [field for field in validated_fields if field.name not in exclude]
        self.strict = strict
        self.schema = self._struct(
            [(field.path.split("."), self._parsed_as(field)) for field in self.fields]
        )

    def columns(self, document_col: str) -> dict[str, str]:
        """Return the SQL expression for each field, given a column parsed with :attr:`schema`."""
        cast = strict_cast if self.strict else lenient_cast
        field_exprs = {}
        for field in self.fields:
            field_ref = ".".join(
                [document_col, *map(identifier, field.path.split("."))]
            )
            source_expr = (
                f"CAST({field_ref} AS STRING)"
                if _DECIMAL_TYPE.fullmatch(field.type)
                else field_ref
            )
            field_exprs[field.name] = cast(source_expr, field.type)
        return field_exprs

    @staticmethod
    def _checked(entry: Sequence[str]) -> Field:
        is_triple = isinstance(entry, (list, tuple)) and len(entry) == 3
        if not is_triple or not all(
            isinstance(part, str) and part.strip() for part in entry
        ):
            raise MappingError(f"Expected (name, path, type), got {entry!r}.")
        field = Field(*entry)
        if not all(field.path.split(".")):
            raise MappingError(
                f"The path of {field.name} has an empty step: {field.path!r}."
            )
        if not any(
            pattern.fullmatch(field.type)
            for pattern in (_SCALAR_TYPE, _DECIMAL_TYPE, _NESTED_TYPE)
        ):
            raise MappingError(f"The type of {field.name} is unknown: {field.type!r}.")
        return field

    @staticmethod
    def _parsed_as(field: Field) -> str:
        """Return the parse type: string for scalars, so quoted numbers cast; variant for decimals, to keep precision."""
        if field.type == JSON or _DECIMAL_TYPE.fullmatch(field.type):
            return "variant"
        return field.type if _NESTED_TYPE.fullmatch(field.type) else "string"

    @classmethod
    def _struct(cls, leaves: list[tuple[list[str], str]]) -> str:
        struct_fields = []
        for segment in dict.fromkeys(path[0] for path, _ in leaves):
            subpaths = [
                (path[1:], data_type)
                for path, data_type in leaves
                if path[0] == segment
            ]
            data_types = {data_type for path, data_type in subpaths if not path}
            if nested_leaves := [leaf for leaf in subpaths if leaf[0]]:
                data_types.add(cls._struct(nested_leaves))
            if len(data_types) > 1:
                raise MappingError(
                    f"The field {segment!r} is declared with conflicting shapes."
                )
            struct_fields.append(f"{identifier(segment)}: {data_types.pop()}")
        return f"struct<{', '.join(struct_fields)}>"


def with_document(df: DataFrame, schema: str, json_col: str = "payload") -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, exactly once per row.

    Spark inlines a projected expression into every filter on it. Emitting the document from a
    single-row generator prevents that, while still allowing predicate pushdown on other columns.
    """
    return project(
        df, "*", document=f"explode(array({parse_document(json_col, schema)}))"
    )


def typed_projection(
    df: DataFrame, mapping: FieldMapping, json_col: str = "payload"
) -> DataFrame:
    """Add ``is_object`` (whether ``json_col`` is a JSON object), then the mapped fields in declaration order."""
    parsed_df = with_document(df, mapping.schema, json_col)
    return project(
        parsed_df,
        "* EXCEPT (document)",
        is_object="document IS NOT NULL",
        **mapping.columns("document"),
    )


def explode_array(
    df: DataFrame, array_col: str, index_col: str, element_col: str
) -> DataFrame:
    """Return one row per element with its zero-based index. Null or empty arrays produce no rows."""
    return df.selectExpr(
        "*", f"posexplode({array_col}) AS ({index_col}, {element_col})"
    )


def explode_object(
    df: DataFrame, map_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Return one row per entry of a JSON object parsed as a map, keeping the last value of a duplicate key."""
    return df.selectExpr(
        "*", f"explode({deduplicate_keys(map_col)}) AS ({key_col}, {value_col})"
    )
