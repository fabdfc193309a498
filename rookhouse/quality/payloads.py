"""Data quality audits for the unvalidated JSON payloads in the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookhouse.functions.chess import CLOCK_PATTERN
from rookhouse.functions.documents import is_json_object, json_type
from rookhouse.functions.text import literal, matches
from rookhouse.operators.documents import (
    Field,
    FieldMapping,
    typed_projection,
    with_document,
)
from rookhouse.operators.frames import (
    create_literal_df,
    project,
    summarize,
    union_by_name,
    union_selected,
)
from rookhouse.operators.joins import lookup
from rookhouse.session import pin
from rookhouse.sources.store import Table

_TYPE_VALIDATORS = {
    "integer": lambda expr: f"({matches(expr, '[-+]?[0-9]+')} AND try_cast({expr} AS BIGINT) IS NOT NULL)",
    "number": lambda expr: matches(expr, r"[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"),
    "boolean": lambda expr: f"({expr} IN ('true', 'false'))",
    "clock": lambda expr: matches(expr, CLOCK_PATTERN),
}

# Fields that the models cast, as (name, JSON path, expected format).
_GAME_FIELD_FORMATS = (
    ("WhiteElo", "parsed_pgn.headers.WhiteElo", "integer"),
    ("BlackElo", "parsed_pgn.headers.BlackElo", "integer"),
    ("accuracies.white", "accuracies.white", "number"),
    ("accuracies.black", "accuracies.black", "number"),
    ("start_time", "start_time", "number"),
    ("clock", "parsed_pgn.moves", "clock"),
)
_PROFILE_FIELD_FORMATS = (
    ("followers", "followers", "integer"),
    ("joined", "joined", "integer"),
    ("last_online", "last_online", "integer"),
    ("is_streamer", "is_streamer", "boolean"),
    ("verified", "verified", "boolean"),
)
_ROUND_CLOCKS_TYPE = (
    "map<string, struct<white: struct<clock: string>, black: struct<clock: string>>>"
)


class BadValuesError(ValueError):
    """Raised in strict mode when a payload value doesn't match its declared type."""


def _validate_values(
    df: DataFrame, source_table: str, field_formats: tuple[tuple[str, str, str], ...]
) -> DataFrame:
    """Return the non-null value count (``present``) and the malformed values (``bad``) for each row and field."""
    fields, stack_args = [], []
    for name, path, fmt in field_formats:
        column = name.replace(".", "_")
        fields.append(
            Field(column, path, _ROUND_CLOCKS_TYPE if fmt == "clock" else "string")
        )
        clocks_expr = f"concat(map_values({column}).white.clock, map_values({column}).black.clock)"
        values = (
            f"array_compact({clocks_expr if fmt == 'clock' else f'array({column})'})"
        )
        stack_args.append(
            f"{literal(name)}, array_size({values}), filter({values}, text -> NOT {_TYPE_VALIDATORS[fmt]('text')})"
        )
    return typed_projection(df, FieldMapping(fields)).selectExpr(
        f"'{source_table}' AS source_table",
        "struct(username, game_url, ingested_at_utc) AS row_key",
        f"stack({len(field_formats)}, {', '.join(stack_args)}) AS (field, present, bad)",
    )


def strict_cast_audit(
    raw_games: DataFrame,
    raw_player: DataFrame,
    bad_values_table: Table,
    strict: bool = False,
) -> DataFrame:
    """Count the non-null and malformed values of each cast field in a single pass.

    The models cast malformed values to null. This audit writes each one to ``bad_values_table`` with
    its row key and, if ``strict`` is set, raises :class:`BadValuesError` when there are any.
    """
    profiles_df = project(raw_player, "*", game_url="CAST(NULL AS STRING)")
    sources = {
        "raw_games": (raw_games, _GAME_FIELD_FORMATS),
        "raw_player": (profiles_df, _PROFILE_FIELD_FORMATS),
    }
    fields = [
        (table, name)
        for table, (_, field_formats) in sources.items()
        for name, _, _ in field_formats
    ]
    validated_df = union_by_name(
        [
            *(
                _validate_values(df, table, field_formats)
                for table, (df, field_formats) in sources.items()
            ),
            create_literal_df(
                raw_games.sparkSession, ["source_table", "field"], fields
            ),
        ]
    )
    # Keep the key only on invalid rows, so partial aggregation combines the valid rows before the shuffle.
    keyed_df = project(
        validated_df,
        "source_table",
        "field",
        "present",
        "bad",
        row_key="IF(size(bad) > 0, row_key, NULL)",
    )
    audit_df = pin(
        summarize(
            keyed_df,
            ["source_table", "field", "row_key", "bad"],
            copies="count(*)",
            present="sum(present)",
        )
    )

    bad_df = bad_values_table.replace(
        project(
            audit_df,
            "source_table",
            "field",
            "row_key.*",
            "copies",
            value="explode(bad)",
        )
    )
    if strict and (example := bad_df.take(1)):
        raise BadValuesError(
            f"Some payload values don't fit their declared type, such as {example[0]}."
        )
    return summarize(
        audit_df,
        ["source_table", "field"],
        present_count="coalesce(sum(present), 0)",
        bad_count="coalesce(sum(array_size(bad) * copies), 0)",
    )


def payload_schema_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the payload count, share and first/last seen times per table, top-level field and JSON type."""
    payloads_df = union_selected(
        raw_tables, ["ingested_at_utc", "payload"], "source_table"
    )
    objects_df = with_document(payloads_df, "VARIANT").filter(
        is_json_object("document")
    )
    fields_df = objects_df.lateralJoin(
        payloads_df.sparkSession.tvf.variant_explode_outer(col("document").outer())
    )
    counts_df = pin(
        summarize(
            project(fields_df, "*", field="key", json_type=json_type("value")),
            ["source_table", "field", "json_type"],
            row_count="count(*)",
            first_seen_at="min(ingested_at_utc)",
            last_seen_at="max(ingested_at_utc)",
            # Count each object once: it has exactly one row at pos 0, or one with a null pos if it is empty.
            objects_begun="count_if(coalesce(pos, 0) = 0)",
        )
    )
    totals_df = summarize(counts_df, ["source_table"], objects="sum(objects_begun)")
    return project(
        lookup(counts_df.filter("field IS NOT NULL"), totals_df, ["source_table"]),
        "source_table",
        "field",
        "json_type",
        "row_count",
        "row_count / objects AS share",
        "first_seen_at",
        "last_seen_at",
    )
