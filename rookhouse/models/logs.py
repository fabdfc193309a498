"""Typed views of the statistics, tournament and games-to-move logs, and generic log compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.casts import EPOCH
from rookhouse.functions.logic import conditional
from rookhouse.functions.times import (
    epoch_to_timestamp,
    parse_date,
    parse_datetime,
    seconds_between,
    utc_timestamp,
)
from rookhouse.models.profiles import POLL_KEY
from rookhouse.operators.documents import (
    Field,
    FieldMapping,
    explode_array,
    explode_object,
    with_document,
)
from rookhouse.operators.frames import project, summarize, union_selected
from rookhouse.operators.runs import collapse_runs
from rookhouse.sources.schemas import GAME_KEY

TIME_CLASSES = ("bullet", "blitz", "rapid", "daily")
TOURNAMENT_STAGES = ("finished", "in_progress", "registered")

STATS_FIELDS = (
    Field("rating", "last.rating", "bigint"),
    Field("rating_deviation", "last.rd", "bigint"),
    Field("rated_dt", "last.date", EPOCH),
    Field("wins", "record.win", "bigint"),
    Field("losses", "record.loss", "bigint"),
    Field("draws", "record.draw", "bigint"),
)


def _explode_payload_members(
    log_df: DataFrame, member_names: Sequence[str], schema: str, key_column: str
) -> DataFrame:
    """Explode payloads to one row per poll and requested top-level ``member`` that matches the schema."""
    polls = log_df.dropDuplicates(list(POLL_KEY))
    parsed_df = with_document(
        polls, f"STRUCT<{', '.join(f'{name}: {schema}' for name in member_names)}>"
    )
    map_entries = ", ".join(f"'{name}', document.{name}" for name in member_names)
    return explode_object(
        parsed_df, f"map({map_entries})", key_column, "member"
    ).filter("member IS NOT NULL")


def typed_player_stats(
    raw_player_stats: DataFrame, mapping: FieldMapping | None = None
) -> DataFrame:
    """Return one row per poll and time class with the mapped statistics fields."""
    mapping = mapping or FieldMapping(STATS_FIELDS)
    return project(
        _explode_payload_members(
            raw_player_stats, TIME_CLASSES, mapping.schema, "time_class"
        ),
        "username",
        f"{utc_timestamp('ingested_at_utc')} AS ingested_dt",
        "time_class",
        **mapping.columns("member"),
    )


def tournament_entries(raw_tournaments: DataFrame) -> DataFrame:
    """Return one row per poll and listed tournament. ``unparsed`` flags non-empty entry times that fail to parse."""
    schema = "ARRAY<STRUCT<url: STRING, status: STRING, entered_at: STRING>>"
    entries_by_stage = _explode_payload_members(
        raw_tournaments, TOURNAMENT_STAGES, schema, "stage"
    )
    return project(
        explode_array(entries_by_stage, "member", "entry_index", "entry"),
        *POLL_KEY,
        "stage",
        "entry_index",
        tournament_url="entry.url",
        status="entry.status",
        entered_dt=parse_datetime("entry.entered_at"),
        entered_date=parse_date("entry.entered_at"),
        unparsed="coalesce(entry.entered_at != '', false) AND entered_dt IS NULL",
    )


def pending_daily_moves(
    raw_games_to_move: DataFrame, raw_games: DataFrame
) -> DataFrame:
    """Return one row per player and daily game seen awaiting a move, with its minimum time to deadline and end time."""
    schema = "STRUCT<games: ARRAY<STRUCT<url: STRING, move_by: STRING, last_activity: STRING>>>"
    polled_games = with_document(raw_games_to_move, schema).selectExpr(
        *POLL_KEY, "inline(document.games) AS (game_url, move_by, last_activity)"
    )
    deadline = conditional(
        "try_cast(move_by AS DOUBLE) != 0", epoch_to_timestamp("move_by")
    )
    pending_games = summarize(
        polled_games.filter("game_url != ''"),
        GAME_KEY,
        polls="count(DISTINCT ingested_at_utc)",
        first_seen_at="min(ingested_at_utc)",
        last_seen_at="max(ingested_at_utc)",
        turns="count(DISTINCT last_activity)",
        min_seconds_left=f"min({seconds_between(utc_timestamp('ingested_at_utc'), deadline)})",
    )
    return pending_games.join(
        project(raw_games, *GAME_KEY, ended_at="end_time_utc"), list(GAME_KEY), "left"
    )


def deduplicate_polls(logs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the logs and return distinct rows of ``log_name``, the poll key and the given columns."""
    return union_selected(logs, [*POLL_KEY, *columns], "log_name").distinct()


def compact_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per log, player and run of consecutive polls with the same payload and error."""
    response_columns = ["payload", "error"]
    runs = collapse_runs(
        deduplicate_polls(logs, *response_columns),
        ["log_name", "username"],
        ["ingested_at_utc"],
        response_columns,
    )
    return project(
        runs,
        "log_name",
        "username",
        "first_at",
        "last_at",
        "run_length AS polls",
        *response_columns,
    )
