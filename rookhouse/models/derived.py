"""Model readers that use materialized tables when available and otherwise derive the models from raw data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from rookhouse.functions.logic import conditional
from rookhouse.functions.times import utc_instant
from rookhouse.models.activity import game_activity, online_intervals
from rookhouse.models.catalog import RAW_INPUTS, is_current, get_lineage
from rookhouse.models.games import (
    ALL_FIELDS,
    CORE_FIELDS,
    IS_DAILY,
    TIMING_FIELDS,
    MoveSelection,
    distinct_games,
    parse_games,
    player_games,
)
from rookhouse.models.profiles import online_history
from rookhouse.operators.frames import filter_valid, project
from rookhouse.sources.files import Inputs


def read_model_if_fresh(inputs: Inputs, name: str) -> DataFrame | None:
    """Read a materialized model, or return None if it is missing or stale relative to the available raw tables."""
    table = inputs.store.model(name)
    if not table.exists():
        return None
    has_raw_tables = any(map(inputs.has, get_lineage(name).intersection(RAW_INPUTS)))
    return (
        table.read()
        if not has_raw_tables or is_current(name, inputs, inputs.store)
        else None
    )


def to_parsed_games(
    typed_games: DataFrame,
    moves: MoveSelection = "none",
    fields: Collection[str] = CORE_FIELDS,
) -> DataFrame:
    """Convert the materialized games model to the schema returned by ``parse_games``."""
    move_columns = {
        "none": {},
        "daily": {"moves": conditional(IS_DAILY, "moves")},
        "all": {"moves": "moves"},
    }[moves]
    timestamp_columns = {
        "end_time_utc": utc_instant("end_dt"),
        "ingested_at_utc": utc_instant("ingested_dt"),
    }
    unused_fields = ALL_FIELDS - TIMING_FIELDS.union(fields)
    return project(
        typed_games.drop(*unused_fields),
        "* EXCEPT (moves)",
        **timestamp_columns,
        **move_columns,
    )


def read_games(
    inputs: Inputs, moves: MoveSelection = "none", fields: Collection[str] = CORE_FIELDS
) -> DataFrame:
    """Read typed games, parsing the raw documents only if the games model is missing or stale."""
    if (typed_df := read_model_if_fresh(inputs, "typed_games")) is not None:
        return to_parsed_games(typed_df, moves, fields)
    return parse_games(inputs.documents("raw_games"), moves, fields)


def read_player_games(inputs: Inputs) -> DataFrame:
    """Read games from the tracked player's perspective."""
    return player_games(read_games(inputs))


def read_distinct_games(inputs: Inputs) -> DataFrame:
    """Read games deduplicated by game URL."""
    return distinct_games(
        read_games(
            inputs, fields=["eco", "tournament_url", "result", "white_elo", "black_elo"]
        )
    )


def intervals_from_raw(
    games: DataFrame, raw_player: DataFrame, raw_games: DataFrame
) -> DataFrame:
    """Build the activity intervals for sessionization. ``games`` must be parsed with daily moves.

    Logins are not deduplicated across polls, since duplicate points do not affect sessions.
    """
    polls = filter_valid(online_history(raw_player, raw_games), ["last_online_dt"])
    logins = project(
        polls, "username", start_dt="last_online_dt", end_dt="last_online_dt"
    )
    return online_intervals(logins, game_activity(games))


def read_intervals(inputs: Inputs, games: DataFrame | None = None) -> DataFrame:
    """Read the activity intervals for sessionization. Pass ``games`` to reuse already parsed games."""
    logins = read_model_if_fresh(inputs, "snapshot_logins")
    activity = read_model_if_fresh(inputs, "game_activity")
    if logins is not None and activity is not None:
        return online_intervals(logins, activity)
    games = read_games(inputs, "daily", TIMING_FIELDS) if games is None else games
    return intervals_from_raw(
        games, inputs.documents("raw_player"), inputs.table("raw_games")
    )
