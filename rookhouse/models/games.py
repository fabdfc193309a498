"""The typed games model and its per-player and deduplicated views."""

from __future__ import annotations

from collections.abc import Collection
from typing import Literal

from pyspark.sql import DataFrame

from rookhouse.functions.casts import EPOCH
from rookhouse.functions.chess import (
    infer_start,
    time_control_increment,
    time_control_seconds,
    white_score,
)
from rookhouse.functions.documents import deduplicate_keys, parse_document
from rookhouse.functions.logic import conditional
from rookhouse.functions.text import surrogate_key
from rookhouse.functions.times import utc_timestamp
from rookhouse.operators.documents import Field, FieldMapping, typed_projection
from rookhouse.operators.extremes import flag_extremes
from rookhouse.operators.frames import project, summarize

MoveSelection = Literal["none", "daily", "all"]

# A game with a null time class matches neither predicate.
IS_DAILY = "time_class = 'daily'"
IS_LIVE = "time_class != 'daily'"

_SIDE_TYPE = "struct<move: string, clock: string>"
ROUND_TYPE = f"struct<white: {_SIDE_TYPE}, black: {_SIDE_TYPE}>"
_MOVES_FIELD = Field("stated_moves", "parsed_pgn.moves", f"map<string, {ROUND_TYPE}>")

_CORE_FIELDS = (
    Field("uuid", "uuid"),
    Field("time_class", "time_class"),
    Field("time_control", "time_control"),
    Field("rated", "rated"),
    Field("eco", "eco"),
    Field("tournament_url", "tournament"),
    Field("stated_start_dt", "start_time", EPOCH),
    Field("white_accuracy", "accuracies.white", "decimal(38,25)"),
    Field("black_accuracy", "accuracies.black", "decimal(38,25)"),
    Field("result", "parsed_pgn.result"),
    Field("white_username", "parsed_pgn.headers.White"),
    Field("black_username", "parsed_pgn.headers.Black"),
    Field("white_elo", "parsed_pgn.headers.WhiteElo", "bigint"),
    Field("black_elo", "parsed_pgn.headers.BlackElo", "bigint"),
    Field("start_time_of_day", "parsed_pgn.headers.StartTime"),
)
_DETAIL_FIELDS = (
    Field("rules", "rules"),
    Field("initial_setup", "initial_setup"),
    Field("fen", "fen"),
    Field("tcn", "tcn"),
    Field("event", "parsed_pgn.headers.Event"),
    Field("termination", "parsed_pgn.headers.Termination"),
    Field("final_position", "parsed_pgn.headers.CurrentPosition"),
)

CORE_FIELDS = frozenset(field.name for field in _CORE_FIELDS)
ALL_FIELDS = CORE_FIELDS | {field.name for field in _DETAIL_FIELDS}
TIMING_FIELDS = frozenset(
    [
        "uuid",
        "time_class",
        "time_control",
        "stated_start_dt",
        "start_time_of_day",
        "white_username",
        "black_username",
    ]
)
"""Fields required by timelines and sessions. Always parsed, since ``id`` and ``start_dt`` derive from them."""

TYPED_GAME_COLUMNS = tuple("""
    id flag_first_game flag_latest_game start_dt end_dt time_control game_url uuid username event
    time_class eco fen tcn rated rules initial_setup result termination final_position white_username
    black_username tournament_url white_accuracy black_accuracy white_elo black_elo ingested_dt
    time_control_seconds time_control_increment_seconds moves
    """.split())
PLAYER_GAME_COLUMNS = tuple("""
    username game_url end_dt time_class eco tournament_url colour opponent rating opponent_rating
    accuracy score
    """.split())


def parse_games(
    raw_games: DataFrame,
    moves: MoveSelection = "none",
    fields: Collection[str] = CORE_FIELDS,
) -> DataFrame:
    """Parse raw games into typed columns. Needs no shuffle, so it supports both batch and streaming input.

    ``fields`` selects the fields to parse. ``moves`` selects which games have their moves parsed,
    since moves account for most of a document's size and parsing time.
    """
    selected_fields = [
        field
        for field in (*_CORE_FIELDS, *_DETAIL_FIELDS)
        if field.name in TIMING_FIELDS.union(fields)
    ]
    derived_columns = {
        "id": surrogate_key("username", "game_url", "uuid"),
        "end_dt": utc_timestamp("end_time_utc"),
        "ingested_dt": utc_timestamp("ingested_at_utc"),
        "start_dt": infer_start("stated_start_dt", "end_dt", "start_time_of_day"),
        "time_control_seconds": time_control_seconds("time_control"),
        "time_control_increment_seconds": time_control_increment("time_control"),
    }
    drop_columns = "payload, is_object, stated_start_dt, start_time_of_day"
    if moves == "daily":
        document = parse_document("payload", FieldMapping([_MOVES_FIELD]).schema)
        derived_columns["moves"] = conditional(
            IS_DAILY, deduplicate_keys(f"{document}.{_MOVES_FIELD.path}", "INT")
        )
    elif moves == "all":
        selected_fields = [*selected_fields, _MOVES_FIELD]
        drop_columns = f"{drop_columns}, {_MOVES_FIELD.name}"
        derived_columns["moves"] = deduplicate_keys(_MOVES_FIELD.name, "INT")
    return project(
        typed_projection(raw_games, FieldMapping(selected_fields)),
        f"* EXCEPT ({drop_columns})",
        **derived_columns,
    )


def typed_games(raw_games: DataFrame) -> DataFrame:
    """Return one row per player and game with all fields, moves, and first and latest game flags."""
    flagged_df = flag_extremes(
        raw_games, ["username"], "end_time_utc", "flag_first_game", "flag_latest_game"
    )
    return project(parse_games(flagged_df, "all", ALL_FIELDS), *TYPED_GAME_COLUMNS)


def split_by_time_class(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split games into ``(daily, live)`` DataFrames."""
    return games.filter(IS_DAILY), games.filter(IS_LIVE)


def player_side_expr(column: str) -> str:
    """Return an expression selecting ``white_<column>`` or ``black_<column>`` by the player's ``colour``."""
    return conditional("colour = 'white'", f"white_{column}", f"black_{column}")


def _opponent_side_expr(column: str) -> str:
    return conditional("colour = 'white'", f"black_{column}", f"white_{column}")


def with_player_side(games: DataFrame) -> DataFrame:
    """Add the tracked player's colour, opponent, ratings, accuracy and score to parsed games.

    Usernames are matched case-insensitively. Games where neither side matches the player are dropped.
    """
    colour_expr = "CASE lower(username) WHEN lower(white_username) THEN 'white' WHEN lower(black_username) THEN 'black' END"
    return project(
        games,
        "*",
        colour=colour_expr,
        opponent=f"lower({_opponent_side_expr('username')})",
        rating=player_side_expr("elo"),
        opponent_rating=_opponent_side_expr("elo"),
        accuracy=player_side_expr("accuracy"),
        score=conditional(
            "colour = 'white'", white_score("result"), f"1 - {white_score('result')}"
        ),
    ).filter("colour IS NOT NULL")


def player_games(games: DataFrame) -> DataFrame:
    """Return parsed games from the tracked player's perspective."""
    return project(with_player_side(games), *PLAYER_GAME_COLUMNS)


def distinct_games(games: DataFrame, **extra_columns: str) -> DataFrame:
    """Deduplicate games by ``game_url``, since a game is stored once per tracked player.

    All values, including the ``extra_columns`` expressions, come from a single record. Records with a
    result are preferred, with ties broken by latest ingestion time and then by smallest username.
    """
    columns = {
        "white_account": "lower(white_username)",
        "black_account": "lower(black_username)",
        **{
            name: name
            for name in (
                "end_dt",
                "time_class",
                "eco",
                "tournament_url",
                "white_elo",
                "black_elo",
            )
        },
        "white_score": white_score("result"),
        **extra_columns,
    }
    struct_fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    sort_key = "struct(result IS NULL, -unix_micros(ingested_at_utc), username)"
    deduplicated_df = summarize(
        games,
        ["game_url"],
        copies="count(*)",
        copy=f"min_by(named_struct({struct_fields}), {sort_key})",
    )
    return project(deduplicated_df, "game_url", "copies", "copy.*")
