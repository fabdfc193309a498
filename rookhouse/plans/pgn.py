"""Export of games to Portable Game Notation (PGN), the standard text format for chess programs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.chess import white_score
from rookhouse.models.games import distinct_games
from rookhouse.models.moves import ORDERED_ROUNDS
from rookhouse.operators.frames import project
from rookhouse.session import stage_as_parquet
from rookhouse.sources.store import Store

EXPORT_FOLDER_KEY = "exported_to"

_RESULT = f"IF({white_score('result')} IS NULL, '*', result)"
# The Seven Tag Roster required in every PGN game, in standard order.
_TAGS = {
    "Event": "event",
    "Site": "game_url",
    "Date": "coalesce(replace(string(date(end_dt)), '-', '.'), '????.??.??')",
    "Round": "'-'",
    "White": "white_username",
    "Black": "black_username",
    "Result": _RESULT,
}


def _tag_expr(name: str, value: str) -> str:
    escaped = rf"""replace(replace({value}, '\\', '\\\\'), '"', '\\"')"""
    return f"""concat('[{name} "', coalesce({escaped}, '?'), '"]')"""


def _half_move_expr(side: str, number_suffix: str) -> str:
    """Build SQL that formats a side's move with its number and clock; null if it or an earlier round is missing."""
    clock = f"coalesce(concat(' {{[%clk ', played.sides.{side}.clock, ']}}'), '')"
    return f"IF(played.round = place + 1, concat(played.round, '{number_suffix} ', played.sides.{side}.move, {clock}), NULL)"


def pgn_games(games: DataFrame) -> DataFrame:
    """Return one row per distinct game with its ``pgn`` text, ``half_moves`` count and ``truncated`` flag.

    PGN can't skip a move, so each game ends before its first missing move, and is flagged as truncated
    if any stored move is omitted.
    """
    move_pair = (
        f"array({_half_move_expr('white', '.')}, {_half_move_expr('black', '...')})"
    )
    plies = f"flatten(transform(filter({ORDERED_ROUNDS}, played -> played.round > 0), (played, place) -> {move_pair}))"
    stored_ply_count = "array_size(array_compact(concat(map_values(moves).white.move, map_values(moves).black.move)))"
    tags = ", ".join(_tag_expr(name, value) for name, value in _TAGS.items())
    formatted = project(
        games,
        "*",
        plies=plies,
        half_moves="coalesce(array_position(transform(array_append(plies, NULL), ply -> ply IS NULL), true) - 1, 0)",
        truncated=f"coalesce({stored_ply_count}, 0) > half_moves",
        pgn=rf"concat_ws('\n', {tags}, '', concat_ws(' ', slice(plies, 1, int(half_moves)), {_RESULT}))",
    )
    columns = ("half_moves", "truncated", "pgn")
    return project(
        distinct_games(formatted, **{name: name for name in columns}),
        "game_url",
        *columns,
    )


def export_pgn(games: DataFrame, store: Store) -> DataFrame:
    """Write the output of :func:`pgn_games` as text files, with a blank line after each game, and return it.

    The files are written to a new folder. Once they are complete, the ``pgn_games`` model is overwritten with
    metadata pointing to that folder. Only then do they supersede the previous export.
    """
    games = stage_as_parquet(games)
    folder = store.new_artifact("pgn", "exports")
    games.select("pgn").write.text(folder, lineSep="\n\n")
    return store.model("pgn_games").replace(games, {EXPORT_FOLDER_KEY: folder})
