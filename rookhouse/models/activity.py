"""Derive player activity from games and logins and group it into online sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.text import surrogate_key
from rookhouse.models.games import IS_LIVE, split_by_time_class
from rookhouse.models.moves import IS_TIMED, build_backward_timeline, was_played
from rookhouse.operators.frames import (
    filter_valid,
    project,
    union_by_name,
    union_selected,
)
from rookhouse.operators.sessions import chain_intervals, merge_intervals, padded_bounds

GAP_SECONDS = 600
"""Maximum inactivity gap within a session."""
PAD_SECONDS = 60
"""Padding added to both ends of a session to allow for logging in and out."""

# The only black_move value excluded from the uncorrected activity model.
_EXCLUDED_MOVE = "TERMINATION"


def join_games_with_daily_moves(games: DataFrame, daily_moves: DataFrame) -> DataFrame:
    """Join daily rounds to their games to add both players' usernames, then union with the live games."""
    game_columns = [
        "id AS game_id",
        "username",
        "time_class",
        "start_dt",
        "end_dt",
        "white_username",
        "black_username",
    ]
    daily, live = split_by_time_class(project(games, *game_columns))
    return union_by_name([live, daily_moves.join(daily, ["game_id", "username"])])


def _build_activity(
    rounds: DataFrame, moved_as_white: str, moved_as_black: str
) -> DataFrame:
    """Convert live games to intervals and daily moves to point events. Each (id, kind) is unique by construction."""
    candidates = rounds.selectExpr(
        "username",
        f"""stack(3,
            {IS_LIVE}, game_id, 'live', start_dt, end_dt,
            {IS_TIMED} AND {moved_as_white}, id, 'white', round_start_dt, round_start_dt,
            {IS_TIMED} AND {moved_as_black}, id, 'black', round_end_dt, round_end_dt
        ) AS (happened, id, kind, start_dt, end_dt)""",
    )
    activity = filter_valid(candidates, ["start_dt", "end_dt"], "happened")
    return project(activity, "id", "kind", "username", "start_dt", "end_dt")


def game_activity(games: DataFrame, daily_moves: DataFrame | None = None) -> DataFrame:
    """Return each player's live games as intervals and their own daily moves as point events.

    Username matching is case-sensitive, and the placeholder for an unplayed final black move counts as a move.
    :func:`corrected_game_activity` fixes both.

    If precomputed ``daily_moves`` are given, the moves in ``games`` are not read. Otherwise, daily move
    timestamps are computed in the same pass, which avoids a join.
    """
    as_white = "username = white_username"
    duplicates_white = f"coalesce({as_white} AND round_start_dt = round_end_dt, false)"
    as_black = f"username = black_username AND black_move != '{_EXCLUDED_MOVE}' AND NOT {duplicates_white}"
    rounds = (
        build_backward_timeline(games)
        if daily_moves is None
        else join_games_with_daily_moves(games, daily_moves)
    )
    return _build_activity(rounds, as_white, as_black).drop("kind")


def corrected_game_activity(games: DataFrame) -> DataFrame:
    """Return game activity with its ``kind``, matching usernames case-insensitively and excluding unplayed moves."""
    as_white = "lower(username) = lower(white_username)"
    as_black = f"lower(username) = lower(black_username) AND {was_played('black_move')}"
    return _build_activity(build_backward_timeline(games), as_white, as_black)


def online_intervals(logins: DataFrame, activity: DataFrame) -> DataFrame:
    """Union logins and game activity into the intervals when each player was online."""
    return union_selected(
        {"login": logins, "game": activity},
        ["username", "start_dt", "end_dt"],
        "source",
    )


def _format_sessions(sessions: DataFrame, pad_seconds: float) -> DataFrame:
    return project(
        sessions,
        f"{surrogate_key('username', 'session_no')} AS id",
        "username",
        session_id="CAST(session_no AS STRING)",
        **padded_bounds(pad_seconds),
    )


def online_sessions(
    intervals: DataFrame,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Build padded sessions per player, measuring each gap from the preceding interval."""
    return _format_sessions(
        chain_intervals(intervals, ["username"], gap_seconds), pad_seconds
    )


def merged_sessions(
    intervals: DataFrame,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Build non-overlapping padded sessions, measuring each gap from the running maximum end time."""
    return _format_sessions(
        merge_intervals(intervals, ["username"], gap_seconds), pad_seconds
    )


def event_sessions(
    events: DataFrame,
    user_col: str,
    time_col: str,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Sessionize timestamped user events with the :func:`merged_sessions` rule and count events per session."""
    intervals = project(
        filter_valid(events, [user_col, time_col]),
        user_col,
        start_dt=time_col,
        end_dt=time_col,
        event_count="1",
    )
    sessions = merge_intervals(intervals, [user_col], gap_seconds, sums=["event_count"])
    return project(
        sessions,
        user_col,
        "session_no",
        **padded_bounds(pad_seconds),
        event_count="event_count",
    )
