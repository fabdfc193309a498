"""Incremental sessionization of games and polls, which may arrive out of order.

A session is itself an interval, so merging it with new intervals is equivalent to merging all the
original intervals. For append-only input, the output table is therefore the only state required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.times import add_seconds
from rookhouse.models.activity import GAP_SECONDS, PAD_SECONDS
from rookhouse.models.games import IS_LIVE, TIMING_FIELDS, parse_games
from rookhouse.models.profiles import parse_profiles
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.operators.sessions import merge_intervals
from rookhouse.session import pin
from rookhouse.sources.store import Table
from rookhouse.streaming.sinks import MicroBatch

SESSION_KEY = ["username", "session_start_dt"]


def build_activity_intervals(raw_games: DataFrame, raw_player: DataFrame) -> DataFrame:
    """Return an interval per live game (``games`` = 1) and a zero-length one with no URL per last-online time."""
    live_games = parse_games(raw_games, fields=TIMING_FIELDS).filter(IS_LIVE)
    game_intervals = project(
        live_games, "username", "game_url", "start_dt", "end_dt", games="1L"
    )
    polls = parse_profiles(raw_player, ["reported_online_dt"])
    online_intervals = project(
        polls,
        "username",
        start_dt="reported_online_dt",
        end_dt="reported_online_dt",
        games="0L",
    )
    return union_by_name([game_intervals, online_intervals]).filter(
        "end_dt >= start_dt"
    )


def filter_near_intervals(
    df: DataFrame,
    start_col: str,
    end_col: str,
    intervals: DataFrame,
    margin_seconds: float,
) -> DataFrame:
    """Keep rows whose time range is within ``margin_seconds`` of the overall range of their player's intervals.

    The global range of all intervals is applied as a separate filter so that older files can be skipped.
    """
    bound_exprs = {
        "_from": add_seconds("min(start_dt)", -margin_seconds),
        "_until": add_seconds("max(end_dt)", margin_seconds),
    }
    player_bounds, metrics = materialize_iteration(
        summarize(intervals, ["username"], **bound_exprs),
        players="count(*)",
        first="string(min(_from))",
        last="string(max(_until))",
    )
    if not metrics["players"]:
        return df.filter("false")
    pruned_df = df.filter(
        f"{end_col} >= TIMESTAMP_NTZ'{metrics['first']}' AND {start_col} <= TIMESTAMP_NTZ'{metrics['last']}'"
    )
    joined_df = lookup(
        pruned_df,
        broadcast_if_small(player_bounds, metrics["players"]),
        ["username"],
        "inner",
    )
    return joined_df.filter(f"{end_col} >= _from AND {start_col} <= _until").drop(
        *bound_exprs
    )


def find_adjacent_sessions(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the stored sessions that ``intervals`` could extend or bridge, materialized as unpadded intervals."""
    adjacent_sessions = filter_near_intervals(
        sessions,
        "session_start_dt",
        "session_end_dt",
        intervals,
        GAP_SECONDS - PAD_SECONDS,
    )
    unpadded_start = add_seconds("session_start_dt", PAD_SECONDS)
    unpadded_end = add_seconds("session_end_dt", -PAD_SECONDS)
    return pin(
        project(
            adjacent_sessions,
            "username",
            "games",
            start_dt=unpadded_start,
            end_dt=unpadded_end,
        )
    )


def pad_sessions(sessions: DataFrame) -> DataFrame:
    """Pad merged intervals on both sides and project them to the sessions table schema."""
    return project(
        sessions,
        "username",
        session_start_dt=add_seconds("start_dt", -PAD_SECONDS),
        session_end_dt=add_seconds("end_dt", PAD_SECONDS),
        games="games",
    )


def build_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each player's activity intervals into padded sessions."""
    return pad_sessions(
        merge_intervals(intervals, ["username"], GAP_SECONDS, ["games"])
    )


def merge_into_sessions(batch: MicroBatch, table: Table) -> None:
    """Merge a batch's intervals with the adjacent stored sessions and replace those sessions with the result."""
    if batch.is_in(table):
        return
    if not table.exists():
        table.replace(build_sessions(batch.rows), batch.receipt)
        return
    new_intervals = pin(batch.rows.drop("game_url"))
    adjacent_sessions = find_adjacent_sessions(table.read(), new_intervals)
    table.exchange(
        project(pad_sessions(adjacent_sessions), *SESSION_KEY),
        build_sessions(union_by_name([new_intervals, adjacent_sessions])),
        batch.receipt,
    )
