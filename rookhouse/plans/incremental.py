"""Incremental refresh of stored models, recomputing only the keys affected by raw data changes.

Rows arrive late and games are overwritten, so a timestamp watermark can't identify what is new. Each
refresh instead stores a fingerprint of the raw rows for every player or game, hashed from their key
and time columns, and recomputes the keys whose fingerprint changed. Fingerprints are committed last,
so an interrupted refresh can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rookhouse.functions.logic import is_distinct_from
from rookhouse.functions.times import seconds_between
from rookhouse.models.activity import online_sessions
from rookhouse.models.derived import intervals_from_raw
from rookhouse.models.games import TIMING_FIELDS, parse_games
from rookhouse.models.moves import MOVE_COLUMNS, timed_rounds
from rookhouse.models.profiles import POLL_KEY
from rookhouse.operators.frames import filter_valid, project, summarize, union_distinct
from rookhouse.operators.joins import lookup
from rookhouse.session import stage_as_parquet
from rookhouse.sources.schemas import GAME_KEY
from rookhouse.sources.store import Store, Table

SESSIONS_TABLE = "online_sessions"
ROUNDS_TABLE = "current_game_moves"

_GAME_VERSION = (*GAME_KEY, "ingested_at_utc", "end_time_utc")
_ROW_HASH = f"xxhash64({', '.join(_GAME_VERSION)})"
_MEASURED_FROM = "measured_from"
_SESSION_KEY = ["id", "username", "session_id"]


@contextmanager
def _track_changed_keys(
    fingerprints: DataFrame, keys: Sequence[str], state_table: Table
) -> Iterator[DataFrame]:
    """Yield keys whose ``fingerprint`` was added, changed or removed. Update the state table if the block succeeds."""
    previous = project(
        state_table.read_or_empty(fingerprints.schema), *keys, recorded="fingerprint"
    )
    joined = fingerprints.join(previous, list(keys), "full")
    changed = stage_as_parquet(
        joined.filter(is_distinct_from("fingerprint", "recorded")).drop("recorded")
    )
    yield project(changed, *keys)
    state_table.exchange(
        project(changed, *keys), filter_valid(changed, ["fingerprint"])
    )


def _compute_player_fingerprints(
    raw_games: DataFrame, raw_player: DataFrame
) -> DataFrame:
    row_versions = union_distinct(
        [project(raw_games, *_GAME_VERSION), project(raw_player, *POLL_KEY)]
    )
    return summarize(row_versions, ["username"], fingerprint=f"bit_xor({_ROW_HASH})")


def _compute_sessions(raw_games: DataFrame, raw_player: DataFrame) -> DataFrame:
    return online_sessions(
        intervals_from_raw(
            parse_games(raw_games, "daily", TIMING_FIELDS), raw_player, raw_games
        )
    )


def diff_sessions(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return one ``insert``, ``update`` or ``delete`` row per changed session, with its old and new bounds."""
    old = project(
        stored,
        *_SESSION_KEY,
        old_start_dt="session_start_dt",
        old_end_dt="session_end_dt",
    )
    new = project(
        rebuilt,
        *_SESSION_KEY,
        new_start_dt="session_start_dt",
        new_end_dt="session_end_dt",
    )
    change_type = """
        CASE WHEN old_start_dt IS NULL THEN 'insert' WHEN new_start_dt IS NULL THEN 'delete'
             WHEN old_start_dt != new_start_dt OR old_end_dt != new_end_dt THEN 'update' END AS change_type"""
    bounds = ["old_start_dt", "old_end_dt", "new_start_dt", "new_end_dt"]
    joined = project(
        old.join(new, _SESSION_KEY, "full"), *_SESSION_KEY, change_type, *bounds
    )
    return filter_valid(joined, ["change_type"])


def apply_session_changes(table: Table, changes: DataFrame, side: str = "new") -> None:
    """Apply all changes atomically, or roll them back with ``side="old"``. Both operations are idempotent."""
    sessions = project(
        filter_valid(changes, [f"{side}_start_dt"]),
        *_SESSION_KEY,
        session_start_dt=f"{side}_start_dt",
        session_end_dt=f"{side}_end_dt",
        session_duration_seconds=seconds_between("session_start_dt", "session_end_dt"),
    )
    table.exchange(project(changes, "id"), sessions)


def build_sessions(store: Store, raw_games: DataFrame, raw_player: DataFrame) -> None:
    """Write the sessions of all players as the baseline for incremental refreshes."""
    store.model(SESSIONS_TABLE).replace(_compute_sessions(raw_games, raw_player))
    store.control(f"{SESSIONS_TABLE}_inputs").replace(
        _compute_player_fingerprints(raw_games, raw_player)
    )


def refresh_sessions(
    store: Store, raw_games: DataFrame, raw_player: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored sessions, and write and return the changes.

    Sessions are numbered per player, and a late-arriving game can merge or renumber any of that player's
    sessions but nobody else's, so the player is the unit of refresh. An interrupted refresh is rolled back
    first, so that its changes are reported again.
    """
    table = store.model(SESSIONS_TABLE)
    report = store.report("session_changes")
    state_table = store.control(f"{SESSIONS_TABLE}_inputs")
    base_versions = {
        _MEASURED_FROM: [table.position().generation, state_table.position().version]
    }
    if report.notes() == base_versions:
        apply_session_changes(table, report.read(), "old")
    with _track_changed_keys(
        _compute_player_fingerprints(raw_games, raw_player), ["username"], state_table
    ) as changed_players:
        stored, games, polls = (
            lookup(df, changed_players, ["username"], "left_semi")
            for df in (table.read(), raw_games, raw_player)
        )
        changes = report.replace(
            diff_sessions(stored, _compute_sessions(games, polls)), base_versions
        )
        apply_session_changes(table, changes)
    return changes


def refresh_game_moves(store: Store, raw_games: DataFrame) -> DataFrame:
    """Recompute move timings for new or overwritten games, replace their stored rounds, and return all rounds."""
    fingerprints = project(raw_games, *GAME_KEY, fingerprint=_ROW_HASH)
    with _track_changed_keys(
        fingerprints, GAME_KEY, store.control(f"{ROUNDS_TABLE}_inputs")
    ) as changed_keys:
        parsed = parse_games(
            lookup(raw_games, changed_keys, GAME_KEY, "left_semi"), "all", TIMING_FIELDS
        )
        return store.model(ROUNDS_TABLE).exchange(
            changed_keys, project(timed_rounds(parsed), "game_url", *MOVE_COLUMNS)
        )
