"""Data quality check definitions for the warehouse models."""

from __future__ import annotations

from rookhouse.models.games import IS_DAILY, IS_LIVE
from rookhouse.quality.checks import Check

_BAD_START = "start_dt IS NULL OR start_dt > end_dt"


def _primary_key_checks(model: str, column: str = "id") -> tuple[Check, Check]:
    return Check(model, "not_null", column), Check(model, "unique", column)


MODEL_CHECKS = (
    *_primary_key_checks("typed_games"),
    Check("typed_games", "ratio", "id", "warn", _BAD_START),
    *_primary_key_checks("live_game_moves"),
    *_primary_key_checks("daily_game_moves"),
    *_primary_key_checks("game_moves"),
    *_primary_key_checks("player_snapshot"),
    *_primary_key_checks("player_current", "username"),
    *_primary_key_checks("snapshot_logins"),
    *_primary_key_checks("game_activity"),
    Check("game_activity", "not_null", "username"),
    *_primary_key_checks("online_sessions"),
    Check("online_sessions", "not_null", "username"),
    Check("online_sessions", "not_null", "session_id"),
    *_primary_key_checks("game_archives"),
)
"""Checks that run whenever their model is built."""

GAME_RATIO_CHECKS = (
    Check("typed_games", "ratio", "bad_start", "warn", _BAD_START),
    Check(
        "typed_games", "ratio", "bad_start_daily", "warn", _BAD_START, where=IS_DAILY
    ),
    Check("typed_games", "ratio", "bad_start_live", "warn", _BAD_START, where=IS_LIVE),
    Check("typed_games", "ratio", "no_end", "warn", "end_dt IS NULL"),
    Check(
        "typed_games",
        "ratio",
        "no_elo_rated",
        "warn",
        "white_elo IS NULL OR black_elo IS NULL",
        where="rated = 'true'",
    ),
)
"""Finer-grained ratio checks that help locate the source of suspect game records."""
