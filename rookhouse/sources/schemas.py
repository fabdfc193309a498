"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from typing import NamedTuple


class TableSpec(NamedTuple):
    """A table's schema, non-null columns, unique key, and an evenly distributed expression to repartition by."""

    schema: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    spread_by: str = "hash(*)"


LOGS = ("player", "archives", "player_stats", "games_to_move", "tournaments")
"""The five append-only logs. Log ``x`` stores the responses from the ``get_x`` endpoint."""

RAW_TABLES = ("games", *LOGS)
GAME_KEY = ("username", "game_url")

_RESPONSES_SPEC = TableSpec(
    "seq BIGINT, method STRING, username STRING, fetched_at TIMESTAMP, body STRING, error STRING",
    spread_by="seq",
)
_LOG_SPEC = TableSpec(
    "method STRING, username STRING, ingested_at_utc TIMESTAMP, payload STRING, error STRING",
    required=("method", "username", "ingested_at_utc"),
    spread_by="hash(username, ingested_at_utc)",
)

TABLES = {
    "roster": TableSpec(
        "entry_no BIGINT, username STRING, online_platform STRING, player_name STRING"
    ),
    "ingest_requests": TableSpec(
        "request_id BIGINT, requested_at TIMESTAMP, usernames ARRAY<STRING>"
    ),
    "snapshot_responses": _RESPONSES_SPEC,
    "game_responses": _RESPONSES_SPEC,
    "raw_games": TableSpec(
        "username STRING, player_name STRING, game_url STRING, end_time_utc TIMESTAMP,"
        " ingested_at_utc TIMESTAMP, payload STRING, error STRING",
        required=(*GAME_KEY, "ingested_at_utc"),
        key=GAME_KEY,
        spread_by="game_url",
    ),
    **{f"raw_{log}": _LOG_SPEC for log in LOGS},
    "tally_polls": _LOG_SPEC,
    "events": TableSpec(
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
    ),
}
