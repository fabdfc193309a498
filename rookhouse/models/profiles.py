"""Typed models built from profile polls: snapshot history, current profiles, logins and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.casts import EPOCH, JSON
from rookhouse.functions.logic import greatest_or_least
from rookhouse.functions.text import last_path_segment, surrogate_key
from rookhouse.functions.times import seconds_between, utc_timestamp
from rookhouse.operators.documents import Field, FieldMapping, typed_projection
from rookhouse.operators.extremes import flag_latest, get_first_row_per_key
from rookhouse.operators.frames import filter_valid, project, select_except, summarize
from rookhouse.operators.joins import asof_join_backward, asof_join_unique
from rookhouse.operators.ordered import with_running_totals
from rookhouse.operators.runs import collapse_runs
from rookhouse.operators.slices import time_slice

POLL_KEY = ("username", "ingested_at_utc")

PROFILE_FIELDS = (
    Field("player_id", "player_id"),
    Field("api_id", "@id"),
    Field("url", "url"),
    Field("name", "name"),
    Field("avatar", "avatar"),
    Field("league", "league"),
    Field("status", "status"),
    Field("country_url", "country"),
    Field("is_streamer", "is_streamer", "boolean"),
    Field("verified", "verified", "boolean"),
    Field("followers", "followers", "bigint"),
    Field("joined_dt", "joined", EPOCH),
    Field("reported_online_dt", "last_online", EPOCH),
    Field("streaming_platforms", "streaming_platforms", JSON),
)
SNAPSHOT_COLUMNS = tuple("""
    id username player_id api_id url name avatar league status country is_streamer verified followers
    ingested_dt joined_dt streaming_platforms flag_latest_snapshot last_online_dt
    """.split())
COUNTRY = last_path_segment("country_url")


def parse_profiles(
    raw_player: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each poll into its key, the ``failed`` and ``is_object`` flags, and the requested fields."""
    selected_fields = [
        field for field in PROFILE_FIELDS if fields is None or field.name in fields
    ]
    parsed_df = typed_projection(raw_player, FieldMapping(selected_fields))
    return project(
        parsed_df,
        *POLL_KEY,
        "is_object",
        *(field.name for field in selected_fields),
        failed="payload IS NULL",
    )


def parse_successful_polls(raw_player: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the key and requested fields of each poll that returned a profile."""
    return project(
        parse_profiles(raw_player, fields).filter("is_object"), *POLL_KEY, *fields
    )


def get_latest_polls(log_df: DataFrame) -> DataFrame:
    """Return the latest log row for each player."""
    return get_first_row_per_key(log_df, ["username"], ["ingested_at_utc DESC"])


def _with_latest_game_end(polls: DataFrame, raw_games: DataFrame) -> DataFrame:
    game_ends = project(raw_games, "username", "end_time_utc")
    return asof_join_unique(
        polls, game_ends, ["username"], "ingested_at_utc", "end_time_utc"
    )


def _with_id_and_timestamps(polls: DataFrame) -> DataFrame:
    return project(
        polls,
        "*",
        ingested_dt=utc_timestamp("ingested_at_utc"),
        id=surrogate_key("username", "ingested_dt"),
        last_online_dt=greatest_or_least(
            "greatest", ["reported_online_dt", utc_timestamp("end_time_utc")]
        ),
    )


def online_history(raw_player: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Return deduplicated polls with ``id``, ``ingested_dt`` and ``last_online_dt``, without profile attributes.

    The site's last-online time lags behind game activity, so it is advanced to the player's latest game
    end as of the poll if that is later. Only the username and end time are read from ``raw_games``.
    """
    return _with_id_and_timestamps(
        _with_latest_game_end(
            parse_profiles(raw_player, ["reported_online_dt"]).distinct(), raw_games
        )
    )


def player_snapshot(raw_player: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Return one typed row per log row, including failed and duplicate polls, and flag each player's latest.

    Flags and game end times are computed on keys only. Deduplicated payloads are then joined back in one shuffle.
    """
    join_keys = [*POLL_KEY, "answer"]
    polls = project(raw_player, *POLL_KEY, "payload", answer="xxhash64(payload)")

    def with_profiles(keys_df: DataFrame) -> DataFrame:
        joined_df = _with_latest_game_end(keys_df, raw_games).join(
            polls.dropDuplicates(join_keys), join_keys
        )
        return _with_id_and_timestamps(
            typed_projection(joined_df, FieldMapping(PROFILE_FIELDS))
        )

    order_by = ["ingested_at_utc DESC"]
    flagged_df = flag_latest(
        polls.select(*join_keys),
        ["username"],
        order_by,
        "flag_latest_snapshot",
        with_profiles,
    )
    return project(project(flagged_df, "*", country=COUNTRY), *SNAPSHOT_COLUMNS)


def player_current(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each player, even if that poll failed."""
    return select_except(
        filter_valid(snapshots, flag="flag_latest_snapshot"),
        ["id", "flag_latest_snapshot"],
    )


def current_from_raw(raw_player: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Compute :func:`player_current` directly from the raw tables, parsing only each player's latest poll."""
    polls = typed_projection(
        _with_latest_game_end(get_latest_polls(raw_player), raw_games),
        FieldMapping(PROFILE_FIELDS),
    )
    latest_df = project(
        _with_id_and_timestamps(polls),
        "*",
        country=COUNTRY,
        flag_latest_snapshot="true",
    )
    return player_current(project(latest_df, *SNAPSHOT_COLUMNS))


def snapshot_logins(snapshots: DataFrame) -> DataFrame:
    """Return one login event per player and last-online time, keeping the smallest snapshot id."""
    logins = summarize(
        filter_valid(snapshots, ["last_online_dt"]),
        ["username", "last_online_dt"],
        id="min(id)",
    )
    return project(
        logins, "id", "username", start_dt="last_online_dt", end_dt="last_online_dt"
    )


def profile_versions(raw_player: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each player's name, league, status and country."""
    tracked_columns = ["name", "league", "status", "country"]
    polls = project(
        parse_successful_polls(raw_player, ["name", "league", "status", "country_url"]),
        "*",
        country=COUNTRY,
    )
    runs = collapse_runs(
        polls.distinct(), ["username"], ["ingested_at_utc"], tracked_columns
    )
    numbered_runs = with_running_totals(
        runs, ["username"], ["first_at"], time_slice(runs, "first_at"), {"number": "1"}
    )
    return project(
        numbered_runs,
        "username",
        "CAST(number AS INT) AS version_no",
        *tracked_columns,
        valid_from="first_at",
        valid_to="next_run.first_at",
        is_current="next_run IS NULL",
        polls="run_length",
    )


def games_with_profile(raw_games: DataFrame, raw_player: DataFrame) -> DataFrame:
    """As-of join each game to the player's latest profile polled at or before its end, and add that poll's age."""
    games = project(raw_games, "username", "game_url", "end_time_utc")
    polls = parse_successful_polls(raw_player, ["league", "status", "followers"])
    profiles = polls.withColumnRenamed("ingested_at_utc", "profile_at")
    joined_df = asof_join_backward(
        games, profiles, ["username"], "end_time_utc", "profile_at"
    )
    age_expr = seconds_between(
        utc_timestamp("profile_at"), utc_timestamp("end_time_utc")
    )
    return project(joined_df, "*", age_seconds=age_expr)
