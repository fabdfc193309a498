"""Stateful transformations of the poll logs. For each, the final streaming result matches the batch result."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from rookhouse.functions.times import MINUTE, shift_instant, utc_timestamp
from rookhouse.models.profiles import POLL_KEY, parse_profiles
from rookhouse.operators.frames import filter_valid, project, summarize, union_selected

CONFIRMATION_SECONDS = 10 * MINUTE
"""Maximum delay between the end of a game and a poll matched to it."""


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return distinct rows. Streams deduplicate map-side first to avoid shuffling every copy of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema.toNullable())
        if df.isStreaming
        else df
    ).distinct()


def build_player_state(
    raw_player: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return each player's latest poll and latest profile. A later failed poll does not clear the profile.

    If ``previous_state`` is given for these players, ``raw_player`` only needs the polls received since then.
    """
    fields = ["name", "league", "status", "followers"]
    polls = project(
        parse_profiles(raw_player, fields),
        "username",
        *fields,
        last_poll_at="ingested_at_utc",
        last_poll_failed="failed",
        profile_at="IF(is_object, ingested_at_utc, NULL)",
    )
    latest_state = summarize(
        polls if previous_state is None else polls.unionByName(previous_state),
        ["username"],
        poll="max(struct(last_poll_at, last_poll_failed))",
        profile=f"max(IF(profile_at IS NULL, NULL, struct(profile_at, {', '.join(fields)})))",
    )
    return project(latest_state, "username", "poll.*", "profile.*")


def extract_reported_logins(raw_player: DataFrame) -> DataFrame:
    """Return the distinct last-online timestamps reported by each player's profile."""
    polls = parse_profiles(raw_player, ["reported_online_dt"])
    return _deduplicate_rows(
        filter_valid(
            project(polls, "username", login_dt="reported_online_dt"), ["login_dt"]
        )
    )


def compute_poll_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count polls and failures per log over one-hour windows that slide every 15 minutes.

    Duplicate rows count once. Different responses with the same timestamp count separately.
    """
    columns = [
        *POLL_KEY,
        "payload IS NULL AS failed",
        "xxhash64(payload, error) AS answer",
    ]
    polls = _deduplicate_rows(union_selected(logs, columns, "log_name"))
    windowed_polls = polls.withColumn(
        "period_start", window("ingested_at_utc", "1 hour", "15 minutes").start
    )
    return summarize(
        windowed_polls,
        ["log_name", "period_start"],
        polls="count(*)",
        failed_polls="count_if(failed)",
        failure_rate="count_if(failed) / count(*)",
    )


def build_game_confirmations(raw_games: DataFrame, raw_player: DataFrame) -> DataFrame:
    """Join each game to successful polls shortly after it, flagging whether the player was online since it ended.

    Timestamps are bucketed into bins of ``CONFIRMATION_SECONDS``, and each poll is exploded into its own bin
    and the previous one. The range join and its state are thus keyed by player and bin, not by player alone.
    """

    def time_bin_expr(time_col: str) -> str:
        return f"(unix_seconds({time_col}) div {CONFIRMATION_SECONDS})"

    games = project(
        raw_games,
        "username",
        "game_url",
        "end_time_utc",
        cell=time_bin_expr("end_time_utc"),
    )
    successful_polls = parse_profiles(
        raw_player.filter("payload IS NOT NULL"), ["reported_online_dt"]
    )
    polls = project(
        _deduplicate_rows(project(successful_polls, *POLL_KEY, "reported_online_dt")),
        "*",
        cell=f"explode(array({time_bin_expr('ingested_at_utc')} - 1, {time_bin_expr('ingested_at_utc')}))",
    )
    in_confirmation_window = f"ingested_at_utc BETWEEN end_time_utc AND {shift_instant('end_time_utc', CONFIRMATION_SECONDS)}"
    return project(
        games.join(polls, ["username", "cell"]).filter(in_confirmation_window),
        "username",
        "game_url",
        "ingested_at_utc AS polled_at",
        "end_time_utc",
        seen_after_game=f"reported_online_dt >= {utc_timestamp('end_time_utc')}",
    )
