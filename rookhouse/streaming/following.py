"""Streaming models over a store, where ingestion both appends rows and overwrites games.

Each step reads the raw rows written since its previous run and retracts any rows derived from earlier
versions of those games. The output tables are the only state. The steps are triggered by a stream of
the store's table versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookhouse.functions.times import HOUR
from rookhouse.models.games import TIMING_FIELDS, parse_games
from rookhouse.models.moves import MOVE_COLUMNS, timed_rounds
from rookhouse.operators.extremes import get_first_row_per_key
from rookhouse.operators.frames import project, summarize, union_by_name, union_distinct
from rookhouse.operators.joins import lookup
from rookhouse.session import use_smaller_splits, map_concurrently, stage_as_parquet
from rookhouse.sources.followers import Follower
from rookhouse.sources.schemas import GAME_KEY, LOGS
from rookhouse.sources.store import Store, Table
from rookhouse.streaming import polls, sessions
from rookhouse.streaming.sinks import start_stream

_ACTIVITY_COLUMNS = [*GAME_KEY, "start_dt", "end_dt", "games"]


def _time_range_predicate(
    time_col: str, reference_df: DataFrame, reference_col: str, margin_seconds: int
) -> str:
    """Build a file-skipping predicate limiting ``time_col`` to the reference time range plus a margin on each side."""
    min_micros, max_micros = project(
        reference_df,
        f"unix_micros(min({reference_col}))",
        f"unix_micros(max({reference_col}))",
    ).first()
    if min_micros is None:
        return "false"
    margin_micros = margin_seconds * 1_000_000
    return f"{time_col} BETWEEN timestamp_micros({min_micros - margin_micros}) AND timestamp_micros({max_micros + margin_micros})"


def _update_rounds(step: Follower, store: Store) -> None:
    games = step.new_rows("games")
    rounds = project(
        timed_rounds(parse_games(games, "all", TIMING_FIELDS)),
        *MOVE_COLUMNS,
        "game_url",
    )
    step.write(rounds, project(games, *GAME_KEY), rewrite=False)


def _update_logins(step: Follower, store: Store) -> None:
    logins = polls.extract_reported_logins(step.new_rows("player"))
    step.write(
        logins
        if step.starts_over
        else logins.join(step.target.read(), logins.columns, "left_anti")
    )


def _update_player_state(step: Follower, store: Store) -> None:
    new_polls = step.new_rows("player")
    previous_state = None
    if not step.starts_over:
        previous_state = step.target.read().join(
            project(new_polls, "username").distinct(), "username"
        )
    step.write(polls.build_player_state(new_polls, previous_state))


def _update_poll_health(step: Follower, store: Store) -> None:
    """Recompute the windows that contain new polls, since a new row may duplicate an existing one."""
    new_polls = {log: step.new_rows(log) for log in LOGS}
    health = polls.compute_poll_health(new_polls)
    if not step.starts_over:
        affected_windows = stage_as_parquet(project(health, *step.target.key))
        time_filter = _time_range_predicate(
            "ingested_at_utc", affected_windows, "period_start", HOUR
        )
        logs = {log: step.sources[log].read().filter(time_filter) for log in LOGS}
        health = polls.compute_poll_health(logs).join(
            affected_windows, affected_windows.columns
        )
    step.write(health)


def _update_confirmations(step: Follower, store: Store) -> None:
    """Recompute confirmations for upserted games and for games that ended shortly before a new poll."""
    columns = [*GAME_KEY, "end_time_utc"]
    margin_seconds = polls.CONFIRMATION_SECONDS
    games = project(step.new_rows("games"), *columns)
    player_log = step.new_rows("player")
    if not step.starts_over:
        candidate_games = (
            step.sources["games"]
            .read()
            .filter(
                _time_range_predicate(
                    "end_time_utc", player_log, "ingested_at_utc", margin_seconds
                )
            )
        )
        games = stage_as_parquet(
            union_distinct(
                [
                    games,
                    project(
                        polls.build_game_confirmations(candidate_games, player_log),
                        *columns,
                    ),
                ]
            )
        )
        player_log = (
            step.sources["player"]
            .read()
            .filter(
                _time_range_predicate(
                    "ingested_at_utc", games, "end_time_utc", margin_seconds
                )
            )
        )
    confirmations = get_first_row_per_key(
        polls.build_game_confirmations(games, player_log),
        [*GAME_KEY, "polled_at"],
        ["seen_after_game DESC"],
    )
    step.write(confirmations, project(games, *GAME_KEY))


def _get_unretracted_intervals(changelog: DataFrame) -> DataFrame:
    return (
        summarize(changelog, _ACTIVITY_COLUMNS, change="sum(change)")
        .filter("change > 0")
        .drop("change")
    )


def _update_sessions(step: Follower, store: Store) -> None:
    """Update sessions from a changelog of interval inserts (1) and retractions (-1), since merging is irreversible."""
    changelog = store.model("signs_of_life")
    changelog_step = Follower(changelog, **step.sources)
    if not changelog_step.is_current:
        games = changelog_step.new_rows("games")
        changes = [
            project(
                sessions.build_activity_intervals(
                    games, changelog_step.new_rows("player")
                ).distinct(),
                "*",
                change="1",
            )
        ]
        if not changelog_step.starts_over:
            stale_entries = lookup(
                changelog.read().filter("games > 0"),
                project(games, *GAME_KEY),
                GAME_KEY,
                "left_semi",
            )
            changes.append(
                project(_get_unretracted_intervals(stale_entries), "*", change="-1")
            )
        changelog_step.write(union_by_name(changes))

    merge_step = Follower(step.target, signs=changelog)
    if merge_step.is_current:
        return
    affected_entries = merge_step.new_rows("signs")
    delete_keys = None
    if not merge_step.starts_over:
        adjacent_sessions = sessions.find_adjacent_sessions(
            step.target.read(), affected_entries
        )
        affected_entries = sessions.filter_near_intervals(
            changelog.read(),
            "start_dt",
            "end_dt",
            union_by_name([affected_entries, adjacent_sessions]),
            0,
        )
        delete_keys = project(
            sessions.pad_sessions(adjacent_sessions), *sessions.SESSION_KEY
        )
    merge_step.write(
        sessions.build_sessions(_get_unretracted_intervals(affected_entries)),
        delete_keys,
    )


class StreamingModel(NamedTuple):
    """A streaming model definition: its output table, raw source tables and incremental update step."""

    name: str
    sources: Sequence[str]
    step: Callable[[Follower, Store], None]
    key: Sequence[str] = ()
    plain: bool = False

    def table(self, store: Store) -> Table:
        """Return the model's output table in ``store``."""
        return store.model(self.name, self.key, plain=self.plain)


ROUNDS = StreamingModel("named_game_moves", ["games"], _update_rounds, plain=True)
SESSIONS = StreamingModel("live_sessions", ["games", "player"], _update_sessions)
LOGINS = StreamingModel("login_feed", ["player"], _update_logins)
CONFIRMATIONS = StreamingModel(
    "game_confirmations", ["games", "player"], _update_confirmations
)
PLAYER_STATE = StreamingModel(
    "player_state", ["player"], _update_player_state, key=["username"]
)
POLL_HEALTH = StreamingModel(
    "poll_health", LOGS, _update_poll_health, key=["log_name", "period_start"]
)
MODELS = (ROUNDS, SESSIONS, LOGINS, CONFIRMATIONS, PLAYER_STATE, POLL_HEALTH)


def refresh_models(
    source: Store, store: Store, models: Sequence[StreamingModel]
) -> None:
    """Incrementally refresh the models in ``store`` from the raw tables in ``source``."""

    def refresh_model(model: StreamingModel) -> None:
        step = Follower(
            model.table(store), **{name: source.raw(name) for name in model.sources}
        )
        if not step.is_current:
            model.step(step, store)

    with use_smaller_splits(store.spark):
        map_concurrently(store.spark, refresh_model, models)


def start_refresh_stream(
    source: Store, store: Store, models: Sequence[StreamingModel], keep_running: bool
) -> StreamingQuery:
    """Start a stream that refreshes the models whenever one of their source tables is written to."""
    source_names = dict.fromkeys(name for model in models for name in model.sources)
    versions = union_by_name(source.raw(name).versions() for name in source_names)
    stream_name = "-".join(["following", *(model.name for model in models)])
    return start_stream(
        versions,
        store,
        stream_name,
        lambda _: refresh_models(source, store, models),
        keep_running,
    )


def player_totals(store: Store) -> DataFrame:
    """Aggregate the streaming models into one row per player in the games table or the player log."""
    duration_expr = "CAST(session_end_dt - session_start_dt AS DECIMAL(38,6))"
    round_totals = summarize(
        ROUNDS.table(store).read(),
        ["username"],
        rounds="count(*)",
        round_seconds="sum(round_duration_seconds)",
    )
    metric_dfs = [
        project(store.raw("games").read(), "username", stored_games="1"),
        round_totals,
        project(
            SESSIONS.table(store).read(),
            "username",
            sessions="1",
            online_seconds=duration_expr,
            session_games="games",
        ),
        project(LOGINS.table(store).read(), "username", logins="1"),
        project(
            project(CONFIRMATIONS.table(store).read(), *GAME_KEY).distinct(),
            "username",
            matched_games="1",
        ),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for df in metric_dfs
        for name in df.columns[1:]
    }
    sum_exprs |= {
        name: f"CAST({sum_exprs[name]} AS DECIMAL(38,6))"
        for name in ("round_seconds", "online_seconds")
    }
    state = project(
        PLAYER_STATE.table(store).read(), "username", "last_poll_at", "profile_at"
    )
    max_exprs = {name: f"max({name})" for name in state.columns[1:]}
    return summarize(
        union_by_name([*metric_dfs, state]), ["username"], **sum_exprs, **max_exprs
    )
