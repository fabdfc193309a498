"""Entry points for the streaming jobs.

Each job reads the landing files in ``data_dir`` and maintains a table in ``store_dir`` (a temporary
directory if omitted). By default it processes all available files, stops and returns the table. When
restarted with the same store, it resumes from its checkpoint. With ``keep_running`` it instead polls
for new files every five minutes. ``files_per_batch`` limits the size of each micro-batch.

For the six models, ``data_dir`` may also be a store. The models then consume the changes that ingestion
writes there, including overwritten games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rookhouse.ingest.admin import seed_raw_tables
from rookhouse.ingest.games import with_accuracy_flag
from rookhouse.ingest.roster import tracked_players
from rookhouse.ingest.snapshots import LOG_COLUMNS
from rookhouse.models.games import TIMING_FIELDS, parse_games
from rookhouse.models.moves import MOVE_COLUMNS, timed_rounds
from rookhouse.operators.frames import project, union_selected
from rookhouse.sources.files import Inputs
from rookhouse.sources.schemas import LOGS, RAW_TABLES
from rookhouse.sources.store import Store
from rookhouse.streaming import following, ingestion, polls, sessions
from rookhouse.streaming.sinks import (
    MicroBatch,
    await_streams,
    start_stream,
    stream_to_model,
)


def _start_snapshots_stream(
    inputs: Inputs, store: Store, keep_running: bool, files_per_batch: int | None
) -> StreamingQuery:
    log_rows = ingestion.to_log_rows(
        inputs.document_stream("snapshot_responses", files_per_batch)
    )
    return start_stream(
        log_rows,
        store,
        "snapshots",
        lambda batch: ingestion.append_to_logs(batch, store),
        keep_running,
    )


def _start_games_stream(
    inputs: Inputs, store: Store, keep_running: bool, files_per_batch: int | None
) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch) -> None:
        ingestion.upsert_game_batch(
            batch, tracked_players(inputs.table("roster")), store
        )

    return start_stream(
        inputs.document_stream("game_responses", files_per_batch),
        store,
        "games",
        upsert_batch,
        keep_running,
    )


def _run_streaming_model(
    model: following.StreamingModel, inputs: Inputs, store: Store, keep_running: bool
) -> DataFrame:
    following.refresh_models(inputs.store, store, [model])
    await_streams(
        following.start_refresh_stream(inputs.store, store, [model], keep_running)
    )
    return model.table(store).read()


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append classified poll responses to the five snapshot logs as they land."""
    store = Store(spark, store_dir)
    await_streams(
        _start_snapshots_stream(
            Inputs(spark, data_dir), store, keep_running, files_per_batch
        )
    )
    logs = {log: store.raw(log).read() for log in LOGS}
    return project(
        union_selected(logs, LOG_COLUMNS, "log_name"), "log_name", *LOG_COLUMNS
    )


def stream_games(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert landed games into the games table, advancing the player's high-water mark with each response."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    seed_raw_tables(store, inputs, ["games"])
    await_streams(_start_games_stream(inputs, store, keep_running, files_per_batch))
    return with_accuracy_flag(store.raw("games").read())


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update online sessions as games and profile polls arrive, merging sessions bridged by late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.SESSIONS
    if inputs.is_store():
        return _run_streaming_model(model, inputs, store, keep_running)
    intervals = sessions.build_activity_intervals(
        inputs.document_stream("raw_games", files_per_batch),
        inputs.document_stream("raw_player", files_per_batch),
    )

    def merge_batch(batch: MicroBatch) -> None:
        sessions.merge_into_sessions(batch, model.table(store))

    await_streams(start_stream(intervals, store, model.name, merge_batch, keep_running))
    return model.table(store).read_or_empty(sessions.pad_sessions(intervals).schema)


def stream_game_moves(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append timed rounds as games arrive, including the player's username on every row."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.ROUNDS
    if inputs.is_store():
        return project(
            _run_streaming_model(model, inputs, store, keep_running), *MOVE_COLUMNS
        )
    games = parse_games(
        inputs.document_stream("raw_games", files_per_batch), "all", TIMING_FIELDS
    )
    return stream_to_model(
        project(timed_rounds(games), *MOVE_COLUMNS), store, model.name, keep_running
    )


def stream_player_current(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each player's latest valid profile and polling state as polls arrive."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.PLAYER_STATE
    if inputs.is_store():
        return _run_streaming_model(model, inputs, store, keep_running)
    state = polls.build_player_state(
        inputs.document_stream("raw_player", files_per_batch)
    )
    return stream_to_model(state, store, model.name, keep_running, model.key)


def stream_logins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each login once, in the first micro-batch where a profile poll reports it."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.LOGINS
    if inputs.is_store():
        return _run_streaming_model(model, inputs, store, keep_running)
    logins = polls.extract_reported_logins(
        inputs.document_stream("raw_player", files_per_batch)
    )
    return stream_to_model(logins, store, model.name, keep_running)


def stream_poll_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each endpoint's failure rate over one-hour sliding windows."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.POLL_HEALTH
    if inputs.is_store():
        return _run_streaming_model(model, inputs, store, keep_running)
    health = polls.compute_poll_health(
        {log: inputs.stream(f"raw_{log}", files_per_batch) for log in LOGS}
    )
    return stream_to_model(health, store, model.name, keep_running, model.key)


def stream_game_confirmation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the game and profile streams to check whether polls shortly after a game show the player online."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = following.CONFIRMATIONS
    if inputs.is_store():
        return _run_streaming_model(model, inputs, store, keep_running)
    confirmations = polls.build_game_confirmations(
        inputs.stream("raw_games", files_per_batch),
        inputs.document_stream("raw_player", files_per_batch),
    )
    return stream_to_model(confirmations, store, model.name, keep_running)


def stream_end_to_end(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_running: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream landed responses into the raw tables, refresh all six models and return per-player totals."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    seed_raw_tables(store, inputs, RAW_TABLES)
    following.refresh_models(store, store, following.MODELS)
    ingest_queries = [
        start(inputs, store, keep_running, files_per_batch)
        for start in (_start_games_stream, _start_snapshots_stream)
    ]
    if not keep_running:
        await_streams(*ingest_queries)
    await_streams(
        *ingest_queries,
        following.start_refresh_stream(store, store, following.MODELS, keep_running),
    )
    return following.player_totals(store)
