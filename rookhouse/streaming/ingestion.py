"""Micro-batch ingestion of landed responses into the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from rookhouse.ingest.games import ingest_summary, is_in_range, stored_marks
from rookhouse.ingest.responses import classify_responses
from rookhouse.ingest.runs import (
    OUT_OF_ORDER_LOG,
    RUN_LOG,
    GamesRun,
    absorbed,
    ledger_of,
)
from rookhouse.ingest.snapshots import LOG_COLUMNS, for_logs
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import lookup
from rookhouse.operators.ordered import with_preceding_max
from rookhouse.session import pin, map_concurrently, stage_as_parquet
from rookhouse.sources.schemas import LOGS
from rookhouse.sources.store import Store
from rookhouse.streaming.sinks import MicroBatch

_MIN_LONG_LITERAL = f"{-(2**63)}L"
_CONSUMED_OFFSET_KEY = "taken_in"

_log = logging.getLogger(__name__)


def to_log_rows(responses: DataFrame) -> DataFrame:
    """Convert responses from the five polled endpoints to log rows, using fetch time as the ingestion time."""
    return project(
        project(
            classify_responses(for_logs(responses)), "*", ingested_at_utc="fetched_at"
        ),
        *LOG_COLUMNS,
    )


def append_to_logs(batch: MicroBatch, store: Store) -> None:
    """Append each row in the batch to the snapshot log for its ``method``."""
    batch_df = pin(batch.rows)

    def append_to_log(log_name: str) -> None:
        log_rows = batch_df.filter(f"method = 'get_{log_name}'")
        if not batch.is_in(store.raw(log_name)) and not log_rows.isEmpty():
            store.raw(log_name).append(log_rows, batch.receipt)

    map_concurrently(store.spark, append_to_log, LOGS)


def _load_player_progress(store: Store) -> DataFrame:
    """Return each player's ``starting_mark``, ``last_seq`` ingested and resulting high-water mark (``reached``).

    The progress table is initialized from the stored games, then updated incrementally from new ledger entries.
    """
    table = store.control("stream_progress")
    generation = store.raw("games").position().generation
    consumed_generation, consumed_version = table.notes().get(
        _CONSUMED_OFFSET_KEY, (None, 0)
    )
    commit_metadata = {
        _CONSUMED_OFFSET_KEY: [generation, ledger_of(store).position().version]
    }
    if table.notes() == commit_metadata:
        return table.read()
    if consumed_generation == generation:
        baseline = table.read()
    else:
        baseline = project(
            stored_marks(store), "username", starting_mark="high_water_mark"
        )
        consumed_version = 0
    new_entries = project(
        absorbed(store, consumed_version),
        "username",
        last_seq="seq",
        reached="latest_end",
    )
    progress = summarize(
        union_by_name([baseline, new_entries]),
        ["username"],
        starting_mark="max(starting_mark)",
        last_seq=f"coalesce(max(last_seq), {_MIN_LONG_LITERAL})",
        reached="max(greatest(starting_mark, reached))",
    )
    return table.replace(progress, commit_metadata)


def upsert_game_batch(batch: MicroBatch, players: DataFrame, store: Store) -> None:
    """Upsert a batch of game responses, treating each response as a separate ingestion run.

    A response's high-water mark is derived from the initial table and the player's responses with a lower ``seq``,
    so it is independent of batch boundaries and never decreases. An out-of-order response is filtered by the same
    rule, but cannot undo writes made by a response with a higher ``seq``, so it is also reported.
    """
    run = GamesRun(store, batch.rows, players)
    if run.is_idle:
        return
    response_metadata = run.responses
    progress = _load_player_progress(store)
    new_responses, metrics = materialize_iteration(
        lookup(response_metadata, progress, ["username"]),
        overtaken="count_if(seq < last_seq)",
    )
    history = [
        project(
            new_responses, "username", seq=_MIN_LONG_LITERAL, latest_end="starting_mark"
        ),
        project(
            new_responses.filter("last_seq IS NOT NULL"),
            "username",
            seq="last_seq",
            latest_end="reached",
        ),
    ]
    reports = {}
    if metrics["overtaken"]:
        _log.warning(
            "%d response(s) arrived out of order; see reports/%s.",
            metrics["overtaken"],
            OUT_OF_ORDER_LOG,
        )
        out_of_order = reports[OUT_OF_ORDER_LOG] = project(
            new_responses.filter("seq < last_seq"), "seq", "username", "last_seq"
        )
        ingested_responses = lookup(
            absorbed(store),
            project(out_of_order, "username").distinct(),
            ["username"],
            "left_semi",
        )
        history.append(ingested_responses.select(*response_metadata.columns))

    deduplicated_history = summarize(
        union_by_name(history), ["seq", "username"], latest_end="max(latest_end)"
    )
    responses = union_by_name(
        [
            deduplicated_history,
            project(new_responses, *response_metadata.columns, is_new="true"),
        ]
    )
    high_water_marks = with_preceding_max(
        responses, ["username"], "seq", "latest_end", "high_water_mark"
    ).filter("is_new")
    in_range_games = stage_as_parquet(
        lookup(
            run.games, project(high_water_marks, "seq", "high_water_mark"), ["seq"]
        ).filter(is_in_range())
    )
    run.commit(
        run.written(in_range_games),
        reports | {RUN_LOG: ingest_summary(in_range_games, players)},
    )
