"""Entry points that each build one model directly from the raw tables in ``data_dir``.

Jobs that accept ``store_dir`` overwrite the model's table there (in a temporary directory if omitted),
run the model's declared data quality checks, and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rookhouse.models import activity, archives, games, logs, moves, profiles
from rookhouse.models.activity import GAP_SECONDS, PAD_SECONDS
from rookhouse.models.catalog import build_provenance
from rookhouse.models.derived import (
    read_distinct_games,
    read_games,
    read_intervals,
    read_player_games,
)
from rookhouse.models.games import TIMING_FIELDS
from rookhouse.operators.documents import Field, FieldMapping
from rookhouse.operators.frames import select_except, union_by_name
from rookhouse.quality.checks import write_check_report, quality_report
from rookhouse.quality.declared import MODEL_CHECKS
from rookhouse.session import pin, map_concurrently
from rookhouse.sources.files import Inputs
from rookhouse.sources.schemas import LOGS
from rookhouse.sources.store import CommitMetadata, Store


def _publish(
    name: str,
    df: DataFrame,
    store_dir: str | None,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    store = Store(df.sparkSession, store_dir)
    written_df = store.model(name).replace(df, metadata)
    if checks := [check for check in MODEL_CHECKS if check.model == name]:
        write_check_report(
            quality_report({name: written_df}, checks), store.report(name)
        )
    return written_df


def typed_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one typed row per player and game. The ``moves`` column is written but not returned."""
    inputs = Inputs(spark, data_dir)
    metadata = build_provenance("typed_games", inputs)
    typed_df = games.typed_games(inputs.documents("raw_games"))
    return select_except(
        _publish("typed_games", typed_df, store_dir, metadata), ["moves"]
    )


def live_game_moves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build live game timelines, reconstructed forwards from the remaining clock times."""
    parsed_df = read_games(Inputs(spark, data_dir), "all", TIMING_FIELDS)
    return _publish("live_game_moves", moves.live_game_moves(parsed_df), store_dir)


def daily_game_moves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build daily game timelines, reconstructed backwards from the move durations."""
    parsed_df = read_games(Inputs(spark, data_dir), "daily", TIMING_FIELDS)
    return _publish("daily_game_moves", moves.daily_game_moves(parsed_df), store_dir)


def game_moves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a single table of live and daily game timelines."""
    parsed_df = read_games(Inputs(spark, data_dir), "all", TIMING_FIELDS)
    return _publish("game_moves", moves.game_moves_from_games(parsed_df), store_dir)


def player_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build games from the tracked player's perspective: colour, opponent, ratings and score."""
    return _publish(
        "player_games", read_player_games(Inputs(spark, data_dir)), store_dir
    )


def distinct_games(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate games, since a game between two tracked players is stored twice."""
    return _publish(
        "distinct_games", read_distinct_games(Inputs(spark, data_dir)), store_dir
    )


def player_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build typed profile history, advancing lagging last-online times to the latest game end as of each poll."""
    inputs = Inputs(spark, data_dir)
    snapshots = profiles.player_snapshot(
        inputs.table("raw_player"), inputs.table("raw_games")
    )
    return _publish("player_snapshot", snapshots, store_dir)


def player_current(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the latest snapshot for each player. Older polls are not parsed."""
    inputs = Inputs(spark, data_dir)
    current_df = profiles.current_from_raw(
        inputs.table("raw_player"), inputs.table("raw_games")
    )
    return _publish("player_current", current_df, store_dir)


def snapshot_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build logins from profile polls, deduplicated by player and last-online time."""
    inputs = Inputs(spark, data_dir)
    history = profiles.online_history(
        inputs.documents("raw_player"), inputs.table("raw_games")
    )
    return _publish("snapshot_logins", profiles.snapshot_logins(history), store_dir)


def profile_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 profile history, with one row per version and its validity period."""
    versions = profiles.profile_versions(
        Inputs(spark, data_dir).documents("raw_player")
    )
    return _publish("profile_versions", versions, store_dir)


def games_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to the player's profile as of the game's end time."""
    inputs = Inputs(spark, data_dir)
    return profiles.games_with_profile(
        inputs.table("raw_games"), inputs.documents("raw_player")
    )


def game_activity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build game activity, with live games as intervals and the player's own daily moves as point events."""
    parsed_df = read_games(Inputs(spark, data_dir), "daily", TIMING_FIELDS)
    return _publish("game_activity", activity.game_activity(parsed_df), store_dir)


def corrected_game_activity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build game activity with case-insensitive username matching, excluding unplayed daily moves."""
    parsed_df = read_games(Inputs(spark, data_dir), "daily", TIMING_FIELDS)
    return _publish(
        "corrected_game_activity",
        activity.corrected_game_activity(parsed_df),
        store_dir,
    )


def online_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Build each player's online sessions and their durations from games and logins."""
    sessions = activity.online_sessions(
        read_intervals(Inputs(spark, data_dir)), gap_seconds, pad_seconds
    )
    return _publish("online_sessions", sessions, store_dir)


def merged_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Build non-overlapping online sessions, whose durations can be summed without double counting."""
    sessions = activity.merged_sessions(
        read_intervals(Inputs(spark, data_dir)), gap_seconds, pad_seconds
    )
    return _publish("merged_sessions", sessions, store_dir)


def event_sessions(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = GAP_SECONDS,
    pad_seconds: float = PAD_SECONDS,
) -> DataFrame:
    """Sessionize the generic event log by user."""
    events = Inputs(spark, data_dir).table("events")
    return activity.event_sessions(events, "user_id", "ts", gap_seconds, pad_seconds)


def game_archives(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the monthly archives of players with no failed archive polls."""
    archives_df = archives.game_archives(Inputs(spark, data_dir).table("raw_archives"))
    return _publish("game_archives", archives_df, store_dir)


def game_archives_last_success(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the monthly archives from each player's latest successful poll, ignoring later failures."""
    archives_df = archives.game_archives(
        Inputs(spark, data_dir).table("raw_archives"), prefer_success=True
    )
    return _publish("game_archives_last_success", archives_df, store_dir)


def last_two_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's last two archive URLs, used to fetch recent games."""
    return archives.last_archives(
        Inputs(spark, data_dir).table("raw_archives"), count=2
    )


def typed_player_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fields: Sequence[Field] = logs.STATS_FIELDS,
    exclude: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse the rating statistics log using a declared mapping of field names, paths and types."""
    mapping = FieldMapping(fields, exclude, strict)
    typed_df = logs.typed_player_stats(
        Inputs(spark, data_dir).table("raw_player_stats"), mapping
    )
    return _publish("typed_player_stats", typed_df, store_dir)


def tournament_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tournament log, parsing entry times from epoch values or date strings."""
    return logs.tournament_entries(Inputs(spark, data_dir).table("raw_tournaments"))


def pending_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily games seen awaiting a move, with the minimum time to deadline and the end time, if any."""
    inputs = Inputs(spark, data_dir)
    return logs.pending_daily_moves(
        inputs.documents("raw_games_to_move"), inputs.table("raw_games")
    )


def snapshot_log_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the five logs to one row per run of identical responses, writing one table per log."""
    store = Store(spark, store_dir)
    compacted_df = pin(logs.compact_logs(Inputs(spark, data_dir).logs()))

    def write_log(log_name: str) -> DataFrame:
        return store.model(f"compacted_{log_name}").replace(
            compacted_df.filter(f"log_name = '{log_name}'")
        )

    return union_by_name(map_concurrently(spark, write_log, LOGS))
