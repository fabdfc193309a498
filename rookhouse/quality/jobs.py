"""Entry points for checks and audits of the raw tables in ``data_dir``.

Jobs that accept a ``store_dir`` write their results there, or to a scratch folder if it is omitted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rookhouse.functions.times import DAY, HOUR
from rookhouse.ingest.roster import tracked_players
from rookhouse.models.catalog import derive_models
from rookhouse.models.derived import read_games
from rookhouse.models.games import TIMING_FIELDS
from rookhouse.models.logs import typed_player_stats
from rookhouse.quality import checks, feeds, games, payloads
from rookhouse.quality.declared import GAME_RATIO_CHECKS, MODEL_CHECKS
from rookhouse.sources.files import Inputs
from rookhouse.sources.schemas import RAW_TABLES
from rookhouse.sources.store import Store


def quality_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the declared checks on the ten models without publishing them, and write the report.

    Failures are logged. With ``strict``, failed checks of severity ``error`` also raise ``ChecksFailedError``.
    """
    report = checks.quality_report(derive_models(Inputs(spark, data_dir)), MODEL_CHECKS)
    return checks.write_check_report(
        report, Store(spark, store_dir).report("quality_report"), strict
    )


def ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks on typed games whose ratio of bad rows exceeds the threshold."""
    typed_games = read_games(Inputs(spark, data_dir))
    return checks.check_ratios({"typed_games": typed_games}, GAME_RATIO_CHECKS)


def failing_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the keys that fail not-null and uniqueness checks, for inspection."""
    inputs = Inputs(spark, data_dir)
    typed_games = read_games(inputs, fields=TIMING_FIELDS)
    keys = games.failing_keys(
        typed_games, inputs.table("raw_player"), inputs.table("raw_archives")
    )
    return Store(spark, store_dir).report("failing_keys").replace(keys)


def timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reconstructed timeline of each live game for inconsistencies."""
    return games.timeline_audit(
        read_games(Inputs(spark, data_dir), "all", TIMING_FIELDS)
    )


def strict_cast_audit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count and write payload values that can't be cast to their declared type. With ``strict``, raise if any exist."""
    inputs = Inputs(spark, data_dir)
    bad_values = Store(spark, store_dir).report("bad_values")
    return payloads.strict_cast_audit(
        inputs.documents("raw_games"),
        inputs.documents("raw_player"),
        bad_values,
        strict,
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level payload fields, their types, and when each was first seen."""
    inputs = Inputs(spark, data_dir)
    return payloads.payload_schema_drift(
        {f"raw_{name}": inputs.documents(f"raw_{name}") for name in RAW_TABLES}
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed polls per player and endpoint, with its recovery time."""
    return feeds.poll_outages(Inputs(spark, data_dir).logs())


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the months that the site lists for each player with the months stored, to plan backfills."""
    inputs = Inputs(spark, data_dir)
    return feeds.archive_coverage(
        inputs.table("raw_archives"), inputs.table("raw_games")
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion lag statistics for games."""
    return feeds.ingest_lag(Inputs(spark, data_dir).table("raw_games"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives to fetch so that every month listed for a tracked player has stored games."""
    inputs = Inputs(spark, data_dir)
    players = tracked_players(inputs.table("roster"))
    return feeds.backfill_plan(
        inputs.table("raw_archives"), inputs.table("raw_games"), players
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    max_age_seconds: int = 7 * DAY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report feed freshness per tracked player, flagging feeds that are stale or have never returned data."""
    inputs = Inputs(spark, data_dir)
    return feeds.source_freshness(
        inputs.logs(), tracked_players(inputs.table("roster")), max_age_seconds, as_of
    )


def stats_reconciliation(
    spark: SparkSession, data_dir: str, stale_seconds: int = HOUR
) -> DataFrame:
    """Reconcile the increase in the site's game counts with the stored games, to find skipped games.

    The counts come from the ``tally_polls`` table if it exists, and otherwise from the player stats log.
    """
    inputs = Inputs(spark, data_dir)
    polls = typed_player_stats(
        inputs.table("tally_polls" if inputs.has("tally_polls") else "raw_player_stats")
    )
    return feeds.stats_reconciliation(
        polls, read_games(inputs, fields=TIMING_FIELDS), stale_seconds
    )


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ across the stored copies of a game between two tracked players."""
    return games.copy_conflicts(Inputs(spark, data_dir).documents("raw_games"))
