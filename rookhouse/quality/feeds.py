"""Audits of source data completeness and freshness."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookhouse.functions.text import literal
from rookhouse.functions.times import (
    add_seconds,
    seconds_between,
    timestamp_literal,
    utc_date,
    utc_timestamp,
)
from rookhouse.ingest.snapshots import POLL_SECONDS
from rookhouse.models.archives import explode_archives
from rookhouse.models.logs import deduplicate_polls
from rookhouse.operators.frames import (
    ROWS_THROUGH_CURRENT,
    filter_valid,
    over,
    project,
    summarize,
    union_by_name,
    union_selected,
)
from rookhouse.operators.ordered import (
    compute_cumulative_distribution,
    exact_percentile,
    with_running_totals,
)
from rookhouse.operators.runs import collapse_runs
from rookhouse.operators.slices import Histories


def poll_outages(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per log, player and run of consecutive polls without a payload, with its recovery time."""
    runs = collapse_runs(
        deduplicate_polls(logs, "payload IS NULL AS failed", "error"),
        ["log_name", "username"],
        ["ingested_at_utc"],
        ["failed"],
        sums={"not_found_polls": "IF(startswith(error, 'not_found: '), 1, 0)"},
        lasts={"last_error": "error"},
    )
    return project(
        runs.filter("failed"),
        "log_name",
        "username",
        "first_at AS first_failed_at",
        "last_at AS last_failed_at",
        "run_length AS failed_polls",
        "not_found_polls",
        "last_error",
        "next_run.first_at AS recovered_at",
    )


def _get_stored_months(raw_games: DataFrame) -> DataFrame:
    return project(
        raw_games,
        "username",
        archive_month=f"trunc({utc_date('end_time_utc')}, 'MONTH')",
    )


def archive_coverage(raw_archives: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Classify each player-month as ``covered``, ``missing`` (only listed by the site) or ``unlisted`` (only stored)."""
    listed = project(
        explode_archives(raw_archives, prefer_success=True),
        "username",
        "archive_month",
        stored="false",
    )
    stored = project(_get_stored_months(raw_games), "*", stored="true")
    return summarize(
        filter_valid(union_by_name([listed, stored]), ["archive_month"]),
        ["username", "archive_month"],
        stored_games="count_if(stored)",
        status="CASE WHEN every(stored) THEN 'unlisted' WHEN any(stored) THEN 'covered' ELSE 'missing' END",
    )


def ingest_lag(raw_games: DataFrame) -> DataFrame:
    """Compute exact ingestion lag percentiles per game end date, and count games delayed beyond one poll interval."""
    lags = project(
        filter_valid(raw_games, ["end_time_utc"]),
        end_date=utc_date("end_time_utc"),
        lag_seconds=seconds_between(
            utc_timestamp("end_time_utc"), utc_timestamp("ingested_at_utc")
        ),
    )
    return summarize(
        compute_cumulative_distribution(lags, ["end_date"], ["lag_seconds"]),
        ["end_date"],
        games="sum(frequency)",
        late_games=f"sum(IF(lag_seconds > {POLL_SECONDS}, frequency, 0))",
        p50_seconds=exact_percentile("lag_seconds", 50),
        p95_seconds=exact_percentile("lag_seconds", 95),
        max_seconds="max(lag_seconds)",
    )


def backfill_plan(
    raw_archives: DataFrame, raw_games: DataFrame, players: DataFrame
) -> DataFrame:
    """Return tracked players' archive URLs for months with no stored games, ranked newest first per player."""
    join_keys = ["username", "archive_month"]
    listed = filter_valid(
        explode_archives(raw_archives, prefer_success=True), ["archive_month"]
    )
    urls = summarize(listed, join_keys, archive_url="min(archive_url)").join(
        players, "username", "left_semi"
    )
    missing = urls.join(
        _get_stored_months(raw_games).distinct(), join_keys, "left_anti"
    )
    return project(
        missing,
        "*",
        priority=f"row_number() {over(['username'], ['archive_month DESC'])}",
    )


def source_freshness(
    logs: Mapping[str, DataFrame],
    players: DataFrame,
    max_age_seconds: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the time and age of the last successful poll for each tracked player and log.

    Age is measured at ``as_of``, which defaults to the latest poll in any log. The ``status`` is
    ``fresh``, ``stale`` (older than ``max_age_seconds``), ``never_answered`` or ``never_polled``.
    """
    polls = union_selected(
        logs,
        ["username", "ingested_at_utc", "payload IS NOT NULL AS answered"],
        "log_name",
    )
    expected = project(
        players,
        "username",
        tracked="true",
        log_name=f"explode(array({', '.join(map(literal, logs))}))",
    )
    feeds = summarize(
        union_by_name([polls, expected]),
        ["username", "log_name"],
        tracked="any(tracked)",
        last_poll_at="max(ingested_at_utc)",
        last_answer_at="max(ingested_at_utc) FILTER (WHERE answered)",
    )
    latest_poll_time = summarize(
        polls, [], newest=utc_timestamp("max(ingested_at_utc)")
    ).scalar()
    return project(
        feeds.filter("tracked").withColumn(
            "as_of", expr(timestamp_literal(as_of)) if as_of else latest_poll_time
        ),
        "* EXCEPT (tracked, as_of)",
        age_seconds=seconds_between(utc_timestamp("last_answer_at"), "as_of"),
        status=f"""CASE WHEN last_poll_at IS NULL THEN 'never_polled' WHEN last_answer_at IS NULL THEN 'never_answered'
                        WHEN age_seconds > {max_age_seconds} THEN 'stale' ELSE 'fresh' END""",
    )


def _find_monotonic_periods(player_stats: DataFrame, keys: list[str]) -> DataFrame:
    """Split complete stats polls into periods with a non-decreasing game count, and compute the increase in each."""
    game_counts = project(
        player_stats,
        *keys,
        "ingested_dt",
        tally="try_add(try_add(wins, losses), draws)",
    )
    polls = Histories(filter_valid(game_counts, ["tally"]), keys, ["ingested_dt"])
    with_previous = polls.carry(
        polls.rows, "_last", "max", "struct(ingested_dt, tally)"
    )
    flagged = project(
        with_previous,
        "*",
        drop=f"IF(tally < coalesce(lag(tally) {polls.over()}, _last.tally), 1, 0)",
    )
    period_expr = f"coalesce(_drops, 0) + sum(drop) {polls.over(ROWS_THROUGH_CURRENT)}"
    periods = summarize(
        project(polls.carry(flagged, "_drops", "sum", "drop"), "*", period=period_expr),
        [*keys, "period"],
        from_dt="min(ingested_dt)",
        until_dt="max(ingested_dt)",
        reported_games="try_subtract(max(tally), min(tally))",
    )
    return periods.filter("from_dt < until_dt").drop("period")


def stats_reconciliation(
    player_stats: DataFrame, games: DataFrame, stale_seconds: int
) -> DataFrame:
    """Reconcile the increase in the site's game count with the stored games, per player, time class and period.

    A period runs from a complete stats poll (exclusive) to the last poll before the count decreases, such as
    after a reset. ``missing_games`` is the increase minus the stored games. A response may be up to
    ``stale_seconds`` old, so the first poll may not include the games just before it. ``skipped_games`` counts
    the games still missing after allowing for that: those skipped by a high-water mark.
    """
    keys = ["username", "time_class"]
    periods = _find_monotonic_periods(player_stats, keys)
    bounds = project(
        periods,
        "*",
        at=f"explode(array({add_seconds('from_dt', -stale_seconds)}, from_dt, until_dt))",
    )
    game_ends = project(
        filter_valid(games, ["time_class", "end_dt"]), *keys, at="end_dt"
    )
    counts = summarize(game_ends, [*keys, "at"], games="count(*)")
    totals = with_running_totals(
        union_by_name([bounds, counts]),
        keys,
        ["at"],
        "0",
        {"so_far": "coalesce(games, 0)"},
    )
    reconciled = summarize(
        filter_valid(totals, ["from_dt"]),
        periods.columns,
        stored_games="max(so_far) - max(so_far) FILTER (WHERE at = from_dt)",
        countable="max(so_far) - min(so_far)",
    )
    return project(
        reconciled,
        "* EXCEPT (countable)",
        missing_games="reported_games - stored_games",
        skipped_games="greatest(reported_games - countable, 0)",
    )
