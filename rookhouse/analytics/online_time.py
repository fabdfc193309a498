"""Online time and activity metrics. All are based on merged sessions, which never overlap for a player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ZERO_DURATION,
    duration,
    duration_to_seconds,
    period_number,
    period_start,
)
from rookhouse.models.activity import PAD_SECONDS
from rookhouse.models.games import IS_LIVE
from rookhouse.operators.frames import (
    create_literal_df,
    over,
    project,
    summarize,
    union_by_name,
)
from rookhouse.operators.intervals import split_intervals_by_period, period_bounds_exprs
from rookhouse.operators.joins import asof_join_backward
from rookhouse.operators.ordered import (
    compute_cumulative_distribution,
    exact_percentile,
    with_running_totals,
)
from rookhouse.operators.sessions import merge_fragments, merge_intervals, padded_bounds
from rookhouse.session import pin

GAP_THRESHOLDS = (120, 300, 600, 1800, 3600)

_HOURS_PER_WEEK = 7 * 24


def _as_intervals(sessions: DataFrame) -> DataFrame:
    return project(
        sessions, "username", start_dt="session_start_dt", end_dt="session_end_dt"
    )


def _with_hour_bounds(sessions: DataFrame) -> DataFrame:
    """Add ``first_hour``, ``last_hour`` and ``shared`` (1 if the previous session ended in ``first_hour``)."""
    first_hour, last_hour = period_bounds_exprs(HOUR)
    hour_bounds = project(
        _as_intervals(sessions), "*", first_hour=first_hour, last_hour=last_hour
    )
    return project(
        hour_bounds,
        "*",
        shared=f"IF(lag(last_hour) {over(['username'], ['start_dt'])} = first_hour, 1, 0)",
    )


def compute_daily_online_time(sessions: DataFrame) -> DataFrame:
    """Compute each player's online time per UTC date, splitting sessions at midnight."""
    daily_intervals = project(
        split_intervals_by_period(_as_intervals(sessions), DAY),
        "*",
        activity_date="CAST(start_dt AS DATE)",
    )
    return summarize(
        daily_intervals,
        ["username", "activity_date"],
        online_seconds=duration_to_seconds("sum(end_dt - start_dt)"),
        sessions="count(*)",
        longest_seconds=duration_to_seconds("max(end_dt - start_dt)"),
    )


def compute_weekly_activity_profile(sessions: DataFrame) -> DataFrame:
    """Aggregate each player's online time by hour of the week, across all weeks.

    Each session explodes into at most one week of hourly rows. For longer sessions, each row is
    weighted by the number of times that hour of the week occurs.
    """
    hours_expr = (
        f"sequence(first_hour, least(last_hour, first_hour + {_HOURS_PER_WEEK - 1}))"
    )
    session_hours = project(
        _with_hour_bounds(sessions), "*", hour=f"explode({hours_expr})"
    )
    before_start = f"IF(hour = first_hour, start_dt - {period_start('first_hour', HOUR)}, {ZERO_DURATION})"
    after_end = f"IF((last_hour - hour) % {_HOURS_PER_WEEK} = 0, {period_start('last_hour + 1', HOUR)} - end_dt, {ZERO_DURATION})"
    hourly_activity = project(
        session_hours,
        "username",
        weekday="CAST(hour div 24 % 7 + 1 AS INT)",
        hour_of_day="CAST(hour % 24 AS INT)",
        weeks=f"(last_hour - hour) div {_HOURS_PER_WEEK} + 1",
        covered=f"{duration(HOUR)} * weeks - {before_start} - {after_end}",
        new_dates="weeks - IF(hour = first_hour, shared, 0)",
    )
    profile = summarize(
        hourly_activity,
        ["username", "weekday", "hour_of_day"],
        online_seconds=duration_to_seconds("sum(covered)"),
        active_dates="sum(new_dates)",
    )
    return project(
        profile,
        "*",
        share=f"double(online_seconds) / double(sum(online_seconds) {over(['username'])})",
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent players, the time of the peak and distinct players per clock hour.

    Both counts are sweep-line running totals: one over the sessions, and one over the sessions expanded
    to whole hours. They are partitioned by week and evaluated at every change and hour boundary.
    """
    week_seconds = _HOURS_PER_WEEK * HOUR
    intervals = _with_hour_bounds(sessions).selectExpr(
        f"""stack(2, start_dt, end_dt, 1, 0,
            {period_start('first_hour + shared', HOUR)}, {period_start('last_hour + 1', HOUR)}, 0, 1
        ) AS (start_dt, end_dt, is_online, is_present)"""
    )
    # The null-timestamp event aggregates to one placeholder row per week, later exploded into that week's hours.
    events = split_intervals_by_period(intervals, week_seconds).selectExpr(
        "*", "stack(3, start_dt, 1, end_dt, -1, NULL, 0) AS (changed_dt, sign)"
    )
    deltas = summarize(
        events,
        ["period", "changed_dt"],
        came_online="sum(sign * is_online)",
        appeared="sum(sign * is_present)",
    )
    hours_expr = f"transform(sequence(0, {_HOURS_PER_WEEK - 1}), hour -> {period_start(f'period * {_HOURS_PER_WEEK} + hour', HOUR)})"
    timeline = project(
        deltas,
        "*",
        at=f"explode(IF(changed_dt IS NULL, {hours_expr}, array(changed_dt)))",
    )
    running_counts = with_running_totals(
        timeline,
        ["period"],
        ["at"],
        period_number("at", MINUTE),
        {"online": "came_online", "present": "appeared"},
    )
    return summarize(
        project(
            running_counts.filter("online > 0"),
            "*",
            hour_start_dt=period_start(period_number("at", HOUR), HOUR),
        ),
        ["hour_start_dt"],
        peak_players="max(online)",
        peak_dt="min_by(at, struct(-online, at))",
        distinct_players="max(present)",
    )


def compute_session_results(sessions: DataFrame, player_games: DataFrame) -> DataFrame:
    """Aggregate the live games that ended in each session, keeping sessions without games.

    ``player_games`` is scanned twice, so materialize it with ``pin`` if it is expensive to compute.
    """
    sessions = pin(
        project(
            sessions, "username", "session_start_dt", "session_end_dt", "session_id"
        )
    )
    games = project(
        player_games.filter(IS_LIVE),
        "username",
        "game_url",
        "end_dt",
        "opponent",
        "score",
    )
    session_games = asof_join_backward(
        games, sessions, ["username"], "end_dt", "session_start_dt"
    )
    return summarize(
        union_by_name([session_games.filter("end_dt <= session_end_dt"), sessions]),
        ["username", "session_id"],
        games="count(end_dt)",
        wins="count_if(score = 1)",
        draws="count_if(score = 0.5)",
        losses="count_if(score = 0)",
        opponents="count(DISTINCT opponent)",
        last_score="max_by(score, struct(end_dt, game_url))",
    )


def sweep_session_gaps(
    intervals: DataFrame, gaps: Sequence[int] = GAP_THRESHOLDS
) -> DataFrame:
    """Compute the session count and duration statistics for each gap threshold."""
    gaps = sorted(set(map(int, gaps)))
    # Sessions for the smallest gap nest within those for any larger gap, so reuse them instead of the raw intervals.
    base_sessions = merge_intervals(intervals, ["username"], gaps[0])
    fragments = project(
        base_sessions, "*", gap_seconds=f"explode(array({', '.join(map(str, gaps))}))"
    )
    sessions = merge_fragments(fragments, ["username", "gap_seconds"], "gap_seconds")
    duration_col = "session_duration_seconds"
    distribution = compute_cumulative_distribution(
        project(sessions, "*", **padded_bounds(PAD_SECONDS)),
        ["gap_seconds"],
        [duration_col],
    )
    return summarize(
        union_by_name(
            [
                distribution,
                create_literal_df(intervals.sparkSession, ["gap_seconds"], zip(gaps)),
            ]
        ),
        ["gap_seconds"],
        sessions="coalesce(sum(frequency), 0)",
        point_sessions=f"sum(IF({duration_col} = {2 * PAD_SECONDS}, frequency, 0))",
        total_seconds=f"CAST(sum({duration_col} * frequency) AS DECIMAL(28,6))",
        median_seconds=exact_percentile(duration_col, 50),
        longest_seconds=f"max({duration_col})",
    )
