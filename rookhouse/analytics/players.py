"""Player identity, activity and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.logic import greatest_or_least
from rookhouse.functions.times import (
    epoch_to_timestamp,
    iso_utc,
    utc_date,
    utc_timestamp,
)
from rookhouse.models.profiles import parse_profiles
from rookhouse.operators.documents import Field, FieldMapping, typed_projection
from rookhouse.operators.extremes import get_first_row_per_key
from rookhouse.operators.frames import (
    filter_valid,
    over,
    project,
    summarize,
    union_by_name,
)
from rookhouse.operators.joins import lookup
from rookhouse.session import pin

ACTIVE_WINDOW_DAYS = (1, 7, 30)

_SIDE_FIELDS = [
    Field(f"{side}_{name}", f"{side}.{name}", data_type)
    for side in ("white", "black")
    for name, data_type in (
        ("username", "string"),
        ("rating", "bigint"),
        ("result", "string"),
    )
]


def get_latest_games(raw_games: DataFrame) -> DataFrame:
    """Return each player's latest game by start time, falling back to end time if the start is null or zero."""
    mapping = FieldMapping(
        [
            Field("start_time", "start_time"),
            Field("end_time", "end_time"),
            *_SIDE_FIELDS,
        ]
    )
    games = project(
        typed_projection(raw_games, mapping),
        "*",
        stated="IF(start_time IS NULL OR try_cast(start_time AS DOUBLE) = 0, end_time, start_time)",
        seconds="floor(try_cast(stated AS DECIMAL(30,12)))",
        latest_dt=f"IF(seconds > 0, {epoch_to_timestamp('seconds')}, NULL)",
    )
    latest_games = get_first_row_per_key(
        filter_valid(games, ["latest_dt"]), ["username"], ["latest_dt DESC", "game_url"]
    )
    side_cols = [field.name for field in _SIDE_FIELDS]
    return project(
        latest_games,
        "username",
        "game_url",
        f"{iso_utc('latest_dt')} AS latest_time_utc",
        *side_cols,
    )


def compute_player_seen_bounds(
    raw_player: DataFrame, raw_games: DataFrame
) -> DataFrame:
    """Compute first-seen and last-seen timestamps for every player with a profile or a game."""
    profiles = parse_profiles(raw_player, ["joined_dt", "reported_online_dt"])
    bound_exprs = {
        "joined_dt": "min(joined_dt)",
        "last_reported_dt": "max(reported_online_dt)",
        "first_game_dt": utc_timestamp("min(end_time_utc)"),
        "last_game_dt": utc_timestamp("max(end_time_utc)"),
    }
    activity = union_by_name([profiles, project(raw_games, "username", "end_time_utc")])
    return project(
        summarize(activity, ["username"], **bound_exprs),
        "*",
        first_seen_dt=greatest_or_least("least", list(bound_exprs)),
        last_seen_dt=greatest_or_least("greatest", list(bound_exprs)),
    )


def find_account_renames(raw_player: DataFrame) -> DataFrame:
    """Return the username history and current username of each account with multiple usernames."""
    polls = filter_valid(parse_profiles(raw_player, ["player_id"]), ["player_id"])
    bound_exprs = {
        "first_seen_at": "min(ingested_at_utc)",
        "last_seen_at": "max(ingested_at_utc)",
    }
    usernames = pin(summarize(polls, ["player_id", "username"], **bound_exprs))
    latest_username = "min_by(username, struct(-unix_micros(last_seen_at), username))"
    accounts = summarize(
        usernames, ["player_id"], names="count(*)", current_username=latest_username
    )
    return lookup(
        usernames, accounts.filter("names > 1").drop("names"), ["player_id"], "inner"
    )


def _get_game_dates(raw_games: DataFrame) -> DataFrame:
    return project(
        filter_valid(raw_games, ["end_time_utc"]),
        "username",
        game_date=utc_date("end_time_utc"),
    )


def count_rolling_active_players(raw_games: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new-player counts for every date, including dates without games.

    Each active day is carried forward only until the player's next one, which avoids double counting.
    Distinct counts then reduce to sums over a table aggregated by date and days until the next activity.
    """
    player_window = over(["username"], ["game_date"])
    active_days = project(
        _get_game_dates(raw_games).distinct(),
        "game_date",
        is_first=f"lag(game_date) {player_window} IS NULL",
        spell=f"least(datediff(lead(game_date) {player_window}, game_date), {max(ACTIVE_WINDOW_DAYS)})",
    )
    counts_by_gap = summarize(
        active_days,
        ["game_date", "spell"],
        players="count(*)",
        newcomers="count_if(is_first)",
    )
    counts_by_offset = project(
        counts_by_gap, "*", age="explode(sequence(0, spell - 1))"
    )

    date_range = summarize(
        _get_game_dates(raw_games),
        [],
        first_date="min(game_date)",
        last_date="max(game_date)",
    )
    date_spine = project(
        date_range,
        activity_date="explode(transform(sequence(0, datediff(last_date, first_date)), day -> first_date + day))",
    )
    return summarize(
        date_spine.join(
            project(counts_by_offset, "*", activity_date="game_date + age"),
            "activity_date",
            "left",
        ),
        ["activity_date"],
        **{
            f"active_{days}d": f"sum(IF(age < {days}, players, 0))"
            for days in ACTIVE_WINDOW_DAYS
        },
        new_players="sum(IF(age = 0, newcomers, 0))",
    )


def build_retention_cohorts(raw_games: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each player's first game."""
    player_weeks = project(
        _get_game_dates(raw_games), "username", week="trunc(game_date, 'WEEK')"
    )
    with_cohort = project(
        player_weeks.distinct(), "week", cohort_week=f"min(week) {over(['username'])}"
    )
    active_counts = summarize(with_cohort, ["cohort_week", "week"], players="count(*)")
    cohorts = project(
        active_counts.filter("week = cohort_week"), "cohort_week", cohort_size="players"
    )
    cohort_ranges = cohorts.withColumn(
        "last_week", summarize(player_weeks, [], last_week="max(week)").scalar()
    )
    week_spine = project(
        cohort_ranges,
        "*",
        weeks_since="explode(sequence(0, CAST(datediff(last_week, cohort_week) div 7 AS INT)))",
    )
    return project(
        project(week_spine, "*", week="cohort_week + 7 * weeks_since").join(
            active_counts, ["cohort_week", "week"], "left"
        ),
        "cohort_week",
        "weeks_since",
        "cohort_size",
        active_players="coalesce(players, 0)",
        retention="active_players / cohort_size",
    )
