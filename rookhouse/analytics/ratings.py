"""Rating analytics: site-reported ratings, Elo replay and strength estimates fitted from game results."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from rookhouse.analytics.results import get_matchups
from rookhouse.models.profiles import COUNTRY, parse_successful_polls, get_latest_polls
from rookhouse.operators.frames import filter_valid, over, project, summarize
from rookhouse.operators.iteration import solve_fixed_point
from rookhouse.operators.joins import lookup
from rookhouse.operators.ordered import rank_descending, with_running_totals
from rookhouse.operators.recurrence import BLOCK_ROWS, apply_recurrence
from rookhouse.operators.slices import time_slice
from rookhouse.session import pin, stage_as_parquet

POINTS_PER_LOGIT = 400 / math.log(10)
"""On the Elo scale, a 400-point rating difference corresponds to 10:1 odds."""
K_FACTOR = 16
AVERAGE_RATING = 1500
PRIOR_DRAWS = 4
"""Pseudo-count of draws against an average player, which keeps the strength of an unbeaten account finite."""


def build_rating_history(player_games: DataFrame) -> DataFrame:
    """Build daily ratings per player and time class from first to last game, forward-filling days without games."""
    partition_keys = ["username", "time_class"]
    valid_games = filter_valid(player_games, ["time_class", "end_dt", "rating"])
    daily_ratings = summarize(
        project(valid_games, "*", game_date="CAST(end_dt AS DATE)"),
        [*partition_keys, "game_date"],
        played="count(*)",
        close="max_by(rating, struct(end_dt, game_url))",
        low="min(rating)",
        high="max(rating)",
    )
    date_window = over(partition_keys, ["game_date"])
    with_deltas = project(
        daily_ratings,
        "*",
        change=f"try_subtract(close, lag(close) {date_window})",
        lasts=f"coalesce(datediff(lead(game_date) {date_window}, game_date), 1)",
    )
    return project(
        project(with_deltas, "*", idle="explode(sequence(0, lasts - 1))"),
        *partition_keys,
        rating_date="game_date + idle",
        games="IF(idle = 0, played, 0)",
        close_rating="close",
        low_rating="IF(idle = 0, low, NULL)",
        high_rating="IF(idle = 0, high, NULL)",
        rating_change="IF(idle = 0, change, 0)",
    )


def replay_elo_ratings(
    player_games: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Number games per player and time class, and recompute the Elo rating after each game."""
    partition_keys = ["username", "time_class"]
    required_cols = ["time_class", "end_dt", "score", "rating", "opponent_rating"]
    games = project(
        filter_valid(player_games, required_cols),
        "username",
        "game_url",
        *required_cols,
    )
    numbered = with_running_totals(
        games,
        partition_keys,
        ["end_dt", "game_url"],
        time_slice(games, "end_dt"),
        {"game_no": "1"},
    )

    def update_rating(
        rating: np.ndarray, score: np.ndarray, opponent_rating: np.ndarray
    ) -> np.ndarray:
        expected_score = (
            1 + np.tanh((rating - opponent_rating) / (2 * POINTS_PER_LOGIT))
        ) / 2
        return rating + K_FACTOR * (score - expected_score)

    replayed = apply_recurrence(
        numbered,
        partition_keys,
        "game_no",
        "rating",
        update_rating,
        ["score", "opponent_rating"],
        "replayed_rating",
        block_rows,
    )
    return project(
        replayed,
        "username",
        "game_url",
        "time_class",
        "game_no",
        "rating",
        "replayed_rating",
    )


def build_country_leaderboard(
    player_stats: DataFrame, raw_player: DataFrame
) -> DataFrame:
    """Rank players by latest reported rating per time class, overall and within their country."""
    valid_stats = filter_valid(player_stats, ["rating"])
    latest_ratings = summarize(
        valid_stats, ["username", "time_class"], rating="max_by(rating, ingested_dt)"
    )
    profiles = get_latest_polls(parse_successful_polls(raw_player, ["country_url"]))
    players = pin(
        latest_ratings.join(
            project(profiles, "username", country=COUNTRY), "username", "left"
        )
    )
    overall_ranks = rank_descending(players, ["time_class"], ["rating"], "overall_rank")
    country_ranks = rank_descending(
        players, ["time_class", "country"], ["rating"], "country_rank"
    )
    ranked = overall_ranks.join(
        project(country_ranks, "username", "time_class", "country_rank"),
        ["username", "time_class"],
    )
    output_cols = [
        "username",
        "time_class",
        "country",
        "rating",
        "overall_rank",
        "country_rank",
    ]
    return project(ranked, *output_cols, percentile="overall_rank_percentile")


def fit_player_strength(
    distinct_games: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Fit a Bradley-Terry model and return each account's strength on the Elo scale.

    Iterates until expected and actual points match within ``tolerance`` points per game. Each update
    is the residual divided by the maximum slope of the expected points, which converges from any initial value.
    """
    valid_matchups = filter_valid(get_matchups(distinct_games), ["score"])
    pairings = stage_as_parquet(
        summarize(
            valid_matchups,
            ["account", "opponent"],
            games="count(*)",
            points="sum(score)",
        )
    )
    accounts = summarize(
        pairings, ["account"], games="sum(games)", points="sum(points)"
    )

    def compute_expected_points(strengths: DataFrame) -> DataFrame:
        with_strength = lookup(pairings, strengths, ["account"], "inner")
        with_both_strengths = lookup(
            with_strength,
            project(strengths, opponent="account", theirs="value"),
            ["opponent"],
            "inner",
        )
        return project(
            with_both_strengths, "account", amount="games / (1 + exp(theirs - value))"
        )

    smoothed_games = f"(games + {PRIOR_DRAWS})"
    smoothed_points = f"(points + {PRIOR_DRAWS} / 2)"
    residual = f"({smoothed_points} - received - {PRIOR_DRAWS} / (1 + exp(-value))) / {smoothed_games}"
    initial_state = project(
        accounts,
        "*",
        value=f"ln({smoothed_points} / ({smoothed_games} - {smoothed_points}))",
    )
    fitted = solve_fixed_point(
        initial_state,
        "account",
        compute_expected_points,
        f"value + 4 * {residual}",
        4 * tolerance,
        smoothed_games,
    )
    return project(
        fitted,
        *accounts.columns,
        strength=f"{AVERAGE_RATING} + value * {POINTS_PER_LOGIT}D",
    )
