"""Game result analytics: player rollups, streaks, head-to-head records and tournament standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookhouse.functions.logic import safe_ratio
from rookhouse.operators.frames import filter_valid, alias_exprs, project, summarize
from rookhouse.operators.joins import lookup
from rookhouse.operators.ordered import rank_descending
from rookhouse.operators.runs import collapse_runs
from rookhouse.session import pin

_GAME_ORDER_COLUMNS = ("end_dt", "game_url")


def get_matchups(distinct_games: DataFrame) -> DataFrame:
    """Unpivot games between distinct, non-null accounts into one ``account``, ``opponent``, ``score`` row per side."""
    return distinct_games.filter("white_account != black_account").selectExpr(
        "*",
        """stack(2, white_account, black_account, white_score, black_account, white_account, 1 - white_score)
           AS (account, opponent, score)""",
    )


def compute_results_rollup(player_games: DataFrame) -> DataFrame:
    """Aggregate results over a cube of player, time class and colour. ``totalled`` is the grouping ID bitmask."""
    dimensions = ["username", "time_class", "colour"]
    count_exprs = {
        "games": "count(*)",
        "wins": "count_if(score = 1)",
        "draws": "count_if(score = 0.5)",
        "losses": "count_if(score = 0)",
    }
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated_df = summarize(
        filter_valid(player_games, ["score"]),
        dimensions,
        **count_exprs,
        rated="count(opponent_rating)",
        rating_total="sum(double(opponent_rating))",
    )
    agg_exprs = {
        **{name: f"sum({name})" for name in count_exprs},
        "mean_score": "sum(wins + draws / 2) / sum(games)",
        "mean_opponent_rating": safe_ratio("sum(rating_total)", "sum(rated)"),
    }
    cube_df = pre_aggregated_df.cube(*dimensions).agg(
        *map(expr, alias_exprs({"totalled": "CAST(grouping_id() AS INT)", **agg_exprs}))
    )
    return project(cube_df, "totalled", *dimensions, *agg_exprs)


def _get_finished_games(player_games: DataFrame) -> DataFrame:
    return project(
        filter_valid(player_games, ["score", "end_dt"]),
        "username",
        *_GAME_ORDER_COLUMNS,
        "opponent",
        "score",
    )


def compute_result_streaks(player_games: DataFrame) -> DataFrame:
    """Compute each player's longest and current streaks, and their mean score in the game after a win or a loss."""
    streaks_df = collapse_runs(
        _get_finished_games(player_games), ["username"], _GAME_ORDER_COLUMNS, ["score"]
    )

    def longest_streak_expr(score: int) -> str:
        return f"max(IF(score = {score}, run_length, 0))"

    def mean_score_after_expr(score: int) -> str:
        """Average the next game's score: the same score within a streak, or the next streak's score at its end."""
        filter_clause = f"FILTER (WHERE score = {score})"
        points_expr = f"sum((run_length - 1) * score + coalesce(next_run.score, 0)) {filter_clause}"
        return safe_ratio(
            points_expr, f"sum(run_length - IF(next_run IS NULL, 1, 0)) {filter_clause}"
        )

    return summarize(
        streaks_df,
        ["username"],
        games="sum(run_length)",
        longest_win_streak=longest_streak_expr(1),
        longest_loss_streak=longest_streak_expr(0),
        current_score="max(score) FILTER (WHERE next_run IS NULL)",
        current_streak="max(run_length) FILTER (WHERE next_run IS NULL)",
        score_after_win=mean_score_after_expr(1),
        score_after_loss=mean_score_after_expr(0),
    )


def find_rematch_series(player_games: DataFrame) -> DataFrame:
    """Return one row per player and series of two or more consecutive finished games against the same opponent."""
    series_df = collapse_runs(
        _get_finished_games(player_games),
        ["username"],
        _GAME_ORDER_COLUMNS,
        ["opponent"],
        sums={"points": "score"},
        lasts={"last_game_url": "game_url", "last_score": "score"},
    )
    return project(
        filter_valid(series_df, ["opponent"], "run_length > 1"),
        "username",
        "last_game_url",
        "opponent",
        "first_at AS first_end_dt",
        "last_at AS last_end_dt",
        "run_length AS games",
        "points",
        "last_score",
    )


def compute_head_to_head(distinct_games: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of accounts with at least one finished game."""
    unique_matchups_df = filter_valid(
        get_matchups(distinct_games), ["score"], "account < opponent"
    )
    return summarize(
        project(
            unique_matchups_df,
            "score",
            "end_dt",
            account_a="account",
            account_b="opponent",
        ),
        ["account_a", "account_b"],
        games="count(*)",
        a_wins="count_if(score = 1)",
        b_wins="count_if(score = 0)",
        draws="count_if(score = 0.5)",
        first_end_dt="min(end_dt)",
        last_end_dt="max(end_dt)",
    )


def compute_tournament_standings(distinct_games: DataFrame) -> DataFrame:
    """Rank the accounts in each tournament by points, breaking ties by their opponents' total points."""
    entrant_keys = ["tournament_url", "account"]
    matchups_df = filter_valid(
        get_matchups(distinct_games), ["score"], "tournament_url != ''"
    )
    pairings_df = pin(
        summarize(
            matchups_df,
            [*entrant_keys, "opponent"],
            games="count(*)",
            points="sum(score)",
        )
    )
    opponent_totals_df = summarize(
        pairings_df, entrant_keys, total="sum(points)"
    ).withColumnRenamed("account", "opponent")
    standings_df = summarize(
        lookup(pairings_df, opponent_totals_df, ["tournament_url", "opponent"]),
        entrant_keys,
        games="sum(games)",
        points="sum(points)",
        opponent_points="sum(games * total)",
    )
    ranked_df = rank_descending(
        pin(standings_df), ["tournament_url"], ["points", "opponent_points"], "place"
    )
    return project(ranked_df, *standings_df.columns, "place")
