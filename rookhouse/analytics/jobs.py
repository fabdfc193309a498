"""Entry points that compute a report from the raw tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rookhouse.analytics import (
    clocks,
    fair_play,
    network,
    online_time,
    openings,
    players,
    ratings,
    results,
)
from rookhouse.models.activity import merged_sessions
from rookhouse.models.derived import (
    read_distinct_games,
    read_games,
    read_intervals,
    read_player_games,
)
from rookhouse.models.games import player_games
from rookhouse.models.logs import typed_player_stats
from rookhouse.session import stage_as_parquet
from rookhouse.sources.files import Inputs
from rookhouse.sources.store import Store


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_sessions(read_intervals(Inputs(spark, data_dir)))


def daily_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's daily online time, splitting sessions at midnight."""
    return online_time.compute_daily_online_time(_load_sessions(spark, data_dir))


def weekly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's online time by hour of the week."""
    return online_time.compute_weekly_activity_profile(_load_sessions(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak number of tracked players online concurrently."""
    return online_time.compute_peak_concurrency(_load_sessions(spark, data_dir))


def session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, results and opponents per online session."""
    inputs = Inputs(spark, data_dir)
    games = stage_as_parquet(read_games(inputs, moves="daily"))
    return online_time.compute_session_results(
        merged_sessions(read_intervals(inputs, games)), player_games(games)
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = online_time.GAP_THRESHOLDS
) -> DataFrame:
    """Compare session counts and durations across gap thresholds, to tune the ten-minute session gap."""
    return online_time.sweep_session_gaps(read_intervals(Inputs(spark, data_dir)), gaps)


def latest_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest game, with both sides' usernames, ratings and results."""
    return players.get_latest_games(Inputs(spark, data_dir).documents("raw_games"))


def player_seen_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's first-seen and last-seen timestamps across profiles and games."""
    inputs = Inputs(spark, data_dir)
    return players.compute_player_seen_bounds(
        inputs.documents("raw_player"), inputs.table("raw_games")
    )


def account_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames that belong to the same account, to link player history across renames."""
    return players.find_account_renames(Inputs(spark, data_dir).documents("raw_player"))


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active player counts for every calendar day."""
    return players.count_rolling_active_players(
        Inputs(spark, data_dir).table("raw_games")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player retention by weekly cohort."""
    return players.build_retention_cohorts(Inputs(spark, data_dir).table("raw_games"))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins, draws and losses by player, time class and colour, with all subtotals."""
    return results.compute_results_rollup(read_player_games(Inputs(spark, data_dir)))


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current streaks, and their performance after a loss."""
    return results.compute_result_streaks(read_player_games(Inputs(spark, data_dir)))


def rematch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of consecutive games against the same opponent, with the last result of each."""
    return results.find_rematch_series(read_player_games(Inputs(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for every pair of accounts that have played each other."""
    return results.compute_head_to_head(read_distinct_games(Inputs(spark, data_dir)))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tournament standings from the stored games, breaking ties by opponents' points."""
    return results.compute_tournament_standings(
        read_distinct_games(Inputs(spark, data_dir))
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's daily rating history per time class, forward-filling days without games."""
    return ratings.build_rating_history(read_player_games(Inputs(spark, data_dir)))


def rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player's Elo ratings game by game to audit the site-reported ratings."""
    return ratings.replay_elo_ratings(read_player_games(Inputs(spark, data_dir)))


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by latest reported rating per time class, overall and within their country."""
    inputs = Inputs(spark, data_dir)
    return ratings.build_country_leaderboard(
        typed_player_stats(inputs.table("raw_player_stats")),
        inputs.documents("raw_player"),
    )


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit account strengths jointly from all game results, without using reported ratings."""
    return ratings.fit_player_strength(read_distinct_games(Inputs(spark, data_dir)))


def time_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's clock usage and score in time trouble."""
    return clocks.time_trouble(read_games(Inputs(spark, data_dir), moves="all"))


def longest_thinks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each player's top ``count`` moves by think time in live games."""
    return clocks.longest_thinks(
        read_games(Inputs(spark, data_dir), moves="all"), count
    )


def approx_think_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate think-time percentiles by time control and game phase over all moves in live games."""
    return clocks.estimate_think_time_quantiles(
        read_games(Inputs(spark, data_dir), moves="all")
    )


def opening_tree(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Build an opening tree with the frequency and results of each line of half-moves."""
    return openings.build_opening_tree(
        read_games(Inputs(spark, data_dir), moves="all"), max_depth
    )


def opening_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's score per opening with the score expected from ratings."""
    return openings.compute_opening_performance(
        read_player_games(Inputs(spark, data_dir))
    )


def approx_frequent_sequences(
    spark: SparkSession, data_dir: str, support: float = 1e-4
) -> DataFrame:
    """Find frequent sequences (heavy hitters) of three half-moves at any point in a game."""
    return openings.find_frequent_sequences(
        read_games(Inputs(spark, data_dir), moves="all"), support
    )


def similar_repertoires(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of players with similar opening repertoires."""
    return openings.find_similar_repertoires(
        read_player_games(Inputs(spark, data_dir)), threshold
    )


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the opponent graph; ratings are only comparable within a component."""
    return network.find_opponent_components(
        read_distinct_games(Inputs(spark, data_dir))
    )


def opponent_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's shortest-path distance from the account with the most games."""
    return network.compute_opponent_distance(
        read_distinct_games(Inputs(spark, data_dir))
    )


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the win graph, so that wins over strong accounts carry more weight."""
    return network.compute_win_pagerank(read_distinct_games(Inputs(spark, data_dir)))


def approx_distinct_opponents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct opponents per month and time class from HyperLogLog sketches written to ``store_dir``."""
    sketches = network.build_opponent_sketches(
        read_player_games(Inputs(spark, data_dir))
    )
    return network.estimate_distinct_opponents(
        Store(spark, store_dir).model("opponent_sketches").replace(sketches)
    )


def simultaneous_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping live games of the same account, which may indicate a bot or account sharing."""
    return fair_play.find_simultaneous_games(read_games(Inputs(spark, data_dir)))


def fair_play_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for review based on anomalous think-time consistency, accuracy, rating gain and online time."""
    inputs = Inputs(spark, data_dir)
    games = stage_as_parquet(read_games(inputs, moves="all"))
    return fair_play.compute_fair_play_scores(
        games, merged_sessions(read_intervals(inputs, games))
    )
