"""Standard reports, built only from the persisted models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rookhouse.analytics import clocks, online_time, openings, ratings, results
from rookhouse.functions.text import literal
from rookhouse.models.activity import merged_sessions, online_intervals
from rookhouse.models.derived import to_parsed_games
from rookhouse.models.games import distinct_games, player_games
from rookhouse.operators.frames import summarize, union_by_name
from rookhouse.session import map_concurrently, stage_as_parquet
from rookhouse.sources.store import Store

MODELS = ("typed_games", "snapshot_logins", "game_activity")
"""The models that the reports read."""

REPORTS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "player_games": (lambda df: df, ["player_games"]),
    "distinct_games": (lambda df: df, ["distinct_games"]),
    "results_rollup": (results.compute_results_rollup, ["player_games"]),
    "rating_history": (ratings.build_rating_history, ["player_games"]),
    "result_streaks": (results.compute_result_streaks, ["player_games"]),
    "head_to_head": (results.compute_head_to_head, ["distinct_games"]),
    "tournament_standings": (results.compute_tournament_standings, ["distinct_games"]),
    "opening_tree": (openings.build_opening_tree, ["games"]),
    "time_trouble": (clocks.time_trouble, ["games"]),
    "longest_thinks": (clocks.longest_thinks, ["games"]),
    "session_results": (
        online_time.compute_session_results,
        ["sessions", "player_games"],
    ),
    "daily_online_time": (online_time.compute_daily_online_time, ["sessions"]),
}
"""Maps each report name to its builder function and the model views it takes as input."""


def write_reports(store: Store, names: Sequence[str]) -> dict[str, DataFrame]:
    """Overwrite the named reports and read them back. Views shared between reports are computed once."""
    read_games, read_logins, read_activity = (store.model(name).read for name in MODELS)
    view_builders = {
        "games": lambda: to_parsed_games(read_games(), "all"),
        "player_games": lambda: player_games(to_parsed_games(read_games())),
        "distinct_games": lambda: stage_as_parquet(
            distinct_games(to_parsed_games(read_games()))
        ),
        "sessions": lambda: stage_as_parquet(
            merged_sessions(online_intervals(read_logins(), read_activity()))
        ),
    }
    names = list(dict.fromkeys(names))
    required_views = list({view for name in names for view in REPORTS[name][1]})
    views = dict(
        zip(
            required_views,
            map_concurrently(
                store.spark, lambda view: view_builders[view](), required_views
            ),
        )
    )

    def write_report(name: str) -> DataFrame:
        build_report, input_views = REPORTS[name]
        return store.report(name).replace(
            build_report(*(views[view] for view in input_views))
        )

    return dict(zip(names, map_concurrently(store.spark, write_report, names)))


def describe_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count, plus its distinct players and total games where those columns exist."""
    return union_by_name(
        summarize(
            df,
            [],
            report=literal(name),
            row_count="count(*)",
            players=(
                "count(DISTINCT username)"
                if "username" in df.columns
                else "CAST(NULL AS BIGINT)"
            ),
            games=(
                "coalesce(sum(games), 0)"
                if "games" in df.columns
                else "CAST(NULL AS BIGINT)"
            ),
        )
        for name, df in reports.items()
    )
