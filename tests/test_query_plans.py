"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rookhouse.analytics import jobs as analytics
from rookhouse.models import activity, archives, moves, profiles
from rookhouse.models.derived import read_intervals
from rookhouse.models.games import parse_games, typed_games
from rookhouse.operators import extremes, joins, slices
from rookhouse.operators.frames import summarize
from rookhouse.operators.joins import lookup
from rookhouse.sources.files import Inputs
from rookhouse.sources.store import Store
from rookhouse.streaming import following
from tests.builders import (
    utc_time,
    make_dataframe,
    game,
    make_rounds,
    make_raw_game_row,
)


def get_final_plan(rows, run=False):
    """Return the physical plan as text. If ``run`` is set, execute the query first to get the final AQE plan."""
    if run:
        rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "model", [moves.live_game_moves, moves.daily_game_moves, activity.game_activity]
)
def test_timelines_parse_once_without_shuffles_joins_or_python_udfs(
    spark, data_dir, model
):
    plan = get_final_plan(
        model(parse_games(Inputs(spark, data_dir).table("raw_games"), moves="all"))
    )
    assert plan.count("from_json(") == plan.count("sort_array(") == 1
    assert not re.search("Exchange|Join|Window|Python", plan)


@pytest.fixture
def at_scale(spark, data_dir, monkeypatch):
    """Read the sample tables as if they were large, without small-input repartitioning or automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(Inputs, "documents", Inputs.table)
    return Inputs(session, data_dir)


@pytest.fixture
def computed(monkeypatch):
    """Capture the DataFrames that are written to Parquet or materialized for slicing."""
    captured_dfs = []
    original_pin = slices.pin
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        slices,
        "pin",
        lambda rows: captured_dfs.append(rows.select("*")) or original_pin(rows),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args: captured_dfs.append(writer._df)
        or original_parquet(writer, *args),
    )
    return captured_dfs


def count_shuffles_with_column(column, *dfs):
    """Count the shuffles in the DataFrames' plans whose input includes ``column``."""
    plans = (
        df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in dfs
    )
    return sum(
        len(re.findall(rf"\) Exchange\nInput .*[ \[]{column}#", plan)) for plan in plans
    )


def test_sessions_parse_each_table_once_without_joins(at_scale, computed):
    sessions_df = activity.online_sessions(read_intervals(at_scale))
    plan = "".join(map(get_final_plan, [*computed, sessions_df]))
    assert len(re.findall(r"FileScan parquet \[[^]]*payload", plan)) == 2
    assert not re.search("Join|Cartesian|Python", plan)


def test_typed_games_shuffles_payloads_only_for_flag_candidates(at_scale, monkeypatch):
    raw_games_df = at_scale.table("raw_games")
    assert count_shuffles_with_column("payload", typed_games(raw_games_df)) == 0

    join_input_counts = []
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        extremes,
        "lookup",
        lambda rows, *args: join_input_counts.append(rows.count())
        or lookup(rows, *args),
    )
    flagged_count = (
        typed_games(raw_games_df).filter("flag_first_game OR flag_latest_game").count()
    )
    assert (
        flagged_count
        <= join_input_counts[0]
        < flagged_count + raw_games_df.count() / 50
    )


def test_profiles_and_archives_are_shuffled_once(at_scale, computed):
    snapshots_df = profiles.player_snapshot(
        at_scale.table("raw_player"), at_scale.table("raw_games")
    )
    assert (
        count_shuffles_with_column("(?:payload|first|avatar)", snapshots_df, *computed)
        == 1
    )
    assert (
        get_final_plan(archives.game_archives(at_scale.table("raw_archives"))).count(
            "Exchange"
        )
        == 1
    )


def test_incremental_refresh_does_not_shuffle_or_rewrite_rounds_for_overwritten_game(
    spark, computed, store_dir
):
    def upsert_and_refresh(round_count, *urls):
        games = [
            game(
                url,
                utc_time("10:00:00"),
                moves=make_rounds(*[("0:03:00", "0:03:00")] * round_count),
            )
            for url in urls
        ]
        store.raw("games").upsert(
            make_dataframe(
                spark,
                "raw_games",
                [make_raw_game_row("ann", document) for document in games],
            )
        )
        following.refresh_models(store, store, [following.ROUNDS])
        return following.ROUNDS.table(store).read()

    store = Store(spark, store_dir)
    before_df = upsert_and_refresh(3, "kept", "overwritten")
    after_df = upsert_and_refresh(1, "overwritten")
    assert (before_df.count(), after_df.count()) == (6, 4)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert count_shuffles_with_column("white_clock", *computed) == 0


def test_reports_on_stored_columns_never_read_payloads(spark, data_dir):
    for report in (analytics.rolling_active_players, analytics.retention_cohorts):
        assert not re.search(
            "payload|Cartesian|NestedLoop", get_final_plan(report(spark, data_dir))
        )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_final_plan(analytics.longest_thinks(spark, data_dir)),
    )


def test_skew_join_optimization_applies_to_lookup_but_not_plain_join(spark):
    session = spark.newSession()
    for config_key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(config_key, value)
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )
    key_counts_df = summarize(skewed_df, ["key"], size="count(*)")
    for joined_df, expect_skew_join in (
        (lookup(skewed_df, key_counts_df, ["key"]), True),
        (skewed_df.join(key_counts_df, "key"), False),
    ):
        assert (
            "skew=true"
            in get_final_plan(
                summarize(joined_df, ["key"], total="sum(id * size)"), run=True
            )
        ) == expect_skew_join
