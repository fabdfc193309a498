"""Test that streaming output is independent of arrival order, batch boundaries and batch replays."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from rookhouse.sources.schemas import LOGS
from rookhouse.sources.store import Store
from rookhouse.streaming import following, jobs
from tests.builders import (
    utc_time,
    make_game_response,
    to_epoch_seconds,
    game,
    write_input_tables,
    make_poll_row,
    make_rounds,
    make_raw_game_row,
)
from tests.comparison import collect_sorted_rows
from tests.faults import inject_publish_failure

STREAMS = {
    "stream_snapshots": (["snapshot_responses"], "raw/player"),
    "stream_games": (["game_responses"], "control/absorbed_responses"),
    "stream_sessions": (["raw_games", "raw_player"], "models/live_sessions"),
    "stream_game_moves": (["raw_games"], "models/named_game_moves"),
    "stream_player_current": (["raw_player"], "models/player_state"),
    "stream_logins": (["raw_player"], "models/login_feed"),
    "stream_poll_health": ([f"raw_{log}" for log in LOGS], "models/poll_health"),
    "stream_game_confirmation": (
        ["raw_games", "raw_player"],
        "models/game_confirmations",
    ),
}


def test_watermarks_never_regress_and_redelivered_response_is_ignored(
    spark, tmp_path, store_dir
):
    first_response = make_game_response(
        1, "ann", utc_time("13:00:00"), game("newest", None, result="*")
    )
    second_response = make_game_response(
        2,
        "ann",
        utc_time("13:05:00"),
        game("newest", None, result="0-1"),
        game("missed", utc_time("11:00:00")),
    )
    data_dir = write_input_tables(
        tmp_path,
        roster=[(1, "ann", None, None)],
        raw_games=[make_raw_game_row("ann", game("newest", utc_time("12:00:00")))],
        game_responses=[first_response],
    )
    write_input_tables(data_dir, game_responses=[second_response])
    write_input_tables(data_dir, game_responses=[first_response])
    games_df = jobs.stream_games(spark, data_dir, store_dir, files_per_batch=1)
    assert collect_sorted_rows(games_df, "game_url", "ingested_at_utc") == [
        ("newest", utc_time("13:05:00"))
    ]


@pytest.mark.parametrize("files_per_batch, reported", [(None, False), (1, True)])
def test_out_of_order_response_uses_its_own_watermark(
    spark, tmp_path, store_dir, files_per_batch, reported
):
    first_response = make_game_response(
        1,
        "ann",
        utc_time("11:30:00"),
        game("earlier", utc_time("11:00:00")),
        game("later", None),
    )
    second_response = make_game_response(
        2, "ann", utc_time("13:00:00"), game("later", utc_time("12:00:00"))
    )
    data_dir = write_input_tables(
        tmp_path, roster=[(1, "ann", None, None)], game_responses=[second_response]
    )
    games_df = jobs.stream_games(
        spark,
        write_input_tables(data_dir, game_responses=[first_response]),
        store_dir,
        files_per_batch=files_per_batch,
    )
    assert collect_sorted_rows(games_df, "game_url", "end_time_utc") == [
        ("earlier", utc_time("11:00:00")),
        ("later", utc_time("12:00:00")),
    ]
    assert Store(spark, store_dir).report("out_of_order_responses").exists() == reported


def test_overwritten_game_leaves_no_stale_rows_downstream(spark, tmp_path, store_dir):
    def make_game(url, start, end, round_count=1):
        return game(
            url,
            utc_time(f"{end}:00"),
            began=f"{start}:00",
            moves=make_rounds(*[("0:03:00", "0:03:00")] * round_count),
        )

    single_session_games = [
        make_game("a", "10:00", "10:05"),
        make_game("bridge", "10:10", "10:20", 3),
        make_game("c", "10:25", "10:30"),
    ]
    snapshot_responses = [
        (
            seq,
            "get_player",
            "ann",
            utc_time("12:06:00"),
            f'{{"last_online": {seq}}}',
            None,
        )
        for seq in (1, 2)
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        roster=[(1, "ann", None, None)],
        raw_games=[
            make_raw_game_row("ann", document) for document in single_session_games
        ],
        raw_player=[
            make_poll_row("ann", utc_time("10:21:00"), {}),
            make_poll_row("bob", utc_time("10:21:00"), None),
        ],
        game_responses=[
            make_game_response(
                1, "ann", utc_time("13:00:00"), make_game("bridge", "12:00", "12:05")
            )
        ],
        snapshot_responses=snapshot_responses,
    )
    with inject_publish_failure("control/absorbed_responses", just_after=True):
        jobs.stream_end_to_end(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert collect_sorted_rows(following.SESSIONS.table(store).read()) == [
        ("ann", utc_time("09:59:00"), utc_time("10:31:00"), 3)
    ]

    assert collect_sorted_rows(jobs.stream_end_to_end(spark, data_dir, store_dir)) == [
        (
            "ann",
            3,
            3,
            900,
            4,
            3 * 420 + 121,
            3,
            2,
            1,
            utc_time("12:06:00"),
            utc_time("12:06:00"),
        ),
        ("bob", 0, 0, 0, 0, 0, 0, 0, 0, utc_time("10:21:00"), None),
    ]
    assert collect_sorted_rows(
        following.CONFIRMATIONS.table(store).read(), "game_url", "polled_at"
    ) == [("bridge", utc_time("12:06:00"))]
    assert set(
        collect_sorted_rows(following.POLL_HEALTH.table(store).read(), "polls")
    ) == {(2,)}


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "raw_player.parquet").mkdir()
    logins_df = jobs.stream_logins(spark, str(tmp_path))
    assert logins_df.columns == ["username", "login_dt"] and logins_df.isEmpty()


def test_keep_running_blocks_until_stream_is_stopped(spark, tmp_path, store_dir):
    data_dir = write_input_tables(
        tmp_path,
        raw_player=[
            make_poll_row(
                "ann",
                utc_time("10:00:00"),
                {"last_online": to_epoch_seconds(utc_time("09:00:00"))},
            )
        ],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_logins, spark, data_dir, store_dir, keep_running=True
        )
        while not future.done() and not any(
            query.lastProgress for query in spark.streams.active
        ):
            wait([future], timeout=0.2)
        assert not future.done()
        spark.streams.active[0].stop()
        assert collect_sorted_rows(future.result()) == [("ann", utc_time("09:00:00"))]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, store_dir, monkeypatch
):
    for username in ("ann", "bob"):
        monkeypatch.setattr(
            Store,
            "stream_checkpoint",
            lambda *_, folder=tmp_path / username: str(folder / "checkpoint"),
        )
        data_dir = write_input_tables(
            tmp_path / username,
            raw_player=[
                make_poll_row(username, utc_time("10:00:00"), {"last_online": 1})
            ],
        )
        logins_df = jobs.stream_logins(spark, data_dir, store_dir)
    assert collect_sorted_rows(logins_df, "username") == [("ann",), ("bob",)]
