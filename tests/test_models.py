"""Test the data models against hand-calculated results for games and sessions."""

from datetime import date

import pytest

from rookhouse.models import activity, archives, jobs, moves, profiles
from rookhouse.models.games import parse_games
from rookhouse.operators.documents import MappingError
from rookhouse.sources.store import Store
from tests.builders import (
    utc_time,
    to_epoch_seconds,
    make_dataframe,
    game,
    write_input_tables,
    make_poll_row,
    make_rounds,
    make_raw_game_row,
)
from tests.comparison import collect_sorted_rows

OPENING_CLOCKS = [("0:03:01", "0:03:00.5"), ("0:02:58", "0:02:55.5")]
DAILY_GAME = game(
    "d",
    utc_time("12:00:00"),
    time_class="daily",
    time_control="1/86400",
    moves=make_rounds(("1:00:00", "2:00:00"), ("0:30:00",)),
)


def make_live_game_row(url, end="12:00:30", last_clock="0:02:56"):
    return make_raw_game_row(
        "ann",
        game(
            url,
            utc_time(end),
            began="12:00:00",
            moves=make_rounds(*OPENING_CLOCKS, (last_clock,)),
        ),
    )


def parse_game_rows(spark, *rows):
    return parse_games(make_dataframe(spark, "raw_games", rows), moves="all")


def test_live_game_timeline_is_computed_forward_from_start(spark):
    timeline = collect_sorted_rows(
        moves.live_game_moves(parse_game_rows(spark, make_live_game_row("g"))),
        "round_start_dt",
        "round_duration_seconds",
        "white_move_duration_seconds",
        "black_move_duration_seconds",
        "black_move",
        "black_clock",
        "black_remaining_seconds",
    )
    assert timeline == [
        (utc_time("12:00:00"), 2.5, 1, 1.5, "b1", "0:03:00.5", 180.5),
        (utc_time("12:00:02.5"), 12, 5, 7, "b2", "0:02:55.5", 175.5),
        (utc_time("12:00:14.5"), 15.5, 4, 11.5, "TERMINAL", "0:02:44", 164),
    ]


def test_final_black_clock_is_imputed_from_residual_time(spark):
    games_df = parse_game_rows(
        spark,
        make_live_game_row("no time over", last_clock="0:02:44.5"),
        make_live_game_row("overdrawn", end="12:03:15"),
        make_live_game_row("untimed", last_clock=None),
    )
    last_rounds_df = moves.build_forward_timeline(games_df).filter(
        f"{moves.IS_TIMED} AND flag_last_round"
    )
    assert collect_sorted_rows(
        last_rounds_df, "game_url", "black_clock", "black_remaining_seconds"
    ) == [
        ("no time over", "0:00:00.0", 0),
        ("overdrawn", "00:00:01", -1),
    ]


def test_running_sum_is_used_only_for_games_with_missing_clocks(spark):
    def collect_timeline(*clocks):
        rounds = make_rounds(*clocks, ("0:02:50", "0:02:50"), ("0:02:40",))
        payload = game("g", utc_time("12:01:00"), began="12:00:00", moves=rounds)
        timeline_df = moves.build_forward_timeline(
            parse_game_rows(spark, make_raw_game_row("ann", payload))
        )
        return collect_sorted_rows(timeline_df, "round_start_dt", "elapsed IS NOT NULL")

    expected_starts = [
        utc_time(f"12:00:{seconds}") for seconds in ("00", "02.5", "14.5", "32")
    ]
    assert collect_timeline(*OPENING_CLOCKS) == [
        (start, False) for start in expected_starts
    ]
    # Use a synthetic, deliberately malformed clock value.
    expected_starts = [
        utc_time(f"12:00:{seconds}") for seconds in ("00", "02.5", "07.5", "17.5")
    ]
    assert collect_timeline(OPENING_CLOCKS[0], ("0:02:58", "?")) == [
        (start, True) for start in expected_starts
    ]


def test_daily_game_timeline_is_computed_backward_from_end(spark):
    timeline_df = moves.daily_game_moves(
        parse_game_rows(spark, make_raw_game_row("ann", DAILY_GAME))
    )
    assert collect_sorted_rows(
        timeline_df,
        "round_start_dt",
        "round_end_dt",
        "black_clock",
        "white_remaining_seconds",
        "black_remaining_seconds",
    ) == [
        (utc_time("08:30:00"), utc_time("11:30:00"), "2:00:00", 82800, 79200),
        (utc_time("11:30:00"), utc_time("12:00:00"), "0:00:00.0", 84600, 86400),
    ]


def test_large_clocks_and_time_controls_are_null_only_on_overflow(spark):
    def collect_timeline(time_control, *clocks, time_class="daily"):
        payload = game(
            "g",
            utc_time("12:00:00"),
            moves=make_rounds(*clocks),
            time_class=time_class,
            time_control=time_control,
        )
        timeline_df = moves.timed_rounds(
            parse_game_rows(
                spark, make_raw_game_row("ann", payload | {"start_time": 1})
            )
        )
        return collect_sorted_rows(
            timeline_df,
            "white_move_duration_seconds",
            "white_remaining_seconds",
            "round_start_dt IS NOT NULL",
        )

    assert collect_timeline("1/3000000000", ("32768:00:00",)) == [
        (117_964_800, 2_882_035_200, True)
    ]
    assert collect_timeline(
        "3000000000+3000000000", ("32768:00:00",), time_class="rapid"
    ) == [(5_882_035_200, 117_964_800, True)]
    assert collect_timeline(f"1/{2**63 - 1}", ("1:00:00",)) == [(3600, None, True)]
    assert collect_timeline("1/60", *[("2000000000:00:00",)] * 3) == [
        (None, None, False)
    ] * 2 + [(None, None, True)]
    assert (
        len(
            collect_timeline(
                "60+9000000000000",
                *[("1:00:00", "2000000000:00:00")] * 4,
                time_class="rapid",
            )
        )
        == 4
    )


def test_duplicate_round_keys_keep_last_value(spark):
    row = make_raw_game_row(
        "ann",
        game(
            "g",
            utc_time("12:00:30"),
            began="12:00:00",
            moves=make_rounds(*OPENING_CLOCKS, ("0:02:00",)),
        ),
    )
    for duplicate_key in ('"1":', '"01":'):
        games_df = parse_game_rows(
            spark, {**row, "payload": row["payload"].replace('"3":', duplicate_key)}
        )
        assert collect_sorted_rows(
            moves.live_game_moves(games_df), "round", "white_move"
        ) == [(1, "w3"), (2, "w2")]


def test_polls_with_same_timestamp_are_kept_with_one_flagged_latest(spark):
    polls = [
        make_poll_row("ann", utc_time("10:00:00"), {"name": name})
        for name in ("A", "B", "B")
    ]
    snapshots_df = profiles.player_snapshot(
        make_dataframe(spark, "raw_player", polls),
        make_dataframe(spark, "raw_games", []),
    )
    assert collect_sorted_rows(snapshots_df, "name") == [("A",), ("B",), ("B",)]
    assert collect_sorted_rows(snapshots_df, "flag_latest_snapshot") == [
        (False,),
        (False,),
        (True,),
    ]


def test_only_corrected_activity_ignores_username_case_and_unplayed_moves(spark):
    games_df = parse_game_rows(
        spark,
        make_raw_game_row("Ann", DAILY_GAME),
        make_raw_game_row("bob", DAILY_GAME),
    )
    assert collect_sorted_rows(
        activity.game_activity(games_df), "username", "start_dt"
    ) == [
        ("bob", utc_time("11:30:00")),
        ("bob", utc_time("12:00:00")),
    ]
    assert collect_sorted_rows(
        activity.corrected_game_activity(games_df), "username", "start_dt"
    ) == [
        ("Ann", utc_time("08:30:00")),
        ("Ann", utc_time("11:30:00")),
        ("bob", utc_time("11:30:00")),
    ]


def test_online_and_merged_sessions_differ_on_nested_intervals(spark):
    intervals_by_user = {
        "gaps": [
            ("10:00:00", "10:05:00"),
            ("10:15:00", "10:20:00"),
            ("10:30:01", "10:30:01"),
        ],
        "nested": [
            ("10:00:00", "11:00:00"),
            ("10:05:00", "10:05:00"),
            ("11:05:00", "11:10:00"),
        ],
    }
    rows = [
        (username, utc_time(start), utc_time(end))
        for username, intervals in intervals_by_user.items()
        for start, end in intervals
    ]
    intervals_df = make_dataframe(
        spark, "username STRING, start_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ", rows
    )
    columns = ["username", "session_id", "session_start_dt", "session_duration_seconds"]
    expected_gap_sessions = [
        ("gaps", "1", utc_time("09:59:00"), 1320),
        ("gaps", "2", utc_time("10:29:01"), 120),
    ]
    assert collect_sorted_rows(activity.online_sessions(intervals_df), *columns) == [
        *expected_gap_sessions,
        ("nested", "1", utc_time("09:59:00"), 3720),
        ("nested", "2", utc_time("11:04:00"), 420),
    ]
    assert collect_sorted_rows(activity.merged_sessions(intervals_df), *columns) == [
        *expected_gap_sessions,
        ("nested", "1", utc_time("09:59:00"), 4320),
    ]
    unpadded_df = activity.online_sessions(
        intervals_df, gap_seconds=3600, pad_seconds=0
    )
    assert collect_sorted_rows(unpadded_df, "username", "session_duration_seconds") == [
        ("gaps", 1801),
        ("nested", 4200),
    ]


def test_last_online_advances_to_game_end_as_of_poll_time(spark):
    polls = [
        make_poll_row(
            "ann",
            utc_time(poll_time),
            {"last_online": to_epoch_seconds(utc_time("11:00:00"))},
        )
        for poll_time in ("12:00:29", "12:00:30")
    ]
    history_df = profiles.online_history(
        make_dataframe(spark, "raw_player", polls),
        make_dataframe(spark, "raw_games", [make_live_game_row("g")]),
    )
    assert collect_sorted_rows(history_df, "ingested_dt", "last_online_dt") == [
        (utc_time("12:00:29"), utc_time("11:00:00")),
        (utc_time("12:00:30"), utc_time("12:00:30")),
    ]


def test_failed_poll_drops_archives_unless_prefer_success_is_set(spark):
    payload = {"archives": ["ann/games/2023/12", "ann/games/2024/03"]}
    polls_df = make_dataframe(
        spark,
        "raw_archives",
        [
            make_poll_row("ann", utc_time("10:00:00"), None),
            make_poll_row("ann", utc_time("11:00:00"), payload),
        ],
    )
    assert archives.game_archives(polls_df).isEmpty()
    archives_df = archives.game_archives(polls_df, prefer_success=True)
    assert collect_sorted_rows(
        archives_df, "archive_month", "flag_most_recent_archive"
    ) == [
        (date(2023, 12, 1), False),
        (date(2024, 3, 1), True),
    ]


def test_published_model_retains_moves_and_reports_quality_checks(
    spark, tmp_path, store_dir, caplog
):
    data_dir = write_input_tables(
        tmp_path,
        raw_games=[make_live_game_row("g"), make_raw_game_row("ann", DAILY_GAME)],
    )
    assert "moves" not in jobs.typed_games(spark, data_dir, store_dir).columns
    store = Store(spark, store_dir)
    assert collect_sorted_rows(
        store.model("typed_games").read(), "game_url", "size(moves)"
    ) == [("d", 2), ("g", 3)]
    assert collect_sorted_rows(
        store.report("typed_games").read(), "check_name", "status"
    ) == [
        ("not_null", "pass"),
        ("ratio", "warn"),
        ("unique", "pass"),
    ]
    assert "typed_games: ratio on id" in caplog.text


def test_invalid_mapping_raises_before_reading_data(spark, tmp_path):
    with pytest.raises(MappingError):
        jobs.typed_player_stats(
            spark, str(tmp_path / "absent"), fields=[("rating", "last.rating", "elo")]
        )
