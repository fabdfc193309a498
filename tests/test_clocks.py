"""Test the think time reports against hand-calculated results."""

from rookhouse.analytics import clocks
from rookhouse.models.games import parse_games
from rookhouse.operators.extremes import top_rows
from tests.builders import (
    utc_time,
    make_dataframe,
    game,
    make_rounds,
    make_raw_game_row,
)
from tests.comparison import collect_sorted_rows


def parse_game_rows(spark, *rows):
    return parse_games(make_dataframe(spark, "raw_games", rows), moves="all")


def test_longest_thinks_prefilters_each_game_before_ranking(spark, monkeypatch):
    # Both sides think for 1, 9, 2, 30, 9, 9, 3 and 4 seconds, but white's fourth move is missing.
    rounds = make_rounds(
        *[(f"0:01:{seconds:02d}",) * 2 for seconds in (59, 50, 48, 18, 9, 0)],
        ("0:00:57",) * 2,
        ("0:00:53",) * 2,
    )
    rounds["4"]["white"]["move"] = None
    payload = game(
        "g", utc_time("12:03:10"), began="12:00:00", moves=rounds, time_control="120"
    )
    ranked_row_counts = []
    monkeypatch.setattr(
        clocks,
        "top_rows",
        lambda df, *args: ranked_row_counts.append(df.count()) or top_rows(df, *args),
    )
    longest_df = clocks.longest_thinks(
        parse_game_rows(
            spark, make_raw_game_row("ann", payload), make_raw_game_row("bob", payload)
        ),
        count=2,
    )
    assert collect_sorted_rows(
        longest_df, "username", "think_rank", "round", "think_seconds"
    ) == [
        ("ann", 1, 2, 9),
        ("ann", 2, 5, 9),
        ("bob", 1, 8, 60),
        ("bob", 2, 4, 30),
    ]
    assert ranked_row_counts == [3 + 5]


def test_time_trouble_starts_strictly_below_ten_percent_of_base_time(spark):
    def make_game_row(username, time_control, clock):
        return make_raw_game_row(
            username,
            game(
                "g",
                utc_time("12:00:00"),
                white=username,
                moves=make_rounds((clock,)),
                time_control=time_control,
            ),
        )

    games = [
        make_game_row("at", "125", "0:00:12.5"),
        make_game_row("under", "125", "0:00:12.499999"),
    ]
    report_df = clocks.time_trouble(
        parse_game_rows(spark, *games, make_game_row("vast", str(2**63 - 1), "1:00:00"))
    )
    assert collect_sorted_rows(report_df, "username", "trouble_games") == [
        ("at", 0),
        ("under", 1),
        ("vast", 1),
    ]
