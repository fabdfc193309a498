"""Test reports that have no SQL equivalent against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rookhouse.analytics import jobs
from tests.builders import (
    utc_time,
    game,
    write_input_tables,
    make_rounds,
    make_raw_game_row,
)
from tests.comparison import compute_reference_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def player_games(data_dir):
    return compute_reference_rows("player_games", data_dir)


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def test_rating_replay_matches_sequential_elo_updates(spark, data_dir, player_games):
    valid_rows = drop_null_rows(
        player_games, "time_class", "end_dt", "score", "rating", "opponent_rating"
    )
    histories, expected = defaultdict(list), []
    for row in sorted(valid_rows, key=lambda row: (row["end_dt"], row["game_url"])):
        history = histories[row["username"], row["time_class"]]
        expected_score = history and 1 / (
            1 + 10 ** ((row["opponent_rating"] - history[-1]) / 400)
        )
        history.append(
            history[-1] + 16 * (row["score"] - expected_score)
            if history
            else row["rating"]
        )
        expected.append(
            (
                row["username"],
                row["game_url"],
                row["time_class"],
                len(history),
                row["rating"],
                pytest.approx(history[-1], rel=1e-12),
            )
        )
    assert collect_sorted_rows(jobs.rating_replay(spark, data_dir)) == sorted(expected)


def test_approx_distinct_opponents_within_tolerance(spark, data_dir, player_games):
    opponents_by_group = defaultdict(list)
    for row in drop_null_rows(player_games, "opponent", "time_class", "end_dt"):
        for group in (
            (row["time_class"], row["end_dt"].date().replace(day=1)),
            (row["time_class"], None),
            (None, None),
        ):
            opponents_by_group[group].append(row["opponent"])
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_distinct_opponents(spark, data_dir))
    }
    assert estimates == {
        group: (len(opponents), pytest.approx(len(set(opponents)), rel=0.05, abs=2))
        for group, opponents in opponents_by_group.items()
    }


def test_approx_think_time_quantiles_within_tolerance(spark, data_dir):
    time_controls = {
        row["id"]: row["time_control"]
        for row in compute_reference_rows("typed_games", data_dir)
    }
    think_times = defaultdict(list)
    for row in compute_reference_rows("live_game_moves", data_dir):
        stage = (
            "opening"
            if row["round"] <= 10
            else "middle" if row["round"] <= 30 else "late"
        )
        for side in ("white", "black"):
            if (
                row[f"{side}_move"] not in (None, "TERMINAL")
                and row[f"{side}_move_duration_seconds"] is not None
            ):
                think_times[time_controls[row["game_id"]], stage].append(
                    row[f"{side}_move_duration_seconds"]
                )
    actual = collect_sorted_rows(jobs.approx_think_time_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in think_times.items()
    }
    for time_control, stage, move_count, *estimates in actual:
        values = sorted(think_times[time_control, stage])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(values, estimate) / move_count <= quantile + 0.005
            assert bisect_right(values, estimate) / move_count >= quantile - 0.005


def test_approx_frequent_sequences_within_tolerance(spark, data_dir):
    plies = {
        (
            row["username"],
            row["game_url"],
            2 * row["round"] + (row["side"] == "black"),
        ): row["move"]
        for row in drop_null_rows(
            compute_reference_rows("half_moves", data_dir), "move"
        )
    }
    trigrams = (
        [plies.get((username, url, ply + offset)) for offset in range(3)]
        for username, url, ply in plies
    )
    counts = Counter(" ".join(trigram) for trigram in trigrams if None not in trigram)
    total = counts.total()
    actual = collect_sorted_rows(jobs.approx_frequent_sequences(spark, data_dir))
    assert {
        sequence for sequence, count in counts.items() if count >= total / 10_000
    } <= {row[0] for row in actual}
    for sequence, occurrences, total_occurrences in actual:
        assert total_occurrences == total
        assert abs(occurrences - counts[sequence]) <= total / 20_000 <= counts[sequence]


def test_similar_repertoires_has_high_recall_and_no_false_positives(
    spark, data_dir, player_games
):
    openings_by_player = defaultdict(set)
    for row in player_games:
        openings_by_player[row["username"]] |= {row["eco"]} - {None, ""}
    expected = {
        (
            player_a,
            player_b,
            len(openings_a & openings_b),
            len(openings_a & openings_b) / len(openings_a | openings_b),
        )
        for (player_a, openings_a), (player_b, openings_b) in combinations(
            sorted(openings_by_player.items()), 2
        )
        if min(len(openings_a), len(openings_b)) >= 5
        and 2 * len(openings_a & openings_b) >= len(openings_a | openings_b)
    }
    actual = collect_sorted_rows(jobs.similar_repertoires(spark, data_dir))
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    )


def test_fair_play_screening_flags_constant_think_time_with_high_accuracy(
    spark, tmp_path
):
    def make_game_row(username, game_index, think_times, accuracy, elo):
        remaining_seconds = [
            170 - sum(think_times[: i + 1]) for i in range(len(think_times))
        ]
        rounds = make_rounds(
            *(
                (f"0:{seconds // 60:02d}:{seconds % 60:02d}",) * 2
                for seconds in remaining_seconds
            )
        )
        end_dt = utc_time("12:05:00", f"2024-03-{game_index + 1:02d}")
        fields = {
            "moves": rounds,
            "time_control": "170",
            "elos": (elo, elo),
            "accuracies": {"white": accuracy},
        }
        return make_raw_game_row(
            username,
            game(
                f"{username}/{game_index}", end_dt, username, began="12:00:00", **fields
            ),
        )

    human_games = [
        make_game_row(
            f"human{player_index}",
            game_index,
            [1, 2, 9 + player_index] * 4,
            60 + player_index,
            1500 + game_index * (player_index % 5 - 2),
        )
        for player_index in range(20)
        for game_index in range(10)
    ]
    engine_games = [
        make_game_row("metronome", game_index, [3] * 12, 99, 1500 + 8 * game_index)
        for game_index in range(10)
    ]
    data_dir = write_input_tables(
        tmp_path,
        raw_games=[
            *human_games,
            *engine_games,
            make_raw_game_row("ann", game("bare", None)),
        ],
        raw_player=[],
    )
    actual = collect_sorted_rows(
        jobs.fair_play_screening(spark, data_dir), "needs_review", "username"
    )
    assert [username for needs_review, username in actual if needs_review] == [
        "metronome"
    ]
    assert len(actual) == 22

    short_games_dir = write_input_tables(
        tmp_path / "short",
        raw_games=[make_game_row("brief", 0, [3] * 4, 50, 1500)],
        raw_player=[],
    )
    assert collect_sorted_rows(
        jobs.fair_play_screening(spark, short_games_dir), "think_evenness"
    ) == [(1,)]
