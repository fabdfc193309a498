"""Test iterative graph algorithms against brute force on a hub, a chain, an isolated pair and edge-case games."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rookhouse.analytics import network, ratings
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows

GAMES_SCHEMA = "white_account STRING, black_account STRING, white_score DOUBLE"


def generate_games(chain_length):
    rng = random.Random(3)
    accounts = [f"crowd{i}" for i in range(40)]
    chain = [
        "crowd0",
        *(f"link{i}" for i in rng.sample(range(chain_length), chain_length)),
    ]
    return [
        *(
            ("hub", rng.choice(accounts), rng.choice([1.0, 1.0, 0.5, 0.0]))
            for _ in range(150)
        ),
        *((*rng.sample(accounts, 2), rng.choice([1.0, 0.0, None])) for _ in range(60)),
        *((src, dst, 0.0) for src, dst in zip(chain, chain[1:])),
        *[("unbeaten", "crowd1", 1.0)] * 80,
        ("\U0001f434", "～", 1.0),
        ("\U0001f434", "～", 0.0),
        ("alone", "alone", 1.0),
        (None, "nobody's opponent", 0.0),
    ]


def filter_valid_games(games):
    return [
        (white, black, score)
        for white, black, score in games
        if white and black and white != black
    ]


def build_adjacency_list(games):
    neighbours = defaultdict(set)
    for white, black, _ in filter_valid_games(games):
        neighbours[white].add(black)
        neighbours[black].add(white)
    return dict(sorted(neighbours.items()))


def compute_hop_distances(source, neighbours):
    distances, queue = {source: 0}, [source]
    for account in queue:
        for opponent in neighbours[account] - set(distances):
            distances[opponent] = distances[account] + 1
            queue.append(opponent)
    return distances


def test_connected_components_span_long_chain(spark):
    games = generate_games(chain_length=100)
    neighbours = build_adjacency_list(games)
    components = {
        account: compute_hop_distances(account, neighbours) for account in neighbours
    }
    expected = [
        (account, min(component), len(component))
        for account, component in components.items()
    ]
    assert (
        collect_sorted_rows(
            network.find_opponent_components(make_dataframe(spark, GAMES_SCHEMA, games))
        )
        == expected
    )


def test_distances_from_most_active_account_match_bfs(spark):
    games = generate_games(chain_length=9)
    neighbours = build_adjacency_list(games)
    distances = compute_hop_distances("hub", neighbours)

    def find_predecessor(account):
        return min(
            (
                opponent
                for opponent in neighbours[account]
                if distances[opponent] == distances[account] - 1
            ),
            default=None,
        )

    expected = [
        (
            (account, distances[account], find_predecessor(account))
            if account in distances
            else (account, None, None)
        )
        for account in neighbours
    ]
    assert (
        collect_sorted_rows(
            network.compute_opponent_distance(
                make_dataframe(spark, GAMES_SCHEMA, games)
            )
        )
        == expected
    )


def test_pagerank_matches_linear_system_solution(spark):
    games = generate_games(chain_length=12)
    edges = [
        (black, white) if score else (white, black)
        for white, black, score in filter_valid_games(games)
        if score in (0, 1)
    ]
    losses = Counter(loser for loser, _ in edges)
    wins = Counter(winner for _, winner in edges)
    accounts = sorted({*wins, *losses})
    account_count = len(accounts)
    transition_matrix = np.array(
        [
            [
                (
                    edges.count((loser, winner)) / losses[loser]
                    if losses[loser]
                    else 1 / account_count
                )
                for loser in accounts
            ]
            for winner in accounts
        ]
    )
    expected_ranks = np.linalg.solve(
        np.eye(account_count) - 0.85 * transition_matrix,
        np.full(account_count, 0.15 / account_count),
    )

    actual = collect_sorted_rows(
        network.compute_win_pagerank(make_dataframe(spark, GAMES_SCHEMA, games))
    )
    assert actual == [
        (account, wins[account], losses[account], pytest.approx(rank, rel=0.001))
        for account, rank in zip(accounts, expected_ranks)
    ]
    assert sum(row[3] for row in actual) == pytest.approx(1)


def test_fitted_strengths_reproduce_observed_scores(spark):
    games = generate_games(chain_length=12)
    fitted_rows = collect_sorted_rows(
        ratings.fit_player_strength(make_dataframe(spark, GAMES_SCHEMA, games))
    )
    strength_by_account = {account: value for account, _, _, value in fitted_rows}
    results_by_account = defaultdict(list)
    for white, black, score in filter_valid_games(games):
        if score is not None:
            results_by_account[white].append((strength_by_account[black], score))
            results_by_account[black].append((strength_by_account[white], 1 - score))
    assert set(results_by_account) == set(strength_by_account)
    for account, game_count, points, player_strength in fitted_rows:
        assert (game_count, points) == (
            len(results_by_account[account]),
            sum(score for _, score in results_by_account[account]),
        )
        expected_points = sum(
            1 / (1 + 10 ** ((opponent_strength - player_strength) / 400))
            for opponent_strength, _ in [
                *results_by_account[account],
                *[(1500, 0.5)] * 4,
            ]
        )
        assert abs(expected_points - points - 2) <= 0.005 * (game_count + 4)


@pytest.mark.parametrize(
    "report",
    [
        network.find_opponent_components,
        network.compute_opponent_distance,
        network.compute_win_pagerank,
        ratings.fit_player_strength,
    ],
)
def test_returns_no_rows_without_valid_games(spark, report):
    assert report(
        make_dataframe(spark, GAMES_SCHEMA, [("alone", "alone", 1.0)])
    ).isEmpty()
