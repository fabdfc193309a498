"""Test that the ML models beat naive baselines on held-out data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from rookhouse.learning import jobs
from rookhouse.learning.jobs import CUTOFF
from rookhouse.learning.outcomes import with_pregame_ratings
from rookhouse.learning.returns import compute_activity_at_cutoffs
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
from tests.comparison import compute_reference_table, collect_sorted_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def player_games(large_dir):
    return compute_reference_table("player_games", large_dir).to_pandas()


def test_outcome_model_beats_class_prior_baseline(spark, large_dir):
    games = compute_reference_table("distinct_games", large_dir).to_pandas()
    games = games.dropna(
        subset=["end_dt", "white_score", "white_account", "black_account"]
    )
    predictions = jobs.outcome_model(spark, large_dir).toPandas()
    assert sorted(predictions.game_url) == sorted(
        games.game_url[games.end_dt >= CUTOFF]
    )

    probabilities = predictions[["p_black", "p_draw", "p_white"]].to_numpy()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    class_priors = games.white_score[games.end_dt < CUTOFF].value_counts(normalize=True)
    log_loss = -np.log(
        probabilities[predictions.index, (2 * predictions.white_score).astype(int)]
    ).mean()
    assert log_loss <= 0.95 * -np.log(predictions.white_score.map(class_priors)).mean()


def test_pregame_ratings_use_strictly_earlier_games(spark):
    schema = (
        "game_url STRING, end_dt TIMESTAMP_NTZ, white_score DOUBLE,"
        " white_account STRING, black_account STRING, white_elo BIGINT, black_elo BIGINT"
    )
    games = [
        ("1", utc_time("10:00:00"), 1.0, "ann", "bob", 1510, 1490),
        ("2", utc_time("11:00:00"), 1.0, "bob", "ann", None, 1502),
        ("3", utc_time("11:00:00"), 0.0, "ann", "cy", 1495, 1700),
        ("4", utc_time("12:00:00"), 0.5, "bob", "cy", 1, 1),
    ]
    pregame_ratings = collect_sorted_rows(
        with_pregame_ratings(make_dataframe(spark, schema, games)),
        "game_url",
        "white_known",
        "black_known",
    )
    assert pregame_ratings == [
        ("1", None, None),
        ("2", 1490, 1510),
        ("3", 1510, None),
        ("4", 1490, 1700),
    ]


def test_accuracy_model_beats_training_mean_baseline(spark, large_dir, player_games):
    train_mask = player_games.accuracy.notna() & (player_games.end_dt < CUTOFF)
    predictions = jobs.accuracy_model(spark, large_dir).toPandas()
    assert (
        len(predictions) == (~train_mask).sum()
        and predictions.predicted_accuracy.between(0, 100).all()
    )

    labels = predictions.accuracy.dropna().astype(float)
    baseline = player_games.accuracy[train_mask].astype(float).mean()
    assert np.linalg.norm(
        predictions.predicted_accuracy[labels.index] - labels
    ) <= 0.75 * np.linalg.norm(baseline - labels)


def test_return_model_meets_auc_threshold(spark, large_dir):
    predictions = jobs.return_model(spark, large_dir).toPandas()
    positive_scores, negative_scores = (
        predictions.p_return[predictions.returned == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.72


def test_post_cutoff_rows_affect_labels_but_not_features(spark):
    past_games = [
        make_raw_game_row(username, game(day, utc_time("10:00:00", day)))
        for username in ("ann", "bob")
        for day in ("2024-01-05", "2024-02-20")
    ]
    future_games = [
        make_raw_game_row("ann", game("on time", CUTOFF)),
        make_raw_game_row("bob", game("too late", utc_time("00:00:00", "2024-03-15"))),
    ]
    future_polls = [
        make_poll_row(
            "ann",
            CUTOFF,
            {"last_online": to_epoch_seconds(utc_time("10:00:00", "2024-02-28"))},
        )
    ]
    past_only_df, with_future_df = (
        compute_activity_at_cutoffs(
            make_dataframe(spark, "raw_games", games),
            make_dataframe(spark, "raw_player", polls),
            CUTOFF,
        )
        for games, polls in (
            (past_games, []),
            (past_games + future_games, future_polls),
        )
    )
    pre_cutoff_columns = ["* EXCEPT (returned)", "returned AND back > 0"]
    assert collect_sorted_rows(
        with_future_df, *pre_cutoff_columns
    ) == collect_sorted_rows(past_only_df, *pre_cutoff_columns)
    assert collect_sorted_rows(
        with_future_df.where("back = 0"), "username", "past_games", "returned"
    ) == [("ann", 2, True), ("bob", 2, False)]


def test_play_styles_form_five_compact_clusters(spark, large_dir):
    players = (
        jobs.play_style_clusters(spark, large_dir)
        .toPandas()
        .set_index("username")
        .sort_index()
    )
    features = (
        compute_reference_table("play_styles", large_dir)
        .to_pandas()
        .set_index("username")
        .sort_index()
    )
    assert list(players.index) == list(features.index) and np.allclose(
        players[features.columns], features
    )

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(players.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == players.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(players)), players.cluster_id].sum()
        <= 0.55 * scaled_features.size
    )


def test_opening_recommendations_beat_popularity_baseline(
    spark, large_dir, player_games
):
    games = player_games.dropna(subset=["eco", "end_dt"]).query("eco != ''")
    train_openings = defaultdict(set)
    holdout_pairs = set()
    for username, eco, end_dt in zip(games.username, games.eco, games.end_dt):
        if end_dt < CUTOFF:
            train_openings[username].add(eco)
        else:
            holdout_pairs.add((username, eco))
    player_counts = Counter(
        eco for openings in train_openings.values() for eco in openings
    )
    popularity_ranking = sorted(
        player_counts, key=lambda eco: (-player_counts[eco], eco)
    )
    baseline_pairs = {
        (username, eco)
        for username, openings in train_openings.items()
        for eco in [eco for eco in popularity_ranking if eco not in openings][:5]
    }

    recommendations = collect_sorted_rows(
        jobs.opening_recommendations(spark, large_dir)
    )
    assert [row[:2] for row in recommendations] == [
        (username, rank) for username in sorted(train_openings) for rank in range(1, 6)
    ]
    assert all(
        eco in player_counts and eco not in train_openings[username]
        for username, _, eco in recommendations
    )
    assert len(
        {(username, eco) for username, _, eco in recommendations} & holdout_pairs
    ) >= 1.2 * len(baseline_pairs & holdout_pairs)


@pytest.fixture(scope="module")
def new_installation(tmp_path_factory):
    """Write a dataset too small to train on: two unfinished games before the cutoff and five near-identical ones after."""
    past_games = [
        make_raw_game_row(
            username,
            game(
                username, utc_time("10:00:00", "2024-02-29"), result="*", eco=username
            ),
        )
        for username in ("ann", "bob")
    ]
    shared_fields = {
        "began": "09:58:00",
        "moves": make_rounds(("0:03:00",)),
        "elos": ("?", None),
    }
    future_games = [
        make_raw_game_row("ann", game(str(i), utc_time("10:00:00"), **shared_fields))
        for i in range(5)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("new"),
        raw_games=past_games + future_games,
        raw_player=[],
    )


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (jobs.outcome_model, ["round(p_draw, 2)"], [(0.33,)] * 5),
        (jobs.accuracy_model, ["round(predicted_accuracy)"], [(70,)] * 7),
        (
            jobs.return_model,
            ["username", "round(p_return, 2)"],
            [("ann", 0.5), ("bob", 0.5)],
        ),
        (jobs.play_style_clusters, ["username", "cluster_id"], [("ann", 0)]),
        (jobs.opening_recommendations, ["*"], [("ann", 1, "bob"), ("bob", 1, "ann")]),
    ],
)
def test_cold_start_returns_default_predictions(
    spark, new_installation, job, columns, expected
):
    assert collect_sorted_rows(job(spark, new_installation), *columns) == expected


def test_play_style_model_is_saved_with_zero_or_one_player(
    spark, new_installation, empty_dir, store_dir
):
    for version, (input_dir, player_count) in enumerate(
        [(new_installation, 1), (empty_dir, 0)], 1
    ):
        assert (
            jobs.play_style_clusters(spark, input_dir, store_dir).count()
            == player_count
        )
        scaler, kmeans = PipelineModel.load(
            f"{store_dir}/fitted/play_styles/{version:08d}"
        ).stages
        assert scaler.mean[2] == player_count and len(kmeans.clusterCenters()) == 1


@pytest.mark.parametrize(
    "job, is_sound",
    [
        (
            jobs.outcome_model,
            "least(p_white, p_draw, p_black) > 0 AND abs(p_white + p_draw + p_black - 1) < 1e-9",
        ),
        (jobs.accuracy_model, "predicted_accuracy BETWEEN 0 AND 100"),
        (jobs.return_model, "p_return BETWEEN 0 AND 1 AND returned IS NOT NULL"),
        (jobs.play_style_clusters, "cluster_id BETWEEN 0 AND 4 AND clock_use > 0"),
        (jobs.opening_recommendations, "eco != '' AND pick_rank BETWEEN 1 AND 5"),
    ],
)
def test_edge_case_rows_produce_valid_predictions(spark, data_dir, job, is_sound):
    assert set(collect_sorted_rows(job(spark, data_dir), is_sound)) == {(True,)}
