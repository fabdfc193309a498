"""Test the generic operators against brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from rookhouse.operators import joins, sessions, similarity, slices
from rookhouse.operators.documents import FieldMapping, MappingError, typed_projection
from rookhouse.operators.extremes import flag_extremes, flag_latest
from rookhouse.operators.frames import select_except, summarize, union_distinct
from rookhouse.operators.frequent import frequent_items
from rookhouse.operators.intervals import count_overlaps, split_intervals_by_period
from rookhouse.operators.joins import asof_join_backward, fan_out, lookup
from rookhouse.operators.ordered import (
    compute_cumulative_distribution,
    exact_percentile,
    with_preceding_max,
    rank_descending,
    with_running_totals,
)
from rookhouse.operators.recurrence import apply_recurrence
from rookhouse.operators.runs import collapse_runs
from rookhouse.operators.sessions import chain_intervals, merge_intervals
from tests.builders import utc_time, make_dataframe
from tests.comparison import collect_sorted_rows

SKEWED_KEYS = ["hot"] * 6 + ["warm", "warm", "cold"]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(params=["whole keys", "crowded keys cut"])
def either_layout(request, monkeypatch):
    if request.param == "crowded keys cut":
        monkeypatch.setattr(slices, "_SMALL_SLICE_ROWS", 1)


def moment(rng):
    """Return a random timestamp in a ten-hour range, in five-minute steps so that ties occur."""
    return utc_time("20:00:00") + timedelta(minutes=5 * rng.randrange(120))


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_inequality_join(spark, chance, inclusive, either_layout):
    left = [
        (
            row_id,
            chance.choice([*SKEWED_KEYS, "alone", None]),
            chance.choice([moment(chance)] * 9 + [None]),
        )
        for row_id in range(300)
    ]
    right = [
        (
            chance.choice([*SKEWED_KEYS, None]),
            chance.choice([moment(chance)] * 9 + [None]),
            row_id,
        )
        for row_id in range(40)
    ]

    def find_latest_match(key, time):
        candidates = [
            (right_time, value)
            for right_key, right_time, value in right
            if key and right_key == key and right_time and time
        ]
        return max(
            (
                pair
                for pair in candidates
                if pair[0] < time or inclusive and pair[0] == time
            ),
            default=(None, None),
        )

    joined_df = asof_join_backward(
        make_dataframe(spark, "n INT, key STRING, time TIMESTAMP", left),
        make_dataframe(spark, "key STRING, seen TIMESTAMP, value INT", right),
        ["key"],
        "time",
        "seen",
        inclusive,
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, time, *find_latest_match(key, time)) for row_id, key, time in left
    ]


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = make_dataframe(spark, "key INT", [(1,), (2,), (None,)])
    lookup_df = make_dataframe(
        spark, "key INT, name STRING", [(1, "one"), (None, "none")]
    )
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (1, "one"),
        (2, None),
        (None, "none"),
    ]


def test_fan_out_pairs_each_request_with_each_member_once(spark):
    pairs_df = fan_out(
        spark.range(3).toDF("request"), spark.range(100).toDF("member"), "member"
    )
    assert collect_sorted_rows(pairs_df, "request", "member") == [
        (request, member) for request in range(3) for member in range(100)
    ]


def test_chain_and_merge_handle_duplicates_ties_and_inverted_intervals(
    spark, chance, either_layout
):
    starts = [moment(chance) for _ in range(90)]
    durations = [timedelta(minutes=minutes) for minutes in (-30, -5, 0, 0, 0, 5, 5, 70)]
    rows = [
        (chance.choice(SKEWED_KEYS), start, start + chance.choice(durations))
        for start in starts
    ]
    rows += chance.choices(rows, k=40)
    max_gap = timedelta(minutes=10)
    expected_chained = defaultdict(list)
    expected_merged = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        intervals = [row[1:] for row in group]
        session_starts = [
            intervals[0][0],
            *(
                start
                for (_, end), (start, _) in pairwise(intervals)
                if start - end > max_gap
            ),
        ]
        merged_bounds = []
        for start, end in intervals:
            expected_chained[
                key, sum(session_start <= start for session_start in session_starts)
            ].append((start, end))
            if (
                start <= end
                and merged_bounds
                and start - merged_bounds[-1][1] <= max_gap
            ):
                merged_bounds[-1][1] = max(merged_bounds[-1][1], end)
            elif start <= end:
                merged_bounds.append([start, end])
        expected_merged += [
            (key, session_number, *bounds)
            for session_number, bounds in enumerate(merged_bounds, 1)
        ]

    df = make_dataframe(
        spark, "key STRING, start_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ", rows
    )
    assert collect_sorted_rows(merge_intervals(df, ["key"], 600)) == expected_merged
    assert collect_sorted_rows(chain_intervals(df, ["key"], 600)) == [
        (*session, members[0][0], max(end for _, end in members))
        for session, members in expected_chained.items()
    ]


@pytest.mark.parametrize(
    "case", ["burst", "inverted intervals", "no gap", "as-of join"]
)
def test_hot_key_is_split_across_window_partitions(spark, monkeypatch, case):
    max_partition_sizes = []

    class HistoriesSpy(slices.Histories):
        def __init__(self, *args):
            super().__init__(*args)
            max_partition_sizes.append(
                self.rows.selectExpr(f"row_number() {self.over()}")
                .groupBy()
                .max()
                .first()[0]
            )

    monkeypatch.setattr(sessions, "Histories", HistoriesSpy)
    monkeypatch.setattr(joins, "Histories", HistoriesSpy)
    # A third of the rows belong to one key, and all fall within five minutes.
    start_expr = (
        "TIMESTAMP_NTZ'2024-03-01 10:00:00' + id * INTERVAL '0.01' SECOND AS start_dt"
    )
    points_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", start_expr, "start_dt AS end_dt"
    )
    inverted_df = points_df.selectExpr(
        "key", "start_dt", "start_dt - INTERVAL '1' HOUR AS end_dt"
    )
    right_df = points_df.selectExpr("key", "start_dt AS seen")
    result_df, expected_count = {
        "burst": lambda: (chain_intervals(points_df, ["key"], 600), 1),
        "inverted intervals": lambda: (
            chain_intervals(inverted_df, ["key"], 600),
            10_000,
        ),
        "no gap": lambda: (merge_intervals(points_df, ["key"], 0), 10_000),
        "as-of join": lambda: (
            asof_join_backward(
                points_df, right_df, ["key"], "start_dt", "seen", False
            ).dropna(),
            9_999,
        ),
    }[case]()
    assert result_df.filter("key = -1").count() == expected_count
    assert 0 < max(max_partition_sizes) < 2_500


def test_collapse_runs_merges_across_slice_boundaries(spark, chance):
    events = sorted({(chance.choice(SKEWED_KEYS), moment(chance)) for _ in range(250)})
    rows = [
        (key, time, chance.choice(["a"] * 8 + ["", None]), row_id)
        for row_id, (key, time) in enumerate(events)
    ]
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    expected = [
        (
            *run[0][:3],
            run[-1][1],
            len(run),
            sum(row[3] for row in run),
            run[-1][3],
            next_run[0][1] if next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]])
    ]
    df = make_dataframe(
        spark,
        "key STRING, time TIMESTAMP_NTZ, value STRING, n INT",
        chance.sample(rows, len(rows)),
    )
    result_df = collapse_runs(
        df, ["key"], ["time"], ["value"], sums={"total": "n"}, lasts={"final": "n"}
    )
    assert (
        collect_sorted_rows(
            result_df,
            "key",
            "first_at",
            "value",
            "last_at",
            "run_length",
            "total",
            "final",
            "next_run.first_at AS next",
        )
        == expected
    )


def test_skewed_timestamp_is_split_without_changing_results(spark, chance, monkeypatch):
    monkeypatch.setattr(slices, "_SMALL_SLICE_ROWS", 10)
    times = [
        chance.choice([moment(chance), utc_time("23:00:00"), utc_time("23:00:00")])
        for _ in range(900)
    ]
    rows = sorted(
        (chance.choice(SKEWED_KEYS), time, str(url), chance.random() < 0.9)
        for url, time in enumerate(times)
    )
    df = make_dataframe(
        spark,
        "key STRING, time TIMESTAMP_NTZ, url STRING, won BOOLEAN",
        chance.sample(rows, len(rows)),
    )
    order_by = ["time", "url"]
    slice_expr = slices.time_slice(df, "time")

    slice_sizes = Counter(
        collect_sorted_rows(
            slices.assign_balanced_slices(df, ["key"], order_by, slice_expr),
            "key",
            "_slice",
        )
    )
    assert max(slice_sizes.values()) < len(rows) / 10

    numbered_df = with_running_totals(
        df, ["key"], order_by, slice_expr, {"number": "1"}
    )
    assert collect_sorted_rows(numbered_df, *df.columns, "number") == [
        (*row, row_number)
        for _, group in groupby(rows, lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]
    runs = [
        (*value, len(list(run)))
        for value, run in groupby(rows, lambda row: (row[0], row[3]))
    ]
    assert collect_sorted_rows(
        collapse_runs(df, ["key"], order_by, ["won"]), "key", "won", "run_length"
    ) == sorted(runs)


def test_ranks_and_percentiles_are_exact(spark, chance):
    rows = [
        (
            row_id,
            chance.choice(SKEWED_KEYS),
            int(chance.gauss(0, 4) ** 5) // 7,
            chance.randrange(2),
        )
        for row_id in range(400)
    ]
    df = make_dataframe(spark, "n INT, key STRING, value BIGINT, tiebreak INT", rows)
    expected_ranks = [
        (row[0], 1 + sum(other[1] == row[1] and other[2:] > row[2:] for other in rows))
        for row in rows
    ]
    assert (
        collect_sorted_rows(
            rank_descending(df, ["key"], ["value", "tiebreak"], "place"), "n", "place"
        )
        == expected_ranks
    )

    sorted_values_by_key = {
        key: sorted(row[2] for row in rows if row[1] == key)
        for key in sorted(set(SKEWED_KEYS))
    }
    percentiles_df = summarize(
        compute_cumulative_distribution(df, ["key"], ["value"]),
        ["key"],
        p95=exact_percentile("value", 95),
    )
    assert collect_sorted_rows(percentiles_df) == [
        (key, values[(len(values) * 95 + 99) // 100 - 1])
        for key, values in sorted_values_by_key.items()
    ]


def test_preceding_max_uses_strictly_earlier_rows(spark, chance):
    rows = [
        (
            seq**3 - 5000,
            chance.choice(SKEWED_KEYS),
            chance.choice([None, seq + chance.randrange(50)]),
        )
        for seq in range(200)
    ]
    df = make_dataframe(spark, "seq BIGINT, key STRING, value INT", rows)
    expected = [
        (
            seq,
            max(
                (
                    value
                    for other_seq, other_key, value in rows
                    if other_key == key and other_seq < seq and value is not None
                ),
                default=None,
            ),
        )
        for seq, key, _ in rows
    ]
    assert (
        collect_sorted_rows(
            with_preceding_max(df, ["key"], "seq", "value", "peak"), "seq", "peak"
        )
        == expected
    )


def test_count_overlaps_matches_pairwise_comparison(spark, chance):
    starts = [moment(chance) for _ in range(200)]
    rows = [
        (
            chance.choice(SKEWED_KEYS),
            row_id,
            start,
            start + timedelta(minutes=chance.choice([-5, 0, 5, 30, 200])),
        )
        for row_id, start in enumerate(starts)
    ]
    valid_rows = [row for row in rows if row[2] < row[3]]
    expected = []
    for key, row_id, start, end in valid_rows:
        overlapping = [
            row
            for row in valid_rows
            if row[0] == key and row[1] != row_id and row[2] < end and start < row[3]
        ]
        expected.append(
            (row_id, len(overlapping), sum(row[2] <= start for row in overlapping))
        )
    df = make_dataframe(
        spark, "key STRING, n INT, start_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ", rows
    )
    assert (
        collect_sorted_rows(
            count_overlaps(df, ["key"], "n"), "n", "overlapping", "running_at_start"
        )
        == expected
    )


def test_interval_ending_on_period_boundary_has_no_trailing_segment(spark):
    intervals_df = make_dataframe(
        spark,
        "start_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ",
        [(utc_time("10:30:00"), utc_time("12:00:00"))],
    )
    segments = collect_sorted_rows(
        split_intervals_by_period(intervals_df, 3600), "start_dt", "end_dt"
    )
    assert segments == [
        (utc_time("10:30:00"), utc_time("11:00:00")),
        (utc_time("11:00:00"), utc_time("12:00:00")),
    ]


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_flags_handle_ties_duplicates_and_nulls(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    df = make_dataframe(
        spark,
        "key STRING, time INT",
        [("a", 1), ("a", 2), ("a", 3), ("a", 3), ("a", None), ("b", 5)],
    )
    assert collect_sorted_rows(
        flag_extremes(df, ["key"], "time", "first", "last"), "time", "first", "last"
    ) == [
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (3, False, True),
        (5, True, True),
        (None, None, None),
    ]
    flagged_rows = collect_sorted_rows(
        flag_latest(df, ["key"], ["time DESC"], "latest"), "time", "latest"
    )
    assert flagged_rows == [
        (1, False),
        (2, False),
        (3, False),
        (3, True),
        (5, True),
        (None, False),
    ]


def test_blockwise_recurrence_matches_sequential_evaluation(spark, chance):
    row_counts = {"hot": 400, "even": 200, "cold": 1}
    rows = [
        (key, seq, chance.random())
        for key, row_count in sorted(row_counts.items())
        for seq in range(1, row_count + 1)
    ]

    def step(previous, value):
        return np.cos(previous) / 2 + value

    expected = []
    for key, seq, value in rows:
        expected.append((key, seq, value if seq == 1 else step(expected[-1][2], value)))
    result_df = apply_recurrence(
        make_dataframe(spark, "key STRING, n BIGINT, value DOUBLE", rows),
        ["key"],
        "n",
        "value",
        step,
        ["value"],
        "state",
        block_rows=100,
    )
    assert collect_sorted_rows(result_df, "key", "n", "state") == expected


def test_frequent_item_counts_stay_within_error_bound(spark, chance):
    items = [str(int(chance.paretovariate(0.3))) for _ in range(60_000)]
    df = make_dataframe(
        spark, "word STRING", [(item,) for item in [*items, None]]
    ).coalesce(2)
    actual = collect_sorted_rows(frequent_items(df, "word", support=0.01))
    exact_counts = Counter(items)
    threshold = 0.01 * len(items)
    assert {item for item, count in exact_counts.items() if count >= threshold} <= {
        item for item, _, _ in actual
    }
    for item, estimated_count, total in actual:
        assert total == len(items)
        assert (
            0.75 * threshold
            <= estimated_count
            < exact_counts[item]
            <= estimated_count + threshold / 4
        )


def test_similar_sets_have_exact_scores_and_high_recall_with_skewed_buckets(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 3)
    sets = {
        set_id: set(chance.sample(range(12), chance.randint(3, 8)))
        for set_id in range(70)
    }
    sets |= {set_id: {1, 2, 3, 4, 5} for set_id in range(70, 100)} | {
        100: set(range(500))
    }
    members = [(set_id, str(item)) for set_id, items in sets.items() for item in items]
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 5], 2
        )
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    actual = collect_sorted_rows(
        similarity.find_similar_sets(
            make_dataframe(spark, "owner INT, item STRING", members * 2),
            0.5,
            min_size=5,
        )
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_flag_latest_distributes_duplicates_across_partitions_and_flags_one(spark):
    df = spark.range(50_500).selectExpr("'ann' AS owner", "IF(id < 3, id, 3) AS seen")
    flagged_df = flag_latest(df, ["owner"], ["seen DESC"], "latest").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    group_counts = flagged_df.groupBy("task", "seen", "latest").count().collect()
    assert sum(row["count"] for row in group_counts) == 50_500
    assert [(row.seen, row["count"]) for row in group_counts if row.latest] == [(3, 1)]
    assert max(row["count"] for row in group_counts) < 50_500 / 3


def test_typed_projection_preserves_field_order_and_omits_excluded_fields(spark):
    fields = [
        ("seen", "at.last", "epoch"),
        ("api", "@id", "string"),
        ("size", "at.size", "bigint"),
    ]
    documents_df = make_dataframe(
        spark,
        "payload STRING",
        [('{"@id": "x", "at": {"last": 1709251200, "size": "3"}}',)],
    )
    typed_df = typed_projection(documents_df, FieldMapping(fields, exclude=["api"]))
    assert typed_df.columns == ["payload", "is_object", "seen", "size"]
    assert collect_sorted_rows(typed_df, "seen", "size") == [(utc_time("00:00:00"), 3)]


@pytest.mark.parametrize(
    "fields, exclude",
    [
        (None, ()),
        ([], ()),
        (["abc"], ()),
        ([("a", "a")], ()),
        ([("a", "a..b", "string")], ()),
        ([("a", "a", "number")], ()),
        ([("a", "a", "string"), ("A", "b", "string")], ()),
        ([("a", "a", "string"), ("b", "a.b", "string")], ()),
        ([("a", "a", "string")], "a"),
        ([("a", "a", "string")], ["b"]),
    ],
)
def test_malformed_field_mapping_is_rejected(fields, exclude):
    with pytest.raises(MappingError):
        FieldMapping(fields, exclude)


def test_union_aligns_by_name_and_select_except_rejects_unknown_columns(spark):
    union_df = union_distinct(
        [
            make_dataframe(spark, "a INT, b INT", [(1, None), (1, 2)]),
            make_dataframe(spark, "a INT", [(1,), (3,)]),
        ]
    )
    assert collect_sorted_rows(union_df) == [(1, 2), (1, None), (3, None)]
    with pytest.raises(ValueError):
        select_except(union_df, ["c"])
