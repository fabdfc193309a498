"""Tests for entropy balancing, using hand-computed targets and the known form of the solution."""

import random
from collections import Counter

import pytest

from rookhouse.llm.mixing import CorpusMixer, with_capped_targets, with_cyclic_weights
from rookhouse.operators import joins
from tests.llm.builders import make_documents_df, get_physical_plan


def make_targets_df(spark, **targets):
    rows = [(name, float(num_words)) for name, num_words in targets.items()]
    return spark.createDataFrame(rows, "group STRING, target DOUBLE")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "a10", "a2", "\uffff", "😀", None]
    weighted_df = with_cyclic_weights(
        spark.createDataFrame([(name,) for name in names], "group STRING"), [5, 2, 1]
    )
    assert dict(weighted_df.collect()) == dict(zip(names, [5, 2, 1, 5, 2, 1, 5]))


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (1.5, [20, 900, 1270, 0]),
        (0.01, [9.125, 3.65, 1.825, 0]),
        (3, [20, 900, 2000, 0]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, budget, expected):
    rows = [("a", 10, 5.0), ("b", 450, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)]
    targets_df = with_capped_targets(
        spark.createDataFrame(rows, "group STRING, size BIGINT, weight DOUBLE"),
        budget,
        2,
    )
    assert [row.target for row in sorted(targets_df.collect())] == pytest.approx(
        expected
    )


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(10)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice("aaaaaabcde"))
        for doc_id in range(3000)
    ]
    word_counts = {
        name: sum(len(text.split()) for _, text, source in rows if source == name)
        for name in "abcde"
    }
    targets = {
        "a": 0.37 * word_counts["a"],
        "b": 1.6 * word_counts["b"],
        "c": 2 * word_counts["c"],
        "d": 0,
    }
    documents_df = make_documents_df(spark, rows, ", source STRING")
    plan, repartitioned_plan = (
        sorted(
            CorpusMixer(df)
            .plan({"source": make_targets_df(spark, **targets)}, 2)
            .collect()
        )
        for df in (documents_df, documents_df.repartition(3))
    )
    assert plan == repartitioned_plan
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    for name, target in (word_counts | targets).items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.groups.source == name)
                - target
            )
            <= 15
        )


def test_balances_two_columns_jointly_with_factorized_rates(spark):
    cell_sizes = {("a", "en"): 50, ("a", "fr"): 10, ("b", "en"): 20, ("b", "fr"): 20}
    rows = [
        (doc_id, "w " * size, *cell)
        for doc_id, (cell, size) in enumerate(cell_sizes.items())
    ]
    mixer = CorpusMixer(
        make_documents_df(spark, rows, ", source STRING, lang STRING"),
        ["source", "lang"],
    )
    plan_df = mixer.plan(
        {
            "source": make_targets_df(spark, a=35, b=60),
            "lang": make_targets_df(spark, en=45, fr=50),
        },
        3,
    )
    rates = {tuple(row.groups): row.rate for row in plan_df.collect()}
    assert rates == pytest.approx(
        {("a", "en"): 0.5, ("a", "fr"): 1, ("b", "en"): 1, ("b", "fr"): 2}
    )


def test_rejects_target_above_cap(spark):
    with pytest.raises(ValueError, match="can't all be met"):
        CorpusMixer(
            make_documents_df(spark, [(1, "one two", "a")], ", source STRING")
        ).plan({"source": make_targets_df(spark, a=5)}, 2)


def test_mixing_replicates_rows_and_preserves_schema(spark):
    rows = [(1, "same row", "a")] * 1500 + [(1, "same row", "b")]
    rows += [(None, "x\u00a0y\x0bz", None), (3, None, "a"), (4, "", "c")]
    documents_df = make_documents_df(spark, rows, ", source STRING")
    targets_df = spark.createDataFrame(
        [("a", 4500.0), ("b", 0.0), ("c", 0.0), (None, 4.0)],
        "group STRING, target DOUBLE",
    )
    mixer = CorpusMixer(documents_df)
    mixed_df = mixer.documents(mixer.plan({"source": targets_df}, 2))
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == {
        rows[0]: 2250,
        rows[-3]: 2,
    }
    assert (
        mixed_df.selectExpr("doc_id", "spark_partition_id()")
        .filter("doc_id = 1")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize(("broadcast_rows", "shuffles"), [(10, False), (0, True)])
def test_avoids_shuffle_when_sources_fit_broadcast_limit(
    spark, monkeypatch, broadcast_rows, shuffles
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (doc_id, "w " * rng.randrange(9), rng.choice("aaabc")) for doc_id in range(2000)
    ]
    mixer = CorpusMixer(make_documents_df(session, rows, ", source STRING"), seed=4)
    plan_df = mixer.plan({"source": make_targets_df(session, a=1500, b=2700)}, 2)
    mixed_df = mixer.documents(plan_df)
    assert ("Exchange hashpartitioning" in get_physical_plan(mixed_df)) == shuffles
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan_df.collect()}
    )


def test_applies_modified_plan(spark):
    documents_df = make_documents_df(
        spark,
        [(doc_id, "w", "a", 1) for doc_id in range(40)],
        ", source STRING, _cell INT",
    )
    mixer = CorpusMixer(documents_df.withColumnRenamed("x", "_lookup__key"))
    plan_df = mixer.plan({"source": make_targets_df(spark, a=60)}, 2).selectExpr(
        "* EXCEPT (copies)", "doc_id % 4 AS copies"
    )
    actual = Counter(
        (row.doc_id, row["_cell"], row["_lookup__key"])
        for row in mixer.documents(plan_df).collect()
    )
    assert actual == Counter({(doc_id, 1, "mine"): doc_id % 4 for doc_id in range(40)})
