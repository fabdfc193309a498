"""Test that data quality checks detect injected bad data without false positives."""

import pytest

from rookhouse.operators import joins
from rookhouse.quality import checks as checking
from rookhouse.quality import jobs, screening
from rookhouse.quality.checks import (
    Check,
    ChecksFailedError,
    check_ratios,
    write_check_report,
    quality_report,
    tally,
)
from rookhouse.quality.payloads import BadValuesError
from rookhouse.sources.store import Store
from tests.builders import (
    utc_time,
    make_dataframe,
    game,
    write_input_tables,
    make_poll_row,
    make_rounds,
    make_raw_game_row,
)
from tests.comparison import collect_sorted_rows


def test_violations_are_counted_and_only_error_severity_raises(spark, store_dir):
    tables = {
        "things": make_dataframe(
            spark, "id STRING", [("a",), ("a",), ("a",), ("A",), (None,), (None,)]
        )
    }
    warning_check = Check("things", "ratio", "id", "warn", "id = 'a'", max_ratio=0.4)
    checks = [
        Check("things", "not_null", "id"),
        Check("things", "unique", "id"),
        warning_check,
    ]
    report_table = Store(spark, store_dir).report("things")
    write_check_report(
        quality_report(tables, [warning_check]), report_table, strict=True
    )
    with pytest.raises(ChecksFailedError, match="unique on id"):
        write_check_report(quality_report(tables, checks), report_table, strict=True)
    assert collect_sorted_rows(
        report_table.read(), "check_name", "failures", "status"
    ) == [
        ("not_null", 2, "error"),
        ("ratio", 1, "warn"),
        ("unique", 1, "error"),
    ]


def test_screening_reports_only_duplicate_keys_within_and_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "_ROWS_AT_ONCE", 1)
    key_expr = "CASE WHEN id % 3 = 0 THEN 'common' WHEN id = 1 THEN NULL ELSE string(id % 44996) END AS key"
    input_df = spark.range(0, 45_000, 1, 3).selectExpr(
        "7 AS number", "id < 10 AS bad", key_expr
    )
    screened_df = screening.screen(input_df)
    assert collect_sorted_rows(screened_df, "sum(seen)", "sum(bad)", "sum(filled)") == [
        (45_000, 10, 44_999)
    ]
    duplicate_keys_df = (
        input_df.filter("key IN ('common', '2')").select("key").distinct()
    )
    assert collect_sorted_rows(
        screened_df.filter("hash IS NOT NULL"), "hash"
    ) == collect_sorted_rows(duplicate_keys_df, "xxhash64(key)")


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_candidate_duplicates_are_verified_by_full_key(
    spark, monkeypatch, broadcast_rows
):
    def flag_all_keys_as_candidates(input_df):
        all_hashes_df = (
            input_df.filter("key IS NOT NULL")
            .selectExpr("number", "xxhash64(key) AS hash")
            .distinct()
        )
        return (
            screening.screen(input_df)
            .filter("hash IS NULL")
            .unionByName(all_hashes_df, allowMissingColumns=True)
        )

    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(checking, "screen", flag_all_keys_as_candidates)
    df = make_dataframe(
        spark, "id STRING", [("a",), ("a",), ("a",), ("b",), ("c",), (None,), (None,)]
    )
    tables = {"things": df, "nothing": df.filter("false")}
    metrics_df = tally(tables, [Check(name, "unique", "id") for name in tables])
    assert collect_sorted_rows(
        metrics_df, "total_count", "distinct_keys", "repeated_keys"
    ) == [(0, 0, 0), (7, 3, 1)]


def test_ratio_check_fails_only_above_threshold(spark):
    checks = [
        Check("numbers", "ratio", "one in a hundred", condition="id < 1"),
        Check("numbers", "ratio", "two in a hundred", condition="id < 2"),
        Check("numbers", "ratio", "unknown is not bad", condition="id < NULL"),
        Check("numbers", "ratio", "nothing to check", condition="true", where="id < 0"),
    ]
    assert collect_sorted_rows(check_ratios({"numbers": spark.range(100)}, checks)) == [
        ("two in a hundred", 2, 100, 0.02)
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("sorted", "id"),
        ("unique", "id", "fatal"),
        ("ratio", "id"),
        ("unique", "id", "warn", "true"),
    ],
)
def test_malformed_check_is_rejected(arguments):
    with pytest.raises(ValueError):
        Check("things", *arguments)


def test_strict_cast_audit_writes_bad_values_with_keys_and_raises(
    spark, tmp_path, store_dir
):
    # These values are synthetic and deliberately malformed.
    malformed_game = game(
        "g",
        utc_time("12:00:00"),
        elos=("?", "1500"),
        moves=make_rounds(("0:03:00", "-:--:--")),
    )
    profile = make_poll_row(
        "ann", utc_time("10:00:00"), {"followers": 12.0, "verified": True}
    )
    data_dir = write_input_tables(
        tmp_path,
        raw_games=[make_raw_game_row("ann", malformed_game)],
        raw_player=[profile, profile],
    )
    with pytest.raises(BadValuesError):
        jobs.strict_cast_audit(spark, data_dir, store_dir, strict=True)
    assert collect_sorted_rows(
        Store(spark, store_dir).report("bad_values").read(),
        "field",
        "username",
        "game_url",
        "value",
        "copies",
    ) == [
        ("WhiteElo", "ann", "g", "?", 1),
        ("clock", "ann", "g", "-:--:--", 1),
        ("followers", "ann", None, "12.0", 2),
    ]
