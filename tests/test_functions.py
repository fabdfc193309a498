"""Test scalar functions against hand-calculated values."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from rookhouse.functions import arrays, casts, chess, documents, logic, text, times
from tests.builders import utc_time, make_dataframe

# 02:30 on this date does not exist in the test session's time zone.
DST_START_DATE = "2024-03-10"


def assert_expression_values(spark, expression, expected):
    """Assert that ``expression`` matches ``expected``, a mapping from input strings in column ``x`` to results."""
    rows = (
        make_dataframe(spark, "x STRING", [(value,) for value in expected])
        .selectExpr("x", expression)
        .collect()
    )
    assert dict(map(tuple, rows)) == expected


def test_parses_time_control_base_and_increment(spark):
    base_and_increment = (
        f"array({chess.time_control_seconds('x')}, {chess.time_control_increment('x')})"
    )
    invalid_cases = dict.fromkeys(
        ["10+0.1", "-", "", "600\n", "180+2 ", "1/2+3", "٣", None], [None, 0]
    )
    assert_expression_values(
        spark,
        base_and_increment,
        {"600": [600, 0], "180+2": [180, 2], "1/86400": [86400, 0], **invalid_cases},
    )


def test_clock_to_seconds_preserves_precision(spark):
    invalid_cases = dict.fromkeys(
        [
            "-:--:--",
            "0:60:00",
            "0:3:1",
            "-0:00:01",
            "0:00:01.",
            "99999999999:00:00",
            "",
            None,
        ]
    )
    valid_cases = {
        "0:02:55.5": Decimal("175.5"),
        "100:00:01": 360001,
        "0:00:00.000001": Decimal("0.000001"),
    }
    assert_expression_values(
        spark, chess.clock_to_seconds("x"), {**valid_cases, **invalid_cases}
    )


def test_seconds_to_clock_drops_first_character(spark):
    expected = {
        "164": "0:02:44",
        "160": "0:02:40",
        "0.25": "0:00:00.25",
        "-1": "00:00:01",
        "39600": "1:00:00",
        None: None,
    }
    assert_expression_values(
        spark, chess.seconds_to_clock("CAST(x AS DECIMAL(18,6))"), expected
    )


def test_infer_start_compares_hours_only(spark):
    end_expr = times.timestamp_literal(utc_time("10:05:00", "2024-03-02"))
    expected = {
        "23:55:00": utc_time("23:55:00"),
        "10:30:00": utc_time("10:30:00", "2024-03-02"),
        "24:00:00": None,
        None: None,
    }
    assert_expression_values(spark, chess.infer_start("NULL", end_expr, "x"), expected)


def test_extracts_archive_month_from_url(spark):
    invalid_cases = dict.fromkeys(
        [
            "p/games/2024/13",
            "games/older",
            "games/a/games/2024/01",
            "p/games/2024/01/",
            None,
        ]
    )
    assert_expression_values(
        spark,
        chess.archive_month("x"),
        {
            "p/games/2023/12": date(2023, 12, 1),
            "games/2024/3": date(2024, 3, 1),
            **invalid_cases,
        },
    )


def test_parses_digits_as_epoch_seconds_and_other_strings_as_dates(spark):
    expected = {
        "20240301": datetime(1970, 8, 23, 6, 18, 21),
        "2024-03-01": utc_time("00:00:00"),
        f"{DST_START_DATE}T02:30:00.25": utc_time("02:30:00.25", DST_START_DATE),
        **dict.fromkeys(
            [
                "",
                "soon",
                "2024-02-30",
                " 2024-03-01",
                "2024-03-01 24:00:00",
                "9" * 30,
                None,
            ]
        ),
    }
    assert_expression_values(spark, times.parse_datetime("x"), expected)
    assert_expression_values(
        spark,
        times.parse_date("x"),
        {value: parsed and parsed.date() for value, parsed in expected.items()},
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    round_trip_expr = times.iso_utc(
        times.utc_timestamp(times.utc_instant(times.epoch_to_timestamp("x")))
    )
    expected = {
        "1710037800": f"{DST_START_DATE}T02:30:00+00:00",
        "0.5": "1970-01-01T00:00:00.500000+00:00",
        "x": None,
    }
    assert_expression_values(spark, round_trip_expr, expected)


def test_timestamp_arithmetic_preserves_fractional_seconds_and_sign(spark):
    noon_expr = times.timestamp_literal(
        datetime(2024, 3, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    )
    shifted_expr = times.add_seconds(noon_expr, "CAST(x AS DECIMAL(18,6))")
    expected = {value: Decimal(value) for value in ("-0.000001", "864000.5")}
    assert_expression_values(
        spark,
        times.seconds_between(
            times.timestamp_literal(utc_time("12:00:00")), shifted_expr
        ),
        expected,
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    expected_hash_expr = (
        "md5(concat('a-', coalesce(x, '_dbt_utils_surrogate_key_null_'), '-7'))"
    )
    assert_expression_values(
        spark,
        f"{text.surrogate_key(text.literal('a'), 'x', '7')} = {expected_hash_expr}",
        {"b": True, "": True, None: True},
    )


def test_strip_or_null_handles_unicode_whitespace(spark):
    assert_expression_values(
        spark, text.strip_or_null("x"), {" \ta b \n": "a b", " 　": None, "": None}
    )


def test_string_literals_are_escaped_against_sql_injection(spark):
    unsafe_values = ["o'neil", "back\\slash", "') OR true --", "${spark.master}"]
    assert_expression_values(
        spark,
        logic.is_one_of("x", unsafe_values),
        {**dict.fromkeys(unsafe_values, True), "other": False},
    )


def test_greatest_and_least_skip_nulls_and_blank_entries(spark):
    assert_expression_values(
        spark,
        logic.greatest_or_least("LEAST", ["x", " ", None, "'b'"]),
        {"a": "a", "c": "b", None: "b"},
    )
    assert_expression_values(
        spark, logic.greatest_or_least("greatest", [""]), {"a": None}
    )
    for operation, values in (("most", ["x"]), ("least", [])):
        with pytest.raises(ValueError):
            logic.greatest_or_least(operation, values)


def test_null_aware_logic(spark):
    assert_expression_values(
        spark, logic.is_distinct_from("x", "NULL"), {"": True, None: False}
    )
    assert_expression_values(
        spark, logic.conditional("x = 'a'", "1", "2"), {"a": 1, "b": 2, None: 2}
    )
    assert_expression_values(spark, logic.safe_ratio("1", "x"), {"4": 0.25, "0": None})


def test_only_strict_cast_raises_on_invalid_input(spark):
    assert_expression_values(
        spark, casts.lenient_cast("x", "bigint"), {"12": 12, "?": None}
    )
    assert_expression_values(
        spark, casts.strict_cast("x", "bigint"), {"12": 12, None: None}
    )
    with pytest.raises(SparkRuntimeException, match="Not a valid bigint"):
        assert_expression_values(spark, casts.strict_cast("x", "bigint"), {"?": None})


def test_parse_document_returns_null_for_malformed_json(spark):
    # Synthetic, deliberately malformed JSON documents.
    invalid_cases = dict.fromkeys(
        [
            '{"n": [1',
            '{"n": [1]} tail',
            '{"n": [1]}}',
            '{"n": [1]}{}',
            "{'n': [1]}",
            "[]",
            "",
            None,
        ]
    )
    invalid_cases |= dict.fromkeys(
        [
            '{"n": [1]},"more":{}',
            '{"n": [1]},"more":2',
            '{"n": [{}]} tail',
            '{}},"x":{"y":1',
        ]
    )
    valid_cases = {
        '{"n": [1, {"misfit": 2}, 3]}': [1, None, 3],
        ' {"other": 5, "n": []}\n': [],
    }
    assert_expression_values(
        spark,
        f"{documents.parse_document('x', 'STRUCT<n: ARRAY<INT>>')}.n",
        {**valid_cases, **invalid_cases},
    )


def test_json_types(spark):
    expected = {
        "{}": "object",
        "[1]": "array",
        '"1"': "string",
        "true": "boolean",
        "1.5": "number",
        "null": "null",
    }
    assert_expression_values(spark, documents.json_type("parse_json(x)"), expected)


def test_cumulative_array_sums_skip_nulls(spark):
    array_expr = "from_json(x, 'ARRAY<INT>')"
    assert_expression_values(
        spark,
        arrays.running_sums(array_expr),
        {"[null, 1, null, 2]": [None, 1, 1, 3], "[]": [], None: None},
    )
    assert_expression_values(
        spark, arrays.running_sums(array_expr), {str([1] * 200): list(range(1, 201))}
    )
    assert_expression_values(
        spark, arrays.suffix_sums(array_expr), {"[1, null, 2, null]": [3, 2, 2, None]}
    )
