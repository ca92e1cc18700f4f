"""Unit tests for the SQL expression helpers. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from tallyhouse.functions import amounts, dates, json_text, parsing, text
from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.operators.shaping import create_small_df


def evaluate_expression(spark, expression, values, dtype="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {dtype}")
    return [value for (value,) in df.selectExpr(expression).collect()]


def assert_expression_results(spark, expression, cases, dtype="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, dtype))) == cases
    )


def test_parse_time_ignores_timezone_offset(spark):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00+01:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 23:59:59.1234569Z": datetime(2025, 3, 9, 23, 59, 59, 123456),
        "2025-03-09T00:00:00-23:00": datetime(2025, 3, 9),
        **dict.fromkeys(
            [
                "2025",
                "2025-3-9",
                "2025-02-30",
                "2025-03-09T10:00",
                "2025-03-09\n",
                "NaT",
                "",
                None,
            ]
        ),
    }
    assert_expression_results(spark, parsing.parse_time("x"), cases)


def test_money_is_rounded_half_away_from_zero(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "007": Decimal(7),
        **dict.fromkeys(["1e3", " 5", "+5", ".5", "5.", "NaN", "1" + "0" * 16, None]),
    }
    assert_expression_results(spark, parsing.parse_money("x"), cases)


def test_parse_as_int_returns_null_for_fractions_and_overflow(spark):
    assert_expression_results(
        spark,
        parsing.parse_as("x", "int"),
        {"3": 3, "-3.00": -3, "3.5": None, "3000000000": None},
    )


def test_decimal_is_serialised_without_trailing_zeros(spark):
    cases = {
        Decimal(0): "0",
        Decimal(100): "100",
        Decimal("-0.00000005"): "-0.00000005",
        None: None,
    }
    assert_expression_results(
        spark, parsing.serialise_value("x", parsing.FRACTION), cases, parsing.FRACTION
    )


def test_large_amount_is_preserved_after_schema_drift_to_double(spark):
    cases = {12345678.125: Decimal("12345678.13"), -0.5: Decimal("-0.50"), 1e300: None}
    assert_expression_results(
        spark,
        parsing.parse_money(parsing.serialise_value("x", parsing.DOUBLE)),
        cases,
        parsing.DOUBLE,
    )


def test_invalid_json_parses_to_null(spark):
    invalid = [
        '{"a": 1, "b": {',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    cases = {
        '{"a": 12345678.125}': "12345678.125",
        '{"A": 1}': None,
        ' {"a": [1, "é"]}\n': '[1,"é"]',
        **dict.fromkeys([*invalid, '{"a": NaN}', '[{"a": 1}]', "", None]),
    }
    assert_expression_results(
        spark, f"{json_text.parse_json('x', 'struct<a: string>')}.a", cases
    )


def test_only_unquoted_nan_becomes_null(spark):
    cases = {
        r'{"a": NaN, "b": "NaN \" NaN", "c":[NaN,NaN]}': r'{"a": null, "b": "NaN \" NaN", "c":[null,null]}'
    }
    cases['["' + "x\\n" * 50_000 + '", NaN]'] = '["' + "x\\n" * 50_000 + '", null]'
    assert_expression_results(spark, json_text.bare_nan_to_null("x"), cases)


def test_first_entry_preserves_source_order_and_formatting(spark):
    key, value = json_text.first_entry("x")
    cases = {
        '{"z": 2.50, "a": 1}': ["z", "2.50"],
        '{"k": "05"}': ["k", "05"],
        '{"k": 1': [None, None],
    }
    assert_expression_results(spark, f"array({key}, {value})", cases)


def test_strip_whitespace_matches_python_strip(spark):
    values = [" \t a b\n", " x　", "​x", ""]
    assert evaluate_expression(spark, text.strip_whitespace("x"), values) == [
        value.strip() for value in values
    ]


def test_iso_timestamp_includes_fractional_seconds_only_when_nonzero(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 0, 120000)]
    assert evaluate_expression(
        spark, dates.format_iso_timestamp("x"), timestamps, "timestamp_ntz"
    ) == [ts.isoformat() for ts in timestamps]


def test_rounded_percentages_are_exact_for_amounts_of_any_size(spark):
    rng = Random(5)
    pairs = [
        (Decimal("1234499.96"), Decimal(10**7)),
        (Decimal("-123.45"), Decimal(1000)),
    ]
    for digits in range(1, 27):
        for _ in range(20):
            part, whole = (
                Decimal(rng.randint(-(10**digits), 10**digits) or 1) / 100 for _ in "ab"
            )
            pairs.append((part, whole))
    df = create_small_df(spark, pairs, "part decimal(28,2), whole decimal(28,2)")
    actual = df.selectExpr(
        amounts.rounded_percent("part", "whole", digits=2, precision=28)
    ).collect()
    with localcontext(prec=80):
        expected = [
            (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for part, whole in pairs
        ]
    assert [value for (value,) in actual] == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.app.name}", "two\nlines", "a.b `c`"]
)
def test_literal_escapes_special_characters(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_identifier_escapes_special_characters(spark):
    name = "a.b `c`"
    assert (
        spark.range(1)
        .select(*named(**{name: "7"}))
        .selectExpr(identifier(name))
        .first()[0]
        == 7
    )
