import math
from datetime import date

from plumbledger.functions import dates, numbers, text
from tests.support.exports import evaluate_expression


def test_plain_number_parsing_is_strict(spark):
    valid = {"5.": 5, ".5": 0.5, " +1e3\t": 1000, "-2.5E-1": -0.25}
    invalid = [
        "1d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1,000",
        ".",
        "1e",
        "\xa01",
        "",
        None,
    ]
    assert evaluate_expression(spark, numbers.plain_number, valid) == list(
        valid.values()
    )
    assert set(evaluate_expression(spark, numbers.plain_number, invalid)) == {None}


def test_quantity_accepts_commas(spark):
    assert evaluate_expression(
        spark, numbers.quantity, ["11,500", "1,,0.5", "3 EA"]
    ) == [11500, 10.5, None]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_deviation_is_signed_and_null_for_zero_baseline(spark):
    def compute_deviation(baseline):
        return numbers.deviation_pct(baseline * 0 + 150, baseline)

    assert evaluate_expression(spark, compute_deviation, [100, 200, 0], "int") == [
        50,
        -25,
        None,
    ]


def test_strip_handles_unicode_whitespace(spark):
    padded = text.WHITE_SPACE + "a \xa0b" + text.WHITE_SPACE
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    assert evaluate_expression(spark, text.strip, [padded, zero_width_text]) == [
        "a \xa0b",
        zero_width_text,
    ]
    assert evaluate_expression(spark, text.is_blank, [None, text.WHITE_SPACE, "0"]) == [
        True,
        True,
        False,
    ]


def test_parse_boolean_ignores_case_but_rejects_padding(spark):
    values = ["True", "TRUE", "false", " true", "true\n", "yes", None]
    assert (
        evaluate_expression(spark, text.parse_boolean, values)
        == [True, True, False] + [None] * 4
    )


def test_calendar_expressions(spark):
    days = [date(2025, 3, 2), date(2025, 3, 3), None]
    assert evaluate_expression(spark, dates.day_name, days, "date") == [
        "Sunday",
        "Monday",
        None,
    ]
    assert evaluate_expression(spark, dates.is_sunday, days, "date") == [
        True,
        False,
        False,
    ]
    assert evaluate_expression(spark, dates.week_start, days, "date") == [
        date(2025, 2, 24),
        days[1],
        None,
    ]
    assert evaluate_expression(spark, dates.month_start, days[:1], "date") == [
        date(2025, 3, 1)
    ]
