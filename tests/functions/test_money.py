import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from plumbledger.functions import money
from tests.support.exports import evaluate_expression

PARSEABLE_AMOUNTS = {
    "7,654,321": "7654321",
    "₩7,654,321": "7654321",
    "  7,654,321  ": "7654321",
    "7,654,321.00": "7654321",
    "KRW 7,654,321": "7654321",
    "7654321": "7654321",
    "(54,321)": "-54321",
    "₩(5)": "-5",
    "(₩5)": "-5",
    "-$5.25": "-5.25",
    "1,2,3": "123",
    "12usd34": "1234",
    "1\xa0234\N{IDEOGRAPHIC SPACE}": "1234",
    "0.00005": "0.0001",
    "(0.00005)": "-0.0001",
    "9999999999999999.9999": "9999999999999999.9999",
}
# Synthetic, deliberately malformed values.
UNPARSEABLE_AMOUNTS = [
    None,
    "",
    "  ",
    "N/A",
    "-",
    "TBD",
    "5.",
    ".5",
    "+5",
    "1e5",
    "(-5)",
    "((5))",
    "()",
]
UNPARSEABLE_AMOUNTS += [
    "1.234.567,89",
    "１２３",
    "K RW5",
    "KRKRWW5",
    "5\N{ZERO WIDTH SPACE}",
    "¥5",
]


def test_parses_display_formats(spark):
    assert evaluate_expression(spark, money.parse_money, PARSEABLE_AMOUNTS) == list(
        map(Decimal, PARSEABLE_AMOUNTS.values())
    )


def test_rejects_malformed_amounts(spark):
    assert set(evaluate_expression(spark, money.parse_money, UNPARSEABLE_AMOUNTS)) == {
        None
    }
    assert set(
        evaluate_expression(spark, money.rejection_reason, UNPARSEABLE_AMOUNTS)
    ) == {"amount not parseable"}


def test_rejects_overflow_as_out_of_range(spark):
    out_of_range = ["10,000,000,000,000,000", "(9999999999999999.99995)", "9" * 80]
    assert set(evaluate_expression(spark, money.parse_money, out_of_range)) == {None}
    assert set(evaluate_expression(spark, money.rejection_reason, out_of_range)) == {
        "amount out of range"
    }


def by_hand(text: str) -> Decimal | None:
    cleaned = "".join(re.sub("(?i)[₩$€£]|krw|usd", "", text).replace(",", "").split())
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?|\([0-9]+(\.[0-9]+)?\)", cleaned):
        return None
    unrounded = Decimal(cleaned.replace("(", "-").rstrip(")"))
    amount = unrounded.quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))
    return amount if abs(amount) < 10**16 else None


def test_parsing_matches_decimal_reference(spark):
    rng = random.Random(1)
    tokens = [*"0159,.-() ₩$€KRWe\n\xa0", "KRW", "usd", "1,234", "99999999", ".00005"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(30_000)]
    assert evaluate_expression(spark, money.parse_money, texts) == list(
        map(by_hand, texts)
    )


@pytest.mark.parametrize("style", range(len(money.DISPLAY_STYLES)))
def test_formatted_amounts_round_trip(spark, style):
    amounts = [0, 7, -7, 1000, -1234567, 10**16 - 1]

    def round_trip(amount):
        return money.parse_money(money.format_money(amount, style))

    assert evaluate_expression(spark, round_trip, amounts, "bigint") == amounts


def test_formats_negatives_in_parentheses(spark):
    def format_all_styles(amount):
        return F.array(*(money.format_money(amount, style) for style in range(6)))

    assert evaluate_expression(spark, format_all_styles, [1200, -1200], "bigint") == [
        ["1,200", "₩1,200", "1200", "  1,200  ", "1,200.00", "KRW 1,200"],
        ["(1,200)", "(₩1,200)", "(1200)", "(1,200)", "(1,200.00)", "(KRW 1,200)"],
    ]


def test_line_totals_are_rounded_once_and_half_to_even(spark):
    def compute_totals(price):
        return F.array(
            money.line_total(price, F.lit(5000.0)),
            money.display_price_total(price, F.lit(5000.0)),
        )

    assert evaluate_expression(spark, compute_totals, [0.0005, 1.2344], "double") == [
        [2, 0],
        [6172, 6170],
    ]
    assert evaluate_expression(
        spark, lambda p: money.line_total(p, F.lit(3), 2), [0.375], "double"
    ) == [1.12]


def test_detects_currency(spark):
    cases = {
        "₩5 krw": "KRW",
        "US$5": "USD",
        "€5": "EUR",
        "£5": "GBP",
        "5": "unmarked",
        "$₩5": "several",
    }
    assert evaluate_expression(spark, money.currency_of, cases) == list(cases.values())


def test_decimal_commas(spark):
    cases = {
        "€ 1.234,56": "1234.56",
        "(12,5)": "-12.5",
        "1,234": None,
        "12.34,5": None,
        None: None,
    }
    assert evaluate_expression(spark, money.decimal_comma_text, cases) == list(
        cases.values()
    )


def test_format_skeleton(spark):
    cases = {"KRW 1,200": "KRW", "(KRW 5)": "(KRW )", " １２.5\xa0": "", None: ""}
    assert evaluate_expression(spark, money.format_skeleton, cases) == list(
        cases.values()
    )
