"""Expressions to normalize, parse, validate and format monetary amount strings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbledger.functions.numbers import round_half_even
from plumbledger.functions.text import null_to_empty, strip

MONEY = "decimal(20,4)"

# Currency symbols and codes found in exported amounts, matched case-insensitively.
CURRENCY_MARKERS = {
    "KRW": ("₩", "KRW"),
    "USD": ("$", "USD"),
    "EUR": ("€",),
    "GBP": ("£",),
}

# Spreadsheet formats as (prefix, use thousands separators, suffix), indexed by style number.
DISPLAY_STYLES = (
    ("", True, ""),
    ("₩", True, ""),
    ("", False, ""),
    ("  ", True, "  "),
    ("", True, ".00"),
    ("KRW ", True, ""),
)

# Unit prices are stored with four decimal places but displayed with three.
DISPLAY_DECIMALS = 3

# Full-string match for a number: unsigned, with a leading minus, or in accounting parentheses.
_SIGNED_NUMBER_TEMPLATE = r"^(?:-?{0}|\({0}\))\z"
_DECIMAL_POINT_PATTERN = _SIGNED_NUMBER_TEMPLATE.format(r"\d+(?:\.\d+)?")
_DECIMAL_COMMA_PATTERN = _SIGNED_NUMBER_TEMPLATE.format(
    r"(?:\d++|\d{1,3}(?:\.\d{3})++),\d{1,2}"
)

_MARKERS = [marker for markers in CURRENCY_MARKERS.values() for marker in markers]
_SYMBOLS = "".join(marker for marker in _MARKERS if not marker.isalpha())
_CODES = "|".join(marker for marker in _MARKERS if marker.isalpha())
_MARKER_OR_SPACE_PATTERN = rf"[{_SYMBOLS}\p{{IsWhite_Space}}]|(?iu:{_CODES})"

# These tokens cover nearly all amounts. The currency code is removed first, so that removing
# another token cannot create a false match for it.
_COMMON_FORMAT_TOKENS = ("KRW", "₩", ",", " ")


def normalize_amount_text(text: Column | str) -> Column:
    """Convert a formatted amount to a castable numeric string, or null if it is invalid.

    For example, '(₩1,200.50)' becomes '-1200.50'. Literal replacement is several times
    cheaper than regex replacement, so it is tried first. If it yields a valid number, the regex
    would have had nothing more to remove.
    """
    fast_path = reduce(F.replace, map(F.lit, _COMMON_FORMAT_TOKENS), text)
    fallback = F.replace(
        F.regexp_replace(text, _MARKER_OR_SPACE_PATTERN, ""), F.lit(",")
    )
    is_number = fast_path.rlike(_DECIMAL_POINT_PATTERN)
    return _parentheses_to_minus(
        F.when(is_number, fast_path).otherwise(
            F.regexp_extract(fallback, _DECIMAL_POINT_PATTERN, 0)
        )
    )


def parse_money(text: Column | str) -> Column:
    """Parse an amount as a decimal with scale 4; null if it is unparseable or out of range."""
    return normalize_amount_text(text).try_cast(MONEY)


def rejection_reason(text: Column | str) -> Column:
    """Return the rejection reason for a string that `parse_money` parsed as null."""
    return F.when(
        normalize_amount_text(text).isNull(), "amount not parseable"
    ).otherwise("amount out of range")


def decimal_comma_text(text: Column | str) -> Column:
    """Convert a decimal-comma amount to a castable numeric string; null for other formats."""
    number = F.regexp_extract(
        F.regexp_replace(text, _MARKER_OR_SPACE_PATTERN, ""), _DECIMAL_COMMA_PATTERN, 0
    )
    return F.translate(_parentheses_to_minus(number), ",.", ".")


def currency_of(text: Column | str) -> Column:
    """Detect the currency from its markers: 'unmarked' if none, 'several' for mixed currencies."""
    currency_bits = [
        reduce(or_, (_has_currency_marker(text, marker) for marker in markers)).cast(
            "int"
        )
        * 2**bit
        for bit, markers in enumerate(CURRENCY_MARKERS.values())
    ]
    labels = {0: "unmarked"} | {
        2**bit: currency for bit, currency in enumerate(CURRENCY_MARKERS)
    }
    labels_by_mask = [
        labels.get(mask, "several") for mask in range(2 ** len(currency_bits))
    ]
    return F.get(F.lit(labels_by_mask), sum(currency_bits))


def format_skeleton(text: Column | str) -> Column:
    """Extract the display format by removing digits and separators."""
    return strip(F.regexp_replace(null_to_empty(text), r"[\p{Nd},.]+", ""))


def line_total(unit_price: Column, qty: Column, decimals: int = 0) -> Column:
    """Multiply price by quantity at full precision, then round once, half to even."""
    return round_half_even(unit_price * qty, decimals)


def display_price_total(unit_price: Column, qty: Column) -> Column:
    """Compute the line total from the price at display precision (double rounding)."""
    return line_total(round_half_even(unit_price, DISPLAY_DECIMALS), qty)


def format_money(amount: Column, style_index: int) -> Column:
    """Format a whole-number amount in one of the `DISPLAY_STYLES`, parenthesizing negatives."""
    prefix, use_grouping, suffix = DISPLAY_STYLES[style_index]
    magnitude = F.abs(amount.cast("decimal(38,0)"))
    digits = F.format_number(magnitude, 0) if use_grouping else magnitude.cast("string")
    formatted = F.concat(F.lit(prefix), digits, F.lit(suffix))
    return F.when(
        amount < 0, F.concat(F.lit("("), F.trim(formatted), F.lit(")"))
    ).otherwise(formatted)


def _parentheses_to_minus(match: Column) -> Column:
    """Replace accounting parentheses with a minus sign; return null for an empty match."""
    return F.nullif(
        F.replace(F.replace(match, F.lit("("), F.lit("-")), F.lit(")")), F.lit("")
    )


def _has_currency_marker(text: Column | str, marker: str) -> Column:
    if not marker.isalpha():
        return F.contains(text, F.lit(marker))
    has_last_letter = F.contains(text, F.lit(marker[-1])) | F.contains(
        text, F.lit(marker[-1].lower())
    )
    return has_last_letter & F.rlike(text, F.lit(f"(?iu){marker}"))
