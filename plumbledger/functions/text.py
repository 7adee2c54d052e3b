"""Helpers for whitespace, blank values and booleans in manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty and whitespace-only strings."""
    return strip(null_to_empty(text)) == ""


def parse_boolean(text: Column | str) -> Column:
    """Parse `true` or `false` case-insensitively; anything else, including padded text, is null."""
    return F.when(F.rlike(text, F.lit(r"(?i)^true\z")), True).when(
        F.rlike(text, F.lit(r"(?i)^false\z")), False
    )
