"""Normalization of company names into match keys."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumbledger.functions.text import null_to_empty

# Legal-form markers, in removal order.
LEGAL_MARKERS = (
    "주식회사",
    "(주)",
    "유한회사",
    "(유)",
    "co.,ltd",
    "co.ltd",
    "coltd",
    "ltd",
    "inc",
    "corp",
    "llc",
)

# Match keys contain only digits, Latin letters and Hangul syllables.
NON_KEY_CHAR_PATTERN = "[^0-9a-z가-힣]"

# Names with only ASCII and Hangul syllables just need lowercasing and are not sent to the UDF.
_NEEDS_NORMALIZATION_PATTERN = r"[^\x00-\x7F가-힣]"


@F.arrow_udf(StringType())
def _nfkc_casefold(names: pa.Array) -> pa.Array:
    """Apply NFKC and full case folding once per distinct name; Spark SQL supports neither."""
    names = names.dictionary_encode()
    distinct_names = names.dictionary.to_pylist()
    normalized = [
        unicodedata.normalize("NFKC", name).casefold() for name in distinct_names
    ]
    return pa.array(normalized, pa.string()).take(names.indices)


def name_key(name: Column | str) -> Column:
    """Build a non-null match key that ignores legal form, case, width, spacing and punctuation.

    Legal-form markers are removed even inside words, so 'Zinco Inc.' becomes 'zo'. A name written
    entirely in a script other than Latin or Hangul produces an empty key.
    """
    name = null_to_empty(name)
    normalized = F.coalesce(
        _nfkc_casefold(F.when(name.rlike(_NEEDS_NORMALIZATION_PATTERN), name)),
        F.lower(name),
    )
    text = F.replace(normalized, F.lit("&"), F.lit("and"))
    for marker in LEGAL_MARKERS:
        text = F.replace(text, F.lit(marker))
    return F.regexp_replace(text, NON_KEY_CHAR_PATTERN, "")


def has_hangul(key: Column | str) -> Column:
    """Return whether a name key contains a Hangul syllable."""
    return F.rlike(key, F.lit("[가-힣]"))
