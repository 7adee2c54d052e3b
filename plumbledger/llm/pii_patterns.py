"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# Maps each PII kind to (regex, character class of its leading run, match validator).
PATTERNS: dict[str, tuple[str, str | None, Callable[[str], bool]]] = {
    "email": (
        rf"{_EMAIL_LOCAL_CHARS}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
        bool,
    ),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", None, _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", None, _is_phone),
}


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """Yield (row, kind, start, end) for each kind's leftmost non-overlapping matches, if valid."""
    for kind, (pattern, leading_chars, is_valid) in PATTERNS.items():
        # A match that fails at the start of a run also fails inside it, so skip those positions
        # to keep the search linear.
        compiled = regex.compile(
            rf"(?:\G|(?<!{leading_chars})){pattern}" if leading_chars else pattern
        )
        has_match = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            for match in compiled.finditer(texts[row].as_py()):
                if is_valid(match[0]):
                    yield row, kind, *match.span()
