"""Data quality exceptions that prevent a job from publishing."""

from __future__ import annotations

from collections.abc import Mapping


class DataQualityError(RuntimeError):
    """Raised when data fails a check that must pass before publishing."""


class JoinIntegrityError(DataQualityError):
    """Raised when a join changes, or could change, the rows or totals it must preserve."""


def require_checks(subject: str, checks: Mapping[str, bool]) -> None:
    """Raise a single error listing all failed checks, so they can be fixed together."""
    failed = [name for name, passed in checks.items() if not passed]
    if failed:
        raise DataQualityError(f"{subject} failed its checks: {', '.join(failed)}")
