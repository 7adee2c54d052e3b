"""The five data quality checks that a candidate cost ledger must pass before publication."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumbledger.errors import DataQualityError, require_checks
from plumbledger.functions.numbers import total
from plumbledger.operators.frames import summary_table
from plumbledger.operators.joins import Totals
from plumbledger.operators.keys import count_ids
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release

log = logging.getLogger(__name__)


def ledger_figures(candidate: DataFrame) -> Row:
    """Compute a candidate ledger's validation and stage log metrics in a single pass."""
    return count_ids(
        candidate,
        "entry_id",
        amounts=F.count("amount"),
        amount=total("amount"),
        explained=F.count_if(F.col("vendor_name").isNotNull() | F.col("unmatched")),
        unmatched=F.count_if("unmatched"),
    ).first()


def run_ledger_checks(
    actual: Row, expected: Totals, tolerance: float = 0
) -> dict[str, bool]:
    """Check `ledger_figures` metrics against typed entry totals; return pass/fail per check."""
    return {
        "row count preserved": actual.rows == expected.rows,
        "entry_id unique": actual.surplus == 0,
        "no null amounts": actual.amounts == actual.rows,
        "amount total preserved": abs(actual.amount - expected.amount) <= tolerance,
        "vendor attached or flagged": actual.explained == actual.rows,
    }


def validate_and_publish(
    release: Release, candidates: Mapping[str, DataFrame], expected: Totals
) -> DataFrame:
    """Publish each valid candidate ledger under its name and return all check results."""

    def validate_and_stage(name: str) -> list[tuple]:
        checks = run_ledger_checks(ledger_figures(candidates[name]), expected)
        try:
            require_checks(f"candidate '{name}'", checks)
        except DataQualityError as exc:
            log.warning("%s", exc)
        else:
            release.write(name, candidates[name])
        return [
            (name, check, passed, all(checks.values()))
            for check, passed in checks.items()
        ]

    results = run_concurrently(
        release.spark, *(partial(validate_and_stage, name) for name in candidates)
    )
    release.publish()
    return summary_table(
        release.spark,
        (row for rows in results for row in rows),
        "candidate string, check_name string, passed boolean, released boolean",
    )
