"""CLI entry point: `python -m plumbledger.llm <report> --source <folder> [--output <folder>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumbledger.llm import reports
from plumbledger.session import start_session

REPORTS = (
    reports.languages,
    reports.near_duplicates,
    reports.contamination,
    reports.personal_data,
    reports.language_model_scores,
    reports.url_verdicts,
    reports.nearest_vectors,
    reports.token_counts,
    reports.source_mix,
    reports.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report on a folder of corpus tables, and show the result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="plumbledger.llm", description="Report on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument(
            "--source", required=True, help="folder with <table>.parquet"
        )
        subparser.add_argument("--output", help="a new folder for the rows as Parquet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    df = args.report(SparkSession.getActiveSession() or start_session(), args.source)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


if __name__ == "__main__":
    main()
