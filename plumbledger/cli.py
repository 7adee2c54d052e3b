"""Command-line interface: `python -m plumbledger {list,run,land,merge,stream,diff,show,export}`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbledger.catalog import BATCH_JOBS, LANDINGS, MERGES, STREAMS
from plumbledger.errors import DataQualityError
from plumbledger.plans.ledger.differences import compare_releases
from plumbledger.session import start_session
from plumbledger.sources.csv_files import write_csv
from plumbledger.sources.releases import Release, publish_table
from plumbledger.sources.tables import read_tables
from plumbledger.streaming.feeds import Feed

log = logging.getLogger("plumbledger")

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 for a data quality failure, 2 for a missing input."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in BATCH_JOBS.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        options.command == "stream"
        and STREAMS[options.job].tables
        and not options.source
    ):
        parser.error(
            f"{options.job} needs --source for {', '.join(STREAMS[options.job].tables)}"
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(options.master)
    try:
        options.action(spark, options)
    except DataQualityError as exc:
        log.error("%s", exc)
        return 1
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 2
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {"output": options.output, "strict": True}
    result_df = job(
        spark, options.source, **{k: v for k, v in kwargs.items() if k in job_params}
    )
    if options.output and "output" not in job_params:
        result_df = publish_table(result_df, options.output, options.job)
    _show_rows(result_df)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    LANDINGS[options.export](spark, options.files, options.output, options.expect_rows)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    merge, tables = MERGES[options.job]
    release = Release(spark, options.output)
    merge(
        release, *read_tables(spark, options.source, *tables, delivery=release.version)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_query, tables = STREAMS[options.job]
    feed = Feed(
        spark, options.inbox, options.output, options.format, interval=options.every
    )
    start_query(feed, *read_tables(spark, options.source, *tables)).awaitTermination()


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_rows(compare_releases(spark, options.earlier, options.later, options.output))


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    release = Release(spark, options.location, options.version)
    if options.table:
        _show_rows(release.read(options.table))
    else:
        summary = {
            "version": release.version,
            "tables": list(release),
            "report": release.report,
        }
        print(json.dumps(summary, indent=2, ensure_ascii=False))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    write_csv(Release(spark, options.location).read(options.table), options.to)


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumbledger", description="Clean ERP exports on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    source_help = "folder with <table>.parquet or <table>.csv exports"
    output_help = "location to publish to"

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "name the batch jobs and say what each does")

    run = add_command("run", _run, "run a batch job or report")
    run.add_argument(
        "job", choices=BATCH_JOBS, metavar="job", help="a name that 'list' shows"
    )
    run.add_argument("--source", required=True, help=source_help)
    run.add_argument(
        "--output", help=f"{output_help}; without it the result is only shown"
    )

    land = add_command("land", _land, "land CSV export files in a table")
    land.add_argument("export", choices=LANDINGS)
    land.add_argument("--files", required=True, help="CSV file, folder or pattern")
    land.add_argument("--output", required=True, help=output_help)
    land.add_argument(
        "--expect-rows", type=int, help="the sender's count of exported rows"
    )

    merge = add_command("merge", _merge, "merge one delivery into stored tables")
    merge.add_argument("job", choices=MERGES)
    merge.add_argument("--source", required=True, help=f"the delivery: a {source_help}")
    merge.add_argument("--output", required=True, help="location of the stored tables")

    stream = add_command("stream", _stream, "keep tables current from arriving files")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each table"
    )
    stream.add_argument("--output", required=True, help=output_help)
    stream.add_argument(
        "--source", help=f"for the job's static tables: a {source_help}"
    )
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    diff = add_command(
        "diff", _diff, "compare two releases of booked_ledger_publish row by row"
    )
    diff.add_argument("earlier", help="location of the earlier release")
    diff.add_argument("later", help="location of the later release")
    diff.add_argument(
        "--output", help=f"{output_help}; without it the result is only shown"
    )

    show = add_command("show", _show, "show what a location has published")
    show.add_argument("location")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--version", type=int, help="an earlier version instead of the newest"
    )

    export = add_command(
        "export", _export, "write a published table as headed CSV files"
    )
    export.add_argument("location")
    export.add_argument("table")
    export.add_argument("--to", required=True, help="a folder that does not exist yet")
    return parser
