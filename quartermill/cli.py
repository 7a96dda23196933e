"""Command-line interface: run built-in queries on a dataset, or the daily job on live sources."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.mirror.servers import LiveServer
from quartermill.plans.daily import Destinations, run_daily
from quartermill.plans.downloads import download_sources
from quartermill.population.replies import fetch_replies
from quartermill.registry import PACKAGES, get_all_queries, get_package_queries
from quartermill.reports.settings import DEFAULT_SETTINGS, ReportSettings
from quartermill.session import build_session
from quartermill.sources.web import WebClient


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartermill", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_command
    )

    run = commands.add_parser("run", help="run a query over a dataset")
    run.add_argument("query", choices=get_all_queries(), metavar="QUERY")
    run.add_argument("data_dir", help="folder with the dataset's Parquet tables")
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else it is previewed"
    )
    run.set_defaults(command=_run_command)

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--sources", required=True, help="CSV with the columns folder and url"
    )
    source_args.add_argument(
        "--endpoints", required=True, help="CSV with the columns area and url"
    )
    source_args.add_argument(
        "--contact", required=True, help="sent to the servers as User-Agent"
    )

    download = commands.add_parser(
        "download", parents=[source_args], help="record the live sources"
    )
    download.add_argument("data_dir", help="new dataset folder for the recording")
    download.set_defaults(command=_download_command)

    daily = commands.add_parser(
        "daily", parents=[source_args], help="sync, load and report"
    )
    daily.add_argument("--mirror-root", required=True)
    daily.add_argument("--snapshot-folder", required=True)
    daily.add_argument("--raw-database", default=Destinations.raw_database)
    daily.add_argument("--report-database", default=Destinations.report_database)
    daily.add_argument(
        "--format", default=Destinations.format, help="any installed table format"
    )
    daily.add_argument("--series", default=DEFAULT_SETTINGS.series_id)
    daily.add_argument("--period", default=DEFAULT_SETTINGS.period)
    daily.add_argument("--area", default=DEFAULT_SETTINGS.area)
    daily.add_argument("--years", nargs=2, type=int, default=DEFAULT_SETTINGS.years)
    daily.set_defaults(command=_daily_command)
    return parser


def _list_command(_: argparse.Namespace) -> int:
    lines = []
    for package in PACKAGES:
        lines.append(package)
        lines += [
            f"  {name:32}{query.__doc__}"
            for name, query in get_package_queries(package).items()
        ]
    print("\n".join(lines))
    return 0


def _run_command(arguments: argparse.Namespace) -> int:
    result = get_all_queries()[arguments.query](
        build_session(arguments.master), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
    return 0


def _download_command(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    requests = download_sources(
        _read_csv(spark, arguments.sources),
        _read_csv(spark, arguments.endpoints),
        WebClient(arguments.contact),
        arguments.data_dir,
    )
    return _report_errors(requests.filter(F.isnotnull("error")).select("url", "error"))


def _daily_command(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    client = WebClient(arguments.contact)
    server = LiveServer(client)
    result = run_daily(
        server.crawl(_read_csv(spark, arguments.sources)),
        server,
        fetch_replies(_read_csv(spark, arguments.endpoints), client),
        Destinations(
            arguments.mirror_root,
            arguments.snapshot_folder,
            arguments.raw_database,
            arguments.report_database,
            arguments.format,
        ),
        ReportSettings(
            arguments.series, arguments.period, arguments.area, tuple(arguments.years)
        ),
    )
    failed_folders = result.folders.filter(F.col("status") != "synced").select(
        "folder", "message"
    )
    failed_areas = result.snapshots.filter(F.isnull("reply_id")).select(
        "area", F.lit("no valid reply")
    )
    return _report_errors(failed_folders.union(failed_areas).toDF("source", "problem"))


def _report_errors(errors: DataFrame) -> int:
    """Print any errors and return exit code 1 so that a scheduler can alert; otherwise return 0."""
    if errors.isEmpty():
        return 0
    errors.show(truncate=False)
    return 1


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True)
