"""Command-line interface for the jobs. Run ``python -m staymart --help``, or pass this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from staymart.ingest.sync import Backfill
from staymart.jobs.full_build import build_warehouse
from staymart.jobs.monitoring import check_freshness, publish_fetch_plan
from staymart.jobs.names import register_names
from staymart.jobs.publish import log_failures, stop_on_failure
from staymart.jobs.scheduled import (
    merge_landed,
    run_daily,
    run_hourly,
    run_twice_monthly,
)
from staymart.session import build_session
from staymart.settings import Settings
from staymart.sources.calling_codes import publish_calling_codes, read_calling_codes
from staymart.sources.warehouse import Warehouse
from staymart.streaming.jobs import STREAMS


class _ParseBackfillAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        try:
            setattr(namespace, self.dest, Backfill.parse(*values))
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error


def _run_stream(spark: SparkSession, name: str, **options) -> None:
    STREAMS[name].start(spark, **options).awaitTermination()


def _seed_calling_codes(spark: SparkSession, csv: str, warehouse_dir: str) -> None:
    publish_calling_codes(
        Warehouse(spark, warehouse_dir), read_calling_codes(spark, csv)
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, landing, initial, backfill, strict = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        required=True,
        help="folder that is written to",
    )
    landing.add_argument(
        "--landing",
        dest="landing_dir",
        required=True,
        help="folder in which new files land",
    )
    initial.add_argument(
        "--initial",
        dest="initial_dir",
        help="raw tables from before the warehouse existed",
    )
    backfill.add_argument(
        "--backfill",
        nargs=2,
        metavar=("FROM", "TO"),
        action=_ParseBackfillAction,
        help="dates fetched for a new calendar",
    )
    strict.add_argument(
        "--strict",
        dest="gate",
        action="store_const",
        const=stop_on_failure,
        default=log_failures,
        help="publish no marts if a data test fails",
    )
    settings = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    settings.add_argument(
        "--blocked-email-fragments",
        nargs="*",
        metavar="TEXT",
        help="marks addresses of no guest",
    )
    settings.add_argument(
        "--website-sources",
        nargs="*",
        metavar="SOURCE",
        help="lead sources that are the website",
    )
    settings.add_argument("--catalog-prefix", help="put before each layer in SQL names")
    settings.add_argument(
        "--quarantine",
        action="store_true",
        help="keep the records that the loads refuse",
    )
    scheduled = argparse.ArgumentParser(
        add_help=False, parents=[landing, initial, strict, settings]
    )
    scheduled.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the marts whatever has changed",
    )

    parser = argparse.ArgumentParser(prog="staymart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, job, summary, *options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[warehouse, *options]
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "hourly", run_hourly, "bookings, payments, guests and messages", scheduled
    )
    add_command(
        "daily", run_daily, "properties, prices and reviews", scheduled, backfill
    )
    add_command(
        "twice-monthly",
        run_twice_monthly,
        "agencies, employees and promo codes",
        scheduled,
    )
    add_command(
        "load",
        merge_landed,
        "merge all pending loads, and no more",
        landing,
        initial,
        backfill,
        settings,
    )
    add_command(
        "fetch-plan",
        publish_fetch_plan,
        "publish the calendars, reviews and scores due today",
        initial,
        backfill,
    )
    add_command(
        "freshness",
        check_freshness,
        "fail if a source has fallen behind its schedule",
        initial,
    )
    build = add_command(
        "build",
        build_warehouse,
        "rebuild and test everything from raw tables",
        strict,
        settings,
    )
    build.add_argument(
        "--raw", dest="raw_dir", required=True, help="folder of raw tables"
    )
    stream = add_command("stream", _run_stream, "keep a live table current", landing)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it the stream stops once it has caught up",
    )
    names = add_command(
        "names",
        register_names,
        "point the catalog's names at the warehouse as it stands",
    )
    names.add_argument(
        "--prefix", default="", help="put before each layer in SQL names"
    )
    seed = add_command(
        "seed", _seed_calling_codes, "publish the calling codes from a CSV file"
    )
    seed.add_argument("csv")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if overrides := {
        field.name: options.pop(field.name)
        for field in fields(Settings)
        if field.name in options
    }:
        options["settings"] = Settings(**overrides)
    job(build_session(), **options)


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    main()
