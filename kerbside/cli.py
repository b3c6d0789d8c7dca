"""The command line: one command per job, for a shell or a workflow scheduler."""

import argparse
import datetime
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbside.audits.log import get_quarantine_table, get_rejected_messages
from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.plans import catalog, derived
from kerbside.plans.bronze import compact_bronze, replay_log
from kerbside.plans.chain import Retry, run_batch_pipeline
from kerbside.plans.dimensions import repair_dimensions
from kerbside.plans.erasure import erase_customers
from kerbside.plans.gold import upsert_gold, update_gold
from kerbside.plans.publish import publish_requests, republish_rides
from kerbside.plans.redrive import redrive_quarantine
from kerbside.plans.silver import (
    apply_corrections,
    backfill_fields,
    repartition_silver,
    update_silver,
)
from kerbside.registry import discover_queries
from kerbside.session import build_session
from kerbside.sources.lake import (
    BY_DATE_KEY,
    BY_MONTH_AND_DAY,
    BY_YEAR_MONTH_AND_DAY,
    DataFolder,
    Lake,
    silver_table,
)
from kerbside.sources.log import EventLog, open_log, build_scram_options
from kerbside.streaming.alerts import alerts_table, backfill_alerts, log_notification
from kerbside.streaming.jobs import WINDOW_TABLES, run_jobs, build_stream_jobs

logger = logging.getLogger(__name__)

Options = argparse.Namespace


def _open_event_log(options: Options) -> EventLog:
    settings = dict(options.log_option)
    if options.log_secret:
        secret = json.loads(options.log_secret.read_text(encoding="utf-8"))
        settings = (
            build_scram_options(secret["username"], secret["password"]) | settings
        )
    return open_log(options.log, settings)


def _lake(spark: SparkSession, options: Options) -> Lake:
    silver_partitions = (
        BY_YEAR_MONTH_AND_DAY if options.silver_by_year else BY_MONTH_AND_DAY
    )
    return Lake(
        spark,
        options.lake,
        silver_partitions,
        BY_DATE_KEY if options.facts_by_day else (),
    )


def _calendar(options: Options) -> Calendar:
    return Calendar(options.first_day, options.last_day)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.out:
        rows.write.parquet(options.out)
    else:
        rows.show(options.show, truncate=60)


def publish(spark: SparkSession, options: Options) -> None:
    """Append the posted bodies that are JSON to the log, and answer each request."""
    _write_or_show(
        publish_requests(
            spark.read.parquet(options.requests), _open_event_log(options)
        ),
        options,
    )


def republish(spark: SparkSession, options: Options) -> None:
    """Append silver's bookings to a log as messages."""
    republish_rides(
        _lake(spark, options).silver.recovered().read(), _open_event_log(options)
    )


def chain(spark: SparkSession, options: Options) -> None:
    """Load bronze, silver and gold in that order, retrying a failed layer."""
    run_batch_pipeline(
        _open_event_log(options),
        _lake(spark, options),
        _calendar(options),
        Retry(options.retries, options.retry_wait),
    )


def bronze(spark: SparkSession, options: Options) -> None:
    """Replay the whole log into bronze."""
    replay_log(_open_event_log(options), _lake(spark, options))


def silver(spark: SparkSession, options: Options) -> None:
    """Clean bronze and append the unseen bookings to silver."""
    update_silver(_lake(spark, options))


def gold(spark: SparkSession, options: Options) -> None:
    """Load silver into the star."""
    update_gold(_lake(spark, options), _calendar(options))


def stream(spark: SparkSession, options: Options) -> None:
    """Run streaming jobs side by side; all end when one fails."""
    jobs = build_stream_jobs(
        *options.jobs,
        calendar=_calendar(options),
        forget_after=options.forget_after,
        notify=options.notify,
    )
    run_jobs(
        jobs,
        _open_event_log(options),
        _lake(spark, options),
        options.checkpoints,
        options.interval,
    )


def windows(spark: SparkSession, options: Options) -> None:
    """Show the current rows of the table of windows that a streaming job keeps."""
    _write_or_show(WINDOW_TABLES[options.table](_lake(spark, options)).read(), options)


def backfill(spark: SparkSession, options: Options) -> None:
    """Fill the alerts table for the past from silver."""
    lake = _lake(spark, options)
    backfill_alerts(lake.silver.recovered().read(), alerts_table(lake))


def quarantine(spark: SparkSession, options: Options) -> None:
    """Set aside the log messages that can never reach silver."""
    get_quarantine_table(_lake(spark, options)).append_new(
        get_rejected_messages(_open_event_log(options).read(spark))
    )


def redrive(spark: SparkSession, options: Options) -> None:
    """Publish the quarantined rides that were sent in an array or with field names in another case."""
    redrive_quarantine(_lake(spark, options), _open_event_log(options))


def widen(spark: SparkSession, options: Options) -> None:
    """Add new message fields to bronze and silver, and fill them in by replaying the log."""
    backfill_fields(_open_event_log(options), _lake(spark, options), options.fields)


def erase(spark: SparkSession, options: Options) -> None:
    """Erase customers from the lake and from all later loads, keeping their rides."""
    erase_customers(spark.read.parquet(options.customers), _lake(spark, options))


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite bronze with each different row once."""
    compact_bronze(_lake(spark, options).bronze)


def pack(spark: SparkSession, options: Options) -> None:
    """Join the small files that frequent loads have left in silver and the star."""
    lake = _lake(spark, options)
    for name, table in {"silver": lake.silver, **lake.star}.items():
        logger.info("%s: packed %d partitions", name, table.pack())


def recover(spark: SparkSession, options: Options) -> None:
    """Complete the swaps that a stopped job has left, so that the tables can be read again."""
    _lake(spark, options).recovered()


def expired(spark: SparkSession, options: Options) -> None:
    """Print the folders of retired table versions that have been kept long enough, for you to delete."""
    for table in _lake(spark, options).tables.values():
        for folder in table.retired_versions(
            datetime.timedelta(days=options.keep_days)
        ):
            print(folder)


def correct(spark: SparkSession, options: Options) -> None:
    """Replace silver rows by their bookings' latest messages."""
    apply_corrections(_open_event_log(options).read(spark), _lake(spark, options))


def revise(spark: SparkSession, options: Options) -> None:
    """Load silver into the star, also replacing the facts of corrected bookings."""
    lake = _lake(spark, options)
    upsert_gold(lake.silver.recovered().read(), lake, _calendar(options))


def repair(spark: SparkSession, options: Options) -> None:
    """Drop repeated dimension members, and add the customers and drivers that only the facts know."""
    repair_dimensions(_lake(spark, options))


def relayout(spark: SparkSession, options: Options) -> None:
    """Copy silver to a new folder that is partitioned by year as well."""
    source = _lake(spark, options).silver
    repartition_silver(
        source,
        silver_table(spark, options.target, BY_YEAR_MONTH_AND_DAY).with_text_columns(
            source.added
        ),
    )


def summarize(spark: SparkSession, options: Options) -> None:
    """Bring the daily summary up to date with the facts and with silver's new bookings."""
    lake = _lake(spark, options)
    facts = lake.fact_rides.read()
    summary = derived.summary_table(lake)
    if options.rebuild:
        derived.build_summary(facts, summary)
    derived.refresh_summary(facts, lake.silver.read(), summary, _calendar(options))


def history(spark: SparkSession, options: Options) -> None:
    """Rebuild the dated history of each driver's vehicle type."""
    lake = _lake(spark, options)
    derived.history_table(lake).overwrite(
        derived.build_vehicle_history(lake.fact_rides.read(), _calendar(options))
    )


def register(spark: SparkSession, options: Options) -> None:
    """Enter the star's tables in the session's catalog."""
    catalog.register_tables(_lake(spark, options), options.database)


def sql(spark: SparkSession, options: Options) -> None:
    """Run an SQL statement on the star's tables and the view ride_details."""
    catalog.register_views(DataFolder(spark, options.data).star())
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named report, audit, model or dry run of a job."""
    run = discover_queries()[options.name]
    settings = {"year": options.year} if options.year else {}
    if not settings.keys() <= inspect.signature(run).parameters.keys():
        raise ValueError(f"{options.name} is no report on one year")
    _write_or_show(run(spark, options.data, **settings), options)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    log, lake, days, data, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    log.add_argument(
        "--log", required=True, help="kafka://host:port/topic, or a Parquet folder"
    )
    log.add_argument(
        "--log-option", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    log.add_argument(
        "--log-secret",
        type=Path,
        help="JSON file with the username and password for Kafka",
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    lake.add_argument(
        "--silver-by-year",
        action="store_true",
        help="silver is partitioned by year as well",
    )
    lake.add_argument(
        "--facts-by-day",
        action="store_true",
        help="the facts are partitioned by date key",
    )
    days.add_argument(
        "--first-day", type=datetime.date.fromisoformat, default=DEFAULT_CALENDAR.first
    )
    days.add_argument(
        "--last-day", type=datetime.date.fromisoformat, default=DEFAULT_CALENDAR.last
    )
    data.add_argument(
        "--data", required=True, help="a lake or an export of one; it is only read"
    )
    output.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print so many rows",
    )

    parser = argparse.ArgumentParser(
        prog="kerbside", description="Jobs of the ride-booking data platform."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            job.__name__, parents=shared, help=job.__doc__, description=job.__doc__
        )
        arguments.set_defaults(job=job)
        return arguments

    command(publish, log, output).add_argument(
        "--requests", required=True, help="Parquet table of posted bodies"
    )
    command(republish, lake, log)
    retries = command(chain, log, lake, days)
    retries.add_argument("--retries", type=int, default=Retry.times)
    retries.add_argument(
        "--retry-wait", type=float, default=Retry.wait_seconds, metavar="SECONDS"
    )
    command(bronze, log, lake)
    command(silver, lake)
    command(gold, lake, days)
    streams = command(stream, log, lake, days)
    streams.add_argument("jobs", nargs="+", choices=build_stream_jobs())
    streams.add_argument(
        "--checkpoints", required=True, help="shared folder for the jobs' progress"
    )
    streams.add_argument(
        "--interval", help='such as "10 seconds"; without it the jobs catch up and end'
    )
    streams.add_argument(
        "--forget-after",
        type=int,
        metavar="SECONDS",
        help="bounds the memory of seen bookings",
    )
    streams.add_argument(
        "--notify",
        type=pkgutil.resolve_name,
        default=log_notification,
        metavar="MODULE:FUNCTION",
        help="sends alerts",
    )
    command(windows, lake, output).add_argument("table", choices=WINDOW_TABLES)
    command(backfill, lake)
    command(quarantine, log, lake)
    command(redrive, lake, log)
    command(widen, log, lake).add_argument(
        "fields", nargs="+", metavar="FIELD", help="as senders spell it"
    )
    command(erase, lake).add_argument(
        "--customers", required=True, help="Parquet table with a column customer_id"
    )
    command(compact, lake)
    command(pack, lake)
    command(recover, lake)
    command(expired, lake).add_argument("--keep-days", type=float, default=7)
    command(correct, log, lake)
    command(revise, lake, days)
    command(repair, lake)
    command(relayout, lake).add_argument("--target", required=True)
    command(summarize, lake, days).add_argument("--rebuild", action="store_true")
    command(history, lake, days)
    command(register, lake).add_argument("--database", required=True)
    command(sql, data, output).add_argument("statement")
    named = command(query, data, output)
    named.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    named.add_argument("--year", type=int, help="for the reports that cover one year")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command in ``arguments``. A failed job raises, so the process ends with an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    options.job(spark or build_session(f"kerbside-{options.job.__name__}"), options)
