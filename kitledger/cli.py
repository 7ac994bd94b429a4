"""Load and report on a kit shop's warehouse. Every load is safe to rerun after a failure."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from kitledger.defaults import HISTORY_START, STORES
from kitledger.entry_points import discover_entry_points
from kitledger.operators.windows import build_weekly_windows
from kitledger.plans import integrity
from kitledger.plans.bootstrap import build_warehouse, summarize_tables
from kitledger.plans.catalog_loads import load_catalog
from kitledger.plans.corrections import correct_orders
from kitledger.plans.export import publish
from kitledger.plans.imports import read_sheets_from_tabs
from kitledger.plans.loading import LoadOptions
from kitledger.plans.order_loads import (
    load_complete_fetches,
    load_day,
    load_history,
    load_staged,
    load_staging_area,
)
from kitledger.reports.feed import find_unfetched_windows
from kitledger.session import build_session
from kitledger.sources.database import Database
from kitledger.sources.datasets import (
    landing_table,
    read_cleaned_table,
    read_pages,
    read_sheets,
)
from kitledger.sources.feed_client import HttpFeed, PageFetcher
from kitledger.sources.live_feed import DEFAULT_CONNECTIONS, build_fetches, land_pages
from kitledger.sources.warehouse import Warehouse
from kitledger.streaming.orders import start_fetch_tracking, start_order_load
from kitledger.streaming.runner import run_streams
from kitledger.streaming.staged import (
    start_customer_upsert,
    start_line_dedup,
    start_line_customer_join,
)
from kitledger.streaming.totals import start_daily_revenue, start_weekly_demand

DATABASE_CREDENTIAL_ENV_VARS = {
    "user": "KITLEDGER_DB_USER",
    "password": "KITLEDGER_DB_PASSWORD",
}

ARGUMENTS = {
    "name": dict(help="an entry point, as shown by `list`"),
    "--data": dict(required=True, help="the data folder with the input tables"),
    "--warehouse": dict(required=True, help="the warehouse's root folder"),
    "--inbox": dict(
        required=True, help="the folder in which the stream's Parquet files land"
    ),
    "--tables": dict(
        required=True, help="the folder for the stream's tables and checkpoints"
    ),
    "--url": dict(
        required=True,
        help="the feed's orders endpoint, or the JDBC address of the database",
    ),
    "--store": dict(required=True, choices=STORES),
    "--run-date": dict(
        required=True,
        type=date.fromisoformat,
        help="orders up to the day before it count",
    ),
    "--first-day": dict(
        type=date.fromisoformat, default=HISTORY_START, help="where the history begins"
    ),
    "--since": dict(
        type=date.fromisoformat,
        help="the first day to fetch; by default only the last one",
    ),
    "--gaps-only": dict(
        action="store_true", help="fetch only the days that no complete fetch covers"
    ),
    "--source-zone": dict(default="UTC", help="the time zone of the feed's clock"),
    "--strict": dict(action="store_true", help="write nothing if any row is rejected"),
    "--full": dict(
        action="store_true",
        help="replace all published rows, as is needed after a repair",
    ),
    "--from-tabs": dict(
        action="store_true",
        help="read the exported CSV tabs instead of the sheet tables",
    ),
    "--drop-phantoms": dict(
        action="store_true", help="leave out SKUs that are no kit's component"
    ),
    "--connections": dict(
        type=int, default=DEFAULT_CONNECTIONS, help="how many tasks may connect at once"
    ),
    "--interval": dict(
        type=float,
        help="keep running, with this many seconds between rounds; by default stop",
    ),
    "--output": dict(
        help="where the entry point keeps what it writes; by default the scratch folder"
    ),
    "--save": dict(
        help="write the result to this new Parquet folder instead of showing its first rows"
    ),
}


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(source_zone=args.source_zone, strict=args.strict)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch paid orders from the live feed into the landing table in the data directory."""
    last_day = args.run_date - timedelta(days=1)
    if args.gaps_only:
        windows = find_unfetched_windows(
            read_pages(spark, args.data), args.since or HISTORY_START, args.run_date
        )
    else:
        windows = build_weekly_windows(spark, args.since or last_day, last_day)
    fetches = build_fetches(windows, args.run_date)
    fetcher = PageFetcher(HttpFeed.from_environment(args.url))
    status_df = land_pages(
        fetches, fetcher, landing_table(spark, args.data), args.connections
    )
    if incomplete := status_df.filter("completed_at IS NULL").count():
        raise SystemExit(
            f"{incomplete} fetches are incomplete; run this again to ask for their missing pages."
        )


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Build a new warehouse: create the tables, load the catalog, backfill history and run the first daily load."""
    warehouse = Warehouse(spark, args.warehouse)
    sheets = read_sheets(spark, args.data)
    build_warehouse(
        warehouse,
        read_pages(spark, args.data),
        *sheets,
        args.store,
        args.first_day,
        args.run_date,
    )
    summarize_tables(warehouse).show()


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the existing wh_* tables in the data directory, without copying them."""
    Warehouse.adopt(spark, args.data, args.warehouse)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Load one store's kits, products and kit contents."""
    sheets = (
        read_sheets_from_tabs(spark, args.data)
        if args.from_tabs
        else read_sheets(spark, args.data)
    )
    warehouse = Warehouse(spark, args.warehouse)
    load_catalog(
        warehouse,
        *sheets,
        args.store,
        drop_phantoms=args.drop_phantoms,
        strict=args.strict,
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load paid orders for the day before the run date."""
    load_day(
        Warehouse(spark, args.warehouse),
        read_pages(spark, args.data),
        args.run_date,
        _build_load_options(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill all paid orders since the first day, in weekly windows."""
    pages = read_pages(spark, args.data)
    load_history(
        Warehouse(spark, args.warehouse),
        pages,
        args.first_day,
        args.run_date,
        _build_load_options(args),
    )


def prefiltered(spark: SparkSession, args: Namespace) -> None:
    """Load all orders from complete fetches, for a feed that already filters by status and date."""
    load_complete_fetches(
        Warehouse(spark, args.warehouse),
        read_pages(spark, args.data),
        _build_load_options(args),
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Delete stored orders that have since been cancelled, and update those that were edited."""
    correct_orders(
        Warehouse(spark, args.warehouse), read_pages(spark, args.data)
    ).groupBy("action").count().show()


def staged(spark: SparkSession, args: Namespace) -> None:
    """Load the staged customers and order lines."""
    customers, lines = (
        read_cleaned_table(spark, args.data, name)
        for name in ("staged_customers", "staged_lines")
    )
    load_staged(
        Warehouse(spark, args.warehouse), customers, lines, _build_load_options(args)
    )


def staged_files(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that extract_customers and extract_order_lines staged in the data directory."""
    load_staging_area(
        Warehouse(spark, args.warehouse), args.data, _build_load_options(args)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the pages that have arrived in the inbox since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    run_streams(
        lambda: start_order_load(warehouse, args.inbox, source_zone=args.source_zone),
        args.interval,
    )


def stream_fetches(spark: SparkSession, args: Namespace) -> None:
    """Track which fetches in the inbox are complete."""
    run_streams(
        lambda: start_fetch_tracking(spark, args.inbox, args.tables), args.interval
    )


def stream_staged(spark: SparkSession, args: Namespace) -> None:
    """Stream the inbox's customers/ and lines/: upsert customers, deduplicate lines and join lines to customers."""
    customers_dir = f"{args.inbox}/customers"
    lines_dir = f"{args.inbox}/lines"
    run_streams(
        lambda: [
            *start_customer_upsert(spark, customers_dir, args.tables),
            *start_line_dedup(spark, lines_dir, args.tables),
            *start_line_customer_join(spark, lines_dir, customers_dir, args.tables),
        ],
        args.interval,
    )


def stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally aggregate daily revenue and weekly product demand from the order lines in the inbox."""
    kits_content_table = Warehouse(spark, args.warehouse).kits_content
    run_streams(
        lambda: [
            *start_daily_revenue(spark, args.inbox, args.tables),
            *start_weekly_demand(kits_content_table.read(), args.inbox, args.tables),
        ],
        args.interval,
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Fail if the warehouse has duplicate keys or orphaned rows."""
    integrity.verify(Warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table's small incremental writes into a single snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (
        *warehouse.tables().values(),
        warehouse.rejects,
        warehouse.quarantine,
        warehouse.page_index,
    ):
        table.compact()


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish the five warehouse tables to a relational database."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(spark, args.url, credentials, connections=args.connections)
    publish(Warehouse(spark, args.warehouse), database, full=args.full)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any report, model, repair or step by name."""
    entry_point = discover_entry_points().get(args.name)
    if entry_point is None:
        raise SystemExit(f"There is no entry point {args.name!r}; see `list`.")
    if args.output and "output_dir" not in inspect.signature(entry_point).parameters:
        raise SystemExit(
            f"{args.name} keeps no output of its own; use --save for its result."
        )
    result = entry_point(
        spark, args.data, **({"output_dir": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


LOAD_ARGUMENTS = ("--data", "--warehouse", "--source-zone", "--strict")
SIDE_STREAM_ARGUMENTS = ("--inbox", "--tables", "--interval")
COMMANDS = {
    fetch: ("--url", "--data", "--run-date", "--since", "--gaps-only", "--connections"),
    bootstrap: ("--data", "--warehouse", "--store", "--first-day", "--run-date"),
    adopt: ("--data", "--warehouse"),
    catalog: (
        "--data",
        "--warehouse",
        "--store",
        "--from-tabs",
        "--drop-phantoms",
        "--strict",
    ),
    daily: (*LOAD_ARGUMENTS, "--run-date"),
    backfill: (*LOAD_ARGUMENTS, "--first-day", "--run-date"),
    prefiltered: LOAD_ARGUMENTS,
    correct: ("--data", "--warehouse"),
    staged: LOAD_ARGUMENTS,
    staged_files: LOAD_ARGUMENTS,
    stream: ("--inbox", "--warehouse", "--interval", "--source-zone"),
    stream_fetches: SIDE_STREAM_ARGUMENTS,
    stream_staged: SIDE_STREAM_ARGUMENTS,
    stream_totals: (*SIDE_STREAM_ARGUMENTS, "--warehouse"),
    verify: ("--warehouse",),
    compact: ("--warehouse",),
    export: ("--warehouse", "--url", "--connections", "--full"),
    run: ("name", "--data", "--output", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kitledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="Show the entry points that `run` accepts."
    ).set_defaults(command=None)
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, entry_point in discover_entry_points().items():
            print(f"{name:32}{inspect.getdoc(entry_point).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kitledger").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)
