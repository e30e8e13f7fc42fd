"""Load, query and keep current the data warehouse of a corporate travel agency."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics.answers import publish_answers
from tripmart.analytics.questions import write_dashboard
from tripmart.catalog import QUERIES
from tripmart.incremental import backfill, hotels, tickets, travellers, trips
from tripmart.incremental.warehouse import apply_delivery, get_changed_trips
from tripmart.plans import publish
from tripmart.plans.bookings import all_bookings
from tripmart.plans.facts import flights_spelled_out
from tripmart.plans.layers import Load, TableExistsError, read_layer
from tripmart.plans.normalize import NORMALIZED_TABLES
from tripmart.plans.relational import export_layer, import_layer
from tripmart.plans.star import FLIGHTS_FACTS, STAR_TABLES
from tripmart.quality.integrity import check_keys
from tripmart.session import build_session, clear_scratch
from tripmart.sources.database import Database
from tripmart.sources.extracts import write_extract
from tripmart.sources.feeds import (
    FLIGHTS_FEED,
    HOTELS_FEED,
    read_feeds,
    read_flights,
    read_hotels,
    read_user_updates,
    read_users,
)
from tripmart.sources.store import (
    ConflictingLoadError,
    MissingTableError,
    Store,
    generate_load_name,
)
from tripmart.streaming import figures, landing, matching
from tripmart.streaming.runner import read_stream

LAYERS = {"normalized": NORMALIZED_TABLES, "warehouse": STAR_TABLES}
LOAD_OPTIONS = {
    "replace": "supersede the tables of an earlier load",
    "strict_dates": "stop if a feed holds an unreadable date",
    "calendar_covers_stays": "keep stays dated before the first or after the last flight",
    "keep_flightless": "keep trips without a flight in the snapshot",
    "missing_as_empty": "read a feed that has no file as empty",
}
USER_ERRORS = (
    ConflictingLoadError,
    MissingTableError,
    TableExistsError,
    publish.MissingFeedError,
    publish.UnreadableDateError,
)
DELIVERY_TYPES = (
    "tickets",
    "stays",
    "trip-totals",
    "travellers",
    "hold-flights",
    "release-flights",
)
# Each streaming job with the feeds that it takes.
STREAMS = {
    "land-flights": (landing.land_flights, ["flights"]),
    "daily-arrivals": (figures.track_arrivals, ["flights"]),
    "client-spend": (figures.track_client_spend, ["users", "flights", "hotels"]),
    "trip-totals": (figures.track_trips, ["flights", "hotels"]),
    "stay-arrivals": (matching.match_stays, ["flights", "hotels"]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own, and remove the scratch files that it made."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            options.run(spark, options)
        except USER_ERRORS as refusal:
            raise SystemExit(refusal) from None
        finally:
            clear_scratch(spark)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the normalized store and the warehouse from the feeds."""
    choices = {name: getattr(options, name) for name in LOAD_OPTIONS}
    if options.resume:
        run = Load.resume(options.resume, **choices)
    else:
        run = Load(options.load_time or datetime.now(), **choices)
    print(f"If this load stops, run it again with --resume {run.name}")

    normalized, warehouse = _create_layer_stores(spark, options)
    if options.files:
        written = publish.load_files(options.files, normalized, warehouse, run)
    elif options.data:
        written = publish.load_feeds(
            read_feeds(spark, options.data), normalized, warehouse, run
        )
    else:
        written = import_layer(
            _create_database(spark, options), NORMALIZED_TABLES, normalized, run
        )
        written |= publish.load_warehouse(normalized, warehouse, run)
    _print_counts(written)


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring both layers up to date from a delivery of flights and stays, keeping their keys."""
    normalized, warehouse = _create_layer_stores(spark, options)
    feeds = read_flights(spark, options.data), read_hotels(spark, options.data)
    _print_counts(
        apply_delivery(normalized, warehouse, *feeds, options.name, datetime.now())
    )
    _show(get_changed_trips(warehouse, options.name).groupBy("outcome").count())


def dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the five business questions from the warehouse, and store the answers in it."""
    headlines = write_dashboard(Store(spark, options.warehouse), generate_load_name())
    _show(headlines.orderBy(["question", "measure"], ascending=[True, False]))


def answers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the eight complete tables behind the business questions, from the warehouse."""
    target = Store(spark, options.target, database="tripmart_answers")
    _print_counts(
        publish_answers(Store(spark, options.warehouse), target, generate_load_name())
    )


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the warehouse's primary and foreign keys, and fail if any is broken."""
    tables = read_layer(Store(spark, options.warehouse), STAR_TABLES)
    if broken := check_keys(tables).filter("broken_rows > 0").collect():
        raise SystemExit(
            "\n".join("{}.{} ({}): {} rows".format(*key) for key in broken)
        )
    print("All keys hold.")


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the flight facts with their dimensions spelled out, as text files by year."""
    tables = read_layer(Store(spark, options.warehouse), STAR_TABLES)
    write_extract(
        flights_spelled_out(tables[FLIGHTS_FACTS], tables), options.out, "Year_"
    )


def to_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a stored layer into a relational database."""
    store = Store(spark, options.store)
    database = _create_database(spark, options)
    tables = LAYERS[options.layer]
    _print_counts(
        export_layer(store, tables, database, options.resume, options.replace)
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query on a folder of feed tables."""
    run = QUERIES[options.name]
    if options.target:
        if "target" not in inspect.signature(run).parameters:
            raise SystemExit(
                f"{options.name} stores no report; use --out for its result."
            )
        run = partial(run, target=Store(spark, options.target))
    result = run(spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        _show(result)


def deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one delivery of feed tables into stored tables; a repeated delivery changes nothing."""
    store = Store(spark, options.store)
    data = options.data
    name = options.name
    match options.job:
        case "tickets":
            tickets.load_delivery(store, read_flights(spark, data), name)
        case "stays":
            hotels.append_stays(store, read_hotels(spark, data), name)
        case "trip-totals":
            bookings = all_bookings(read_flights(spark, data), read_hotels(spark, data))
            trips.merge_bookings(store, bookings, name)
        case "travellers":
            now = datetime.now().replace(microsecond=0)
            travellers.upsert_travellers(
                store, read_user_updates(spark, data), name, now
            )
        case "hold-flights":
            backfill.load_flights(
                store, read_flights(spark, data), read_users(spark, data), name
            )
        case "release-flights":
            backfill.release_flights(store, read_user_updates(spark, data), name)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the feed tables' folders."""

    def open_feed(name: str) -> DataFrame:
        if name == "users":
            return read_users(spark, options.data)
        feed = FLIGHTS_FEED if name == "flights" else HOTELS_FEED
        folder = f"{options.data}/{feed.name}.parquet"
        return read_stream(spark, folder, feed, options.files_per_batch)

    job, feeds = STREAMS[options.job]
    job(
        *map(open_feed, feeds), Store(spark, options.store), options.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The command line; parsed options carry their command as ``run(spark, options)``."""
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str, **settings) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return sub

    def with_connection(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--properties", type=Path, help="JSON file of JDBC properties")
        sub.add_argument(
            "--connections", type=int, default=8, help="the most to open at a time"
        )
        sub.add_argument(
            "--rows-per-commit", type=int, default=Database.rows_per_commit
        )

    sub = command(load, "normalized", "warehouse")
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files", metavar="FOLDER", help="users.csv, hotels.csv and flights.csv"
    )
    source.add_argument("--data", metavar="FOLDER", help="the feeds as Parquet tables")
    source.add_argument(
        "--url", help="JDBC URL of a database that holds the normalized tables"
    )
    with_connection(sub)
    start = sub.add_mutually_exclusive_group()
    start.add_argument("--load-time", type=datetime.fromisoformat, help="default: now")
    start.add_argument("--resume", metavar="LOAD", help="finish the load of this name")
    for name, effect in LOAD_OPTIONS.items():
        sub.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=effect
        )

    sub = command(update, "data", "normalized", "warehouse")
    sub.add_argument(
        "--name", required=True, help="the name by which a repeat is recognized"
    )

    command(dashboard, "warehouse")
    command(answers, "warehouse", "target")
    command(check, "warehouse")
    command(export, "warehouse", "out")

    sub = command(to_database, "store")
    sub.add_argument("layer", choices=LAYERS)
    filled = sub.add_mutually_exclusive_group()
    filled.add_argument(
        "--resume", action="store_true", help="finish a copy that stopped"
    )
    filled.add_argument(
        "--replace", action="store_true", help="replace an earlier copy"
    )
    sub.add_argument("--url", required=True, help="JDBC URL")
    with_connection(sub)

    listing = "\n".join(
        f"  {name:31} {inspect.getdoc(run)}" for name, run in QUERIES.items()
    )
    sub = command(
        query,
        "data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument(
        "--out", metavar="FOLDER", help="write Parquet here instead of showing rows"
    )
    sub.add_argument(
        "--target", metavar="FOLDER", help="keep the reports that the query stores"
    )

    sub = command(deliver, "data", "store")
    sub.add_argument("job", choices=DELIVERY_TYPES)
    sub.add_argument(
        "--name", required=True, help="the name by which a repeat is recognized"
    )

    sub = command(stream, "data", "store")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    sub.add_argument("--files-per-batch", type=int)
    return parser


def _create_layer_stores(
    spark: SparkSession, options: argparse.Namespace
) -> list[Store]:
    return [
        Store(spark, getattr(options, layer), f"tripmart_{layer}") for layer in LAYERS
    ]


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(
        spark, options.url, properties, options.connections, options.rows_per_commit
    )


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)


def _print_counts(counts: dict[str, int]) -> None:
    for table, rows in counts.items():
        print(f"{table:20}{rows:>16,}")
