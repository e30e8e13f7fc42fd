"""Entry points that build a table of either layer, or run a full load, from a feed directory.

Unless a target is given, output is written to new directories under ``spark.checkpoint.dir``. To
load your own stores, use :mod:`tripmart.plans.publish`.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import dimensions, events, normalize, star
from tripmart.plans.bookings import (
    all_bookings,
    flight_bookings,
    flight_date_range,
    with_defect,
)
from tripmart.plans.snapshot import snapshot_from_bookings
from tripmart.session import materialize, run_concurrently, scratch_path
from tripmart.sources.extracts import read_extract, write_extract
from tripmart.sources.feeds import (
    CUTOFF,
    read_feeds,
    read_flights,
    read_hotels,
    read_users,
    split_feeds,
)
from tripmart.sources.store import Store, generate_load_name
from tripmart.sources.tables import Table

# A fixed default keeps the output deterministic for the same feeds.
LOAD_TIME = datetime(2025, 3, 1)


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the USERS table."""
    return normalize.build_users_table(read_users(spark, data_dir))


def normalize_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HOTELS table."""
    return normalize.build_hotels_table(
        normalize.get_distinct_hotels(read_hotels(spark, data_dir))
    )


def normalize_travels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TRAVELS table of trips and their owners."""
    bookings = all_bookings(read_flights(spark, data_dir), read_hotels(spark, data_dir))
    return normalize.build_travels_table(bookings)


def normalize_flights(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Build the FLIGHTS table and write an invalid date report to the target store."""
    flights = read_flights(spark, data_dir)
    table, _ = run_concurrently(
        spark,
        lambda: normalize.build_flights_table(flights),
        lambda: _report_invalid_dates(spark, target, flights=flights),
    )
    return table


def normalize_stays(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Build the HOTELS_STAYS table and write an invalid date report to the target store."""
    hotels = read_hotels(spark, data_dir)
    table, _ = run_concurrently(
        spark,
        lambda: normalize.build_stays_table(hotels, normalize_hotels(spark, data_dir)),
        lambda: _report_invalid_dates(spark, target, hotels=hotels),
    )
    return table


def unreadable_dates(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write the flights and stays with unparseable dates to the target store and return them."""
    _, flights, hotels = read_feeds(spark, data_dir)
    return _report_invalid_dates(spark, target, flights=flights, hotels=hotels).drop(
        "record"
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of the flight and hotel feeds."""
    return events.feed_date_ranges(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departures and check-ins, numbered in date order."""
    return events.build_event_sequence(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def time_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the time dimension from the first to the last flight date."""
    return dimensions.build_time_dimension(
        flight_date_range(read_flights(spark, data_dir)), load_time
    )


def hotels_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the hotel dimension."""
    return dimensions.build_hotels_dimension(
        normalize_hotels(spark, data_dir), load_time
    )


def users_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the traveller dimension."""
    return dimensions.build_users_dimension(normalize_users(spark, data_dir), load_time)


def airports_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the airport dimension."""
    flights = read_flights(spark, data_dir)
    return dimensions.value_dimension(star.AIRPORTS_DIM, flights, load_time)


def flight_type_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the fare class dimension."""
    flights = read_flights(spark, data_dir)
    return dimensions.value_dimension(star.FLIGHT_TYPE_DIM, flights, load_time)


def agency_dim(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the airline dimension."""
    flights = read_flights(spark, data_dir)
    return dimensions.value_dimension(star.AGENCY_DIM, flights, load_time)


def travels_snap(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the snapshot of trips with at least one flight."""
    _, flights, hotels = read_feeds(spark, data_dir)
    bookings = with_defect(all_bookings(flights, hotels), flight_date_range(flights))
    return snapshot_from_bookings(bookings, users_dim(spark, data_dir), load_time)


def travels_snap_all_trips(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the snapshot with out-of-calendar stays and hotel-only trips, to cover all spend."""
    _, flights, hotels = read_feeds(spark, data_dir)
    bookings = with_defect(all_bookings(flights, hotels))
    travellers = users_dim(spark, data_dir)
    return snapshot_from_bookings(bookings, travellers, load_time, keep_flightless=True)


def _report_invalid_dates(
    spark: SparkSession, target: Store | None, **feeds: DataFrame
) -> DataFrame:
    target = target or Store.scratch(spark, "reports")
    load_name = generate_load_name()
    target.write(
        normalize.INVALID_DATES, normalize.unreadable_dates(**feeds), load_name
    )
    return target.read(normalize.INVALID_DATES, load_name)
