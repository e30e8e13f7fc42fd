"""Schemas and readers for the agency's raw feeds, stored as ``<data_dir>/<table>.parquet``."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.amounts import AMOUNT_TYPE
from tripmart.functions.dates import timestamp_ntz_literal
from tripmart.sources.tables import Table

TRAVELLER_SCHEMA = {
    "user_code": "bigint",
    "company": "string",
    "user_name": "string",
    "gender": "string",
    "age": "int",
}
TICKET_SCHEMA = {
    "travel_code": "bigint",
    "user_code": "bigint",
    "origin": "string",
    "destination": "string",
    "flight_type": "string",
    "price": AMOUNT_TYPE,
    "flight_hours": AMOUNT_TYPE,
    "distance_km": AMOUNT_TYPE,
    "agency": "string",
    "date_text": "string",
}
STAY_SCHEMA = {
    "travel_code": "bigint",
    "user_code": "bigint",
    "hotel_name": "string",
    "place": "string",
    "stay_days": "int",
    "price": AMOUNT_TYPE,
    "total": AMOUNT_TYPE,
    "date_text": "string",
}

USERS_FEED = Table("users_feed", TRAVELLER_SCHEMA)
FLIGHTS_FEED = Table("flights_feed", {**TICKET_SCHEMA, "received_at": "timestamp_ntz"})
HOTELS_FEED = Table("hotels_feed", {**STAY_SCHEMA, "received_at": "timestamp_ntz"})
USER_UPDATES = Table(
    "user_updates",
    {"update_id": "bigint", **TRAVELLER_SCHEMA, "changed_at": "timestamp_ntz"},
)
FEED_LINES = Table(
    "feed_lines",
    {
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)

# Default start date of the last batch for queries that split a feed into batches.
CUTOFF = date(2024, 1, 1)


class Feeds(NamedTuple):
    """The three feeds that the warehouse is built from."""

    users: DataFrame
    flights: DataFrame
    hotels: DataFrame


def read_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a feed with its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users feed, one row per traveller; ``user_code`` is unique and never null."""
    return read_feed(spark, data_dir, USERS_FEED)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flights feed, one row per single-leg ticket; it may contain duplicates."""
    return read_feed(spark, data_dir, FLIGHTS_FEED)


def read_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hotels feed, one row per stay; ``price`` is per night and ``total`` per stay."""
    return read_feed(spark, data_dir, HOTELS_FEED)


def read_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full-record traveller updates sent after the users feed was extracted."""
    return read_feed(spark, data_dir, USER_UPDATES)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw feed files, one row per line of text."""
    return read_feed(spark, data_dir, FEED_LINES)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the users, flights and hotels feeds."""
    return Feeds(
        read_users(spark, data_dir),
        read_flights(spark, data_dir),
        read_hotels(spark, data_dir),
    )


def split_by_received_at(df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split a feed into batches by ``received_at``, starting a new batch at each cutoff."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]


def split_feeds(feeds: Feeds, cutoff: date) -> list[Feeds]:
    """Split bookings into two batches at a ``received_at`` cutoff; both include all travellers."""
    batches = zip(
        split_by_received_at(feeds.flights, cutoff),
        split_by_received_at(feeds.hotels, cutoff),
    )
    return [Feeds(feeds.users, flights, hotels) for flights, hotels in batches]
