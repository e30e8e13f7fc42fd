"""Build the normalized store: five tables that hold the feed data without redundancy.

No feed rows are dropped and no values are cleaned here. Ids depend only on row content, so the
same feeds produce the same ids regardless of row order.
"""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import AMOUNT_TYPE
from tripmart.functions.dates import parse_feed_date
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import assign_ids, number_rows
from tripmart.operators.shuffles import text_columns
from tripmart.plans.bookings import aggregate_by_trip
from tripmart.sources.tables import Table

USERS = Table(
    "USERS",
    {
        "id": "bigint",
        "name_": "string",
        "company": "string",
        "age": "int",
        "gender": "string",
    },
    key="id",
)
HOTELS = Table(
    "HOTELS", {"id": "bigint", "name_": "string", "place": "string"}, key="id"
)
TRAVELS = Table("TRAVELS", {"id": "bigint", "user_id": "bigint"}, key="id")
FLIGHTS = Table(
    "FLIGHTS",
    {
        "id": "bigint",
        "travel_id": "bigint",
        "origin": "string",
        "destination": "string",
        "flight_type": "string",
        "agency": "string",
        "departure_date": "date",
        "price": AMOUNT_TYPE,
        "time_": AMOUNT_TYPE,
        "distance": AMOUNT_TYPE,
    },
    key="id",
)
HOTELS_STAYS = Table(
    "HOTELS_STAYS",
    {
        "id": "bigint",
        "hotel_id": "bigint",
        "travel_id": "bigint",
        "check_in": "date",
        "days_": "int",
        "price": AMOUNT_TYPE,
        "total": AMOUNT_TYPE,
    },
    key="id",
)
NORMALIZED_TABLES = (USERS, HOTELS, TRAVELS, FLIGHTS, HOTELS_STAYS)

INVALID_DATES = Table(
    "unreadable_dates",
    {
        "feed": "string",
        "travel_code": "bigint",
        "user_code": "bigint",
        "date_text": "string",
        "amount": AMOUNT_TYPE,
        "received_at": "timestamp_ntz",
        "record": "string",
    },
)


def build_users_table(users: DataFrame) -> DataFrame:
    """Build USERS by mapping the traveller feed to the normalized column names."""
    return users.selectExpr(
        "user_code AS id", "user_name AS name_", "company", "age", "gender"
    )


def get_distinct_hotels(hotels: DataFrame) -> DataFrame:
    """Return the feed's distinct hotels. Chains reuse names, so the key is name and place."""
    return hotels.selectExpr("hotel_name AS name_", "place").dropna().distinct()


def build_hotels_table(distinct_hotels: DataFrame, first_id: int = 1) -> DataFrame:
    """Build HOTELS from :func:`get_distinct_hotels`, assigning ids by name and then place."""
    return HOTELS.conform(
        number_rows(distinct_hotels, ["name_", "place"], "id", first_id)
    )


def build_travels_table(bookings: DataFrame) -> DataFrame:
    """Build TRAVELS: one row per trip with its owner, who may be missing from USERS."""
    return aggregate_by_trip(bookings).selectExpr(
        "travel_code AS id", "owner_code AS user_id"
    )


def prepare_flight_rows(flights: DataFrame) -> DataFrame:
    """Select the FLIGHTS columns except ``id``. The traveller is referenced through the trip."""
    return flights.withColumn("departure_date", parse_feed_date()).selectExpr(
        "travel_code AS travel_id",
        "departure_date",
        "origin",
        "destination",
        "flight_type",
        "agency",
        "price",
        "flight_hours AS time_",
        "distance_km AS distance",
    )


def build_flights_table(flights: DataFrame, first_id: int = 1) -> DataFrame:
    """Build FLIGHTS: one row per feed row, with invalid dates set to null."""
    return FLIGHTS.conform(_with_ids(prepare_flight_rows(flights), first_id))


def build_stays_table(
    hotels: DataFrame, hotel_lookup: DataFrame, first_id: int = 1
) -> DataFrame:
    """Build HOTELS_STAYS: one row per feed row, with the hotel id from ``hotel_lookup`` or null."""
    hotel_ids = hotel_lookup.selectExpr(
        "name_ AS hotel_name", "place", "id AS hotel_id"
    )
    stays = (
        lookup(hotels, hotel_ids, ["hotel_name", "place"], "left")
        .withColumn("check_in", parse_feed_date())
        .selectExpr(
            "travel_code AS travel_id",
            "check_in",
            "hotel_id",
            "stay_days AS days_",
            "price",
            "total",
        )
    )
    return HOTELS_STAYS.conform(_with_ids(stays, first_id))


def unreadable_dates(**feeds: DataFrame) -> DataFrame:
    """Return the rows of ``flights`` or ``hotels`` whose date text is non-null but unparseable.

    ``amount`` is the fare or the stay's total, and ``record`` is the full row as JSON.
    ``received_at`` is null for rows read from text files.
    """

    def select_invalid_rows(feed: str, df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull("date_text") & parse_feed_date().isNull()).select(
            F.lit(feed).alias("feed"),
            "travel_code",
            "user_code",
            "date_text",
            F.col({"flights": "price", "hotels": "total"}[feed]).alias("amount"),
            (
                "received_at"
                if "received_at" in df.columns
                else F.lit(None).alias("received_at")
            ),
            F.to_json(F.struct(*df.columns)).alias("record"),
        )

    return INVALID_DATES.conform(
        reduce(DataFrame.unionByName, starmap(select_invalid_rows, feeds.items()))
    )


def _with_ids(df: DataFrame, first_id: int = 1) -> DataFrame:
    # A trip's rows get adjacent ids. Null trip ids are common, so salt them by price to avoid skew.
    null_key_salt = F.when(F.isnull("travel_id"), F.col("price"))
    return assign_ids(
        df, ["travel_id", null_key_salt], "id", first_id, text_columns(df)
    )
