"""A common schema for flights and stays, with the trip ownership and booking validation rules.

A *booking* is a row of the flight feed or of the hotel feed. A *trip* is all bookings with one
``travel_code``. Unioning the feeds lets a single aggregation replace a join between two large
tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.amounts import AMOUNT_TYPE
from tripmart.functions.dates import (
    get_date_range,
    parse_feed_date,
    date_range_as_scalar,
)
from tripmart.operators.skew import apply_by_key


def flight_bookings(flights: DataFrame) -> DataFrame:
    """Map flights to bookings: ``amount`` is the fare and ``place`` the destination."""
    return flights.withColumn("day", parse_feed_date()).selectExpr(
        "travel_code",
        "user_code",
        "true AS is_flight",
        "day",
        "price AS amount",
        "destination AS place",
        "CAST(NULL AS string) AS hotel_name",
        "CAST(NULL AS int) AS stay_days",
        "flight_hours",
        "distance_km",
    )


def stay_bookings(hotels: DataFrame) -> DataFrame:
    """Map stays to bookings: ``amount`` is the billed total and ``day`` the check-in date."""
    return hotels.withColumn("day", parse_feed_date()).selectExpr(
        "travel_code",
        "user_code",
        "false AS is_flight",
        "day",
        "total AS amount",
        "place",
        "hotel_name",
        "stay_days",
        f"CAST(NULL AS {AMOUNT_TYPE}) AS flight_hours",
        f"CAST(NULL AS {AMOUNT_TYPE}) AS distance_km",
    )


def all_bookings(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Union both feeds as bookings. ``day`` is null where the date text is invalid."""
    return flight_bookings(flights).unionByName(stay_bookings(hotels))


def flight_date_range(flights: DataFrame) -> DataFrame:
    """Return the first and last valid flight dates, which bound the warehouse calendar."""
    return get_date_range(flight_bookings(flights), "day")


def trip_owner(over: WindowSpec | None = None) -> Column:
    """Return an aggregate expression that resolves a trip's owner as ``owner_code``.

    A trip's rows may have conflicting user codes. The owner is the minimum code on its flights,
    even if that is null; stays are used only when the trip has no flights.
    """
    has_flight, min_flight_user_code, min_user_code = (
        aggregate.over(over) if over else aggregate
        for aggregate in (
            F.bool_or("is_flight"),
            F.min(F.when(F.col("is_flight"), F.col("user_code"))),
            F.min("user_code"),
        )
    )
    return (
        F.when(has_flight, min_flight_user_code)
        .otherwise(min_user_code)
        .alias("owner_code")
    )


def with_defect(bookings: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``defect``: why a booking is excluded from the facts regardless of owner, or null.

    ``calendar`` is the result of :func:`flight_date_range`. If omitted, the range check is skipped.
    """
    is_stay = ~F.col("is_flight")
    defect = F.when(
        is_stay & F.expr("hotel_name IS NULL OR place IS NULL"), "no_hotel"
    ).when(F.isnull("day"), "no_date")
    if calendar is not None:
        bounds = date_range_as_scalar(calendar)
        # If no flight has a valid date, the bounds are null and every date is out of range.
        in_range = (
            F.col("day").between(bounds.first_date, bounds.last_date).eqNullSafe(True)
        )
        defect = defect.when(is_stay & ~in_range, "outside_calendar")
    return bookings.withColumn("defect", defect)


def aggregate_by_trip(
    bookings: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate bookings per trip, or per trip and ``by``, and add the trip's ``owner_code``.

    The owner depends on all of a trip's rows, so filter after this step, not before. ``by`` must
    name low-cardinality columns, such as month, place or hotel: the window processes one row
    per group, regardless of how many bookings the trip has.
    """
    trip_bookings = bookings.dropna(subset="travel_code")
    if not by:
        return trip_bookings.groupBy("travel_code").agg(trip_owner(), *measures)

    def aggregate_with_owner(df: DataFrame) -> DataFrame:
        # Reapplying the ownership rule to the per-group owners gives the trip-level owner.
        aggregated = df.groupBy("travel_code", *by).agg(
            F.bool_or("is_flight").alias("is_flight"),
            trip_owner().alias("user_code"),
            *measures,
        )
        owner = trip_owner(over=Window.partitionBy("travel_code"))
        return aggregated.select("*", owner).drop("is_flight", "user_code")

    return apply_by_key(trip_bookings, ["travel_code"], aggregate_with_owner)


def join_owners(df: DataFrame, users: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to ``users`` on ``owner_code`` to add ``attributes``, dropping unknown owners.

    Aggregate ``df`` by owner first so that pooled accounts do not skew the join.
    """
    return df.join(
        users.selectExpr("user_code AS owner_code", *attributes), "owner_code"
    )
