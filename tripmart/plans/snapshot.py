"""Build the trip snapshot: one row per trip with its owner, start and end dates and seven measures.

A trip ends on its last departure or check-in; the check-out date is ignored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import sum_counts, total
from tripmart.functions.dates import date_key
from tripmart.operators.joins import lookup, lookup_all
from tripmart.plans import star
from tripmart.plans.bookings import aggregate_by_trip
from tripmart.plans.dimensions import with_load_time
from tripmart.plans.layers import Tables


def snapshot_from_facts(
    flights: DataFrame,
    stays: DataFrame,
    load_time: datetime,
    keep_flightless: bool = False,
) -> DataFrame:
    """Build Travels_snap from the two fact tables, unioned so that only one shuffle is needed."""
    flight_events = flights.selectExpr(
        "travel_id AS travel_code",
        "Users_SK",
        "true AS is_flight",
        "departure_date AS day_key",
        "price AS amount",
        "time_ AS flight_hours",
        "distance AS distance_km",
    )
    stay_events = stays.selectExpr(
        "travels_id AS travel_code",
        "Users_SK",
        "false AS is_flight",
        "check_in AS day_key",
        "total AS amount",
        "days_ AS stay_days",
    )
    events = flight_events.unionByName(stay_events, allowMissingColumns=True)
    trips = events.groupBy("travel_code", "Users_SK").agg(
        *_measure_aggregates(counted=F.lit(True))
    )
    return _build_snapshot(trips, load_time, keep_flightless)


def aggregate_trip_measures(bookings: DataFrame) -> DataFrame:
    """Compute the snapshot measures and ``owner_code`` per trip from bookings with ``defect``.

    This lets reports skip generating fact ids and keys. Trips without a valid booking are
    dropped; trips whose owner is not a known traveller are not filtered out at this stage.
    """
    with_date_key = bookings.withColumn("day_key", date_key("day"))
    trips = aggregate_by_trip(
        with_date_key, *_measure_aggregates(counted=F.isnull("defect"))
    )
    return trips.dropna(subset=["owner_code", "Start_Date_key"])


def snapshot_from_bookings(
    bookings: DataFrame,
    users_dim: DataFrame,
    load_time: datetime,
    keep_flightless: bool = False,
) -> DataFrame:
    """Build Travels_snap from bookings with ``defect``, without building the fact tables."""
    user_keys = users_dim.selectExpr("id AS owner_code", "Users_SK")
    # Owners that are hot keys in the trips are also hot in the bookings, which are cheaper to sample.
    booking_users = bookings.selectExpr("user_code AS owner_code")
    trips = lookup_all(
        aggregate_trip_measures(bookings), {"owner_code": user_keys}, like=booking_users
    )
    return _build_snapshot(trips.drop("owner_code"), load_time, keep_flightless)


def snapshot_by_traveller_code(tables: Tables) -> DataFrame:
    """Return the stored snapshot with ``user_code``, for systems without the surrogate keys."""
    user_codes = tables[star.USERS_DIM].selectExpr("Users_SK", "id AS user_code")
    trips = tables[star.TRAVELS_SNAP].drop("Timestamp")
    output_cols = [
        "user_code" if name == "Users_SK" else name for name in trips.columns
    ]
    return lookup(trips, user_codes, ["Users_SK"]).select(*output_cols)


def _measure_aggregates(counted: Column) -> list[Column]:
    flight_filter = counted & F.col("is_flight")
    stay_filter = counted & ~F.col("is_flight")
    day_key = F.when(counted, F.col("day_key"))
    return [
        F.min(day_key).alias("Start_Date_key"),
        F.max(day_key).alias("End_Date_key"),
        F.count_if(stay_filter).alias("Hotels_count"),
        sum_counts("stay_days", stay_filter).alias("Hotels_days"),
        total("amount", stay_filter).alias("Hotels_cost"),
        total("amount", flight_filter).alias("Flights_cost"),
        total("flight_hours", flight_filter).alias("Flights_time"),
        total("distance_km", flight_filter).alias("Flights_distance"),
        F.count_if(flight_filter).alias("Flights_count"),
    ]


def _build_snapshot(
    trips: DataFrame, load_time: datetime, keep_flightless: bool
) -> DataFrame:
    if not keep_flightless:
        trips = trips.filter("Flights_count > 0")
    trips = trips.withColumnRenamed("travel_code", "Travels_ID")
    return with_load_time(star.TRAVELS_SNAP, trips, load_time)
