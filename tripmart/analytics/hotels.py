"""Hotel reports: room occupancy and flight-to-hotel attach rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import parse_feed_date, year_month
from tripmart.plans.bookings import all_bookings

HOTEL_KEYS = ["hotel_name", "place"]
MAX_STAY_DAYS = 365


def compute_monthly_occupancy(hotels: DataFrame) -> DataFrame:
    """Compute room nights, revenue at the nightly rate and the peak night per hotel and month.

    Stays shorter than one night or longer than a year are excluded as invalid. Each stay emits
    +1 room at check-in and -1 at check-out, so a running sum per hotel gives the occupancy
    without exploding every stay into one row per night.
    """
    daily_deltas = (
        hotels.withColumn("check_in", parse_feed_date())
        .filter(F.col("stay_days").between(1, MAX_STAY_DAYS))
        .dropna(subset=[*HOTEL_KEYS, "check_in"])
        .selectExpr(
            *HOTEL_KEYS,
            "stack(2, check_in, 1, price, check_in + stay_days, -1, -price) AS (day, rooms, rate)",
        )
        .groupBy(*HOTEL_KEYS, "day")
        .agg(F.sum("rooms").alias("rooms"), total("rate").alias("rate"))
    )
    hotel_window = Window.partitionBy(*HOTEL_KEYS).orderBy("day")
    nightly_occupancy = (
        daily_deltas.withColumns(
            {
                "rooms": F.sum("rooms").over(hotel_window),
                "rate": F.sum("rate").over(hotel_window),
                "next_change": F.lead("day").over(hotel_window),
            }
        )
        .filter("rooms > 0")
        .withColumn("night", F.explode(F.sequence("day", F.date_sub("next_change", 1))))
    )
    return nightly_occupancy.groupBy(
        *HOTEL_KEYS, year_month("night").alias("yearmo")
    ).agg(
        F.sum("rooms").alias("room_nights"),
        total("rate").alias("revenue"),
        F.max("rooms").alias("peak_rooms"),
        F.min_by("night", F.struct(-F.col("rooms"), "night")).alias("peak_night"),
    )


def compute_attach_rate(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count the trips flying to each destination and compute the share that book a hotel there."""
    return (
        all_bookings(flights, hotels)
        .filter("travel_code IS NOT NULL AND place IS NOT NULL")
        .groupBy("travel_code", F.col("place").alias("destination"))
        .agg(
            F.expr("bool_or(is_flight) AS flew"),
            F.expr("bool_or(NOT is_flight) AS stayed"),
        )
        .filter("flew")
        .groupBy("destination")
        .agg(
            F.count("*").alias("trips"), F.count_if("stayed").alias("trips_with_hotel")
        )
        .withColumn("attach_rate", F.col("trips_with_hotel") / F.col("trips"))
    )
