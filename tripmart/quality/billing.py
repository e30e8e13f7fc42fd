"""Billing audits: duplicate tickets, incorrect totals and stays with no matching flight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE, sum_counts
from tripmart.functions.dates import parse_feed_date
from tripmart.operators.joins import join_spread
from tripmart.operators.skew import apply_by_key
from tripmart.session import materialize
from tripmart.sources.feeds import TICKET_SCHEMA


def repeated_tickets(flights: DataFrame) -> DataFrame:
    """Return duplicate tickets with the excess amount that billing every copy would add.

    Rows are duplicates if they match on every column except ``received_at``.
    """
    return apply_by_key(flights, list(TICKET_SCHEMA), _count_duplicates)


def _count_duplicates(flights: DataFrame) -> DataFrame:
    return (
        flights.groupBy(*TICKET_SCHEMA)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter("copies > 1")
        .withColumn(
            "excess_amount",
            F.expr("coalesce(price, 0) * (copies - 1)").cast(TOTAL_TYPE),
        )
    )


def find_misbilled_hotels(hotels: DataFrame) -> DataFrame:
    """Return hotels with a stay whose total differs from nights times the nightly price."""
    difference = F.col("difference")
    return (
        hotels.selectExpr(
            "hotel_name", "place", "total - stay_days * price AS difference"
        )
        .dropna()
        .groupBy("hotel_name", "place")
        .agg(
            F.count("*").alias("checked_stays"),
            F.count_if(difference != 0).alias("wrong_stays"),
            sum_counts(difference, difference > 0).alias("overbilled"),
            sum_counts(-difference, difference < 0).alias("underbilled"),
        )
        .filter("wrong_stays > 0")
    )


def find_unmatched_stays(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return stays whose trip has no flight to that place dated on or before check-in.

    The ``reason`` is ``no_flights``, ``no_arrival`` (none to that place) or ``arrives_later``.
    Only a trip's first arrival at each place is used, so repeated flights cannot fan out the join.
    """
    stays = hotels.select(
        "travel_code",
        "hotel_name",
        "place",
        parse_feed_date().alias("check_in"),
        "total",
    ).dropna(subset=["travel_code", "place", "check_in"])
    arrivals = materialize(
        flights.groupBy("travel_code", F.col("destination").alias("place"))
        .agg(F.min(parse_feed_date()).alias("arrival"))
        .filter("travel_code IS NOT NULL AND arrival IS NOT NULL")
    )
    unmatched = materialize(
        join_spread(
            stays,
            arrivals.filter("place IS NOT NULL"),
            ["travel_code", "place"],
            "left",
        ).filter("arrival IS NULL OR arrival > check_in")
    )
    trips_with_flights = arrivals.selectExpr("travel_code", "true AS flown").distinct()
    reason = """CASE
        WHEN flown IS NULL THEN 'no_flights'
        WHEN arrival IS NULL THEN 'no_arrival'
        ELSE 'arrives_later'
    END AS reason"""
    return join_spread(
        unmatched, trips_with_flights, ["travel_code"], "left"
    ).selectExpr(*stays.columns, reason)
