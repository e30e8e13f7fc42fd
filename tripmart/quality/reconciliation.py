"""Reconcile the rows that the warehouse drops and the spend it reassigns to another traveller."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE, total
from tripmart.plans.bookings import (
    all_bookings,
    flight_date_range,
    aggregate_by_trip,
    trip_owner,
    with_defect,
)
from tripmart.sources.feeds import Feeds


def reconcile(feeds: Feeds) -> DataFrame:
    """Return the row count and amount per feed and load outcome; these sum to the feed's totals.

    The ``outcome`` is the first match among ``no_trip``, ``unknown_owner``, ``no_hotel``,
    ``no_date``, ``outside_calendar``, ``facts_only`` (a stay whose trip has no dated flight, so
    the snapshot omits it) and ``in_snapshot``.
    """
    bookings = with_defect(
        all_bookings(feeds.flights, feeds.hotels), flight_date_range(feeds.flights)
    )
    feed_name = F.when(F.col("is_flight"), "flights").otherwise("hotels")
    bookings = bookings.withColumns({"feed": feed_name, "row_count": F.lit(1)})
    aggs = F.sum("row_count").alias("row_count"), total("amount").alias("amount")

    has_valid_flight = F.expr("bool_or(feed = 'flights' AND defect IS NULL)").over(
        Window.partitionBy("travel_code")
    )
    outcome = F.coalesce(
        "defect", F.when(has_valid_flight, "in_snapshot").otherwise("facts_only")
    )
    trip_df = (
        aggregate_by_trip(bookings, *aggs, by=["feed", "defect"])
        .withColumn("outcome", outcome)
        .groupBy("owner_code", "feed", "outcome")
        .agg(*aggs)
        .join(feeds.users, F.col("owner_code") == F.col("user_code"), "left")
        .withColumn(
            "outcome", F.expr("if(user_code IS NULL, 'unknown_owner', outcome)")
        )
    )
    no_trip_df = bookings.filter("travel_code IS NULL").selectExpr(
        "feed", "'no_trip' AS outcome", "row_count", "amount"
    )
    return (
        trip_df.select(*no_trip_df.columns)
        .unionByName(no_trip_df)
        .groupBy("feed", "outcome")
        .agg(*aggs)
    )


def find_owner_conflicts(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return trips with multiple travellers, and the rows and amount reassigned to the owner."""
    traveller_totals = (
        all_bookings(flights, hotels)
        .filter("travel_code IS NOT NULL")
        .groupBy("travel_code", "user_code")
        .agg(
            F.bool_or("is_flight").alias("is_flight"),
            F.count("*").alias("rows"),
            total("amount").alias("amount"),
        )
    )

    def sum_reassigned(measure: str) -> Column:
        # Total for non-null travellers minus the owner's share, using the rule in trip_owner().
        flight_user_code = F.when(F.col("is_flight"), F.col("user_code"))
        owner_share = F.when(
            F.bool_or("is_flight"), F.min_by(measure, flight_user_code)
        ).otherwise(F.min_by(measure, "user_code"))
        return total(measure, F.isnotnull("user_code")) - F.coalesce(
            owner_share, F.lit(0)
        )

    return (
        traveller_totals.groupBy("travel_code")
        .agg(
            trip_owner(),
            F.count("user_code").alias("claimants"),
            sum_reassigned("rows").cast("bigint").alias("moved_rows"),
            sum_reassigned("amount").cast(TOTAL_TYPE).alias("moved_amount"),
        )
        .filter("claimants > 1")
    )
