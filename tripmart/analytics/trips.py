"""Trip analytics: route classification and overnight destinations.

Tickets have no time of day, so the order of legs within a day is unknown. These reports use
each airport's *balance* instead (departures minus arrivals), which is order-independent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_feed_date
from tripmart.operators.skew import apply_by_key


def classify_trips(flights: DataFrame) -> DataFrame:
    """Classify trips as ``round`` (all balances 0), ``one_way`` (one start, one end) or ``broken``."""
    return apply_by_key(
        _select_legs(flights), ["travel_code"], _classify_trips_from_legs
    )


def _classify_trips_from_legs(legs: DataFrame) -> DataFrame:
    balance = F.col("balance")
    is_one_way = F.sum(F.abs(balance)) == 2
    shape = (
        F.when(F.max(balance) == 0, "round")
        .when(is_one_way, "one_way")
        .otherwise("broken")
    )
    return (
        _explode_leg_endpoints(legs)
        .groupBy("travel_code", "airport")
        .agg(F.expr("count_if(move = 1) AS departures"), F.sum("move").alias("balance"))
        .groupBy("travel_code")
        .agg(
            F.sum("departures").alias("legs"),
            F.count("*").alias("airports"),
            shape.alias("shape"),
            F.when(is_one_way, F.max_by("airport", balance)).alias("start_airport"),
            F.when(is_one_way, F.min_by("airport", balance)).alias("end_airport"),
        )
    )


def count_overnight_visits(flights: DataFrame) -> DataFrame:
    """Count visits, trips and nights per airport, excluding connections and the return home.

    A visit starts on a day when a trip has more arrivals at an airport than departures from it,
    and ends on the trip's next flight date.
    """
    return (
        apply_by_key(_select_legs(flights), ["travel_code"], _count_visits_per_trip)
        .groupBy("airport")
        .agg(
            F.sum("visits").alias("visits"),
            F.count("*").alias("trips"),
            F.sum("nights").alias("nights"),
        )
    )


def _count_visits_per_trip(legs: DataFrame) -> DataFrame:
    # Window over distinct days, so even the largest trip has at most one row per calendar day.
    next_flight_date = F.lead("day").over(
        Window.partitionBy("travel_code").orderBy("day")
    )
    return (
        _explode_leg_endpoints(legs)
        .groupBy("travel_code", "day", "airport")
        .agg(F.sum("move").alias("balance"))
        .groupBy("travel_code", "day")
        .agg(F.expr("collect_list(if(balance < 0, airport, NULL)) AS reached"))
        .withColumn("nights", F.datediff(next_flight_date, "day"))
        .filter("nights IS NOT NULL")
        .withColumn("airport", F.explode("reached"))
        .groupBy("travel_code", "airport")
        .agg(F.count("*").alias("visits"), F.sum("nights").alias("nights"))
    )


def _select_legs(flights: DataFrame) -> DataFrame:
    day = parse_feed_date().alias("day")
    return flights.select("travel_code", day, "origin", "destination").dropna()


def _explode_leg_endpoints(legs: DataFrame) -> DataFrame:
    """Unpivot each distinct leg into an origin row (``move`` = 1) and a destination row (-1)."""
    endpoints_expr = "stack(2, origin, 1, destination, -1) AS (airport, move)"
    return legs.distinct().selectExpr("travel_code", "day", endpoints_expr)
