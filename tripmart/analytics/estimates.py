"""Dashboard metrics that need only a single scan and a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import parse_feed_date, quarter_label
from tripmart.operators.joins import join_broadcast
from tripmart.plans.bookings import all_bookings
from tripmart.session import materialize


def estimate_distinct_visitors(flights: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct travellers per destination, by quarter and across ``all`` quarters.

    Each HyperLogLog sketch has ``2 ** precision`` registers; the default gives about 1% relative
    error. The overall estimate merges the quarterly sketches, so flights are scanned only once.
    """
    visits = flights.select(
        "destination",
        F.trunc(parse_feed_date(), "quarter").alias("quarter"),
        "user_code",
    )
    label = quarter_label(F.year("quarter"), F.quarter("quarter"))
    return (
        visits.dropna()
        .groupBy("destination", "quarter")
        .agg(F.hll_sketch_agg("user_code", precision).alias("sketch"))
        .withColumn("period", F.explode(F.array(label, F.lit("all"))))
        .groupBy("destination", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers"))
    )


def estimate_trip_cost_quantiles(
    flights: DataFrame,
    hotels: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of total trip cost by trip start year.

    Each estimate is an actual trip cost, with a relative rank error of at most ``1 / accuracy``
    within its year. The sketch stores doubles, and distinct large costs can round to the same
    double, so it only identifies a narrow band. The result is selected from the decimals in it.
    """
    trip_costs = materialize(
        all_bookings(flights, hotels)
        .dropna(subset=["travel_code", "day"])
        .groupBy("travel_code")
        .agg(F.year(F.min("day")).alias("start_year"), total("amount").alias("cost"))
        .selectExpr("start_year", "cost", "double(cost) AS rounded")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    # One row per year and percentile.
    bands = (
        trip_costs.groupBy("start_year")
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("rounded", probabilities, accuracy).alias("band"),
        )
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .selectExpr("start_year", "trips", "inline(arrays_zip(percentile_no, band))")
    )
    group_keys = ["start_year", "percentile_no", "trips"]
    rank = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy(F.asc_nulls_first("cost"))
    )
    candidate_cost = F.expr("if(100 * rank >= percentile_no * trips, cost, NULL)")
    return (
        join_broadcast(trip_costs, bands, ["start_year"])
        .filter("rounded <= band")
        .groupBy(*group_keys, F.expr("if(rounded = band, cost, NULL) AS cost"))
        .count()
        .withColumn("rank", rank)
        .groupBy(*group_keys)
        .agg(F.coalesce(F.min(candidate_cost), F.max("cost")).alias("trip_cost"))
    )


def find_frequent_routes(flights: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return the directed routes that account for at least ``1 / share_denominator`` of flights.

    There are far fewer routes than flights, so partial aggregation before the shuffle costs no
    more than a heavy-hitter sketch and gives exact counts.
    """
    route_counts = materialize(
        flights.filter("origin IS NOT NULL AND destination IS NOT NULL")
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("flights"))
    )
    return route_counts.filter(
        F.col("flights") * share_denominator
        >= route_counts.select(F.sum("flights")).scalar()
    )
