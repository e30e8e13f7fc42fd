"""Graph analytics on the routes the agency has sold. Only building the edge list scans all flights."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE
from tripmart.operators.graphs import page_rank, shortest_paths


def connections(flights: DataFrame) -> DataFrame:
    """Find the cheapest path between each pair of airports, weighting routes by their lowest fare.

    ``legs`` is the minimum hop count at that total fare; ``fewest_legs`` is the minimum at any fare.
    """
    edges = _group_by_route(flights.filter("price > 0")).agg(
        F.min("price").cast(TOTAL_TYPE).alias("cost")
    )
    return shortest_paths(edges).toDF(
        "origin", "destination", "total_fare", "legs", "fewest_legs"
    )


def compute_hub_scores(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank ``score``, weighting routes by flight count."""
    edges = _group_by_route(flights).agg(F.count("*").alias("weight"))
    return page_rank(edges).withColumnRenamed("node", "airport")


def _group_by_route(flights: DataFrame) -> GroupedData:
    return flights.filter("origin != destination").groupBy(
        F.col("origin").alias("src"), F.col("destination").alias("dst")
    )
