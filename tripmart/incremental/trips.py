"""Maintain running totals per trip incrementally from new flights and stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE, sum_counts, total
from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.joins import lookup
from tripmart.plans.bookings import trip_owner
from tripmart.session import materialize
from tripmart.sources.store import CHANGES_SUFFIX, Store
from tripmart.sources.tables import Table

TRIP_TOTALS = Table(
    "trip_totals",
    {
        "travel_code": "bigint",
        "owner_code": "bigint",
        "start_date": "date",
        "end_date": "date",
        "flights_count": "bigint",
        "flights_cost": TOTAL_TYPE,
        "hotels_count": "bigint",
        "hotels_cost": TOTAL_TYPE,
    },
    key="travel_code",
)


def merge_bookings(store: Store, bookings: DataFrame, delivery: str) -> None:
    """Merge a delivery into the totals. A replay is a no-op, or raises if its rows differ."""
    register_delivery(store, TRIP_TOTALS, delivery, bookings)
    upsert_trips(store, bookings, delivery)


def upsert_trips(store: Store, bookings: DataFrame, load: str) -> None:
    """Add bookings to the stored trip totals, writing only the affected trips.

    Duplicate and undated rows are counted too. All aggregates, including the owner, can be merged
    from partial aggregates, so the result does not depend on the order or size of deliveries.
    """
    previous_loads = store.loads(TRIP_TOTALS)
    if load in previous_loads or load + CHANGES_SUFFIX in previous_loads:
        return
    partial_totals = bookings.filter("travel_code IS NOT NULL").selectExpr(
        "travel_code",
        "user_code AS owner_code",
        "day AS start_date",
        "day AS end_date",
        "int(is_flight) AS flights_count",
        "if(is_flight, amount, NULL) AS flights_cost",
        "int(NOT is_flight) AS hotels_count",
        "if(is_flight, NULL, amount) AS hotels_cost",
    )
    if not previous_loads:
        store.write(TRIP_TOTALS, _merge_partial_totals(partial_totals), load)
        return
    delta = materialize(_merge_partial_totals(partial_totals))
    stored = lookup(
        read_totals(store), delta.select("travel_code"), ["travel_code"], "left_semi"
    )
    store.change(TRIP_TOTALS, _merge_partial_totals(stored.unionByName(delta)), load)
    store.compact(TRIP_TOTALS)


def read_totals(store: Store) -> DataFrame:
    """Read the stored totals, one row per trip."""
    return store.read_or_empty(TRIP_TOTALS)


def classify_total_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each trip's totals in ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    booking_count = F.col("flights_count") + F.col("hotels_count")
    outcome = (
        F.when(F.isnull("rows_before"), "inserted")
        .when(F.col("rows_before") == booking_count, "unchanged")
        .otherwise("updated")
    )
    previous_counts = before.select("travel_code", booking_count.alias("rows_before"))
    joined = after.join(previous_counts.hint("merge"), "travel_code", "left")
    return joined.select(*after.columns, outcome.alias("outcome"))


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return (
        partial_totals.selectExpr(
            "*", "flights_count > 0 AS is_flight", "owner_code AS user_code"
        )
        .groupBy("travel_code")
        .agg(
            trip_owner(),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            sum_counts("flights_count").alias("flights_count"),
            total("flights_cost").alias("flights_cost"),
            sum_counts("hotels_count").alias("hotels_count"),
            total("hotels_cost").alias("hotels_cost"),
        )
    )
