"""Handle late-arriving travellers by keeping their flights in a holding table until they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import parse_feed_date
from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.joins import join_spread, lookup
from tripmart.plans.bookings import flight_bookings, aggregate_by_trip
from tripmart.session import materialize, run_concurrently
from tripmart.sources.feeds import TICKET_SCHEMA
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table

_FLIGHT_COLUMNS = {
    **TICKET_SCHEMA,
    "departure_date": "date",
    "owner_code": "bigint",
    "delivery": "string",
}

OWNED_FLIGHTS = Table(
    "owned_flights", {**_FLIGHT_COLUMNS, "was_held": "boolean"}, LoadMode.APPENDS
)
HELD_FLIGHTS = Table("held_flights", _FLIGHT_COLUMNS)


def load_flights(
    store: Store, flights: DataFrame, travellers: DataFrame, delivery: str
) -> None:
    """Append flights whose trip owner is in ``travellers`` to the fact table, and hold the rest.

    A delivery must contain complete trips. Flights without a valid date or an owner are dropped.
    """
    register_delivery(store, OWNED_FLIGHTS, delivery, flights)
    trip_owners = materialize(aggregate_by_trip(flight_bookings(flights)).dropna())
    trips = materialize(_flag_known_owners(trip_owners, travellers))
    valid_flights = flights.select(
        *TICKET_SCHEMA,
        parse_feed_date().alias("departure_date"),
        F.lit(delivery).alias("delivery"),
    ).filter("departure_date IS NOT NULL")

    def filter_flights(trip_condition: str) -> DataFrame:
        return lookup(
            valid_flights,
            trips.filter(trip_condition).drop("is_known"),
            ["travel_code"],
        )

    def append_facts() -> None:
        facts = filter_flights("is_known").withColumn("was_held", F.lit(False))
        store.write(OWNED_FLIGHTS, facts, delivery)

    def write_held_flights() -> None:
        held = _read_unreleased_flights(store).unionByName(
            filter_flights("NOT is_known")
        )
        store.write(HELD_FLIGHTS, held, delivery)

    run_concurrently(store.spark, append_facts, write_held_flights)


def release_flights(store: Store, travellers: DataFrame, delivery: str) -> None:
    """Move held flights whose owner is in ``travellers`` to the fact table; keep the rest held."""
    # A delivery can contain both flights and travellers, so the release needs its own load name.
    load_name = f"{delivery}.release"
    register_delivery(store, OWNED_FLIGHTS, load_name, travellers)
    released = _flag_known_owners(_read_unreleased_flights(store), travellers).filter(
        "is_known"
    )
    store.write(
        OWNED_FLIGHTS, released.withColumnRenamed("is_known", "was_held"), load_name
    )
    store.write(HELD_FLIGHTS, _read_unreleased_flights(store), load_name)


def build_held_flights_report(store: Store) -> DataFrame:
    """Aggregate the count and spend of held and released flights by owner and load status."""
    released = store.read(OWNED_FLIGHTS).filter("was_held").drop("was_held")
    held = store.read(HELD_FLIGHTS)
    return (
        released.withColumn("is_loaded", F.lit(True))
        .unionByName(held.withColumn("is_loaded", F.lit(False)))
        .groupBy(F.col("owner_code").alias("user_code"), "is_loaded")
        .agg(F.count("*").alias("flights"), total("price").alias("spend"))
    )


def _flag_known_owners(df: DataFrame, travellers: DataFrame) -> DataFrame:
    known_owners = travellers.selectExpr(
        "user_code AS owner_code", "true AS is_known"
    ).distinct()
    return join_spread(df, known_owners, ["owner_code"], "left").fillna(
        {"is_known": False}
    )


def _read_unreleased_flights(store: Store) -> DataFrame:
    # The fact table is the source of truth for releases, so a failure between writing it and
    # rewriting the holding table cannot cause a flight to be released twice.
    if not store.loads(HELD_FLIGHTS):
        return HELD_FLIGHTS.empty(store.spark)
    join_keys = ["delivery", "owner_code"]
    released = (
        store.read(OWNED_FLIGHTS).filter("was_held").select(*join_keys).distinct()
    )
    return join_spread(store.read(HELD_FLIGHTS), released, join_keys, "left_anti")
