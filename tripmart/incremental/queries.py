"""Run the incremental jobs on a data directory, splitting feeds into deliveries by arrival time.

Each job creates a scratch store under ``spark.checkpoint.dir`` and returns its final state.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.incremental import backfill, hotels, tickets, travellers, trips, warehouse
from tripmart.plans.bookings import all_bookings
from tripmart.plans.queries import LOAD_TIME, users_dim
from tripmart.plans.star import USERS_DIM
from tripmart.sources.feeds import (
    CUTOFF,
    split_by_received_at,
    read_feeds,
    read_flights,
    read_hotels,
    read_user_updates,
    read_users,
    split_feeds,
)
from tripmart.sources.store import Store


def upsert_users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traveller dimension, upsert the updates, and return each row with its outcome."""
    store = Store.scratch(spark, "warehouse")
    store.write(USERS_DIM, users_dim(spark, data_dir), "initial")
    travellers.upsert_travellers(
        store, read_user_updates(spark, data_dir), "updates", LOAD_TIME
    )
    return travellers.classify_dimension_changes(
        store.read(USERS_DIM, "initial"), store.read(USERS_DIM)
    )


def users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each traveller."""
    store = Store.scratch(spark, "warehouse")
    users = read_users(spark, data_dir)
    updates = read_user_updates(spark, data_dir)
    store.write(
        travellers.USERS_HISTORY,
        travellers.build_scd2_history(users, updates),
        "history",
    )
    return store.read(travellers.USERS_HISTORY)


def spend_by_employer_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly flight spend by the traveller's employer as of the departure date."""
    users = read_users(spark, data_dir)
    updates = read_user_updates(spark, data_dir)
    return travellers.compute_spend_by_employer(
        users, updates, read_flights(spark, data_dir)
    )


def incremental_flight_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2023, 1, 1), CUTOFF),
) -> DataFrame:
    """Load the flight deliveries sequentially and return a monthly summary."""
    store = Store.scratch(spark, "tickets")
    for number, flights in enumerate(
        split_by_received_at(read_flights(spark, data_dir), *cutoffs), 1
    ):
        tickets.load_delivery(store, flights, f"delivery-{number}")
    return tickets.build_monthly_summary(store)


def merge_trip_totals(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load trip totals up to the cutoff, merge the later rows, and return each trip's outcome."""
    store = Store.scratch(spark, "trips")
    old_flights, new_flights = split_by_received_at(
        read_flights(spark, data_dir), cutoff
    )
    old_stays, new_stays = split_by_received_at(read_hotels(spark, data_dir), cutoff)
    trips.merge_bookings(store, all_bookings(old_flights, old_stays), "earlier")
    before = trips.read_totals(store)
    trips.merge_bookings(store, all_bookings(new_flights, new_stays), "later")
    return trips.classify_total_changes(before, trips.read_totals(store)).drop(
        "owner_code"
    )


def extend_hotel_keys(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load hotels up to the cutoff, append the later stays, and report what they added."""
    store = Store.scratch(spark, "hotels")
    old_stays, new_stays = split_by_received_at(read_hotels(spark, data_dir), cutoff)
    hotels.append_new_hotels(store, old_stays, "earlier")
    hotels.append_stays(store, new_stays, "later")
    return hotels.build_delivery_report(store, "later")


def backfill_late_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flights of unknown travellers, backfill those the updates match, and report."""
    store = Store.scratch(spark, "flights")
    flights = read_flights(spark, data_dir)
    users = read_users(spark, data_dir)
    backfill.load_flights(store, flights, users, "flights")
    backfill.release_flights(store, read_user_updates(spark, data_dir), "updates")
    return backfill.build_held_flights_report(store)
