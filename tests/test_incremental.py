"""Incremental loads handle late, duplicate and interrupted deliveries and keep keys stable."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    make_flight,
    create_df,
    rows,
    run_command,
    make_stay,
    update,
    make_user,
)
from tripmart.cli import DELIVERY_TYPES
from tripmart.incremental import backfill, hotels, tickets, travellers, trips
from tripmart.plans.bookings import flight_bookings, stay_bookings
from tripmart.plans.dimensions import build_users_dimension
from tripmart.plans.normalize import build_users_table
from tripmart.plans.star import USERS_DIM
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, USER_UPDATES, USERS_FEED
from tripmart.sources.store import ConflictingLoadError

MARCH, APRIL, MAY = (datetime(2022, month, 7) for month in (3, 4, 5))


def test_upsert_travellers_keeps_surrogate_keys_and_latest_record(spark, store):
    def upsert(delivery, *updates):
        travellers.upsert_travellers(
            store, create_df(spark, USER_UPDATES, updates), delivery, MAY
        )
        return store.read(USERS_DIM).select("id", "company", "Timestamp", "Users_SK")

    users = create_df(spark, USERS_FEED, [make_user(5), make_user(7)])
    store.write(
        USERS_DIM, build_users_dimension(build_users_table(users), MARCH), "initial"
    )
    changes = [
        update(1, 7, APRIL, company=None),
        update(2, 1, APRIL),
        update(3, 5, APRIL),
    ]
    expected = [(5, "Alfa", MARCH, 1), (7, None, MAY, 2), (1, "Alfa", MAY, 3)]

    assert_rows(upsert("first", *changes), expected)
    assert_rows(upsert("resent", *changes), expected)
    assert_rows(upsert("late", update(4, 7, MARCH, company="Stale")), expected)


def test_delivery_overwrites_only_affected_month_partitions(spark, store):
    def load(delivery, *flights):
        tickets.load_delivery(store, create_df(spark, FLIGHTS_FEED, flights), delivery)
        return set(store.read(tickets.TICKETS).inputFiles())

    files_before = load(
        "first", make_flight(received_at=MAY), make_flight(date_text="4/1/2022")
    )
    second_batch = [
        make_flight(received_at=MARCH),
        make_flight(price=30, received_at=APRIL),
        make_flight(date_text="?"),
    ]
    files_after = load("second", *second_batch)
    assert {Path(file).parent.name for file in files_before & files_after} == {
        "yearmo=202204"
    }
    assert load("second", *second_batch) == files_after

    assert_rows(
        tickets.build_monthly_summary(store), [(202203, 2, 130, 1), (202204, 1, 100, 0)]
    )
    assert_rows(store.read(tickets.UNDATED_FLIGHTS).select("date_text"), [("?",)])


def test_late_flight_updates_trip_owner_and_is_counted_once(spark, store):
    large_travel_code = 10**9
    stays = create_df(
        spark, HOTELS_FEED, [make_stay(), make_stay(travel_code=large_travel_code)]
    )
    trips.merge_bookings(store, stay_bookings(stays), "stays")
    flights = create_df(spark, FLIGHTS_FEED, [make_flight(user_code=9, price=70)])
    for _ in range(2):
        trips.merge_bookings(store, flight_bookings(flights), "flights")

    totals = trips.read_totals(store).drop("start_date", "end_date")
    assert_rows(totals, [(1, 9, 1, 70, 1, 100), (large_travel_code, 1, 0, 0, 1, 100)])
    assert store.read_changes(trips.TRIP_TOTALS, "flights").count() == 1


def test_small_delivery_writes_only_changed_trips_regardless_of_key_range(spark, store):
    def make_bookings(codes):
        return stay_bookings(
            create_df(
                spark, HOTELS_FEED, [make_stay(travel_code=code) for code in codes]
            )
        )

    trips.merge_bookings(store, make_bookings(range(0, 10**9, 10**5)), "history")
    trips.merge_bookings(store, make_bookings([*range(0, 10**9, 10**7), -1]), "day")
    assert store.read_changes(trips.TRIP_TOTALS, "day").count() == 101
    assert rows(trips.read_totals(store), "hotels_count") == {(1,): 9901, (2,): 100}


def test_reusing_load_name_with_different_rows_raises(spark, store):
    def load(*flights):
        tickets.load_delivery(store, create_df(spark, FLIGHTS_FEED, flights), "monday")

    flight_a = make_flight(origin="Sul", destination=None)
    flight_b = make_flight(price=5)
    load(flight_a, flight_b)
    load(flight_b, flight_a)
    for conflicting_rows in (
        [flight_a],
        [flight_a, flight_a],
        [make_flight(origin=None, destination="Sul"), flight_b],
    ):
        with pytest.raises(ConflictingLoadError, match="monday"):
            load(*conflicting_rows)
    assert store.read(tickets.TICKETS).count() == 2


def test_new_hotels_get_sequential_ids(spark, store):
    def load(delivery, *hotel_names):
        stays = create_df(
            spark, HOTELS_FEED, [make_stay(hotel_name=name) for name in hotel_names]
        )
        hotels.append_stays(store, stays, delivery)

    load("first", "Mar")
    load("second", "Zen", "Mar", "Alto", None)
    load("second", "Zen", "Mar", "Alto", None)
    load("third", "Alto")

    assert_rows(
        store.read(hotels.HOTEL_LIST).drop("place"),
        [(1, "Mar"), (2, "Alto"), (3, "Zen")],
    )
    stays = store.read(hotels.KEYED_STAYS)
    assert_rows(stays.select("hotel_id"), [(1,), (3,), (1,), (2,), (None,), (2,)])
    assert_rows(stays.select("id"), [(n,) for n in range(1, 7)])


@pytest.mark.parametrize("retry", ["news", "other-news"])
def test_retrying_interrupted_backfill_loads_each_flight_once(spark, store, retry):
    flights = [make_flight(travel_code=code, user_code=code) for code in (1, 2, 2, 3)]
    known_users = create_df(spark, USERS_FEED, [make_user(1)])
    late_users = create_df(spark, USERS_FEED, [make_user(2)] * 2)
    backfill.load_flights(
        store, create_df(spark, FLIGHTS_FEED, flights), known_users, "flights"
    )
    initial_files = set(store.read(backfill.OWNED_FLIGHTS).inputFiles())

    backfill.release_flights(store, late_users, "news")
    # Simulate a job failure after the facts were written.
    next(Path(store.location).glob("held_flights/*-news.release/_SUCCESS")).unlink()
    backfill.release_flights(store, late_users, retry)

    facts = store.read(backfill.OWNED_FLIGHTS)
    assert initial_files <= set(facts.inputFiles())
    assert rows(facts, "owner_code") == {(1,): 1, (2,): 2}
    assert_rows(
        backfill.build_held_flights_report(store),
        [(2, True, 2, 200), (3, False, 1, 100)],
    )


def test_deliver_command_is_idempotent_for_each_job(
    spark, store, awkward_dir, empty_dir
):
    def deliver_all():
        for job in DELIVERY_TYPES:
            path_args = ["--data", awkward_dir, "--store", store.location]
            run_command(spark, "deliver", job, *path_args, "--name", "monday")
        return set(Path(store.location).glob("*/*monday*/_SUCCESS"))

    store.write(USERS_DIM, USERS_DIM.empty(spark), "initial")
    success_markers = deliver_all()
    assert len(success_markers) == 11
    assert deliver_all() == success_markers
    for job in DELIVERY_TYPES:
        path_args = ["--data", empty_dir, "--store", store.location]
        with pytest.raises(ConflictingLoadError):
            run_command(spark, "deliver", job, *path_args, "--name", "monday")
