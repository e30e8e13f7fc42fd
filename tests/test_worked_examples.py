"""Test each report against a small synthetic dataset with manually calculated expected output."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import (
    make_file_lines,
    make_flight,
    rows,
    make_stay,
    update,
    make_user,
    write_data_dir,
)
from tripmart.catalog import QUERIES
from tripmart.sources.feeds import (
    FEED_LINES,
    FLIGHTS_FEED,
    HOTELS_FEED,
    USER_UPDATES,
    USERS_FEED,
)

MIDNIGHT = datetime(2022, 3, 7)
NOON = datetime(2022, 3, 8, 12)
MAY = datetime(2022, 5, 1)


def march_date(day):
    return date(2022, 3, day)


def make_leg(travel_code, day, route="AB", **overrides):
    airports = {"origin": route[0], "destination": route[1]}
    return make_flight(
        travel_code=travel_code, date_text=f"3/{day}/2022", **airports, **overrides
    )


def make_example(
    expected, users=(), flights=(), stays=(), updates=(), lines=(), where="true"
):
    tables = (USERS_FEED, FLIGHTS_FEED, HOTELS_FEED, USER_UPDATES, FEED_LINES)
    return (
        dict(zip(tables, (users, flights, stays, updates, lines))),
        where,
        Counter(expected),
    )


EXAMPLES = {
    "users_history": make_example(
        users=[make_user(1)],
        updates=[
            update(1, 1, MIDNIGHT),
            update(3, 1, NOON, company="Beta"),
            update(2, 1, NOON, company="Overruled"),
            update(4, 1, MAY),
        ],
        expected=[
            (1, 1, "Alfa", "Ana Lima", "female", 30, None, NOON),
            (1, 2, "Beta", "Ana Lima", "female", 30, NOON, MAY),
            (1, 3, "Alfa", "Ana Lima", "female", 30, MAY, None),
        ],
    ),
    "spend_by_employer_at_departure": make_example(
        users=[make_user(1)],
        updates=[
            update(1, 1, MIDNIGHT, company="Beta"),
            *[update(2, 1, NOON, company=None)] * 2,
        ],
        flights=[
            *(make_leg(1, day, price=day) for day in (6, 7, 8, 9)),
            make_leg(2, 7, user_code=5),
        ],
        expected=[("Alfa", 2022, 1, 6), ("Beta", 2022, 2, 15), (None, 2022, 2, 109)],
    ),
    "fact_reconciliation": make_example(
        users=[make_user(1)],
        flights=[
            make_leg(1, 7),
            make_leg(1, 99, price=None),
            make_leg(None, 9),
            make_leg(2, 99, user_code=5),
        ],
        stays=[
            make_stay(user_code=5),
            make_stay(travel_code=2),
            make_stay(place=None, date_text=""),
            make_stay(date_text="3/10/2022"),
            make_stay(travel_code=3, date_text="3/9/2022"),
        ],
        expected=[
            ("flights", "no_date", 1, 0),
            *[
                ("flights", reason, 1, 100)
                for reason in ("in_snapshot", "no_trip", "unknown_owner")
            ],
            *[
                ("hotels", reason, 1, 100)
                for reason in ("in_snapshot", "unknown_owner", "no_hotel")
            ],
            *[
                ("hotels", reason, 1, 100)
                for reason in ("outside_calendar", "facts_only")
            ],
        ],
    ),
    "flights_vs_year_ago": make_example(
        flights=[
            *[make_flight(date_text="3/1/2023")] * 2,
            make_flight(date_text="3/1/2024"),
        ],
        expected=[
            ("Sul", date(2023, 3, 1), date(2022, 3, 1), 2, 0),
            ("Sul", date(2024, 2, 29), date(2023, 3, 1), 0, 2),
            ("Sul", date(2024, 3, 1), date(2023, 3, 1), 1, 2),
        ],
    ),
    "hotel_nightly_occupancy": make_example(
        stays=[
            make_stay(date_text="3/30/2022", stay_days=4),
            make_stay(date_text="3/31/2022", stay_days=1, price=None),
            make_stay(stay_days=366),
        ],
        expected=[
            ("Hotel A", "Sul", 202203, 3, 100, 2, march_date(31)),
            ("Hotel A", "Sul", 202204, 2, 100, 1, date(2022, 4, 1)),
        ],
    ),
    "client_monthly_statement": make_example(
        users=[make_user(1)],
        flights=[make_flight(date_text="12/1/2021"), make_flight(price=5)],
        stays=[make_stay(date_text="2/1/2022", total=30)],
        expected=[
            ("Alfa", 202112, 100, 100, None),
            ("Alfa", 202201, 0, 0, -100),
            ("Alfa", 202202, 30, 30, 30),
            ("Alfa", 202203, 5, 35, -25),
        ],
    ),
    "travellers_away_per_day": make_example(
        flights=[
            make_leg(1, 1),
            make_leg(1, 3),
            make_leg(2, 2),
            make_leg(3, 3, user_code=2),
            make_leg(None, 4),
        ],
        expected=[
            (march_date(1), 1, 1),
            (march_date(2), 2, 1),
            (march_date(3), 2, 2),
            (march_date(4), 0, 0),
        ],
    ),
    "infer_feed_types": make_example(
        lines=make_file_lines(
            7, "any.csv", 'a;"b";c;d', '-1;2; 3;"NA"', "007;2.5;3;", "x;y"
        ),
        expected=[
            (7, 1, "a", "integer", 2, 0),
            (7, 2, "b", "decimal", 2, 0),
            (7, 3, "c", "text", 2, 0),
            (7, 4, "d", "empty", 0, 2),
        ],
    ),
    "client_spend_rollup": make_example(
        users=[make_user(1, company=None)],
        flights=[make_flight(), make_flight(date_text="4/1/2022", price=20)],
        stays=[make_stay(total=3)],
        expected=[
            ("quarter", None, 2022, 1, 100, 3, 1, 1),
            ("quarter", None, 2022, 2, 20, 0, 1, 1),
            ("year", None, 2022, None, 120, 3, 1, 1),
            ("company", None, None, None, 120, 3, 1, 1),
            ("total", None, None, None, 120, 3, 1, 1),
        ],
    ),
    "feed_profile": make_example(
        users=[
            make_user(1, company="𠀋é"),
            make_user(2, company=""),
            make_user(3, company=None),
        ],
        where="column_name IN ('company', 'age', 'place')",
        expected=[
            ("users_feed", "company", 3, 1, 2, 2),
            ("users_feed", "age", 3, 0, 1, None),
            ("hotels_feed", "place", 0, 0, 0, None),
        ],
    ),
    "trip_owner_conflicts": make_example(
        flights=[
            make_flight(user_code=2),
            make_flight(user_code=3, price=7),
            make_flight(travel_code=2),
        ],
        stays=[make_stay(), make_stay(user_code=None)],
        expected=[(1, 2, 3, 2, 107)],
    ),
    "repeated_tickets": make_example(
        flights=[
            make_flight(),
            make_flight(),
            make_flight(received_at=MAY),
            make_flight(date_text="03/07/2022"),
        ],
        expected=[
            (
                1,
                1,
                "Norte",
                "Sul",
                "saver",
                100,
                1.5,
                600,
                "Sky",
                "3/7/2022",
                3,
                MIDNIGHT,
                MAY,
                200,
            )
        ],
    ),
    "stay_billing_audit": make_example(
        stays=[
            make_stay(),
            make_stay(total=130),
            make_stay(total=95),
            make_stay(total=None),
            make_stay(place="Ilha"),
        ],
        expected=[("Hotel A", "Sul", 3, 2, 30, 5)],
    ),
    "stays_without_matching_flight": make_example(
        flights=[make_leg(1, 7), make_leg(2, 8), make_leg(3, 7, "BA"), make_leg(4, 99)],
        stays=[make_stay(travel_code=trip, place="B") for trip in (1, 2, 3, 4)],
        expected=[
            (trip, "Hotel A", "B", march_date(7), 100, reason)
            for trip, reason in [
                (2, "arrives_later"),
                (3, "no_arrival"),
                (4, "no_flights"),
            ]
        ],
    ),
    "place_spelling_variants": make_example(
        flights=[make_flight(origin="São Luís"), make_flight(origin=" SAO  LUIS")],
        stays=[make_stay(place="São Luís")],
        expected=[
            ("São Luís", 2, "São Luís"),
            (" SAO  LUIS", 1, "São Luís"),
            ("Sul", 2, "Sul"),
        ],
    ),
    "fare_outliers": make_example(
        flights=[make_flight(price=price) for price in (0, 49, 50, 90, 110, 200, 201)],
        expected=[
            (1, "Norte", "Sul", "saver", "Sky", "3/7/2022", fare, 100)
            for fare in (49, 201)
        ],
    ),
    "weekly_airline_demand": make_example(
        flights=[make_leg(1, 7), make_leg(1, 13), make_leg(1, 21)],
        expected=[
            ("Sky", march_date(7), 2, 1, 2),
            ("Sky", march_date(14), 0, 0, 1),
            ("Sky", march_date(21), 1, 0, 1),
        ],
    ),
    "route_fare_statistics": make_example(
        flights=[
            *(make_flight(price=price) for price in (-1, 100, 200, 600)),
            make_flight(distance_km=0),
        ],
        expected=[("Norte", "Sul", "saver", 4, 100, 600, 250, 150, 0.5)],
    ),
    "airline_route_share": make_example(
        flights=[make_leg(1, 7), make_leg(1, 7, "BA"), make_leg(1, 7, "AA")]
        + [make_leg(1, 7, agency=agency) for agency in ("Jet", "Air", None)],
        expected=[
            ("A", "B", 2022, "Sky", 2, 0.5, 1),
            ("A", "B", 2022, "Jet", 1, 0.25, 2),
            ("A", "B", 2022, "Air", 1, 0.25, 2),
        ],
    ),
    "flight_type_mix": make_example(
        users=[make_user(1, age=39), make_user(2, age=999)],
        flights=[
            make_flight(),
            make_flight(flight_type=None),
            make_flight(user_code=2),
            make_flight(user_code=3),
        ],
        expected=[
            ("female", 30, "saver", 1, 100, 0.5),
            ("female", 30, None, 1, 100, 0.5),
            ("female", None, "saver", 1, 100, 1),
        ],
    ),
    "missed_fare_savings": make_example(
        users=[make_user(1)],
        flights=[
            make_leg(1, 1, user_code=9, price=60),
            make_leg(2, 4),
            make_leg(3, 5, price=90),
        ],
        expected=[(None, 1, 0, 60, 0), ("Alfa", 2, 1, 190, 40)],
    ),
    "destination_hotel_attach_rate": make_example(
        flights=[make_leg(1, 7), make_leg(1, 8), make_leg(2, 7), make_leg(1, 9, "BA")],
        stays=[
            make_stay(place="B"),
            make_stay(place="B"),
            make_stay(travel_code=2, place="A"),
        ],
        expected=[("B", 2, 1, 0.5), ("A", 1, 0, 0)],
    ),
    "trip_shapes": make_example(
        flights=[
            make_leg(1, 7),
            make_leg(1, 7),
            make_leg(1, 8, "BA"),
            make_leg(2, 7),
            make_leg(2, 7, "BC"),
        ]
        + [make_leg(3, 7), make_leg(3, 8)],
        expected=[
            (1, 2, 2, "round", None, None),
            (2, 2, 3, "one_way", "A", "C"),
            (3, 2, 2, "broken", None, None),
        ],
    ),
    "overnight_destinations": make_example(
        flights=[
            make_leg(1, 1),
            make_leg(1, 1, "BC"),
            make_leg(1, 4, "CD"),
            make_leg(1, 5, "DC"),
            make_leg(1, 7, "CA"),
        ],
        expected=[("C", 2, 1, 5), ("D", 1, 1, 1)],
    ),
    "traveller_cohorts": make_example(
        flights=[
            make_flight(),
            make_flight(user_code=2),
            *[make_flight(date_text="1/1/2023")] * 2,
        ],
        expected=[(202203, 0, 2, 1), (202203, 10, 1, 0.5)],
    ),
    "trip_gaps_and_overlaps": make_example(
        flights=[make_leg(9, 1), make_leg(9, 10), make_leg(2, 3), make_leg(3, 12)],
        expected=[
            (9, 1, 1, march_date(1), march_date(10), None, False),
            (2, 1, 2, march_date(3), march_date(3), -7, True),
            (3, 1, 3, march_date(12), march_date(12), 2, False),
        ],
    ),
    "traveller_spend_concentration": make_example(
        flights=[make_flight(user_code=code) for code in (1, 2, 3)]
        + [make_flight(user_code=4, price=-1)],
        stays=[make_stay(user_code=3)],
        expected=[(3, 1, 200, 200, 0.5), (1, 2, 100, 300, 0.75), (2, 3, 100, 400, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, since each spends most of its time waiting on small Spark jobs."""
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_example(name):
        feeds, where, _ = EXAMPLES[name]
        return rows(
            QUERIES[name](spark, write_data_dir(data_dirs[name], feeds)).filter(where)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_output(results, name):
    assert results[name].result() == EXAMPLES[name][-1]
