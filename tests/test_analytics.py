"""Tests for reports with no SQL equivalent, using hand-computed or brute-force expected results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise, permutations, product
from random import Random

import pytest

from tests.support import (
    assert_rows,
    make_flight,
    create_df,
    get_executed_plan,
    rows,
    run_command,
    run_sql,
    make_stay,
    make_user,
)
from tripmart.analytics import queries
from tripmart.analytics.estimates import estimate_trip_cost_quantiles
from tripmart.analytics.itineraries import build_itineraries
from tripmart.catalog import QUERIES
from tripmart.definitions import with_shared_views
from tripmart.operators import shuffles
from tripmart.operators.trails import walk
from tripmart.quality.names import find_duplicate_registrations
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, USERS_FEED


def fetch_sql_rows(statement, data_dir):
    result = run_sql(with_shared_views(statement), data_dir)
    return [tuple(row.values()) for row in result.to_pylist()]


def make_legs(travel_code, day, routes):
    """Build flight records for routes such as ``"AB BC"``, with ``received_at`` in input order."""
    return [
        make_flight(
            travel_code=travel_code,
            origin=origin,
            destination=destination,
            date_text=f"3/{day}/2022",
            price=index,
            received_at=datetime(2022, 4, 1) + timedelta(hours=index),
        )
        for index, (origin, destination) in enumerate(routes.split())
    ]


def test_itineraries_chain_legs_within_each_day(spark):
    fan_in_routes = " ".join(f"{chr(ord('Z') - n)}A" for n in range(13))
    chain = [chr(1000 + n) + chr(1001 + n) for n in range(200)]
    flights = [
        *make_legs(1, 7, "CD AB BC")
        + make_legs(1, 9, "BA DB")
        + make_legs(1, 99, "XY"),
        *make_legs(2, 7, "HA AH BH HB"),
        *make_legs(3, 7, "AB") + make_legs(3, 8, "CB BC"),
        *make_legs(4, 7, fan_in_routes),
        *make_legs(5, 7, " ".join(reversed(chain[:13]))),
        *make_legs(6, 7, " ".join(reversed(chain))),
        *make_legs(7, 7, "AB BC CD BE EB"),
        *make_legs(8, 7, "AB AB BA"),
        *make_legs(9, 7, "BA " * 300 + "AB " * 301 + "BC"),
    ]
    steps_df = build_itineraries(
        create_df(spark, FLIGHTS_FEED, flights),
        create_df(spark, HOTELS_FEED, [make_stay(place="D")] * 2),
    )
    routes_by_trip = {}
    for step in steps_df.orderBy("step_no").collect():
        label = f"{step.origin or step.copies}{step.place}"
        routes_by_trip.setdefault(step.travel_code, []).append(label)
    assert {code: " ".join(route) for code, route in routes_by_trip.items()} == {
        1: "AB BC CD 2D DB BA XY",
        2: "AH HB BH HA",
        3: "AB BC CB",
        4: fan_in_routes,
        5: " ".join(chain[:13]),
        6: " ".join(chain),
        7: "AB BE EB BC CD",
        8: "AB BA AB",
        9: "AB BA " * 300 + "AB BC",
    }


@pytest.mark.usefixtures("at_scale")
def test_itinerary_numbering_uses_single_shuffle_of_encoded_rows(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "MIN_CODED_ROWS", 0)
    flights = [leg for trip in range(200) for leg in make_legs(trip, 7, "CD AB BC")]
    steps_df = build_itineraries(
        create_df(spark, FLIGHTS_FEED, flights), create_df(spark, HOTELS_FEED, [])
    )
    _, pre_shuffle_plan = get_executed_plan(steps_df).split("Exchange hashpartitioning")
    assert "_code_place" in pre_shuffle_plan
    route = list(enumerate(["AB", "BC", "CD"], 1))
    assert_rows(
        steps_df.select("travel_code", "step_no", "origin", "place", "supplier"),
        [(trip, step_no, *leg, "Sky") for trip in range(200) for step_no, leg in route],
    )


def test_walk_minimizes_discontinuities():
    def count_discontinuities(ordered_edges):
        return sum(
            prev_edge[1] != next_edge[0]
            for prev_edge, next_edge in pairwise(ordered_edges)
        )

    rng = Random(0)
    for _ in range(400):
        edges = [tuple(rng.choices("ABCD", k=2)) for _ in range(rng.randint(1, 5))]
        edge_counts = Counter(rng.choices(edges, k=6))
        runs = sorted(walk(dict(edge_counts), rng.choice("ABCD")))
        edge_by_position = {}
        for edge, occurrence in (
            (edge, occurrence)
            for edge in edge_counts
            for occurrence in range(edge_counts[edge])
        ):
            *_, first_occurrence, position, stride = [
                run for run in runs if run[:2] == edge and run[2] <= occurrence
            ][-1]
            edge_by_position[position + (occurrence - first_occurrence) * stride] = edge
        ordered_edges = [edge_by_position[position] for position in range(6)]
        assert count_discontinuities(ordered_edges) == min(
            map(count_discontinuities, permutations(ordered_edges))
        )


def test_walk_output_does_not_grow_with_edge_multiplicity():
    assert (
        len(list(walk({("A", "B"): 10**12, ("B", "A"): 10**11, ("B", "C"): 1}, None)))
        < 10
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_itineraries_reconcile_with_bookings(spark, request, data):
    data_dir = request.getfixturevalue(data)
    steps_df = queries.trip_itineraries(spark, data_dir)
    summary_df = spark.sql(
        """SELECT travel_code, sum(copies), sum(amount * copies),
                  min(step_no) = 1 AND max(step_no) = count(*)
                  AND count(DISTINCT step_no) = count(*)
           FROM {steps} GROUP BY travel_code""",
        steps=steps_df,
    )
    expected_sql = (
        "SELECT travel_code, count(*) n, sum(amount) a, true FROM bookings GROUP BY ALL"
    )
    assert_rows(
        summary_df,
        [row for row in fetch_sql_rows(expected_sql, data_dir) if row[0] is not None],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_travellers_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = fetch_sql_rows(
        """SELECT destination, coalesce(period, 'all') p, count(DISTINCT user_code)
           FROM (SELECT *, year(day) || '-Q' || quarter(day) AS period FROM dated_flights)
           WHERE destination IS NOT NULL AND user_code IS NOT NULL AND day IS NOT NULL
           GROUP BY destination, ROLLUP (period)""",
        data_dir,
    )
    approx_counts = {
        row[:2]: row[2]
        for row in rows(queries.approx_distinct_travellers(spark, data_dir))
    }
    assert approx_counts == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=1
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_cost_quantiles_are_within_rank_error_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    costs_sql = """SELECT start_year, list(cost ORDER BY cost)
        FROM (SELECT year(min(day)) AS start_year, coalesce(sum(amount), 0) AS cost
              FROM bookings WHERE travel_code IS NOT NULL AND day IS NOT NULL GROUP BY travel_code)
        GROUP BY start_year"""
    costs_by_year = dict(fetch_sql_rows(costs_sql, data_dir))
    quantile_rows = queries.approx_trip_cost_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantile_rows) == sorted(
        product(costs_by_year, (50, 90, 99))
    )
    for year, percentile, trip_count, cost in quantile_rows:
        assert trip_count == len(costs_by_year[year])
        assert (
            bisect_left(costs_by_year[year], cost)
            <= (percentile / 100 + 0.001) * trip_count
        )
        assert (
            bisect_right(costs_by_year[year], cost)
            >= (percentile / 100 - 0.001) * trip_count
        )


def test_cost_quantiles_preserve_decimal_precision(spark):
    costs = [
        Decimal("1234567890123456.00") + Decimal(cents) / 100 for cents in range(100)
    ]
    flights = [
        make_flight(travel_code=code, price=cost) for code, cost in enumerate(costs)
    ]
    flights.append(
        make_flight(travel_code=-1, price="1234567890123456.78", date_text="1/1/2020")
    )
    assert_rows(
        estimate_trip_cost_quantiles(
            create_df(spark, FLIGHTS_FEED, flights), create_df(spark, HOTELS_FEED, [])
        ),
        [(2022, percentile, 100, costs[percentile - 1]) for percentile in (50, 90, 99)]
        + [
            (2020, percentile, 1, Decimal("1234567890123456.78"))
            for percentile in (50, 90, 99)
        ],
    )


@pytest.mark.parametrize("ages", [1, 30])
def test_duplicate_detection_matches_brute_force_on_short_names(spark, ages):
    names = [
        "".join(name) for length in range(5) for name in product("ab𠀋", repeat=length)
    ]
    names += ["ab"] * 40 + ["aab"] * 3
    Random(0).shuffle(names)

    def is_within_one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    matches_by_user = [
        [i for i in range(n % ages, n, ages) if is_within_one_edit(names[i], name)]
        for n, name in enumerate(names)
    ]
    users = [make_user(n, user_name=name, age=n % ages) for n, name in enumerate(names)]
    users_df = create_df(spark, USERS_FEED, users)
    expected = [
        (code, matches[0], len(matches))
        for code, matches in enumerate(matches_by_user)
        if matches
    ]
    assert_rows(find_duplicate_registrations(users_df), expected)


def test_detects_duplicates_with_single_edit_at_any_position(spark):
    name = "abcdefg"
    variants = [
        name[:position] + replacement + name[position + num_deleted :]
        for position, replacement, num_deleted in product(
            range(len(name) + 1), ("", "x"), (0, 1)
        )
    ]
    users = [make_user(n, user_name=name, age=n) for n in range(len(variants))]
    users += [
        make_user(100 + n, user_name=variant, age=n)
        for n, variant in enumerate(variants)
    ]
    users.append(make_user(999, user_name="long " * 200_000))
    duplicates_df = find_duplicate_registrations(create_df(spark, USERS_FEED, users))
    assert_rows(duplicates_df, [(100 + n, n, 1) for n in range(len(variants))])


def test_long_names_match_at_edit_distance_one_but_not_two(spark):
    name = "".join(Random(0).choices("abcé", k=100_000))
    names = [name, f"{name[:70_000]}x{name[70_000:]}", f"{name[:-9]}yy{name[-7:]}"]
    users_df = create_df(
        spark,
        USERS_FEED,
        [make_user(n, user_name=text) for n, text in enumerate(names)],
    )
    assert_rows(find_duplicate_registrations(users_df), [(1, 0, 1)])


def test_query_command_writes_result(spark, sample_dir, tmp_path):
    run_command(
        spark, "query", "date_bounds", "--data", sample_dir, "--out", tmp_path / "out"
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(output_df) == rows(QUERIES["date_bounds"](spark, sample_dir))


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(queries.trips_by_quarter(spark, sample_dir))
    assert "date_text" in plan
    assert not any(name in plan for name in ("price", "agency", "company"))
