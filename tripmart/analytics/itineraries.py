"""Reconstruct the chronological order of each trip's flights and stays."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_feed_date
from tripmart.operators.ordering import (
    count_before,
    max_before,
    nulls_last,
    running_in_windows,
    with_running,
)
from tripmart.operators.shuffles import text_columns
from tripmart.operators.skew import apply_by_key
from tripmart.operators.trails import trail_runs
from tripmart.session import materialize
from tripmart.sources.feeds import STAY_SCHEMA, TICKET_SCHEMA

_ROUTE_KEYS = ["travel_code", "day", "origin", "place"]


def build_itineraries(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return one row per flight or stay of a trip, with a 1-based ``step_no`` in travel order.

    ``place`` is where the step ends: a flight's destination or a hotel's city. Duplicate rows are
    collapsed into one step, with their count in ``copies``. Steps are ordered by date, nulls
    last, with each day's flights before its check-ins. Tickets have no time of day, so same-day
    flights are chained so that each departs from the previous destination, with as few breaks as
    possible. Flights with a missing airport come after them, ordered by ``received_at``.

    Steps are returned as rows rather than an array because commuters reuse a travel code for years.
    """
    legs = _deduplicate_feed(flights, list(TICKET_SCHEMA)).selectExpr(
        "travel_code",
        "day",
        "'flight' AS kind",
        "origin",
        "destination AS place",
        "agency AS supplier",
        "CAST(NULL AS int) AS nights",
        "price AS amount",
        "copies",
        "received_at",
    )
    stays = _deduplicate_feed(hotels, list(STAY_SCHEMA)).selectExpr(
        "travel_code",
        "day",
        "'stay' AS kind",
        "place",
        "hotel_name AS supplier",
        "stay_days AS nights",
        "total AS amount",
        "copies",
        "received_at",
    )
    steps = legs.unionByName(stays, allowMissingColumns=True)
    # A trip's steps have similar values, so sorting improves compression, including in shuffles.
    steps = materialize(steps.sortWithinPartitions("travel_code", "day"))
    valid_legs = steps.dropna(subset=_ROUTE_KEYS)
    route_runs = materialize(
        apply_by_key(
            valid_legs, ["travel_code"], _compute_route_runs, texts=["origin", "place"]
        )
    )
    return apply_by_key(
        steps.unionByName(route_runs, allowMissingColumns=True),
        ["travel_code"],
        partial(_assign_step_numbers, running=running_in_windows),
        hot_job=partial(_assign_step_numbers, running=with_running),
        texts=text_columns(steps),
    )


def _assign_step_numbers(
    rows: DataFrame, running: Callable[..., DataFrame]
) -> DataFrame:
    """Assign ``step_no``, given the steps unioned with one extra row per route that has ``runs``.

    That row sorts before the route's flights and its runs are forward-filled, which avoids a join.
    """
    step_columns = rows.drop("runs").columns
    received_order = list(dict.fromkeys(["received_at", *step_columns]))
    runs_first_order = [F.isnull("runs"), *nulls_last(*received_order)]
    current_run = F.array_max(
        F.filter("route_runs", lambda run: run.first_use <= F.col("use"))
    )
    with_leg_numbers = (
        running(
            rows,
            _ROUTE_KEYS,
            runs_first_order,
            ahead=count_before(),
            route_runs=max_before("runs"),
        )
        .filter("runs IS NULL")
        .withColumn("use", F.col("ahead") - 1)
        .withColumn("run", current_run)
        .selectExpr(
            *step_columns, "run.position + (use - run.first_use) * run.stride AS leg_no"
        )
    )
    travel_order = nulls_last(
        *dict.fromkeys(["day", "kind", "leg_no", *received_order])
    )
    numbered_steps = running(
        with_leg_numbers, ["travel_code"], travel_order, earlier=count_before()
    )
    return numbered_steps.selectExpr(
        "travel_code", "earlier + 1 AS step_no", *step_columns[1:-1]
    )


def _deduplicate_feed(feed: DataFrame, dedup_keys: list[str]) -> DataFrame:
    def deduplicate(rows: DataFrame) -> DataFrame:
        first_received_at = F.min("received_at").alias("received_at")
        return rows.groupBy(*dedup_keys).agg(
            F.count("*").alias("copies"), first_received_at
        )

    trip_bookings = feed.filter("travel_code IS NOT NULL")
    deduplicated = apply_by_key(
        trip_bookings, ["travel_code"], deduplicate, texts=text_columns(feed)
    )
    return deduplicated.withColumn("day", parse_feed_date())


def _compute_route_runs(steps: DataFrame) -> DataFrame:
    """Compute the ``runs`` in which each route is flown, for trip days with multiple routes.

    Tickets are pre-aggregated by route, so each day's array has at most one entry per airport pair.
    """
    route = F.expr("struct(received_at, origin AS src, place AS dst, count)")
    daily_routes = (
        steps.groupBy(*_ROUTE_KEYS)
        .agg(F.min("received_at").alias("received_at"), F.count("*").alias("count"))
        .groupBy("travel_code", "day")
        .agg(F.sort_array(F.collect_list(route)).alias("routes"))
    )
    end_airport = _find_first_airport(
        "dst",
        lambda airport: _count_airport_flights("dst", airport)
        > _count_airport_flights("src", airport),
    )
    # If a day's flights form a cycle, the start is ambiguous. Use the airport where the traveller
    # last landed or, on a trip's first day, an airport with exactly one departure.
    trip_window = Window.partitionBy("travel_code").orderBy("day")
    fallback_start = _find_first_airport(
        "src", lambda airport: _count_airport_flights("src", airport) == 1
    )
    return (
        daily_routes.withColumn(
            "start",
            F.coalesce(
                F.last(end_airport, ignorenulls=True).over(trip_window), fallback_start
            ),
        )
        .filter("size(routes) > 1")
        .select(
            "travel_code", "day", F.inline(trail_runs(F.col("routes"), F.col("start")))
        )
        .withColumnsRenamed({"src": "origin", "dst": "place"})
    )


def _count_airport_flights(endpoint: str, airport: Column) -> Column:
    """Count the day's flights whose ``endpoint`` (``src`` or ``dst``) equals ``airport``."""
    matching_routes = F.filter("routes", lambda route: route[endpoint] == airport)
    return F.aggregate(
        matching_routes, F.lit(0).cast("long"), lambda acc, route: acc + route["count"]
    )


def _find_first_airport(endpoint: str, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(F.array_distinct(F.col("routes")[endpoint]), predicate), 0)
