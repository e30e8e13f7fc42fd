"""Traveller analytics: cohort retention, gaps between trips, active trips and spend concentration.

Any user code in the feeds counts as a traveller, including unknown codes and shared accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE, sum_counts, total
from tripmart.functions.dates import explode_date_range, parse_feed_date, year_month
from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import join_spread, lookup
from tripmart.operators.ordering import (
    count_before,
    max_before,
    sum_before,
    with_running,
)
from tripmart.plans.bookings import (
    all_bookings,
    flight_bookings,
    flight_date_range,
    aggregate_by_trip,
)
from tripmart.session import materialize


def compute_cohort_retention(flights: DataFrame) -> DataFrame:
    """Compute monthly traveller retention, with cohorts defined by month of first flight."""
    activity = flights.select(
        "user_code", F.trunc(parse_feed_date(), "month").alias("month")
    )
    return (
        activity.dropna()
        .distinct()
        .withColumn("first_month", F.min("month").over(Window.partitionBy("user_code")))
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("travellers"))
        .select(
            year_month("first_month").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_since"),
            "travellers",
        )
        # Every member is active in the first month, so the maximum count is the cohort size.
        .withColumn(
            "retention",
            F.expr("travellers / max(travellers) OVER (PARTITION BY cohort)"),
        )
    )


def find_gaps_and_overlaps(flights: DataFrame) -> DataFrame:
    """Number each owner's trips and compute the days since the latest end of any earlier trip.

    A negative gap indicates an overlap.
    """
    trips = with_running(
        materialize(_get_trip_date_ranges(flights)),
        group=["owner_code"],
        order=["start_date", "end_date", "travel_code"],
        earlier_trips=count_before(),
        latest_end=max_before("end_date"),
    )
    return trips.selectExpr(
        "travel_code",
        "owner_code",
        "earlier_trips + 1 AS trip_no",
        "start_date",
        "end_date",
        "datediff(start_date, latest_end) AS gap_days",
        "(start_date < latest_end) IS TRUE AS is_overlap",
    )


def count_active_trips_per_day(flights: DataFrame) -> DataFrame:
    """Count active trips and their distinct owners for each day in the flight date range.

    Each trip contributes only a start and an end delta, regardless of its duration. An owner
    becomes active when their open trip count rises from 0 and inactive when it returns to 0.
    Both windows have at most one row per calendar day in each partition.
    """
    owner_window = Window.partitionBy("owner_code").orderBy("full_date")
    deltas = (
        _get_trip_date_ranges(flights)
        .selectExpr(
            "owner_code",
            "stack(2, start_date, 1, end_date + 1, -1) AS (full_date, trips)",
        )
        .groupBy("owner_code", "full_date")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("open", F.sum("trips").over(owner_window))
        .selectExpr(
            "full_date", "trips", "int(open > 0) - int(open - trips > 0) AS travellers"
        )
    )
    daily_deltas = deltas.groupBy("full_date").agg(
        sum_counts("trips").alias("trips"), sum_counts("travellers").alias("travellers")
    )
    cumulative_window = Window.orderBy("full_date")
    return (
        explode_date_range(flight_date_range(flights), "full_date")
        .join(daily_deltas, "full_date", "left")
        .fillna(0)
        .select(
            "full_date",
            F.sum("trips").over(cumulative_window).alias("open_trips"),
            F.sum("travellers").over(cumulative_window).alias("travellers_away"),
        )
    )


def compute_spend_concentration(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank travellers with positive spend by that spend, adding a running total and share."""
    traveller_spend = materialize(
        all_bookings(flights, hotels)
        .groupBy("user_code")
        .agg(total("amount").alias("spend"))
        .filter("user_code IS NOT NULL AND spend > 0")
    )
    ranked = with_running(
        traveller_spend,
        group=[],
        order=[F.desc("spend"), "user_code"],
        ahead=count_before(),
        spend_ahead=sum_before("spend"),
    )
    running_spend = (F.col("spend_ahead").cast(TOTAL_TYPE) + F.col("spend")).cast(
        TOTAL_TYPE
    )
    total_spend = traveller_spend.select(F.sum("spend").cast("double")).scalar()
    return ranked.select(
        "user_code",
        (F.col("ahead") + 1).alias("ranking"),
        "spend",
        running_spend.alias("running_spend"),
        (running_spend.cast("double") / total_spend).alias("running_share"),
    )


def find_colleague_groups(users: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each known traveller with the minimum user code and size of their travel group.

    Colleagues are connected if they flew the same airline on the same route and day, and each
    group is a connected component. Linking each passenger to the minimum user code among them
    gives the same components as linking all pairs, with only one edge per ticket.
    """
    flight_keys = ["company", "origin", "destination", "agency", "day"]
    tickets = flights.select(
        "user_code", "origin", "destination", "agency", parse_feed_date().alias("day")
    )
    employees = users.select("user_code", "company")
    passengers = materialize(
        lookup(tickets.dropna(), employees.dropna(), ["user_code"])
    )
    shared_flights = (
        passengers.groupBy(*flight_keys)
        .agg(F.min("user_code").alias("leader"), F.max("user_code").alias("highest"))
        .filter("leader < highest")
    )
    edges = join_spread(passengers, shared_flights, flight_keys).selectExpr(
        "user_code AS src", "leader AS dst"
    )

    members = connected_components(edges).withColumnRenamed("node", "user_code")
    groups = members.groupBy("component").agg(
        F.min("user_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return users.join(
        join_spread(members, groups, ["component"]), "user_code", "left"
    ).selectExpr(
        "user_code",
        "coalesce(group_code, user_code) AS group_code",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_trip_date_ranges(flights: DataFrame) -> DataFrame:
    """Return each trip's owner and first and last flight dates, dropping rows with nulls."""
    date_bounds = F.min("day").alias("start_date"), F.max("day").alias("end_date")
    return aggregate_by_trip(flight_bookings(flights), *date_bounds).dropna()
