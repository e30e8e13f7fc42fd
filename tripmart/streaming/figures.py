"""Streaming aggregates: daily arrivals per city, monthly spend per client, and totals per trip.

These queries accept arbitrarily late data, so none uses a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.amounts import TOTAL_TYPE, sum_counts, total
from tripmart.functions.dates import parse_feed_date, year_month
from tripmart.incremental.trips import TRIP_TOTALS, upsert_trips
from tripmart.plans.bookings import all_bookings
from tripmart.session import materialize
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table
from tripmart.streaming.runner import start

# Rows received more than this many days after the flight date are counted separately as late.
CLOSING_DAYS = 7

DAILY_ARRIVALS = Table(
    "daily_arrivals",
    {
        "destination": "string",
        "flight_date": "date",
        "flights": "bigint",
        "spend": TOTAL_TYPE,
        "late_flights": "bigint",
        "flight_year": "int",
    },
    LoadMode.REPLACES_PARTITIONS,
    partition_by="flight_year",
)
CLIENT_SPEND = Table(
    "client_spend",
    {
        "company": "string",
        "yearmo": "int",
        "flights": "bigint",
        "stays": "bigint",
        "flight_spend": TOTAL_TYPE,
        "hotel_spend": TOTAL_TYPE,
    },
    LoadMode.REPLACES_PARTITIONS,
    partition_by="yearmo",
)


def track_arrivals(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains arrival counts and spend per city and day.

    Spark holds the aggregates as streaming state, which grows with the number of cities and days
    rather than flights. Each micro-batch upserts the aggregates that changed.
    """
    is_late = (
        F.datediff(F.col("received_at").cast("date"), "flight_date") > CLOSING_DAYS
    )
    daily_arrivals = (
        flights.withColumn("flight_date", parse_feed_date())
        .dropna(subset=["destination", "flight_date"])
        .groupBy("destination", "flight_date")
        .agg(
            F.count_if(~is_late).alias("flights"),
            total("price", ~is_late).alias("spend"),
            F.count_if(is_late).alias("late_flights"),
        )
        .withColumn("flight_year", F.year("flight_date"))
    )

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            updates_df, ["destination", "flight_date"], "left_anti"
        )
        return unchanged_df.unionByName(updates_df)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        # Cache the batch, because each recomputation would update the streaming state again.
        try:
            store.merge(DAILY_ARRIVALS, batch_df.persist(), load_id, merge_updates)
        finally:
            batch_df.unpersist()

    return start(
        daily_arrivals, store, DAILY_ARRIVALS, upsert_batch, every, output_mode="update"
    )


def track_client_spend(
    users: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains monthly flight counts, stay counts and spend per company.

    Each booking is attributed to its traveller's company in the static ``users`` table; unknown
    travellers are grouped under a null company. Each micro-batch is pre-aggregated per traveller
    before joining ``users`` to avoid skew from pooled accounts, which a stream-static join
    cannot do.
    """

    def aggregate_monthly(df: DataFrame, group_col: str) -> DataFrame:
        counts = [sum_counts(name).alias(name) for name in ("flights", "stays")]
        amounts = [total(name).alias(name) for name in ("flight_spend", "hotel_spend")]
        return df.groupBy(group_col, "yearmo").agg(*counts, *amounts)

    def merge_totals(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        return aggregate_monthly(existing_df.unionByName(increments_df), "company")

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        increments_df = aggregate_monthly(
            aggregate_monthly(batch_df, "user_code").join(users, "user_code", "left"),
            "company",
        )
        store.merge(CLIENT_SPEND, materialize(increments_df), load_id, merge_totals)

    bookings = (
        all_bookings(flights, hotels)
        .withColumn("yearmo", year_month("day"))
        .dropna(subset="day")
        .selectExpr(
            "user_code",
            "yearmo",
            "int(is_flight) AS flights",
            "int(NOT is_flight) AS stays",
            "if(is_flight, amount, NULL) AS flight_spend",
            "if(is_flight, NULL, amount) AS hotel_spend",
        )
    )
    return start(bookings, store, CLIENT_SPEND, upsert_batch, every)


def track_trips(
    flights: DataFrame, hotels: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each trip's owner, dates and totals.

    A trip can be updated at any time, so state is kept in the target table to avoid unbounded
    memory growth.
    """
    upsert_batch = partial(upsert_trips, store)
    return start(all_bookings(flights, hotels), store, TRIP_TOTALS, upsert_batch, every)
