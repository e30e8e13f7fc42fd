"""Load tickets partitioned by departure month, handling late-arriving and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import parse_feed_date, year_month
from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.skew import apply_by_key
from tripmart.session import run_concurrently
from tripmart.sources.feeds import FLIGHTS_FEED, TICKET_SCHEMA
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table

TICKETS = Table(
    "tickets",
    {**FLIGHTS_FEED.columns, "departure_date": "date", "yearmo": "int"},
    LoadMode.REPLACES_PARTITIONS,
    partition_by="yearmo",
)
UNDATED_FLIGHTS = Table("undated_flights", FLIGHTS_FEED.columns, LoadMode.APPENDS)


def load_delivery(store: Store, flights: DataFrame, delivery: str) -> None:
    """Merge a delivery of the flight feed into the affected monthly partitions.

    Rows are deduplicated on all columns except ``received_at``, keeping the earliest. Duplicates
    share a departure month, so no other partition has to be read, however late they arrive.
    """
    register_delivery(store, TICKETS, delivery, flights)
    run_concurrently(
        store.spark,
        lambda: quarantine_undated(store, flights, delivery),
        lambda: store.merge(
            TICKETS, filter_dated_flights(flights), delivery, _deduplicate_tickets
        ),
    )


def filter_dated_flights(flights: DataFrame) -> DataFrame:
    """Keep rows with a valid date, adding ``departure_date`` and its month as ``yearmo``."""
    return (
        flights.withColumn("departure_date", parse_feed_date())
        .filter("departure_date IS NOT NULL")
        .withColumn("yearmo", year_month("departure_date"))
    )


def quarantine_undated(store: Store, flights: DataFrame, delivery: str) -> None:
    """Quarantine rows without a valid date, which cannot be assigned to a partition."""
    store.write(UNDATED_FLIGHTS, flights.filter(parse_feed_date().isNull()), delivery)


def build_monthly_summary(store: Store) -> DataFrame:
    """Return each month's ticket count, spend, and count of tickets received in a later month."""
    return (
        store.read(TICKETS)
        .groupBy("yearmo")
        .agg(
            F.count("*").alias("flights"),
            total("price").alias("spend"),
            F.count_if(year_month("received_at") > F.col("yearmo")).alias(
                "late_flights"
            ),
        )
    )


def _deduplicate_tickets(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    def keep_earliest(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*TICKET_SCHEMA, "departure_date", "yearmo")
        return grouped.agg(F.min("received_at").alias("received_at"))

    return apply_by_key(
        stored.unionByName(delivered), list(TICKET_SCHEMA), keep_earliest
    )
