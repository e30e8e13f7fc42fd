"""Stream the flight feed into the normalized store, deduplicating tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.incremental.tickets import filter_dated_flights, quarantine_undated
from tripmart.operators.joins import join_on, lookup
from tripmart.session import materialize
from tripmart.sources.feeds import TICKET_SCHEMA
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table
from tripmart.streaming.runner import start

LANDED_FLIGHTS = Table(
    "landed_flights",
    {**TICKET_SCHEMA, "departure_date": "date", "yearmo": "int"},
    LoadMode.APPENDS,
    partition_by="yearmo",
)


def land_flights(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends new tickets and quarantines rows without a valid date.

    Duplicates can arrive months after the original, too long to keep every ticket in streaming
    state. Each micro-batch is instead deduplicated against the matching departure-month partitions
    of the target table. Those partitions are scanned, but only the stored tickets that match the
    batch are shuffled.
    """

    def append_new_tickets(batch_df: DataFrame, load_id: str) -> None:
        quarantine_undated(store, batch_df, load_id)
        tickets = materialize(
            filter_dated_flights(batch_df).select(*LANDED_FLIGHTS.columns).distinct()
        )
        store.merge(LANDED_FLIGHTS, tickets, load_id, _filter_new_tickets)

    return start(flights, store, LANDED_FLIGHTS, append_new_tickets, every)


def read_landed(store: Store) -> DataFrame:
    """Read the landed tickets, renaming columns to match the normalized store."""
    return store.read(LANDED_FLIGHTS).selectExpr(
        "travel_code AS travel_id",
        "user_code",
        "origin",
        "destination",
        "flight_type",
        "agency",
        "departure_date",
        "price",
        "flight_hours AS time_",
        "distance_km AS distance",
    )


def _filter_new_tickets(stored: DataFrame, tickets: DataFrame) -> DataFrame:
    ticket_hash = F.xxhash64(*TICKET_SCHEMA).alias("digest")
    hash_matches = lookup(
        stored.select("*", ticket_hash),
        tickets.select(ticket_hash),
        ["digest"],
        "left_semi",
    )
    return join_on(
        tickets,
        hash_matches.hint("merge"),
        list(TICKET_SCHEMA),
        "left_anti",
        null_safe=True,
    )
