"""Match hotel check-ins to inbound flights from the two streaming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.dates import parse_feed_date, year_month
from tripmart.operators.joins import lookup
from tripmart.session import materialize
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table
from tripmart.streaming.runner import start

# Maximum difference between the received_at timestamps of a matching stay and flight.
MATCH_WINDOW_HOURS = 168

STAY_ARRIVALS = Table(
    "stay_arrivals",
    {
        "travel_code": "bigint",
        "check_in": "date",
        "hotel_name": "string",
        "place": "string",
        "origin": "string",
        "agency": "string",
        "stay_received": "timestamp_ntz",
        "flight_received": "timestamp_ntz",
    },
    LoadMode.APPENDS,
)
_VISIT_KEY_SCHEMA = {"travel_code": "bigint", "place": "string", "check_in": "date"}
# History of flight arrivals and hotel check-ins, each tagged with its micro-batch's load ID.
VISITS = Table(
    "visits",
    {
        **_VISIT_KEY_SCHEMA,
        "is_flight": "boolean",
        "hotel_name": "string",
        "origin": "string",
        "agency": "string",
        "received_at": "timestamp_ntz",
        "batch": "string",
        "yearmo": "int",
    },
    LoadMode.APPENDS,
    partition_by="yearmo",
)


def match_stays(
    flights: DataFrame, hotels: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that joins stays to flights on trip, city and date, and appends the matches.

    Files may arrive out of order. A stream-stream join would need a watermark and drop late rows,
    so the history is kept in a table partitioned by month instead. Each micro-batch reads the
    partitions for its months, filters them to its join keys, and matches the resulting rows.
    """

    def append_matches(batch_df: DataFrame, load_id: str) -> None:
        store.write(VISITS, batch_df.withColumn("batch", F.lit(load_id)), load_id)
        new_df = store.read(VISITS, load_id)
        months = [month for (month,) in new_df.select("yearmo").distinct().collect()]
        history_df = store.read(VISITS, partitions=months).filter(
            F.col("batch") != load_id
        )
        # Materialize so the joins below read plain shuffles, where Spark can split skewed keys.
        history_df = materialize(
            lookup(
                history_df,
                new_df.select(*_VISIT_KEY_SCHEMA).distinct(),
                _VISIT_KEY_SCHEMA,
                "left_semi",
            )
        )
        matches_df = _join_stays_to_flights(
            new_df, new_df.unionByName(history_df)
        ).unionByName(_join_stays_to_flights(history_df, new_df))
        store.write(STAY_ARRIVALS, matches_df, load_id)

    arrivals = flights.withColumns(
        {"is_flight": F.lit(True), "place": F.col("destination")}
    )
    visits = (
        arrivals.unionByName(
            hotels.withColumn("is_flight", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("check_in", parse_feed_date())
        .withColumn("yearmo", year_month("check_in"))
        .dropna(subset=list(_VISIT_KEY_SCHEMA))
        .select(*[name for name in VISITS.columns if name != "batch"])
    )
    return start(visits, store, STAY_ARRIVALS, append_matches, every)


def _join_stays_to_flights(
    stay_source_df: DataFrame, flight_source_df: DataFrame
) -> DataFrame:
    stays = stay_source_df.filter("NOT is_flight").selectExpr(
        *_VISIT_KEY_SCHEMA, "hotel_name", "received_at AS stay_received"
    )
    flights = flight_source_df.filter("is_flight").selectExpr(
        *_VISIT_KEY_SCHEMA, "origin", "agency", "received_at AS flight_received"
    )
    return stays.join(flights, list(_VISIT_KEY_SCHEMA)).filter(
        f"abs(stay_received - flight_received) <= INTERVAL {MATCH_WINDOW_HOURS} HOURS"
    )
