"""Feed date ranges and the chronological sequence of departures and check-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import date_key, get_date_range
from tripmart.operators.ordering import nulls_last, number_rows
from tripmart.plans.bookings import all_bookings, flight_date_range, stay_bookings


def feed_date_ranges(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return the first and last valid dates of each feed, or nulls if it has none."""
    flight_range = flight_date_range(flights).selectExpr("'flights' AS feed", "*")
    stay_range = get_date_range(stay_bookings(hotels), "day").selectExpr(
        "'hotels' AS feed", "*"
    )
    return flight_range.unionByName(stay_range)


def build_event_sequence(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Number all departures and check-ins from 1, ordered by date, trip and kind, nulls last."""
    events = all_bookings(flights, hotels).select(
        F.col("travel_code").alias("travel_id"),
        F.when(F.col("is_flight"), "flight").otherwise("stay").alias("kind"),
        date_key("day").alias("date_key"),
    )
    sort_keys = nulls_last("date_key", "travel_id", "kind")
    return number_rows(events, sort_keys, "event_no").select(
        "event_no", *events.columns
    )
