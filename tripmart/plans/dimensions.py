"""Build the six dimensions from the normalized tables.

Surrogate keys are assigned consecutively from 1 in natural key order, so loading the same data
always produces the same keys.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import dates
from tripmart.operators.ordering import next_key, nulls_last, number_rows
from tripmart.plans import star
from tripmart.sources.tables import Table


def with_load_time(table: Table, df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp and conform the result to the table's schema."""
    return table.conform(
        df.withColumn("Timestamp", dates.timestamp_ntz_literal(load_time))
    )


def build_time_dimension(date_range: DataFrame, load_time: datetime) -> DataFrame:
    """Build one row per day from ``first_date`` to ``last_date`` of the one-row ``date_range``.

    Weeks are ISO weeks, so near New Year a day's week can belong to another year.
    """
    day = F.col("Full_date")
    monday = dates.week_start(day)
    days = dates.explode_date_range(date_range, "Full_date").withColumns(
        {
            "Date_key": dates.date_key(day),
            "Day_of_week": F.weekday(day) + 1,
            "Day_num_in_month": F.dayofmonth(day),
            "Day_num_overall": F.datediff(day, "first_date") + 1,
            "Day_name": F.date_format(day, "EEEE"),
            "Day_abbrev": F.dayname(day),
            "Weekday_flag": F.when(dates.is_weekend(day), "Weekend").otherwise(
                "Weekday"
            ),
            "Week_num_in_year": F.weekofyear(day),
            "Week_begin_date": monday,
            "Week_begin_date_key": dates.date_key(monday),
            "Month_": F.month(day),
            "Month_name": F.date_format(day, "MMMM"),
            "Month_abbrev": F.monthname(day),
            "Quarter_": F.quarter(day),
            "Year_": F.year(day),
            "Yearmo": dates.year_month(day),
            "Month_end_flag": F.when(day < F.last_day(day), "Not Month End").otherwise(
                "Month End"
            ),
            "Same_day_year_ago": dates.same_day_year_ago(day),
        }
    )
    return with_load_time(star.TIME_DIM, days.drop(*date_range.columns), load_time)


def build_hotels_dimension(hotels: DataFrame, load_time: datetime) -> DataFrame:
    """Build the hotel dimension from HOTELS, reusing its generated ids as surrogate keys."""
    df = hotels.selectExpr(
        "id AS hotels_id", "name_", "place AS Place", "id AS Hotels_SK"
    )
    return with_load_time(star.HOTELS_DIM, df, load_time)


def build_users_dimension(
    users: DataFrame, load_time: datetime, first_key: int = 1
) -> DataFrame:
    """Build the traveller dimension from USERS, including travellers with no trips."""
    return with_load_time(
        star.USERS_DIM, number_rows(users, ["id"], "Users_SK", first_key), load_time
    )


def summarize_flight_attributes(flights: DataFrame) -> DataFrame:
    """Aggregate FLIGHTS in one scan for the time dimension and the :func:`value_dimension` tables.

    Returns the first and last departure dates per combination of airports, fare class and airline.
    """
    return flights.groupBy(*star.FLIGHT_ROLES).agg(
        F.min("departure_date").alias("first_date"),
        F.max("departure_date").alias("last_date"),
    )


def value_dimension(
    table: Table,
    flights: DataFrame,
    load_time: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the airport, fare class or airline dimension ``table`` from distinct flight values.

    Null gets its own row, ordered last, so a flight with a missing value still has a key. If the
    ``stored`` dimension is given, only new values are returned, continuing its key sequence.
    """
    value_col, _, key_col = table.columns
    roles = [
        role for role, (_, dimension) in star.FLIGHT_ROLES.items() if dimension is table
    ]
    values = flights.select(F.explode(F.array(*roles)).alias(value_col)).distinct()
    first_key = 1
    if stored is not None:
        values = values.exceptAll(stored.select(value_col))
        first_key = next_key(stored, key_col)
    return with_load_time(
        table, number_rows(values, nulls_last(value_col), key_col, first_key), load_time
    )
