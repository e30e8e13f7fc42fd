"""Demand reports: year-over-year arrivals, weekly flights per airline and airline route share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import dates
from tripmart.functions.amounts import sum_counts
from tripmart.session import materialize


def count_daily_flights(flights: DataFrame, key: str) -> DataFrame:
    """Count ``flights`` per ``key`` and valid departure ``day``, materialized for reuse."""
    # Pre-aggregate on the raw date string so each date is parsed once per key, not once per row.
    return materialize(
        flights.groupBy(key, "date_text")
        .count()
        .groupBy(key, dates.parse_feed_date().alias("day"))
        .agg(F.sum("count").alias("flights"))
    ).filter("day IS NOT NULL")


def compare_arrivals_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare daily arrivals per city with the same calendar day of the previous year.

    A day is included if either count is positive.
    """
    daily_counts = count_daily_flights(flights, "destination")
    day = F.col("day")
    next_year_day = F.add_months("day", 12)
    max_date = daily_counts.select(F.max("day")).scalar()
    # Explode each count to its own date and the dates that use it as their prior-year baseline:
    # the same day next year and, for 1 March, the preceding 29 February.
    exploded = daily_counts.dropna(subset="destination").withColumn(
        "flight_date",
        F.explode(F.array(day, next_year_day, F.date_sub(next_year_day, 1))),
    )
    exploded = exploded.withColumn(
        "same_day_year_ago", dates.same_day_year_ago("flight_date")
    )
    is_current = day == F.col("flight_date")
    is_year_ago = day == F.col("same_day_year_ago")
    return (
        exploded.filter((is_current | is_year_ago) & (F.col("flight_date") <= max_date))
        .groupBy("destination", "flight_date", "same_day_year_ago")
        .agg(
            sum_counts("flights", is_current).alias("flights"),
            sum_counts("flights", is_year_ago).alias("flights_year_ago"),
        )
    )


def count_weekly_flights_by_airline(
    flights: DataFrame, window_weeks: int = 4
) -> DataFrame:
    """Count flights per airline and week, including empty weeks, with a trailing moving average."""
    daily_counts = count_daily_flights(
        flights.filter("agency IS NOT NULL"), "agency"
    ).withColumn("week_begin_date", dates.week_start("day"))
    date_range = dates.date_range_as_scalar(
        dates.get_date_range(daily_counts, "week_begin_date")
    )
    week_starts = F.sequence(
        date_range.first_date, date_range.last_date, F.expr("INTERVAL 7 DAYS")
    )
    week_spine = (
        daily_counts.select("agency")
        .distinct()
        .withColumn("week_begin_date", F.explode(week_starts))
    )
    trailing_window = (
        Window.partitionBy("agency")
        .orderBy("week_begin_date")
        .rowsBetween(1 - window_weeks, 0)
    )
    return (
        daily_counts.unionByName(week_spine, allowMissingColumns=True)
        .groupBy("agency", "week_begin_date")
        .agg(
            sum_counts("flights").alias("flights"),
            sum_counts("flights", dates.is_weekend("day")).alias("weekend_flights"),
        )
        .withColumn("moving_average", F.avg("flights").over(trailing_window))
    )


def compute_airline_shares(flights: DataFrame) -> DataFrame:
    """Compute each airline's flight count, share and rank per year and undirected city pair."""
    legs = flights.filter("origin != destination").select(
        F.least("origin", "destination").alias("city_a"),
        F.greatest("origin", "destination").alias("city_b"),
        F.year(dates.parse_feed_date()).alias("flight_year"),
        "agency",
    )
    route_year_window = Window.partitionBy("city_a", "city_b", "flight_year")
    return (
        legs.dropna()
        .groupBy(*legs.columns)
        .agg(F.count("*").alias("flights"))
        .withColumn(
            "flight_share", F.col("flights") / F.sum("flights").over(route_year_window)
        )
        .withColumn(
            "ranking", F.rank().over(route_year_window.orderBy(F.desc("flights")))
        )
    )
