"""Forecast weekly arrivals per city from the same weeks of earlier years.

The forecast is a city's level (its weekly mean over the last year) times a seasonal factor.
A small city's weekly history is mostly noise, so its factor is shrunk towards the network-wide
factor, which is in turn shrunk towards 1. The forecast is flat for weeks with no history.

No rows are discarded as outliers. Network seasonality is the median across years, so a recurring
peak of any size is forecast, while a spike in only one of several years is not.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.analytics.demand import count_daily_flights
from tripmart.functions.amounts import sum_counts
from tripmart.operators.joins import join_broadcast
from tripmart.session import materialize

LEVEL_DAYS = 364

# The number of historical flights at which a week's observed ratio and its prior weigh equally.
CITY_PRIOR_FLIGHTS = 1000
NETWORK_PRIOR_FLIGHTS = 30


def forecast_arrivals(
    flights: DataFrame, first_monday: date, horizon_weeks: int = 12
) -> DataFrame:
    """Return ``forecast_flights`` and ``actual_flights`` per city and week from ``first_monday``.

    Only flights dated before ``first_monday`` are used for training, and only their destination
    cities are returned.
    """
    if not 1 <= horizon_weeks <= 52:
        raise ValueError("A forecast reaches from 1 to 52 weeks ahead.")
    start = F.lit(first_monday)
    daily_counts = count_daily_flights(
        flights.filter("destination IS NOT NULL"), "destination"
    ).withColumns(
        {
            "age": F.datediff(start, "day"),
            **_relative_year_and_week(F.col("day"), start),
        }
    )
    weekly_history = _compute_weekly_scales(daily_counts)
    [(day_count, max_age_days)] = weekly_history.selectExpr(
        "coalesce(sum(days), 0)", "coalesce(max(age), 1)"
    ).collect()

    # Compute each city's expected historical demand per week, assuming no seasonality. The
    # broadcast tables have at most one row per calendar week.
    scales = weekly_history.select("year", "week", "scale")
    daily_with_scales = join_broadcast(daily_counts, scales, ["year", "week"], "left")
    days_per_week = weekly_history.groupBy("week").agg(F.sum("days").alias("count"))
    city_weeks = join_broadcast(
        _aggregate_city_weeks(daily_with_scales, horizon_weeks),
        days_per_week,
        ["week"],
        "left",
    )
    expected = F.col("ever") * F.coalesce("count", F.lit(0)) / max(day_count, 1)
    city_weeks = materialize(city_weeks.withColumn("expected", expected))
    network_factors = city_weeks.groupBy("week").agg(
        _smoothed_ratio(
            F.sum("seen"), F.sum("expected"), F.lit(1), NETWORK_PRIOR_FLIGHTS
        ).alias("shared")
    )

    seasonal_factor = _smoothed_ratio(
        F.col("seen"), F.col("expected"), F.col("shared"), CITY_PRIOR_FLIGHTS
    )
    level = F.col("recent") * 7 / min(max_age_days, LEVEL_DAYS)
    return join_broadcast(city_weeks, network_factors, ["week"]).select(
        "destination",
        F.date_add(start, F.col("week") * 7).alias("week_begin_date"),
        "actual_flights",
        (level * seasonal_factor).alias("forecast_flights"),
    )


def _compute_weekly_scales(daily_counts: DataFrame) -> DataFrame:
    """Compute the ``scale`` that adjusts each past ``year`` and ``week`` to typical network volume.

    Typical volume is the latest year's level (the median of its weeks' flights per day) times the
    median, across all years, of the week's ratio to its own year's level.
    """
    weekly_rates = (
        daily_counts.filter("age > 0")
        .groupBy("year", "week")
        .agg(F.sum("flights").alias("flights"), F.collect_set("age").alias("ages"))
        .selectExpr("year", "week", "flights / size(ages) AS rate", "ages")
        .withColumn("level", F.median("rate").over(Window.partitionBy("year")))
    )
    seasonal_factor = F.median(F.col("rate") / F.col("level")).over(
        Window.partitionBy("week")
    )
    latest_level = F.max_by("level", "year").over(Window.partitionBy())
    return materialize(
        weekly_rates.withColumn(
            "scale", latest_level * seasonal_factor / F.col("rate")
        ).selectExpr(
            "year", "week", "scale", "size(ages) AS days", "array_max(ages) AS age"
        )
    )


def _aggregate_city_weeks(daily_counts: DataFrame, horizon_weeks: int) -> DataFrame:
    """Aggregate to one row per forecast week for each city with historical demand.

    Each row has ``actual_flights``, the demand in the same week of past years (``seen``), and the
    city's total demand over all history (``ever``) and over the last year (``recent``).
    """
    age = F.col("age")
    city_window = Window.partitionBy("destination")
    cities = daily_counts.select("destination").distinct()
    week_spine = cities.withColumn("week", F.explode(F.lit(list(range(horizon_weeks)))))
    return (
        daily_counts.withColumn("demand", F.col("flights") * F.col("scale"))
        .unionByName(week_spine, allowMissingColumns=True)
        .groupBy("destination", "week")
        .agg(
            sum_counts("flights", age.between(1 - 7 * horizon_weeks, 0)).alias(
                "actual_flights"
            ),
            sum_counts("demand", age > 0).alias("seen"),
            sum_counts("demand", age.between(1, LEVEL_DAYS)).alias("recent"),
        )
        .withColumns(
            {
                "ever": F.sum("seen").over(city_window),
                "recent": F.sum("recent").over(city_window),
            }
        )
        .filter((F.col("week") < horizon_weeks) & (F.col("ever") > 0))
    )


def _relative_year_and_week(day: Column, start: Column) -> dict[str, Column]:
    """Return the day's ``year`` offset from ``start`` and ``week`` since its last anniversary."""
    year_offset = F.year(day) - F.year(start)
    year_offset = year_offset - (day < F.add_months(start, year_offset * 12)).cast(
        "int"
    )
    week = F.floor(F.datediff(day, F.add_months(start, year_offset * 12)) / 7).cast(
        "int"
    )
    return {"year": year_offset, "week": week}


def _smoothed_ratio(
    observed: Column, expected: Column, prior: Column, prior_weight: int
) -> Column:
    """Return the observed-to-expected ratio, shrunk towards ``prior`` when counts are low."""
    return (observed + prior * prior_weight) / (expected + prior_weight)
