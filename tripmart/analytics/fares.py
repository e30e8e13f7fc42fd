"""Fare reports: route statistics, outliers, missed savings and class mix by demographic.

A *market* is a combination of origin, destination and flight type in which fares are comparable.
Refunds and free tickets (price <= 0) do not represent real fares and are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import parse_feed_date
from tripmart.operators.joins import join_on, lookup
from tripmart.operators.medians import exact_medians
from tripmart.session import materialize

MARKET_KEYS = ["origin", "destination", "flight_type"]


def compute_route_statistics(flights: DataFrame) -> DataFrame:
    """Compute each market's flight count, min, max, mean and exact median fare, and fare per km.

    A null flight type forms its own group. Fare per km uses only flights with a positive distance.
    """
    has_distance = F.col("distance_km") > 0
    valid_fares = flights.filter(
        "origin IS NOT NULL AND destination IS NOT NULL AND price > 0"
    )
    total_spend, total_km = (
        total(name, has_distance).cast("double") for name in ("price", "distance_km")
    )
    summary = valid_fares.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("flights"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count("*")).alias("mean_price"),
        F.try_divide(total_spend, total_km).alias("price_per_km"),
    )
    medians = exact_medians(valid_fares, MARKET_KEYS, "price")
    return join_on(summary, medians, MARKET_KEYS, null_safe=True).selectExpr(
        *summary.columns[:-1], "double(median) AS median_price", "price_per_km"
    )


def find_fare_outliers(flights: DataFrame, factor: int = 2) -> DataFrame:
    """Return tickets priced above ``median * factor`` or below ``median / factor`` for their market."""
    valid_fares = _filter_valid_fares(flights).select(
        "travel_code", *MARKET_KEYS, "agency", "date_text", "price"
    )
    medians = exact_medians(valid_fares, MARKET_KEYS, "price").selectExpr(
        *MARKET_KEYS, "CAST(median AS decimal(19,3)) AS median_price"
    )
    price = F.col("price")
    median = F.col("median_price")
    return (
        lookup(valid_fares, materialize(medians), MARKET_KEYS)
        .filter((price > median * factor) | (price * factor < median))
        .select(*valid_fares.columns, "median_price")
    )


def compute_missed_savings(
    users: DataFrame, flights: DataFrame, flexible_days: int = 3
) -> DataFrame:
    """Compute each client's potential savings at the market's lowest fare within ``flexible_days``.

    Each ticket is attributed to its traveller's company; unknown travellers get a null company.
    The lowest fare comes from a sliding window over each market's daily minimums, which avoids
    a self-join on tickets.
    """
    tickets = (
        _filter_valid_fares(flights)
        .select(
            *MARKET_KEYS,
            F.unix_date(parse_feed_date()).alias("day"),
            "user_code",
            "price"
        )
        .dropna(subset="day")
    )
    sliding_window = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy("day")
        .rangeBetween(-flexible_days, flexible_days)
    )
    lowest_fares = tickets.groupBy(*MARKET_KEYS, "day").agg(
        F.min(F.min("price")).over(sliding_window).alias("best")
    )
    traveller_totals = (
        lookup(tickets, materialize(lowest_fares), [*MARKET_KEYS, "day"])
        .groupBy("user_code")
        .agg(
            F.count("*").alias("flights"),
            F.expr("count_if(price > best) AS dearer_flights"),
            total("price").alias("spend"),
            total(F.expr("price - best")).alias("savings"),
        )
    )
    return (
        traveller_totals.join(users, "user_code", "left")
        .groupBy("company")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("dearer_flights").alias("dearer_flights"),
            total("spend").alias("spend"),
            total("savings").alias("savings"),
        )
    )


def compute_class_mix(users: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the flight count, spend and share of each flight type by gender and ten-year age band.

    Unknown travellers are excluded. Ages outside 1 to 120 are invalid and get a null age band.
    """
    travellers = users.selectExpr(
        "user_code",
        "gender",
        "if(age BETWEEN 1 AND 120, age - age % 10, NULL) AS age_band",
    )
    demographic_window = Window.partitionBy("gender", "age_band")
    return (
        flights.groupBy("user_code", "flight_type")
        .agg(F.count("*").alias("flights"), total("price").alias("spend"))
        .join(travellers, "user_code")
        .groupBy("gender", "age_band", "flight_type")
        .agg(F.sum("flights").alias("flights"), total("spend").alias("spend"))
        .withColumn(
            "flight_share", F.col("flights") / F.sum("flights").over(demographic_window)
        )
    )


def _filter_valid_fares(flights: DataFrame) -> DataFrame:
    return flights.filter("price > 0").dropna(subset=MARKET_KEYS)
