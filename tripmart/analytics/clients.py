"""Spend per client company over time, using the same business rules as the warehouse.

Both reports take the traveller feed and bookings with a ``defect`` column. A booking is attributed
to its trip owner's company and its own date; travellers with a null company form one client.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE, total
from tripmart.functions.dates import year_month
from tripmart.operators.skew import Job, apply_by_key
from tripmart.plans.bookings import join_owners, aggregate_by_trip
from tripmart.session import materialize


def build_spend_rollup(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Roll up spend and exact trip and traveller counts by quarter, year, company and grand total.

    Each trip has one owner and each owner one company, so distinct counts are additive along that
    hierarchy. Aggregating by owner and then by company avoids a distinct aggregate and reduces
    the row count at every stage.
    """
    period_columns = ["Year_", "Quarter_"]
    spend_aggs = [total(name).alias(name) for name in ("flight_spend", "hotel_spend")]
    previous_period = F.lag("period").over(
        Window.partitionBy("travel_code").orderBy("period")
    )
    quarterly_spend = _aggregate_trip_spend(bookings, "quarter").withColumn(
        "earlier", previous_period
    )

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        # At the yearly and all-time grains, count a trip only in its first quarter of that period.
        stack_expr = """stack(3,
            year(period), quarter(period), true,
            year(period), NULL, earlier IS NULL OR year(earlier) < year(period),
            NULL, NULL, earlier IS NULL
        ) AS (Year_, Quarter_, is_first)"""
        return (
            df.selectExpr("*", stack_expr)
            .groupBy("owner_code", *period_columns)
            .agg(*spend_aggs, F.count_if("is_first").alias("trips"))
        )

    grains = F.expr("""CASE
        WHEN Quarter_ IS NOT NULL THEN array('quarter')
        WHEN Year_ IS NOT NULL THEN array('year')
        ELSE array('company', 'total')
    END""")
    return (
        _aggregate_by_owner(quarterly_spend, users, aggregate_by_period)
        .withColumn("grain", F.explode(grains))
        .withColumn("company", F.when(F.col("grain") != "total", F.col("company")))
        .groupBy("grain", "company", *period_columns)
        .agg(
            *spend_aggs, F.sum("trips").alias("trips"), F.count("*").alias("travellers")
        )
    )


def build_monthly_statement(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each client's gap-filled monthly spend, year-to-date total and month-over-month change."""

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        spend = total(F.expr("flight_spend + hotel_spend")).alias("spend")
        return df.groupBy("owner_code", "period").agg(spend)

    active_months = (
        _aggregate_by_owner(
            _aggregate_trip_spend(bookings, "month"), users, aggregate_by_month
        )
        .groupBy("company", "period")
        .agg(total("spend").alias("spend"))
    )
    # Fill the gaps between active months with zero-spend rows. Each company's window partition
    # has one row per month, regardless of booking volume.
    company_window = Window.partitionBy("company")
    fill_until = F.coalesce(
        F.add_months(F.lead("period").over(company_window.orderBy("period")), -1),
        "period",
    )
    all_months = (
        active_months.withColumn("until", fill_until)
        .withColumn(
            "step", F.explode(F.expr("sequence(0, int(months_between(until, period)))"))
        )
        .withColumn("month", F.add_months("period", "step"))
        .withColumn("spend", F.expr("if(step = 0, spend, 0)"))
    )
    company_year_window = Window.partitionBy("company", F.year("month"))
    year_to_date = F.sum("spend").over(company_year_window.orderBy("month"))
    spend_change = F.col("spend") - F.lag("spend").over(company_window.orderBy("month"))
    return all_months.select(
        "company",
        year_month("month").alias("yearmo"),
        "spend",
        year_to_date.cast(TOTAL_TYPE).alias("year_to_date"),
        spend_change.cast(TOTAL_TYPE).alias("spend_change"),
    )


def _aggregate_by_owner(
    trips: DataFrame, users: DataFrame, aggregate_fn: Job
) -> DataFrame:
    """Aggregate each known owner's trips with ``aggregate_fn`` and join the owner's ``company``.

    Owner cardinality grows with the number of trips, so owners are also partitioned into tasks of
    bounded size. The trips are materialized first because partitioning scans them more than once.
    """
    owned_trips = materialize(trips.dropna(subset="owner_code").drop("travel_code"))
    return apply_by_key(
        owned_trips,
        ["owner_code"],
        lambda df: join_owners(aggregate_fn(df), users, "company"),
    )


def _aggregate_trip_spend(bookings: DataFrame, grain: str) -> DataFrame:
    """Sum valid bookings' spend per trip and ``period``, the first day of a month or quarter."""
    is_flight = F.col("is_flight")
    return aggregate_by_trip(
        bookings.withColumn(
            "period", F.when(F.isnull("defect"), F.trunc("day", grain))
        ),
        total("amount", is_flight).alias("flight_spend"),
        total("amount", ~is_flight).alias("hotel_spend"),
        by=["period"],
    ).dropna(subset="period")
