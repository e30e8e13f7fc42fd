"""The agency's five business questions: its top clients, cities, quarters, hotels and travellers.

Each function ranks one of the aggregates in :mod:`tripmart.analytics.measures`. Ties are broken
deterministically, so reports are reproducible across runs.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import FeedMeasures, WarehouseMeasures
from tripmart.functions.amounts import TOTAL_TYPE
from tripmart.functions.dates import quarter_label
from tripmart.operators.joins import choose_join
from tripmart.operators.ordering import descending_ranks, first_per_group, top_rows
from tripmart.plans.layers import read_layer
from tripmart.plans.star import STAR_TABLES
from tripmart.session import materialize, run_concurrently
from tripmart.sources.store import Store
from tripmart.sources.tables import Table

DASHBOARD = Table(
    "dashboard_answers",
    {"question": "string", "answer": "string", "measure": TOTAL_TYPE},
)


def rank_clients(spend: DataFrame) -> DataFrame:
    """Add ``flight_rank`` and ``hotel_rank`` to each company; equal spend shares a rank."""
    spend = materialize(spend)
    rank_cols = {"flight_spend": "flight_rank", "hotel_spend": "hotel_rank"}
    tasks = [
        partial(descending_ranks, spend, measure, name)
        for measure, name in rank_cols.items()
    ]
    join, *rank_dfs = run_concurrently(
        spend.sparkSession, partial(choose_join, spend), *tasks
    )
    ranked = spend
    for measure, rank_df in zip(rank_cols, rank_dfs):
        ranked = join(ranked, rank_df, [measure])
    return ranked.select(*spend.columns, *rank_cols.values())


def get_top_destinations(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` airports with the most arrivals, including connections and return legs."""
    return top_rows(
        arrivals.dropna(subset="airport"), [F.desc("flights"), "airport"], k
    )


def get_peak_quarters(quarterly_trips: DataFrame) -> DataFrame:
    """Return the quarter with the most trips in each year, taking the earliest on a tie."""
    return first_per_group(quarterly_trips, ["Year_"], [F.desc("trips"), "Quarter_"])


def compute_yearly_trend(quarterly_trips: DataFrame) -> DataFrame:
    """Count trips per year, with the change from the previous year that has trips."""
    yearly_trips = quarterly_trips.groupBy("Year_").agg(F.sum("trips").alias("trips"))
    # An unpartitioned window is safe because there is only one row per year.
    previous_trips = F.lag("trips").over(Window.orderBy("Year_"))
    return yearly_trips.withColumn("trips_change", F.col("trips") - previous_trips)


def get_top_hotel_per_city(stays: DataFrame) -> DataFrame:
    """Return the hotel with the most stays in each city."""
    return first_per_group(stays, ["Place"], [F.desc("stays"), "name_"])


def get_top_hotels(stays: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` hotels with the most stays."""
    return top_rows(stays, [F.desc("stays"), "name_", "Place"], k)


def get_top_travellers(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` travellers who own the most trips."""
    return top_rows(trips, [F.desc("trips"), "id"], k)


def build_dashboard_answers(measures: FeedMeasures | WarehouseMeasures) -> DataFrame:
    """Build one (question, answer, measure) row per answer to the five business questions."""
    spend = materialize(measures.client_spend())

    def get_top_spenders(measure: str) -> DataFrame:
        return spend.filter(F.col(measure) == spend.select(F.max(measure)).scalar())

    def to_answers(
        question: str, df: DataFrame, answer: Column | str, measure: str
    ) -> DataFrame:
        report = df.select(F.lit(question), answer, measure)
        return DASHBOARD.conform(report.toDF(*DASHBOARD.columns))

    peak_quarters = get_peak_quarters(measures.quarterly_trips())
    top_hotel = get_top_hotels(measures.hotel_stays(), 1)
    answer_dfs = [
        to_answers(
            "top_client_flights",
            get_top_spenders("flight_spend"),
            "company",
            "flight_spend",
        ),
        to_answers(
            "top_client_hotels",
            get_top_spenders("hotel_spend"),
            "company",
            "hotel_spend",
        ),
        to_answers(
            "top_destination",
            get_top_destinations(measures.arrivals(), 1),
            "airport",
            "flights",
        ),
        to_answers(
            "peak_quarter", peak_quarters, quarter_label("Year_", "Quarter_"), "trips"
        ),
        to_answers(
            "top_hotel", top_hotel, F.concat_ws(", ", "name_", "Place"), "stays"
        ),
        to_answers(
            "top_traveller",
            get_top_travellers(measures.traveller_trips()),
            "id",
            "trips",
        ),
    ]
    return reduce(DataFrame.unionByName, answer_dfs)


def write_dashboard(warehouse: Store, load_name: str) -> DataFrame:
    """Build the dashboard from a published warehouse, write it there and return the stored rows."""
    measures = WarehouseMeasures(read_layer(warehouse, STAR_TABLES))
    warehouse.write(DASHBOARD, build_dashboard_answers(measures), load_name)
    return warehouse.read(DASHBOARD, load_name)
