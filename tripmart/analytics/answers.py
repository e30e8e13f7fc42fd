"""Publish the full answer tables for the five business questions from a persisted warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.analytics import questions
from tripmart.analytics.measures import WarehouseMeasures
from tripmart.functions.amounts import TOTAL_TYPE
from tripmart.plans.layers import read_layer
from tripmart.plans.star import STAR_TABLES
from tripmart.session import materialize, run_concurrently
from tripmart.sources.store import Store
from tripmart.sources.tables import Table

_QUARTER_COLUMNS = {"Year_": "int", "Quarter_": "int", "trips": "bigint"}
_HOTEL_COLUMNS = {"Place": "string", "name_": "string", "stays": "bigint"}
_SPEND_COLUMNS = {
    "flight_spend": TOTAL_TYPE,
    "hotel_spend": TOTAL_TYPE,
    "flight_rank": "int",
    "hotel_rank": "int",
}
_TRAVELLER_COLUMNS = {"id": "bigint", "company": "string", "name_": "string"}

TOP_CLIENTS = Table("top_clients", {"company": "string", **_SPEND_COLUMNS})
TOP_DESTINATIONS = Table(
    "top_destinations", {"ranking": "int", "airport": "string", "flights": "bigint"}
)
TRIPS_BY_QUARTER = Table("trips_by_quarter", _QUARTER_COLUMNS)
PEAK_QUARTER = Table("peak_quarter", _QUARTER_COLUMNS)
YEARLY_TRIP_TREND = Table(
    "yearly_trip_trend", {"Year_": "int", "trips": "bigint", "trips_change": "bigint"}
)
TOP_HOTEL_PER_CITY = Table("top_hotel_per_city", _HOTEL_COLUMNS)
TOP_HOTELS = Table("top_hotels", {"ranking": "int", **_HOTEL_COLUMNS})
TOP_TRAVELLERS = Table(
    "top_travellers", {"ranking": "int", **_TRAVELLER_COLUMNS, "trips": "bigint"}
)

OVERVIEW = Table(
    "answer_overview",
    {
        "report": "string",
        "subject": "string",
        "detail": "string",
        "measure": TOTAL_TYPE,
        "second_measure": TOTAL_TYPE,
        "ranking": "int",
        "second_ranking": "int",
    },
)
# Source columns of each answer table, mapped by position to the overview columns from ``subject`` on.
ANSWER_TABLES = {
    TOP_CLIENTS: ("company", None, *_SPEND_COLUMNS),
    TOP_DESTINATIONS: ("airport", None, "flights", None, "ranking", None),
    TRIPS_BY_QUARTER: (*_QUARTER_COLUMNS, None, None, None),
    PEAK_QUARTER: (*_QUARTER_COLUMNS, None, None, None),
    YEARLY_TRIP_TREND: ("Year_", None, "trips", "trips_change", None, None),
    TOP_HOTEL_PER_CITY: (*_HOTEL_COLUMNS, None, None, None),
    TOP_HOTELS: (*_HOTEL_COLUMNS, None, "ranking", None),
    TOP_TRAVELLERS: ("id", "name_", "trips", None, "ranking", None),
}


def publish_answers(warehouse: Store, target: Store, edition: str) -> dict[str, int]:
    """Write the eight answer tables to ``target`` and return the row count of each."""
    spark = warehouse.spark
    measures = WarehouseMeasures(read_layer(warehouse, STAR_TABLES))
    shared_dfs = [measures.quarterly_trips(), measures.hotel_stays()]
    quarterly_trips, hotel_stays = run_concurrently(
        spark, *[partial(materialize, df) for df in shared_dfs]
    )
    builders = {
        TOP_CLIENTS: lambda: questions.rank_clients(measures.client_spend()),
        TOP_DESTINATIONS: lambda: questions.get_top_destinations(measures.arrivals()),
        TRIPS_BY_QUARTER: lambda: quarterly_trips,
        PEAK_QUARTER: lambda: questions.get_peak_quarters(quarterly_trips),
        YEARLY_TRIP_TREND: lambda: questions.compute_yearly_trend(quarterly_trips),
        TOP_HOTEL_PER_CITY: lambda: questions.get_top_hotel_per_city(hotel_stays),
        TOP_HOTELS: lambda: questions.get_top_hotels(hotel_stays),
        TOP_TRAVELLERS: lambda: questions.get_top_travellers(
            measures.traveller_trips()
        ),
    }

    def publish_table(table: Table) -> tuple[str, int]:
        row_count = target.write(table, builders[table](), edition)
        target.register(table)
        return table.name, row_count

    target.create_database()
    return dict(
        run_concurrently(
            spark, *[partial(publish_table, table) for table in ANSWER_TABLES]
        )
    )


def build_answer_overview(target: Store, edition: str | None = None) -> DataFrame:
    """Union the published answer tables into a common schema, tagging each row with its table name."""

    def to_overview_schema(
        table: Table, source_columns: tuple[str | None, ...]
    ) -> DataFrame:
        columns = [F.lit(table.name), *(name or F.lit(None) for name in source_columns)]
        return OVERVIEW.conform(
            target.read(table, edition).select(columns).toDF(*OVERVIEW.columns)
        )

    return reduce(
        DataFrame.unionByName,
        [to_overview_schema(*item) for item in ANSWER_TABLES.items()],
    )
