"""Measures for the agency's five business questions, computed from the feeds or the warehouse.

Both sources give the same results. The warehouse is faster once published; the feeds can be
queried without a load. In both cases rows are aggregated before the join to travellers, so a
pooled account contributes one row like any other traveller and does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.plans import star
from tripmart.plans.bookings import join_owners, aggregate_by_trip
from tripmart.plans.layers import Tables
from tripmart.plans.snapshot import aggregate_trip_measures
from tripmart.sources.tables import Table


class FeedMeasures:
    """Measures computed from the traveller feed and bookings with a ``defect`` column."""

    def __init__(self, users: DataFrame, bookings: DataFrame):
        self._users, self._bookings = users, bookings

    def client_spend(self) -> DataFrame:
        """Sum ``flight_spend`` and ``hotel_spend`` per ``company``."""
        trips = aggregate_trip_measures(self._bookings).selectExpr(
            "owner_code", "Flights_cost AS flight_spend", "Hotels_cost AS hotel_spend"
        )
        owner_spend = join_owners(
            _sum_spend_by(trips, "owner_code"), self._users, "company"
        )
        return _sum_spend_by(owner_spend, "company")

    def arrivals(self) -> DataFrame:
        """Count arriving ``flights`` per ``airport``."""
        return self._count_bookings("is_flight", ["place"]).toDF("airport", "flights")

    def hotel_stays(self) -> DataFrame:
        """Count ``stays`` per hotel, keyed by ``Place`` and ``name_``."""
        counts = self._count_bookings("NOT is_flight", ["place", "hotel_name"])
        return counts.toDF("Place", "name_", "stays")

    def quarterly_trips(self) -> DataFrame:
        """Count ``trips`` by the ``Year_`` and ``Quarter_`` of their start date."""
        trip_starts = self._flown_trips().selectExpr(
            "owner_code",
            "CAST(Start_Date_key DIV 10000 AS int) AS Year_",
            "CAST((Start_Date_key DIV 100 % 100 + 2) DIV 3 AS int) AS Quarter_",
        )
        owner_counts = join_owners(
            trip_starts.groupBy(*trip_starts.columns).count(), self._users
        )
        return owner_counts.groupBy("Year_", "Quarter_").agg(
            F.sum("count").alias("trips")
        )

    def traveller_trips(self) -> DataFrame:
        """Count ``trips`` per traveller, with their ``id``, ``company`` and ``name_``."""
        counts = self._flown_trips().groupBy("owner_code").count()
        return join_owners(counts, self._users, "company", "user_name").selectExpr(
            "owner_code AS id", "company", "user_name AS name_", "count AS trips"
        )

    def _flown_trips(self) -> DataFrame:
        return aggregate_trip_measures(self._bookings).filter("Flights_count > 0")

    def _count_bookings(self, condition: str, group_keys: list[str]) -> DataFrame:
        is_included = F.expr(f"{condition} AND defect IS NULL")
        # Excluded rows only help resolve the owner; nulling their keys collapses them to one per trip.
        bookings = self._bookings.withColumns(
            {name: F.when(is_included, F.col(name)) for name in group_keys}
        )
        owner_counts = (
            aggregate_by_trip(
                bookings, F.count_if(is_included).alias("count"), by=group_keys
            )
            .filter("count > 0")
            .groupBy("owner_code", *group_keys)
            .agg(F.sum("count").alias("count"))
        )
        return (
            join_owners(owner_counts, self._users)
            .groupBy(*group_keys)
            .agg(F.sum("count"))
        )


class WarehouseMeasures:
    """The same measures as :class:`FeedMeasures`, computed from the star schema tables."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def client_spend(self) -> DataFrame:
        """Sum ``flight_spend`` and ``hotel_spend`` per ``company``."""
        flights = self._tables[star.FLIGHTS_FACTS].selectExpr(
            "Users_SK", "price AS flight_spend"
        )
        stays = self._tables[star.STAYS_FACTS].selectExpr(
            "Users_SK", "total AS hotel_spend"
        )
        owner_spend = _sum_spend_by(
            flights.unionByName(stays, allowMissingColumns=True), "Users_SK"
        )
        return _sum_spend_by(
            owner_spend.join(self._tables[star.USERS_DIM], "Users_SK"), "company"
        )

    def arrivals(self) -> DataFrame:
        """Count arriving ``flights`` per ``airport``."""
        counts = self._count(
            star.FLIGHTS_FACTS, "Destination_SK", star.AIRPORTS_DIM, "Airport_SK"
        )
        return counts.selectExpr("airport", "count AS flights")

    def hotel_stays(self) -> DataFrame:
        """Count ``stays`` per hotel, keyed by ``Place`` and ``name_``."""
        counts = self._count(star.STAYS_FACTS, "hotel_SK", star.HOTELS_DIM, "Hotels_SK")
        return counts.selectExpr("Place", "name_", "count AS stays")

    def quarterly_trips(self) -> DataFrame:
        """Count ``trips`` by the ``Year_`` and ``Quarter_`` of their start date."""
        daily_counts = self._count(
            star.TRAVELS_SNAP, "Start_Date_key", star.TIME_DIM, "Date_key"
        )
        return daily_counts.groupBy("Year_", "Quarter_").agg(
            F.sum("count").alias("trips")
        )

    def traveller_trips(self) -> DataFrame:
        """Count ``trips`` per traveller, with their ``id``, ``company`` and ``name_``."""
        counts = self._count(star.TRAVELS_SNAP, "Users_SK", star.USERS_DIM, "Users_SK")
        return counts.selectExpr("id", "company", "name_", "count AS trips")

    def _count(
        self,
        fact_table: Table,
        foreign_key: str,
        dimension_table: Table,
        dimension_key: str,
    ) -> DataFrame:
        counts = (
            self._tables[fact_table]
            .groupBy(F.col(foreign_key).alias(dimension_key))
            .count()
        )
        return counts.join(self._tables[dimension_table], dimension_key)


def _sum_spend_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        total("flight_spend").alias("flight_spend"),
        total("hotel_spend").alias("hotel_spend"),
    )
