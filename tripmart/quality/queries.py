"""Data quality reports over the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from tripmart.plans.queries import LOAD_TIME
from tripmart.plans.star import STAR_TABLES
from tripmart.quality import billing, names, reconciliation
from tripmart.quality.integrity import check_keys
from tripmart.quality.profile import profile_tables
from tripmart.sources.feeds import read_feeds, read_flights, read_hotels, read_users


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and max string length per column of the three feeds."""
    users, flights, hotels = read_feeds(spark, data_dir)
    return profile_tables(
        {"users_feed": users, "flights_feed": flights, "hotels_feed": hotels}
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts from the feeds through to the trip snapshot."""
    return reconciliation.reconcile(read_feeds(spark, data_dir))


def trip_owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that reference multiple travellers, with the spend reassigned to the owner."""
    flights = read_flights(spark, data_dir)
    hotels = read_hotels(spark, data_dir)
    return reconciliation.find_owner_conflicts(flights, hotels)


def repeated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate tickets in the flights feed."""
    return billing.repeated_tickets(read_flights(spark, data_dir))


def stay_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotels whose totals differ from nights times the nightly price."""
    return billing.find_misbilled_hotels(read_hotels(spark, data_dir))


def stays_without_matching_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with no flight in the same trip that reaches their location in time."""
    return billing.find_unmatched_stays(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a city to its canonical spelling."""
    return names.find_place_spellings(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def duplicate_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travellers registered more than once under the same or nearly the same name."""
    return names.find_duplicate_registrations(read_users(spark, data_dir))
