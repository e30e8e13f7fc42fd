"""Incrementally load stays into the HOTELS and HOTELS_STAYS tables, keeping ids stable."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.ordering import next_key
from tripmart.plans import normalize
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode

HOTEL_LIST = replace(normalize.HOTELS, name="hotel_list", each_load=LoadMode.APPENDS)
KEYED_STAYS = replace(
    normalize.HOTELS_STAYS, name="keyed_stays", each_load=LoadMode.APPENDS
)


def append_new_hotels(store: Store, hotels: DataFrame, delivery: str) -> None:
    """Append the delivery's new hotels, assigning the next ids in order of name and place."""
    register_delivery(store, HOTEL_LIST, delivery, hotels)
    if not store.has_load(HOTEL_LIST, delivery):
        existing = store.read(HOTEL_LIST)
        new_hotels = normalize.get_distinct_hotels(hotels).exceptAll(
            existing.select("name_", "place")
        )
        store.write(
            HOTEL_LIST,
            normalize.build_hotels_table(new_hotels, next_key(existing, "id")),
            delivery,
        )


def append_stays(store: Store, hotels: DataFrame, delivery: str) -> None:
    """Append the delivery's new hotels, then append its stays with the stored hotel ids."""
    append_new_hotels(store, hotels, delivery)
    if not store.has_load(KEYED_STAYS, delivery):
        first_id = next_key(store.read(KEYED_STAYS), "id")
        stays = normalize.build_stays_table(hotels, store.read(HOTEL_LIST), first_id)
        store.write(KEYED_STAYS, stays, delivery)


def build_delivery_report(store: Store, delivery: str) -> DataFrame:
    """Return every stored hotel with an ``is_new`` flag and its stay count for the delivery."""
    new_hotels = store.read(HOTEL_LIST, delivery).selectExpr("id", "true AS is_new")
    stay_counts = (
        store.read(KEYED_STAYS, delivery)
        .groupBy(F.col("hotel_id").alias("id"))
        .agg(F.count("*").alias("new_stays"))
    )
    report = (
        store.read(HOTEL_LIST)
        .join(new_hotels, "id", "left")
        .join(stay_counts, "id", "left")
    )
    return report.fillna({"is_new": False, "new_stays": 0})
