"""Upsert traveller changes (employer, name, age), track history, and attribute spend to employers.

Each update contains the full record after the change. Updates are applied in ``changed_at``
order, with ties resolved in favour of the higher ``update_id``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.amounts import total
from tripmart.functions.dates import timestamp_ntz_literal, parse_feed_date
from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.ordering import (
    count_before,
    first_per_group,
    max_before,
    min_after,
    next_key,
    with_running,
)
from tripmart.plans.dimensions import build_users_dimension
from tripmart.plans.normalize import build_users_table
from tripmart.plans.star import USERS_DIM
from tripmart.session import materialize
from tripmart.sources.feeds import TRAVELLER_SCHEMA, USER_UPDATES
from tripmart.sources.store import Store
from tripmart.sources.tables import Table

ATTRIBUTES = {
    name: dtype for name, dtype in TRAVELLER_SCHEMA.items() if name != "user_code"
}

LATEST_UPDATES = Table("latest_user_updates", USER_UPDATES.columns)
USERS_HISTORY = Table(
    "users_history",
    {
        "user_code": "bigint",
        "version_no": "int",
        **ATTRIBUTES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)

_DIMENSION_ATTRIBUTES = ["name_", "company", "age", "gender"]


def upsert_travellers(
    store: Store, updates: DataFrame, delivery: str, load_time: datetime
) -> None:
    """Upsert traveller updates into Users_dim, preserving the surrogate keys that facts reference.

    New travellers get the next keys in ascending code order. Inserted and updated rows are stamped
    with ``load_time``. Each traveller's latest update is also stored, so an out-of-order update in
    a later delivery cannot overwrite a newer one.
    """
    register_delivery(store, USERS_DIM, delivery, updates)
    if store.has_load(USERS_DIM, delivery):
        return
    candidates = updates.unionByName(store.read_or_empty(LATEST_UPDATES))
    newest_first = [F.desc("changed_at"), F.desc("update_id")]
    store.write(
        LATEST_UPDATES,
        first_per_group(candidates, ["user_code"], newest_first),
        delivery,
    )

    stored = store.read(USERS_DIM)
    latest = build_users_table(store.read(LATEST_UPDATES))
    current = F.struct(*_DIMENSION_ATTRIBUTES)
    incoming = F.col("incoming")
    merged = (
        stored.join(latest.select("id", current.alias("incoming")), "id", "left")
        .select(
            "id",
            F.coalesce(incoming, current).alias("record"),
            F.when(incoming != current, timestamp_ntz_literal(load_time))
            .otherwise(F.col("Timestamp"))
            .alias("Timestamp"),
            "Users_SK",
        )
        .select("id", "record.*", "Timestamp", "Users_SK")
    )
    new_users = latest.join(stored, "id", "left_anti")
    inserts = build_users_dimension(
        new_users, load_time, first_key=next_key(stored, "Users_SK")
    )
    store.write(USERS_DIM, merged.unionByName(inserts), delivery)
    store.create_database()
    store.register(USERS_DIM)


def classify_dimension_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each Users_dim row in ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    record = F.struct(*_DIMENSION_ATTRIBUTES)
    outcome = (
        F.when(F.isnull("previous"), "inserted")
        .when(F.col("previous") == record, "unchanged")
        .otherwise("updated")
    )
    return after.join(
        before.select("id", record.alias("previous")), "id", "left"
    ).select("id", *_DIMENSION_ATTRIBUTES, "Users_SK", outcome.alias("outcome"))


def build_scd2_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each traveller's record with its validity period (SCD Type 2).

    The initial record from the traveller feed has a null ``valid_from``, and the current version a
    null ``valid_to``. No-op updates do not create a version; reverting to earlier values does.
    """
    record = F.struct(*ATTRIBUTES).alias("record")
    changes = first_per_group(
        updates, ["user_code", "changed_at"], [F.desc("update_id")]
    )
    records = changes.select(
        "user_code", record, F.col("changed_at").alias("valid_from")
    )
    records = materialize(
        records.unionByName(users.select("user_code", record), allowMissingColumns=True)
    )

    window_args = {"group": ["user_code"], "order": [F.asc_nulls_first("valid_from")]}
    versions = materialize(
        with_running(
            records,
            **window_args,
            previous=max_before(F.struct("valid_from", "record"))
        )
        .filter("NOT record <=> previous.record")
        .drop("previous")
    )
    periods = with_running(
        versions,
        **window_args,
        earlier=count_before(),
        valid_to=min_after("valid_from")
    )
    return periods.selectExpr(
        "user_code",
        "int(earlier + 1) AS version_no",
        "record.*",
        "valid_from",
        "valid_to",
    )


def compute_spend_by_employer(
    users: DataFrame, updates: DataFrame, flights: DataFrame
) -> DataFrame:
    """Aggregate flight count and spend by year and employer as of the start of the departure day.

    Implements an as-of join with a union and a window: flights and employer changes are each
    reduced to one row per traveller and day, and the employer is forward-filled. The window size
    is therefore bounded by the number of days, even for a high-volume shared account.
    """
    employer = F.struct("company").alias("employer")
    # A change made after midnight takes effect from the next day's flights.
    effective_date = F.expr(
        "date_add(date(changed_at), int(changed_at > date(changed_at)))"
    )
    changes = first_per_group(
        updates.withColumn("day", effective_date),
        ["user_code", "day"],
        [F.desc("changed_at"), F.desc("update_id")],
    )
    daily_totals = (
        flights.withColumn("day", parse_feed_date())
        .dropna(subset=["user_code", "day"])
        .groupBy("user_code", "day")
        .agg(F.count("*").alias("flights"), total("price").alias("spend"))
    )
    # The default frame includes rows of the same day, and the undated initial record sorts first.
    window = Window.partitionBy("user_code").orderBy(F.asc_nulls_first("day"))
    return (
        daily_totals.unionByName(
            changes.select("user_code", "day", employer), allowMissingColumns=True
        )
        .unionByName(users.select("user_code", employer), allowMissingColumns=True)
        .withColumn(
            "company", F.last("employer", ignorenulls=True).over(window).company
        )
        .filter("flights IS NOT NULL")
        .groupBy("company", F.year("day").alias("flight_year"))
        .agg(F.sum("flights").alias("flights"), total("spend").alias("spend"))
    )
