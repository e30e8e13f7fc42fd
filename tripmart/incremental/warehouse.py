"""Incrementally load flights and stays into the normalized and warehouse layers, preserving keys.

The result matches a full load, except for generated ids, keys and load times. Only the trips
affected by a delivery are recomputed, and only changed rows are written. The large tables are
scanned for those trips but not rewritten. A layer's changes become visible to readers once all
its tables are written, and an interrupted delivery can be safely retried.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import TOTAL_TYPE
from tripmart.functions.dates import get_date_range, timestamp_ntz_literal
from tripmart.incremental.deliveries import register_delivery
from tripmart.operators.joins import join_broadcast, build_key_filter, lookup
from tripmart.operators.ordering import assign_ids, next_key
from tripmart.plans import dimensions, facts, normalize, star
from tripmart.plans.bookings import all_bookings
from tripmart.plans.layers import (
    Builders,
    Load,
    Tables,
    finished_loads,
    last_full_load,
    read_layer,
    spans_layer,
)
from tripmart.plans.normalize import (
    FLIGHTS,
    HOTELS,
    HOTELS_STAYS,
    NORMALIZED_TABLES,
    TRAVELS,
    USERS,
)
from tripmart.plans.snapshot import snapshot_by_traveller_code, snapshot_from_facts
from tripmart.session import materialize, run_concurrently
from tripmart.sources.store import CHANGES_SUFFIX, ConflictingLoadError, Store
from tripmart.sources.tables import Table


def apply_delivery(
    normalized: Store,
    warehouse: Store,
    flights: DataFrame,
    hotels: DataFrame,
    delivery: str,
    load_time: datetime,
) -> dict[str, int]:
    """Load new rows from both feeds and return the number of rows written per table.

    Reuses the options of the last full load. New and changed rows are stamped with ``load_time``.
    Idempotent: reapplying a delivery changes nothing.
    """
    load_name = delivery + CHANGES_SUFFIX
    row_counts = {}
    is_applied = load_name in finished_loads(warehouse, star.STAR_TABLES)
    load, source_load = last_full_load(warehouse, star.TRAVELS_SNAP)
    if not is_applied:
        _validate_layers_in_sync(
            normalized, warehouse, load_name, {load.name: source_load}
        )
    register_delivery(normalized, FLIGHTS, delivery, flights)
    register_delivery(normalized, HOTELS_STAYS, delivery, hotels)

    if load_name not in finished_loads(normalized, NORMALIZED_TABLES):
        row_counts |= _update_normalized(normalized, flights, hotels, delivery)
    if not is_applied:
        row_counts |= _update_warehouse(
            normalized, warehouse, delivery, replace(load, time=load_time)
        )
    for store, tables in (
        (normalized, NORMALIZED_TABLES),
        (warehouse, star.STAR_TABLES),
    ):
        store.create_database()
        for table in tables:
            store.compact(table)
            store.register(table)
    return row_counts


def get_changed_trips(warehouse: Store, delivery: str) -> DataFrame:
    """Return the trips whose snapshot row a delivery ``inserted``, ``updated`` or ``deleted``.

    Each row includes the trip's owner, cost and booking count before and after the delivery.
    """
    history = finished_loads(warehouse, star.STAR_TABLES)
    load_index = history.index(delivery + CHANGES_SUFFIX)
    changes = warehouse.read_changes(star.TRAVELS_SNAP, delivery)
    old_snapshot = read_layer(warehouse, [star.TRAVELS_SNAP], history[load_index - 1])[
        star.TRAVELS_SNAP
    ]
    old_rows = materialize(
        build_key_filter(changes.select("Travels_ID"))(old_snapshot, "Travels_ID")
    )

    def get_trip_metrics(trips: DataFrame, load_name: str, suffix: str) -> DataFrame:
        tables = read_layer(warehouse, [star.USERS_DIM], load_name) | {
            star.TRAVELS_SNAP: trips
        }
        return snapshot_by_traveller_code(tables).selectExpr(
            "Travels_ID",
            f"user_code AS owner_{suffix}",
            f"CAST(Flights_cost + Hotels_cost AS {TOTAL_TYPE}) AS cost_{suffix}",
            f"Flights_count + Hotels_count AS bookings_{suffix}",
        )

    before = get_trip_metrics(old_rows, history[load_index - 1], "before")
    after = get_trip_metrics(
        changes.filter("NOT is_removed"), history[load_index], "after"
    )
    outcome = (
        F.when(F.isnull("bookings_before"), "inserted")
        .when(F.isnull("bookings_after"), "deleted")
        .otherwise("updated")
    )
    metric_cols = [
        name for pair in zip(before.columns[1:], after.columns[1:]) for name in pair
    ]
    joined = before.join(after, "Travels_ID", "full")
    return joined.select("Travels_ID", outcome.alias("outcome"), *metric_cols)


def _validate_layers_in_sync(
    normalized: Store, warehouse: Store, current_load: str, source_loads: dict[str, str]
) -> None:
    """Raise unless both layers are fully loaded from the same rows, as incremental loads assume."""

    def get_latest_loads(store: Store, tables: Sequence[Table]) -> set[str]:
        other_loads = [
            [n for n in store.loads(t) if spans_layer(n) and n != current_load]
            for t in tables
        ]
        return {source_loads.get(names[-1], names[-1]) for names in other_loads}

    latest_loads = get_latest_loads(normalized, NORMALIZED_TABLES) | get_latest_loads(
        warehouse, star.STAR_TABLES
    )
    if len(latest_loads) > 1:
        raise ConflictingLoadError(
            f"Finish the later of the loads {sorted(latest_loads)} first."
        )


def _update_normalized(
    store: Store, flights: DataFrame, hotels: DataFrame, delivery: str
) -> dict[str, int]:
    stored = read_layer(store, NORMALIZED_TABLES)
    unmatched = normalize.get_distinct_hotels(hotels).exceptAll(
        stored[HOTELS].select("name_", "place")
    )
    new_hotels = normalize.build_hotels_table(unmatched, next_key(stored[HOTELS], "id"))
    invalid_dates = normalize.unreadable_dates(flights=flights, hotels=hotels)
    store.write(normalize.INVALID_DATES, invalid_dates, delivery)
    builders = {
        USERS: lambda: USERS.empty(store.spark),
        HOTELS: lambda: new_hotels,
        TRAVELS: lambda: _get_changed_owners(stored, all_bookings(flights, hotels)),
        FLIGHTS: lambda: normalize.build_flights_table(
            flights, next_key(stored[FLIGHTS], "id")
        ),
        HOTELS_STAYS: lambda: normalize.build_stays_table(
            hotels,
            stored[HOTELS].unionByName(new_hotels),
            next_key(stored[HOTELS_STAYS], "id"),
        ),
    }
    return _write_changes(store, builders, delivery)


def _get_changed_owners(stored: Tables, bookings: DataFrame) -> DataFrame:
    """Return new and updated TRAVELS rows, treating each stored owner as a candidate booking."""
    trip_ids = materialize(bookings.selectExpr("travel_code AS id").distinct())
    existing = materialize(build_key_filter(trip_ids)(stored[TRAVELS], "id"))
    flight_trips = build_key_filter(existing.select("id"))(
        stored[FLIGHTS].selectExpr("travel_id AS id"), "id"
    )
    candidates = existing.join(
        flight_trips.distinct().withColumn("flown", F.lit(True)), "id", "left"
    ).selectExpr(
        "id AS travel_code", "user_id AS user_code", "flown IS NOT NULL AS is_flight"
    )
    owners = normalize.build_travels_table(
        bookings.select(*candidates.columns).union(candidates)
    )
    return owners.exceptAll(existing)


def _update_warehouse(
    normalized: Store, warehouse: Store, delivery: str, load: Load
) -> dict[str, int]:
    load_name = delivery + CHANGES_SUFFIX
    deltas = {
        table: normalized.read_changes(table, delivery) for table in NORMALIZED_TABLES
    }
    stored = read_layer(warehouse, star.STAR_TABLES)
    row_counts = _write_changes(
        warehouse, _get_dimension_change_builders(stored, deltas, load), delivery
    )

    history = finished_loads(normalized, NORMALIZED_TABLES)
    previous_load = history[history.index(load_name) - 1]
    tables = read_layer(normalized, [TRAVELS, FLIGHTS, HOTELS_STAYS], previous_load)
    tables |= read_layer(warehouse, star.DIMENSIONS, load_name)
    affected_trips = materialize(
        _find_affected_trips(tables, deltas, stored[star.TIME_DIM])
    )
    # New trips have no stored rows, so only look up existing trips in the large tables.
    existing_trips = materialize(
        build_key_filter(affected_trips)(tables[TRAVELS], "id")
    )
    trip_filter = build_key_filter(existing_trips.select("id"))

    def filter_to_affected_trips(df: DataFrame, trip_col: str) -> DataFrame:
        return materialize(trip_filter(df, trip_col))

    # Flights and stays are append-only, but a delivery may replace a trip's owner.
    tasks = [
        partial(filter_to_affected_trips, tables[table], "travel_id")
        for table in (FLIGHTS, HOTELS_STAYS)
    ]
    tasks.append(
        partial(
            lookup, existing_trips, deltas[TRAVELS].select("id"), ["id"], "left_anti"
        )
    )
    for table, unchanged in zip(
        (FLIGHTS, HOTELS_STAYS, TRAVELS), run_concurrently(warehouse.spark, *tasks)
    ):
        tables[table] = unchanged.unionByName(deltas[table].drop("is_removed"))
    owners = facts.trip_keys(tables)
    stays, flights = run_concurrently(
        warehouse.spark,
        lambda: materialize(facts.counted_stays(tables, owners)),
        lambda: materialize(
            facts.with_description_keys(facts.counted_flights(tables, owners), tables)
        ),
    )
    snapshot = snapshot_from_facts(flights, stays, load.time, load.keep_flightless)

    def build_changes(
        table: Table, trip_col: str, desired: DataFrame, join_key: str
    ) -> DataFrame:
        existing = filter_to_affected_trips(stored[table], trip_col)
        if join_key == table.key:
            return _compute_changeset(table, existing, desired, join_key, load)
        # Rows with an id above the highest existing id are inserts and can skip the comparison.
        is_above_max = F.col(join_key) >= next_key(existing, join_key)
        is_new = F.isnull(table.key)
        changes = materialize(
            _compute_changeset(
                table, existing, desired.filter(~is_above_max), join_key, load
            )
        )
        metadata_cols = {
            "Timestamp": timestamp_ntz_literal(load.time),
            "is_removed": F.lit(False),
        }
        appended = desired.filter(is_above_max).withColumns(metadata_cols)
        inserts = changes.filter(is_new).drop(table.key).unionByName(appended)
        keyed_inserts = assign_ids(
            inserts, [join_key], table.key, next_key(stored[table], table.key)
        )
        return changes.filter(~is_new).unionByName(keyed_inserts)

    builders = {
        table: partial(build_changes, table, *args)
        for table, *args in [
            (star.STAYS_FACTS, "travels_id", stays, "stays_id"),
            (star.FLIGHTS_FACTS, "travel_id", flights, "flights_id"),
            (star.TRAVELS_SNAP, "Travels_ID", snapshot, "Travels_ID"),
        ]
    }
    return row_counts | _write_changes(warehouse, builders, delivery)


def _get_dimension_change_builders(
    stored: Tables, deltas: Tables, load: Load
) -> Builders:
    def build_time_dim_changes() -> DataFrame:
        dates = stored[star.TIME_DIM].select("Full_date")
        dates = dates.union(deltas[FLIGHTS].select("departure_date"))
        if load.calendar_covers_stays:
            dates = dates.union(deltas[HOTELS_STAYS].select("check_in"))
        # An earlier start date also renumbers the existing dates.
        desired = dimensions.build_time_dimension(
            get_date_range(dates, "Full_date"), load.time
        )
        return _compute_changeset(
            star.TIME_DIM, stored[star.TIME_DIM], desired, "Date_key", load
        )

    return {
        star.TIME_DIM: build_time_dim_changes,
        star.HOTELS_DIM: lambda: dimensions.build_hotels_dimension(
            deltas[HOTELS], load.time
        ),
        star.USERS_DIM: lambda: star.USERS_DIM.empty(deltas[USERS].sparkSession),
    } | {
        table: partial(
            dimensions.value_dimension, table, deltas[FLIGHTS], load.time, stored[table]
        )
        for table in star.VALUE_DIMENSIONS
    }


def _find_affected_trips(
    tables: Tables, deltas: Tables, old_time_dim: DataFrame
) -> DataFrame:
    """Return ids of trips with a new booking or a stay on a date new to the time dimension."""
    new_dates = (
        tables[star.TIME_DIM]
        .select("Full_date")
        .exceptAll(old_time_dim.select("Full_date"))
    )
    # The broadcast size is bounded by the time dimension.
    matched_stays = join_broadcast(
        tables[HOTELS_STAYS], new_dates.toDF("check_in"), ["check_in"]
    )
    trip_ids = [
        df.select("travel_id")
        for df in (deltas[FLIGHTS], deltas[HOTELS_STAYS], matched_stays)
    ]
    return reduce(DataFrame.union, trip_ids).dropna().distinct()


def _compute_changeset(
    table: Table, stored: DataFrame, desired: DataFrame, join_key: str, load: Load
) -> DataFrame:
    """Diff ``stored`` against ``desired`` on ``join_key``, returning inserts, updates and deletes.

    If the table's key is a different column, existing rows keep their key and inserts get null.
    """
    value_cols = [
        name for name in table.columns if name not in (join_key, table.key, "Timestamp")
    ]
    record = F.struct(
        *[F.col(name).cast(table.columns[name]).alias(name) for name in value_cols]
    )
    keys = list(dict.fromkeys([join_key, table.key]))
    return (
        stored.select(*keys, record.alias("old"))
        .join(desired.select(join_key, record.alias("new")), join_key, "full")
        .filter("NOT old <=> new")
        .selectExpr(*keys, "coalesce(new, old) AS record", "new IS NULL AS is_removed")
        .select(
            *keys,
            "record.*",
            timestamp_ntz_literal(load.time).alias("Timestamp"),
            "is_removed",
        )
    )


def _write_changes(store: Store, builders: Builders, delivery: str) -> dict[str, int]:
    pending = [
        table
        for table in builders
        if not store.has_load(table, delivery + CHANGES_SUFFIX)
    ]

    def write_table(table: Table) -> tuple[str, int]:
        return table.name, store.change(table, builders[table](), delivery)

    return dict(
        run_concurrently(
            store.spark, *[partial(write_table, table) for table in pending]
        )
    )
