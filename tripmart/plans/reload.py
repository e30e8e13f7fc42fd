"""Run an unattended reload from landed files, reporting missing feeds instead of raising."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans import star
from tripmart.plans.layers import Load, read_layer
from tripmart.plans.publish import MissingFeedError, load_files, missing_feeds
from tripmart.sources.store import MissingTableError, Store

ROW_COUNT_TABLES = {
    "travellers": star.USERS_DIM,
    "flights": star.FLIGHTS_FACTS,
    "stays": star.STAYS_FACTS,
    "trips": star.TRAVELS_SNAP,
}


def attempt_reload(
    landing_dir: str,
    normalized: Store,
    warehouse: Store,
    load: Load,
    line_sep: str | None = None,
) -> DataFrame:
    """Run :func:`load_files` and return a one-row status report.

    It contains the ``outcome`` (``loaded``, or ``refused`` if a feed is missing), the
    ``missing_files``, and the resulting warehouse counts of travellers, flights, stays and trips.
    """
    spark, outcome = warehouse.spark, "refused"
    with suppress(MissingFeedError):
        load_files(landing_dir, normalized, warehouse, load, line_sep)
        outcome = "loaded"
    try:
        tables = read_layer(warehouse, star.STAR_TABLES)
    except MissingTableError:
        tables = {table: table.empty(spark) for table in ROW_COUNT_TABLES.values()}
    counts = {
        name: tables[table].select(F.count("*"))
        for name, table in ROW_COUNT_TABLES.items()
    }
    return spark.range(1).select(
        F.lit(outcome).alias("outcome"),
        F.lit(",".join(missing_feeds(spark, landing_dir)) or None)
        .cast("string")
        .alias("missing_files"),
        *[count.scalar().alias(name) for name, count in counts.items()],
    )
