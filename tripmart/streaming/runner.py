"""Read a feed as a stream and write each micro-batch to a table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources.store import ConflictingLoadError, Store
from tripmart.sources.tables import Table

# Default to RocksDB to keep streaming state off-heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    feed: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(feed.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    store: Store,
    table: Table,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, load_id)`` for each micro-batch.

    The callback's last write must be to ``table``. If ``every`` is a trigger interval such as
    ``"5 minutes"``, the query runs until stopped. Otherwise it processes the available data and
    terminates.

    The load ID combines the batch ID and query ID. A query that loses its checkpoint gets a new
    ID and rereads all files, so it fails rather than write duplicates to the table.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.pledge(f"{table.name}.stream", query_id) != query_id:
            raise ConflictingLoadError(
                f"{table.name} was filled from another checkpoint. Restore it, or use a new store."
            )
        load_id = f"batch-{batch_id}-{query_id}"
        if store.has_load(table, load_id):
            # The job failed after writing this batch but before committing the checkpoint. Spark
            # must still execute the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, load_id)

    with _use_state_settings(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.location}/_checkpoints/{table.name}")
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
            .foreachBatch(process_batch_once)
            .start()
        )


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``STATE_SETTINGS`` that the session has not already set.

    A query copies the session config at startup, so they can be unset afterwards.
    """
    missing_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
