"""Feed file validation and a relational database load, run against a data directory."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from tripmart.sources.feeds import (
    CUTOFF,
    HOTELS_FEED,
    split_by_received_at,
    read_feed_lines,
    read_hotels,
)
from tripmart.sources.inference import infer_column_types
from tripmart.sources.ingest import FILE_REPORT, REJECTED_LINES, ingest_feeds
from tripmart.sources.store import Store
from tripmart.sources.tables import Table


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid line and its rejection reason from the quarantine table."""
    return _validate_files(spark, data_dir).read(REJECTED_LINES)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected line counts per file, to identify files that must be resent."""
    return _validate_files(spark, data_dir).read(FILE_REPORT)


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return infer_column_types(read_feed_lines(spark, data_dir))


def _validate_files(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark, "quarantine")
    ingest_feeds(read_feed_lines(spark, data_dir), store, "validation")
    return store
