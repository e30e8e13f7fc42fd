"""Spark session setup, the shared scratch directory, and concurrent job submission."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmart import folders

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred small classes, which are reused across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class isolation slows down every compilation, and a job has only one session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a table's monthly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Codec for all stored data: smaller files than Spark's default, at little extra cost.
COMPRESSION = "zstd"

# Unique per process, so any path or database containing this ID belongs to this process.
_RUN_ID = f"tripmart_{uuid4().hex}"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for Tripmart jobs. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_run_folder(spark)}/{purpose}-{uuid4().hex}"


def scratch_database(purpose: str) -> str:
    """Return a unique name for a catalog database backed by the scratch directory."""
    return f"{_RUN_ID}_{purpose}_{uuid4().hex[:8]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory and databases, including any results in them."""
    for database in spark.catalog.listDatabases(f"{_RUN_ID}_*"):
        spark.sql("DROP DATABASE IDENTIFIER(?) CASCADE", [database.name])
    fs, run_dir = folders.get_fs_and_path(spark, _run_folder(spark))
    fs.delete(run_dir, True)


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_ID}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and return a scan of the files.

    This truncates lineage and survives the loss of any executor. Unlike ``checkpoint()``, the
    result supports column pruning and filter pushdown, and gives the planner its actual size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so small jobs use the cores a large one leaves idle.

    Results are returned in the order of ``steps``. If any step fails, the first exception in
    that order is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
