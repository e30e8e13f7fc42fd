"""Parquet tables stored as one immutable directory per load.

Each load is written to ``<store>/<table>/load=<number>-<load name>`` and is committed once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a failed job leaves
the table unchanged, a job can merge into the table it is reading, and reruns are idempotent by
load name. A table must have only one writer at a time.

A load whose name ends in ``.changes`` contains only inserted, updated or deleted rows. These are
merged on read with the latest full snapshot, until compaction writes a new snapshot.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import quote
from zlib import crc32

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.operators.skew import min_task_count, estimate_task_count
from tripmart.session import COMPRESSION, scratch_database, scratch_path
from tripmart.sources.tables import LoadMode, Table

log = logging.getLogger(__name__)

CHANGES_SUFFIX = ".changes"
CHANGES_PER_COMPACTION = 16

_LOAD_FOLDER_PATTERN = re.compile(r"load=(?P<number>\d{9})-(?P<name>[A-Za-z0-9_.-]+)")


class MissingTableError(LookupError):
    """A table was read before any of its loads was committed."""


class ConflictingLoadError(RuntimeError):
    """A load name was already used for different data, or another load is unfinished."""


@dataclass(frozen=True)
class Store:
    """The tables under ``location``, exposed to Spark SQL as ``database`` if one is set."""

    spark: SparkSession
    location: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, scratch_path(spark, purpose), scratch_database(purpose))

    def loads(self, table: Table) -> list[str]:
        """Return the names of the table's committed loads, oldest first."""
        return list(self._complete_folders(table))

    def has_load(self, table: Table, load_name: str) -> bool:
        """Return whether the named load of the table is committed."""
        return any(
            folders.exists(self.spark, f"{self._path(table)}/{match[0]}/_SUCCESS")
            for match in self._load_folders(table)
            if match["name"] == load_name
        )

    def read(
        self,
        table: Table,
        load_name: str | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current table or the named load, optionally filtered to ``partitions``.

        Append and partition-overwrite tables are empty before their first load, and ``load_name``
        selects only the rows that load wrote. Full-refresh tables raise :class:`MissingTableError`
        before their first load, and ``load_name`` selects the table as of that load.
        """
        committed = self._complete_folders(table)
        if load_name is not None and load_name not in committed:
            raise MissingTableError(
                f"{self._path(table)} has no complete load {load_name}."
            )
        if table.each_load is not LoadMode.REPLACES_TABLE:
            paths = (
                [committed[load_name]]
                if load_name
                else self._sort_out(table, committed.values())[0]
            )
            return self._scan(table, paths, partitions)
        if not committed:
            raise MissingTableError(f"{self._path(table)} has no complete load.")
        history = list(committed.values())[
            : list(committed).index(load_name) + 1 if load_name else None
        ]
        snapshot_path, *change_paths = self._sort_out(table, history)[0]
        df = self._scan(table, [snapshot_path], partitions)
        if not change_paths:
            return df
        load_dfs = [
            df,
            *(self._scan(_to_change_table(table), [path]) for path in change_paths),
        ]
        relations = {f"part{i}": load_df for i, load_df in enumerate(load_dfs)}
        df = self.spark.sql(
            _merge_changes_sql(table, [f"{{{name}}}" for name in relations]),
            **relations,
        )
        if partitions is None:
            return df
        return df.filter(
            F.expr(table.partition_value or table.partition_by).isin(*partitions)
        )

    def read_changes(self, table: Table, load_name: str) -> DataFrame:
        """Read the change records that :meth:`change` wrote under ``load_name``."""
        return self._scan(
            _to_change_table(table),
            [self._complete_folders(table)[load_name + CHANGES_SUFFIX]],
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the current table, or return an empty DataFrame if it has not been loaded yet."""
        return self.read(table) if self.loads(table) else table.empty(self.spark)

    def write(
        self,
        table: Table,
        df: DataFrame,
        load_name: str,
        is_clustered: bool = False,
        expected: int = 0,
    ) -> int:
        """Write ``df`` as the named load and return the row count, or 0 if already committed.

        Set ``is_clustered`` to skip the shuffle when each table partition's rows are already in a
        few tasks. Otherwise the shuffle is sized for the ``expected`` row count.
        """
        if self.has_load(table, load_name):
            return 0
        load_number = 1 + max(
            (int(match["number"]) for match in self._load_folders(table)), default=0
        )
        load_dir = f"load={load_number:09d}-{load_name}"
        if not _LOAD_FOLDER_PATTERN.fullmatch(load_dir):
            raise ValueError(
                f"A load name takes letters, digits, '_', '.' and '-', not {load_name!r}."
            )

        df = table.conform(df)
        if table.partition_value:
            df = df.withColumn(table.partition_by, F.expr(table.partition_value))
        if table.partition_by and not is_clustered:
            # Range partitioning puts a small partition in one file and splits a large one across tasks.
            df = df.withColumn("_source", F.spark_partition_id())
            # Without an explicit count, AQE coalesces by compressed size, giving far more rows per task.
            num_tasks = estimate_task_count(expected)
            num_partitions_arg = (
                [num_tasks] if num_tasks > min_task_count(self.spark) else []
            )
            df = df.repartitionByRange(
                *num_partitions_arg, table.partition_by, "_source"
            )
            df = df.drop("_source")
        metrics = Observation()
        df.observe(metrics, F.count("*").alias("rows")).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(
            f"{self._path(table)}/{load_dir}",
            partitionBy=table.partition_by,
            compression=COMPRESSION,
        )
        log.info(
            "Load %s wrote %d rows to %s",
            load_name,
            metrics.get["rows"],
            self._path(table),
        )
        return metrics.get["rows"]

    def change(self, table: Table, df: DataFrame, load_name: str) -> int:
        """Upsert ``df`` by the table's key and return the number of change records written.

        There must be one row per key. A row with ``is_removed`` set to true deletes its key.
        """
        if "is_removed" not in df.columns:
            df = df.withColumn("is_removed", F.lit(False))
        return self.write(_to_change_table(table), df, load_name + CHANGES_SUFFIX)

    def compact(self, table: Table) -> None:
        """Write a new full snapshot if enough change loads have accumulated."""
        committed = self._complete_folders(table)
        if len(self._sort_out(table, committed.values())[0]) > CHANGES_PER_COMPACTION:
            self.write(table, self.read(table), f"{list(committed)[-1]}.compacted")

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        load_name: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Write ``merge_fn(existing_df, changes_df)`` for the partitions present in ``changes_df``.

        Other partitions are neither read nor written. For partition-overwrite tables, ``merge_fn``
        must return at least one row per affected partition. Returns the number of rows written.
        """
        if self.has_load(table, load_name):
            return 0
        # Safe to collect: one row per partition directory, and reading the table lists those anyway.
        partition_counts = dict(
            changes_df.groupBy(table.partition_by).count().collect()
        )
        existing_df = self.read(table, partitions=list(partition_counts))
        expected = existing_df.count() + sum(partition_counts.values())
        return self.write(
            table, merge_fn(existing_df, changes_df), load_name, expected=expected
        )

    def pledge(self, key: str, value: str) -> str:
        """Record a short ``value`` in a marker file if ``key`` is unset; return the stored value."""
        if not (existing_value := self.pledged(key)):
            folders.touch(
                self.spark, f"{self.location}/_pledges/{quote(key, safe='')}/{value}"
            )
        return existing_value or value

    def pledged(self, key: str) -> str | None:
        """Return the value that :meth:`pledge` recorded for ``key``, if any."""
        values = folders.list_dir(
            self.spark, f"{self.location}/_pledges/{quote(key, safe='')}"
        )
        return values[0] if values else None

    def create_database(self) -> None:
        """Create the store's database in the Spark catalog, if one is set and does not exist."""
        if self.database:
            statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
            self.spark.sql(
                statement,
                [self.database, folders.qualify_path(self.spark, self.location)],
            )

    def register(self, table: Table) -> None:
        """Register a full-refresh table in the catalog as a view over its current loads."""
        if not self.database:
            return
        relations = []
        for load_path in self._sort_out(table, self._complete_folders(table).values())[
            0
        ]:
            path = folders.qualify_path(self.spark, load_path)
            schema = (_to_change_table(table) if relations else table).schema
            relations.append(
                f"`{self.database}`.`_{table.name}_{crc32(path.encode()):08x}`"
            )
            source = "USING parquet OPTIONS (recursiveFileLookup true) LOCATION ?"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {relations[-1]} ({schema}) {source}",
                [path],
            )
        view = f"`{self.database}`.`{table.name}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_merge_changes_sql(table, relations)}"
        )

    def superseded(self, table: Table) -> list[str]:
        """Return the directories superseded by later loads, whose Parquet files may be expired.

        Their ``_SUCCESS`` markers must be kept as the commit record. While a full load is
        unfinished, readers still use the previous one.
        """
        return self._sort_out(table, self._complete_folders(table).values())[1]

    def _path(self, table: Table) -> str:
        return f"{self.location.rstrip('/')}/{table.name}"

    def _scan(
        self,
        table: Table,
        paths: Sequence[str],
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self._path(table)
        )
        df = reader.parquet(*paths)
        # An empty load has no partition directories, and so no derived partition column.
        if partitions is not None and table.partition_by in df.columns:
            df = df.filter(F.col(table.partition_by).isin(*partitions))
        return df.select(*table.columns)

    def _load_folders(self, table: Table) -> list[re.Match]:
        names = folders.list_dir(self.spark, self._path(table))
        return [match for match in map(_LOAD_FOLDER_PATTERN.fullmatch, names) if match]

    def _complete_folders(self, table: Table) -> dict[str, str]:
        paths = [
            (m["name"], f"{self._path(table)}/{m[0]}")
            for m in self._load_folders(table)
        ]
        return {
            name: path
            for name, path in paths
            if folders.exists(self.spark, f"{path}/_SUCCESS")
        }

    def _sort_out(
        self, table: Table, committed_paths: Iterable[str]
    ) -> tuple[list[str], list[str]]:
        """Split the data directories of committed loads into current and superseded paths."""
        paths = list(committed_paths)
        if table.each_load is LoadMode.APPENDS:
            return paths, []
        if table.each_load is LoadMode.REPLACES_TABLE:
            snapshot_idx = max(
                (i for i, p in enumerate(paths) if not p.endswith(CHANGES_SUFFIX)),
                default=0,
            )
            return paths[snapshot_idx:], paths[:snapshot_idx]
        partitions = [
            (name, f"{path}/{name}")
            for path in paths
            for name in folders.list_dir(self.spark, path)
            if name.startswith(f"{table.partition_by}=")
        ]
        latest = dict(partitions)
        return list(latest.values()), [
            path for name, path in partitions if path != latest[name]
        ]


def generate_load_name() -> str:
    """Return a timestamp-based load name for a report that is regenerated on every run."""
    return f"{datetime.now():%Y%m%dT%H%M%S.%f}"


def _to_change_table(table: Table) -> Table:
    columns = {**table.columns, "is_removed": "boolean"}
    return replace(table, columns=columns, partition_by=None, partition_value=None)


def _merge_changes_sql(table: Table, relations: Sequence[str]) -> str:
    """Build the SQL that merges a full snapshot of the table with its subsequent change loads."""
    snapshot, *changes = relations
    columns = ", ".join(f"`{name}`" for name in table.columns)
    if not changes:
        return f"SELECT {columns} FROM {snapshot}"
    union_sql = " UNION ALL ".join(
        f"SELECT *, {i} AS turn FROM {rel}" for i, rel in enumerate(changes)
    )
    return f"""
        SELECT {columns} FROM {snapshot} AS whole ANTI JOIN ({union_sql}) AS changes USING ({table.key})
        UNION ALL
        SELECT {columns}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {table.key} ORDER BY turn DESC) AS newness
            FROM ({union_sql})
        )
        WHERE newness = 1 AND NOT is_removed"""
