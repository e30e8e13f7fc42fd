"""Table definitions: name, schema, load mode and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession


class LoadMode(Enum):
    """How a load is written: full overwrite, partition overwrite or append."""

    REPLACES_TABLE = auto()
    REPLACES_PARTITIONS = auto()
    APPENDS = auto()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered columns with SQL types, and storage options.

    ``partition_by`` names the partition column, which is derived from the SQL expression in
    ``partition_value`` if one is set. A table with a primary ``key`` (a unique, non-null column)
    supports row-level updates.
    """

    name: str
    columns: Mapping[str, str]
    each_load: LoadMode = LoadMode.REPLACES_TABLE
    partition_by: str | None = None
    partition_value: str | None = None
    key: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the column names of ``df``, then reorder and cast to match the schema."""
        if sorted(df.columns) != sorted(self.columns):
            raise ValueError(
                f"{self.name} has columns {list(self.columns)}, not {df.columns}."
            )
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)
