"""Compare table contents by checksum, scanning each table once without shuffling its rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Fingerprint(NamedTuple):
    """A row count and an order-independent 64-bit sum of row hashes."""

    rows: int
    checksum: int

    def __str__(self) -> str:
        return f"{self.rows}-rows-{self.checksum:016x}"


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute the fingerprint of ``df``. It is sensitive to column order and data types."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(19,0)")
    [(row_count, checksum)] = df.select(F.count("*"), F.sum(row_hash)).collect()
    return Fingerprint(row_count, int(checksum or 0) % 2**64)
