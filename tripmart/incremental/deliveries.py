"""Distinguish a replayed delivery from a new delivery that reuses an existing name."""

from pyspark.sql import DataFrame

from tripmart.sources.fingerprints import fingerprint
from tripmart.sources.store import ConflictingLoadError, Store
from tripmart.sources.tables import Table


def register_delivery(store: Store, table: Table, delivery: str, df: DataFrame) -> None:
    """Record a delivery's fingerprint for ``table``, raising if a different one is registered.

    Jobs skip deliveries that are already loaded, so new rows under a reused name would be lost.
    """
    checksum = str(fingerprint(df))
    if (registered := store.pledge(f"{table.name}.{delivery}", checksum)) != checksum:
        raise ConflictingLoadError(
            f"{table.name} has had another delivery named {delivery!r} ({registered}, now "
            f"{checksum}). Give this one a name of its own."
        )
