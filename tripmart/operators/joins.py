"""Skew-aware many-to-one joins that spread hot keys, such as shared accounts or hubs, over tasks."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.skew import pieces_per_key
from tripmart.session import materialize, run_concurrently

# Size of one Bloom filter row (two longs), as counted against the broadcast threshold.
_WORD_BYTES = 24


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, broadcasting it if it is small.

    The table's size is computed first, so it should be materialized or otherwise cheap to scan.
    """
    return choose_join(table)(rows, table, on, how, null_safe)


def lookup_all(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``rows`` to several lookup tables, given as a mapping of join key to table.

    Chained :func:`lookup` calls would recompute every earlier join to sample for the next.
    Instead, the tables are sized concurrently and all hot keys are detected before the first join,
    by sampling ``rows`` or, if given, ``like``: a similar table that is cheaper to scan.
    """

    def plan_join(key: str, table: DataFrame) -> Callable[[DataFrame], DataFrame]:
        join = choose_join(table)
        if join is join_spread:
            join = partial(_join_salted, pieces=pieces_per_key(like or rows, [key]))
        return partial(join, table=table, on=[key], how="inner", null_safe=null_safe)

    joins = run_concurrently(
        rows.sparkSession, *[partial(plan_join, *item) for item in tables.items()]
    )
    return reduce(lambda joined, join: join(joined), joins, rows)


def choose_join(table: DataFrame) -> Callable[..., DataFrame]:
    """Choose a join strategy from a lookup table's size. It also suits any smaller table.

    Returns :func:`join_broadcast` if the uncompressed rows fit the session's
    ``spark.sql.autoBroadcastJoinThreshold``, and :func:`join_spread` otherwise.
    """
    threshold = _get_broadcast_threshold(table)
    return (
        join_broadcast
        if threshold > 0 and _size_in_bytes(table) <= threshold
        else join_spread
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that semi-joins a DataFrame on a named column to single-column ``keys``.

    If the keys are too large to broadcast, rows are prefiltered with a Bloom filter that fits the
    broadcast threshold. Only the rows that pass it are shuffled for the exact match.
    """
    join = choose_join(keys)
    num_words = _get_broadcast_threshold(keys) // _WORD_BYTES
    [key_field] = keys.schema

    def build_bloom_columns(name: str) -> dict[str, Column]:
        key_hash = F.xxhash64(F.col(name).try_cast(key_field.dataType))
        one = F.lit(1).cast("long")
        bit_a, bit_b, bit_c = (
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (40, 46, 52)
        )
        return {
            "_word": F.pmod(key_hash, F.lit(num_words)),
            "_bits": bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c),
        }

    bloom_filter = None
    if join is join_spread and num_words > 0:
        hashed_keys = keys.withColumns(build_bloom_columns(key_field.name))
        bloom_filter = materialize(
            hashed_keys.groupBy("_word").agg(F.bit_or("_bits")).toDF("_place", "_set")
        )

    def filter_by_keys(rows: DataFrame, name: str) -> DataFrame:
        if bloom_filter is not None:
            # Use a semi-join: Spark would reorder the exact match ahead of an inner join.
            might_contain = F.expr("_word = _place AND (_set & _bits) = _bits")
            hashed_rows = rows.withColumns(build_bloom_columns(name))
            rows = hashed_rows.join(
                F.broadcast(bloom_filter), might_contain, "left_semi"
            ).select(*rows.columns)
        return join(rows, keys.toDF(name), [name], "left_semi")

    return filter_by_keys


def join_broadcast(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Broadcast-join ``rows`` to ``table``, whose size must be measured or known to be bounded."""
    return join_on(rows, F.broadcast(table), on, how, null_safe)


def join_spread(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Shuffle-join ``rows`` to a ``table`` with few rows per key, salting the hot keys.

    Hot keys are detected from a sample of ``rows``, which affects the plan but never the result.
    Only the table rows for those keys are replicated. Adaptive query execution cannot handle this
    skew when the table is an aggregate on the join key, or when an aggregate follows the join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of a replicated table."
        )
    return _join_salted(rows, table, on, how, null_safe, pieces_per_key(rows, on))


def join_on(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared column names, keeping the left keys; ``null_safe`` lets null match null."""
    if not null_safe:
        return rows.join(table, list(on), how)
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _join_salted(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    pieces: Column | None,
) -> DataFrame:
    # Spark estimates a materialized table by its compressed size and may broadcast millions of rows.
    table = table.hint("merge")
    if pieces is None:
        return join_on(rows, table, on, how, null_safe)
    # Hashing the partition ID spreads out duplicate rows and is stable across task retries.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *rows.columns), pieces)
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return join_on(salted, replicated, [*on, "_salt"], how, null_safe).drop("_salt")


def _size_in_bytes(table: DataFrame) -> int:
    fixed_size = str(8 + 8 * len(table.columns))
    variable_sizes = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    [(size,)] = table.selectExpr(
        f"sum({' + '.join([fixed_size, *variable_sizes])})"
    ).collect()
    return size or 0


def _get_broadcast_threshold(table: DataFrame) -> int:
    return _parse_byte_size(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
