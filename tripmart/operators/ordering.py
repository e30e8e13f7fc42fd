"""Row numbers, running aggregates and ranks that avoid single-task bottlenecks.

An unpartitioned window, or one with a single huge partition, runs on one core. These
operators range-partition the rows instead, compute within each range, and adjust the result
using a summary of the other ranges that has one or two rows per range.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.operators.joins import join_broadcast, lookup_all
from tripmart.operators.shuffles import repartition_encoded, text_columns
from tripmart.operators.skew import pieces_per_key, estimate_task_count
from tripmart.session import materialize, shuffle_partitions

Order = Sequence[Column | str]

# A range up to this size is cheap for one task, regardless of its share of the table.
SMALL_RANGE_ROWS = 2_000
_RANGES_PER_PARTITION = 64
_MAX_RANGE_BITS = 20

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort expressions for the named columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def number_rows(rows: DataFrame, order: Order, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers in ``order`` as the column ``name``.

    The result does not depend on the input's order or partitioning, provided that rows which
    tie in ``order`` are identical.
    """
    ranges = _sort_into_ranges(rows, order)
    return _add_global_row_numbers(ranges, _collect_range_sizes(ranges), name, start)


def assign_ids(
    rows: DataFrame,
    cluster_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive IDs as the column ``name``, in an order determined by row content.

    Prefer this to :func:`number_rows` when any deterministic order will do. Rows are ordered
    by a hash of ``cluster_by`` and then by all columns, so the hash's leading bits define the
    ranges without sampling. Range sizes come from one scan of only ``cluster_by``, and the rows
    are shuffled once and never materialized. If a hot key makes a range too large, this falls
    back to :func:`number_rows`, which gives the same IDs. ``texts`` lists string columns outside
    ``cluster_by`` with repeated values, to dictionary-encode with :func:`repartition_encoded`.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    range_bits = min(
        (num_partitions * _RANGES_PER_PARTITION - 1).bit_length(), _MAX_RANGE_BITS
    )
    content_hash = F.shiftrightunsigned(F.xxhash64(*cluster_by), 1)
    hashed = rows.withColumn("_hash", content_hash)
    order = ["_hash", *nulls_last(*rows.columns)]

    range_id = F.shiftright(content_hash, 63 - range_bits).cast("int")
    range_sizes = _collect_range_sizes(rows.withColumn("_range", range_id))
    total_rows = sum(range_sizes.values())
    if max(range_sizes.values(), default=0) > max(
        total_rows / num_partitions, SMALL_RANGE_ROWS
    ):
        return number_rows(hashed, order, name, start).drop("_hash")
    row_index = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    partition_args = (
        [estimate_task_count(total_rows)]
        if estimate_task_count(total_rows) > num_partitions
        else []
    )
    # Hashes do not compress, so recompute them after the shuffle instead of shuffling them.
    shuffled = repartition_encoded(rows, [*partition_args, range_id], texts, total_rows)
    shuffled = shuffled.withColumns({"_range": range_id, "_hash": content_hash})
    return _add_global_row_numbers(
        shuffled.withColumn("_row", row_index), range_sizes, name, start
    ).drop("_hash")


def number_by_period(
    rows: DataFrame, period_col: str, spread: Column, name: str
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by period, as the column ``name``.

    ``period_col`` is a low-cardinality integer column, such as a month. Within a period, rows are
    ordered by a hash of ``spread``, which must not be skewed, and then by all columns. Only large
    periods are split, by that hash's leading bits. The single shuffle therefore leaves each
    period in few tasks, ready for a partitioned write.
    """
    ranges = _assign_period_ranges(rows, period_col, spread)
    shuffled, range_sizes = _repartition_by_period(ranges, ranges, F.count("*"))
    return _number_periods(shuffled, range_sizes, rows.columns, name)


def join_and_number_by_period(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    period_col: str,
    spread: Column,
    name: str,
) -> DataFrame:
    """Inner-join ``rows`` to a large ``table`` and number the result as in :func:`number_by_period`.

    ``table`` must have one row per key. Only the keys go through the join. The matches are then
    co-partitioned with ``rows``, which are therefore shuffled once and never materialized.
    """
    ranges = _assign_period_ranges(rows.dropna(subset=on), period_col, spread)
    key_cols = ["_range", "_spread", on]
    key_counts = ranges.groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    matches = materialize(lookup_all(key_counts, {on: table}, like=ranges))
    unioned = ranges.unionByName(matches, allowMissingColumns=True)
    shuffled, range_sizes = _repartition_by_period(unioned, matches, F.sum("_rows"))

    key_window = Window.partitionBy(*key_cols)
    lookup_values = {
        column: F.max(column).over(key_window)
        for column in table.columns
        if column != on
    }
    columns = list(dict.fromkeys([on, *rows.columns, *lookup_values]))
    joined = (
        shuffled.withColumns(
            lookup_values | {"_matched": F.max("_rows").over(key_window)}
        )
        .filter("_rows IS NULL AND _matched IS NOT NULL")
        .select(*columns, "_spread", "_range")
    )
    return _number_periods(joined, range_sizes, columns, name)


def _assign_period_ranges(
    rows: DataFrame, period_col: str, spread: Column
) -> DataFrame:
    base_range_id = F.shiftleft(F.col(period_col).cast("long"), 32)
    return rows.select(spread.alias("_spread"), "*", base_range_id.alias("_range"))


def _spread_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("_spread"), 33)


def _repartition_by_period(
    ranges: DataFrame, counted: DataFrame, size: Column
) -> tuple[DataFrame, dict[int, int]]:
    """Split large periods and repartition, sizing ranges by aggregating ``size`` over ``counted``."""
    range_sizes = _collect_range_sizes(counted, size)
    total_rows = sum(range_sizes.values())
    num_partitions = max(
        shuffle_partitions(ranges.sparkSession), estimate_task_count(total_rows)
    )
    target_rows = max(total_rows / num_partitions / 2, SMALL_RANGE_ROWS)
    if split_counts := {
        range_id: math.ceil(count / target_rows)
        for range_id, count in range_sizes.items()
        if count > target_rows
    }:
        large_range_ids = F.lit(list(split_counts)).cast("array<bigint>")
        num_splits = F.map_from_arrays(
            large_range_ids, F.lit(list(split_counts.values()))
        )[F.col("_range")]
        split_range_id = F.col("_range") + F.shiftright(
            _spread_hash() * F.coalesce(num_splits, F.lit(1)), 31
        )
        ranges = ranges.withColumn("_range", split_range_id)
        range_sizes = _collect_range_sizes(
            counted.withColumn("_range", split_range_id), size
        )
    # Each range is written as a file, so even a small range is worth its own task.
    num_tasks = min(len(range_sizes) or 1, num_partitions)
    return (
        repartition_encoded(
            ranges, [num_tasks, "_range"], text_columns(ranges), total_rows
        ),
        range_sizes,
    )


def _number_periods(
    shuffled: DataFrame, range_sizes: dict[int, int], columns: Sequence[str], name: str
) -> DataFrame:
    range_window = Window.partitionBy("_range").orderBy(
        _spread_hash(), *nulls_last(*columns)
    )
    indexed = shuffled.withColumn("_row", F.row_number().over(range_window) - 1)
    return _add_global_row_numbers(indexed, range_sizes, name, 1).drop("_spread")


def next_key(rows: DataFrame, key: str) -> int:
    """Return the next surrogate key: the maximum ``key`` plus 1, or 1 if there is none."""
    [(max_key,)] = rows.select(F.max(key)).collect()
    return (max_key or 0) + 1


def _collect_range_sizes(
    ranges: DataFrame, size: Column | None = None
) -> dict[int, int]:
    size = F.count("*") if size is None else size
    return dict(sorted(ranges.groupBy("_range").agg(size).collect()))


def _add_global_row_numbers(
    ranges: DataFrame, range_sizes: dict[int, int], name: str, start: int
) -> DataFrame:
    """Convert ``_range`` and ``_row`` to a global row number using broadcast per-range offsets."""
    start_ids = list(accumulate(range_sizes.values(), initial=start))[:-1]
    offsets = ranges.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": pa.array(list(range_sizes), "int64"),
                "_first": pa.array(start_ids, "int64"),
            }
        )
    )
    with_offsets = join_broadcast(ranges, offsets, ["_range"], "left")
    return with_offsets.withColumn(name, F.expr("_first + _row")).drop(
        "_range", "_row", "_first"
    )


def _sort_into_ranges(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows, adding the range partition ID ``_range`` and the 0-based ``_row`` within it.

    The source partition ID breaks ties, so that many equal rows can span multiple ranges.
    Spark resamples range bounds for every action, so the result is materialized before use.
    """
    sorted_rows = rows.withColumn("_source", F.spark_partition_id()).orderBy(
        *order, "_source"
    )
    return materialize(
        sorted_rows.select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_MASK).alias("_row"),
        )
    )


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column | str, group: WindowSpec, order_col: str) -> Column:
        # Spark updates a growing frame incrementally but recomputes a shrinking one for every row,
        # so following rows are aggregated as preceding rows in descending order.
        window = group.orderBy(F.desc(order_col) if self.looks_ahead else order_col)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a running sum of ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def count_before() -> RunningAggregate:
    """Build a running count of the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum of ``value`` over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Build a running minimum of ``value`` over the following rows; null for the last row."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running(
    rows: DataFrame, group: Sequence[str], order: Order, **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates per ``group`` in ``order``, as a window would, for groups of any size.

    With an empty ``group`` they run over the whole table. Otherwise only the hot groups are
    range-partitioned, and the rest use a regular window. The input is scanned more than once.
    """
    if not group:
        return _running_over_ranges(rows, group, order, measures)
    salt_buckets = pieces_per_key(rows, group)
    if salt_buckets is None:
        return running_in_windows(rows, group, order, **measures)
    regular_result = running_in_windows(
        rows.filter(salt_buckets == 1), group, order, **measures
    )
    hot_result = _running_over_ranges(
        rows.filter(salt_buckets > 1), group, order, measures
    )
    return regular_result.unionByName(hot_result)


def running_in_windows(
    rows: DataFrame, group: Sequence[str], order: Order, **measures: RunningAggregate
) -> DataFrame:
    """Compute :func:`with_running` in a single scan, for input known to have no hot groups."""
    group_window = Window.partitionBy(*group)
    running_cols = {
        name: measure.combine(
            F.lit(None), measure.over(measure.value, group_window, "_row")
        )
        for name, measure in measures.items()
    }
    numbered = rows.withColumn(
        "_row", F.row_number().over(group_window.orderBy(*order))
    )
    return numbered.withColumns(running_cols).drop("_row")


def _running_over_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    ranges = _sort_into_ranges(rows, [*group, *order])

    # A group that spans ranges contains the first row of one of them. This bounds both broadcasts:
    # one row per range for the boundary groups, and at most two for the carry-over aggregates.
    spanning_rows = ranges
    if group:
        boundary_groups = ranges.filter("_row = 0").select(*group)
        spanning_rows = join_broadcast(
            ranges, boundary_groups, group, "left_semi", null_safe=True
        )
    partial_aggregates = spanning_rows.groupBy("_range", *group).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    group_window = Window.partitionBy(*group)
    carry_over = partial_aggregates.select(
        "_range",
        *group,
        *[
            measure.over(name, group_window, "_range").alias(f"_carried_{name}")
            for name, measure in measures.items()
        ],
    )

    range_window = Window.partitionBy("_range", *group)
    return join_broadcast(
        ranges, carry_over, ["_range", *group], "left", null_safe=True
    ).select(
        *rows.columns,
        *[
            measure.combine(
                F.col(f"_carried_{name}"),
                measure.over(measure.value, range_window, "_row"),
            ).alias(name)
            for name, measure in measures.items()
        ],
    )


def descending_ranks(rows: DataFrame, measure: str, name: str) -> DataFrame:
    """Rank each distinct value of ``measure`` as 1 plus the number of rows with a greater value."""
    counts = rows.groupBy(measure).count()
    ranked = with_running(counts, [], [F.desc(measure)], _ahead=sum_before("count"))
    return ranked.select(measure, (F.col("_ahead") + 1).cast("int").alias(name))


def top_rows(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows in ``order``, with a 1-based ``ranking`` as the first column.

    Each task keeps only its local top ``k``, and the window processes at most ``k`` rows.
    """
    ranking = F.row_number().over(Window.orderBy(*order)).alias("ranking")
    return rows.orderBy(*order).limit(k).select(ranking, *rows.columns)


def first_rows(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, for a ``k`` too large to collect from every task."""
    return (
        number_rows(rows, order, "_position")
        .filter(F.col("_position") <= k)
        .drop("_position")
    )


def first_per_group(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group in ``order``.

    Spark also applies the rank filter before the shuffle, so a hot group shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )
