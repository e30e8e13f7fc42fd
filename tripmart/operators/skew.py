"""Detect hot keys that have too many rows for one task, and partition the other keys evenly.

Detection uses a sample, which affects the plan but never the result: a key that is missed or
misclassified as hot is still processed in full.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.shuffles import repartition_encoded
from tripmart.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too rare to cause skew or to estimate reliably.
MIN_SAMPLED_ROWS = 10
# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_SHARE = 0.25
# This many booking rows take a few tens of megabytes in a hash table or a sort.
ROWS_PER_TASK = 250_000

Job = Callable[[DataFrame], DataFrame]


def pieces_per_key(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    Only the key columns are read. The expression evaluates to 1 for keys that are not hot, and can
    be used on any table with the same key columns.
    """
    return _sample_keys(rows, on)[1]


def apply_by_key(
    rows: DataFrame,
    on: Sequence[str],
    job: Job,
    hot_job: Job | None = None,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Run ``job`` in tasks of bounded size. All of its groupings and windows must include ``on``.

    Spark partially aggregates before a shuffle, in a hash table per input split. With small groups,
    that table holds nearly the whole split and saves nothing. Instead, rows are first repartitioned
    by key into a task count based on the row count, and all steps of the job reuse that shuffle.
    Hot keys skip the repartition: ``hot_job`` (default ``job``) distributes them by its own
    finer-grained groups. ``texts`` lists string columns outside ``on`` with repeated values, to
    dictionary-encode with :func:`repartition_encoded`.
    """
    estimated_rows, salt_buckets = _sample_keys(rows, on)
    num_tasks = max(
        estimate_task_count(estimated_rows), min_task_count(rows.sparkSession)
    )
    if salt_buckets is None:
        return job(repartition_encoded(rows, [num_tasks, *on], texts, estimated_rows))
    regular_result = job(
        repartition_encoded(
            rows.filter(salt_buckets == 1), [num_tasks, *on], texts, estimated_rows
        )
    )
    return regular_result.unionByName((hot_job or job)(rows.filter(salt_buckets > 1)))


def estimate_task_count(row_count: float) -> int:
    """Return the number of tasks needed for each task's rows to fit in memory."""
    return math.ceil(row_count / ROWS_PER_TASK)


def min_task_count(spark: SparkSession) -> int:
    """Return the fewest tasks Spark may coalesce a shuffle to while keeping all cores busy."""
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def _sample_keys(rows: DataFrame, on: Sequence[str]) -> tuple[float, Column | None]:
    """Return the estimated row count and the :func:`pieces_per_key` expression."""
    # Equal numbers of different widths hash differently, so cast keys to their types in ``rows``.
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    max_buckets = math.ceil(shuffle_partitions(rows.sparkSession) / SALT_BUCKET_SHARE)
    # At most ``max_buckets`` keys can exceed one bucket; the extra row is the rollup's grand total.
    sample_counts = dict(
        rows.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_buckets + 1)
        .collect()
    )
    sample_size = sample_counts.pop(None, 0)
    rows_per_bucket = sample_size / max_buckets
    # Rounding up to powers of two needs only a few set lookups per row, however many keys are hot.
    keys_by_bucket_count = defaultdict(list)
    for hash_value, count in sample_counts.items():
        if count > max(rows_per_bucket, MIN_SAMPLED_ROWS):
            keys_by_bucket_count[
                2 ** math.ceil(math.log2(count / rows_per_bucket))
            ].append(hash_value)
    hot_key_cases = [
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in keys_by_bucket_count.items()
    ]
    return sample_size / SAMPLE_FRACTION, (
        F.coalesce(*hot_key_cases, F.lit(1)) if hot_key_cases else None
    )
