"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module first
uses a coarse histogram to find the narrow buckets containing each group's middle values, and
sorts only those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.session import materialize

# Buckets are about 2% wide, so all positive 18-digit decimals fit in fewer than 2,000 of them.
BANDS_PER_DOUBLING = 32


def exact_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` per group. All values must be positive.

    For an even count, the two middle values are averaged. Null keys form their own group.
    """
    bucket = F.floor(F.log2(value_col) * BANDS_PER_DOUBLING)
    bucketed = rows.select(*group_cols, value_col, bucket.alias("_band"))
    # A run of ``count`` sorted values ending at position ``_end`` contains a middle value if it
    # starts at or before the group's midpoint and ends at or after it.
    contains_median = F.expr("_size BETWEEN 2 * (_end - count) AND 2 * _end")

    group_window = Window.partitionBy(*group_cols)
    median_buckets = (
        bucketed.groupBy(*group_cols, "_band")
        .count()
        .withColumn("_end", F.sum("count").over(group_window.orderBy("_band")))
        .withColumn("_size", F.sum("count").over(group_window))
        .filter(contains_median)
        .selectExpr(*group_cols, "_band", "_size", "_end - count AS _before")
    )
    value_window = Window.partitionBy(*group_cols).orderBy(value_col)
    return (
        lookup(
            bucketed,
            materialize(median_buckets),
            [*group_cols, "_band"],
            null_safe=True,
        )
        .groupBy(*group_cols, "_size", "_before", value_col)
        .count()
        .withColumn(
            "_end",
            F.min("_before").over(value_window) + F.sum("count").over(value_window),
        )
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
