"""Exact, order-independent sums that return zero for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a decimal measure over the rows matching ``where``, ignoring nulls."""
    return sum_counts(amount, where).cast(TOTAL_TYPE)


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum an integer measure over the rows matching ``where``, ignoring nulls."""
    value = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
