"""Check the primary and foreign keys of the star schema, which Parquet does not enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import sum_counts
from tripmart.plans import star
from tripmart.plans.layers import Tables
from tripmart.sources.tables import Table


def check_keys(tables: Tables) -> DataFrame:
    """Return one row per key constraint in the warehouse, with the number of violating rows.

    A row violates a primary key if its value is null or not unique, and a foreign key if its
    value has no match in the referenced dimension.
    """
    checks = [_check_primary_key(tables, table) for table in star.PRIMARY_KEYS]
    for table, keys in star.FOREIGN_KEYS.items():
        checks += [
            _check_foreign_key(tables, table, key, dimension)
            for key, dimension in keys.items()
        ]
    return reduce(DataFrame.unionByName, checks)


def _check_primary_key(tables: Tables, table: Table) -> DataFrame:
    key = star.PRIMARY_KEYS[table]
    violations = _count_by_key(tables[table], key).filter("value IS NULL OR count > 1")
    return _summarize_violations(violations, table, key, "primary key")


def _check_foreign_key(
    tables: Tables, table: Table, key: str, dimension: Table
) -> DataFrame:
    valid_keys = tables[dimension].select(
        F.col(star.PRIMARY_KEYS[dimension]).alias("value")
    )
    violations = _count_by_key(tables[table], key).join(
        valid_keys, "value", "left_anti"
    )
    return _summarize_violations(
        violations, table, key, f"foreign key to {dimension.name}"
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("value")).count()


def _summarize_violations(
    violations: DataFrame, table: Table, key: str, rule: str
) -> DataFrame:
    return violations.select(
        F.lit(table.name).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit(rule).alias("rule"),
        sum_counts("count").alias("broken_rows"),
    )
