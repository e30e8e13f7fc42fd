"""Column-level profiling of arbitrary tables, for inspecting data before loading it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import sum_counts


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts and max string length per table and column."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    # Unpivot the table in a single scan. One value column per data type avoids casting values.
    dtypes = dict.fromkeys(["string", *dict(df.dtypes).values()])
    value_cols = {dtype: f"slot_{i}" for i, dtype in enumerate(dtypes)}
    stack_args = ", ".join(
        f"{position}, "
        + ", ".join(f"`{name}`" if t == dtype else "NULL" for t in value_cols)
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    # Add a zero-weight row so that every column is profiled even when the table is empty.
    weighted_df = df.withColumn("_rows", F.lit(1)).unionByName(
        df.sparkSession.sql("SELECT 0 AS _rows"), allowMissingColumns=True
    )
    is_null = F.expr(
        " AND ".join(f"{col_name} IS NULL" for col_name in value_cols.values())
    )
    return (
        weighted_df.selectExpr(f"stack({len(df.columns)}, {stack_args})", "_rows")
        .toDF("position", *value_cols.values(), "rows")
        .groupBy("position", *value_cols.values())
        .agg(F.sum("rows").alias("rows"))
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.lit(df.columns)[F.col("position")].alias("column_name"),
        )
        .agg(
            sum_counts("rows").alias("row_count"),
            sum_counts("rows", is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length(value_cols["string"])).alias("max_length"),
        )
    )
