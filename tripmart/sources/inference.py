"""Infer the column types of each landed file to detect schema drift within a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import MISSING_VALUES, split_fields, unquote
from tripmart.operators.joins import lookup
from tripmart.session import materialize

# Ordered from narrowest to widest; a column takes the widest type among its values.
TYPES = ["empty", "integer", "decimal", "text"]


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values.

    Line 1 is always treated as the header; files without a parseable header are skipped. So are
    lines with malformed quoting or a field count that differs from the header's.
    """
    parsed_df = lines.filter("line_text != ''").select(
        "file_id", "line_no", split_fields(F.col("line_text")).alias("fields")
    )
    headers = materialize(parsed_df.filter("line_no = 1")).filter("fields IS NOT NULL")
    field_counts = headers.select("file_id", F.size("fields").alias("width"))

    value = F.col("value")
    type_index = (
        F.when(value.isin(*MISSING_VALUES), TYPES.index("empty"))
        .when(value.rlike(r"\A-?[0-9]++\z"), TYPES.index("integer"))
        .when(value.rlike(r"\A-?[0-9]++\.[0-9]++\z"), TYPES.index("decimal"))
        .otherwise(TYPES.index("text"))
    )
    column_stats = (
        lookup(parsed_df.filter("line_no > 1"), field_counts, ["file_id"])
        .selectExpr("file_id", "posexplode(if(size(fields) = width, fields, NULL))")
        .withColumn("value", unquote(F.col("col")))
        .withColumn("type_no", type_index)
        .groupBy("file_id", "pos")
        .agg(
            F.max("type_no").alias("type_no"),
            F.expr("count_if(type_no > 0) AS value_count"),
            F.expr("count_if(type_no = 0) AS null_count"),
        )
    )
    return (
        headers.select("file_id", F.posexplode("fields"))
        .join(column_stats, ["file_id", "pos"], "left")
        .fillna(0, ["type_no", "value_count", "null_count"])
        .select(
            "file_id",
            (F.col("pos") + 1).alias("column_no"),
            unquote(F.col("col")).alias("column_name"),
            F.lit(TYPES)[F.col("type_no")].alias("inferred_type"),
            "value_count",
            "null_count",
        )
    )
