"""Lossless semicolon-delimited extracts for tools outside Spark."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.functions.text import SEPARATOR

# Multiline CSV is not splittable (one task reads each file), so cap the rows per file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, path: str, partition_by: str) -> None:
    """Write CSV files with headers to a new directory at ``path``, partitioned by ``partition_by``.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        partition_by
    ).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract written by :func:`write_extract`."""
    # Spark reads an empty field as null regardless of ``nullValue``. Setting it to a sentinel
    # that appears in no file prevents ``""`` from being read as null too.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )
    return reader.csv(path).select(*schema.names)
