"""Reduce shuffle size by dictionary-encoding repeated string values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import materialize

# Below this row count, building the dictionary costs more than it saves.
MIN_CODED_ROWS = 400_000
SAMPLED_ROWS = 100_000
# Together these limit the broadcast dictionary to about a megabyte.
MOST_CODES = 10_000
MAX_ENCODED_VALUE_BYTES = 100


def repartition_encoded(
    rows: DataFrame,
    how: Sequence[int | Column | str],
    texts: Sequence[str],
    expected: float,
) -> DataFrame:
    """Apply ``rows.repartition(*how)``, dictionary-encoding the ``texts`` columns for the shuffle.

    Shuffle data is compressed in small blocks, each of which would repeat every city and airline.
    Frequent values are found in a sample based on the ``expected`` row count. Other values are
    shuffled unencoded, so the encoding is lossless. ``how`` must not refer to ``texts``.
    """
    if not texts or expected < MIN_CODED_ROWS:
        return rows.repartition(*how)
    sample = rows.select(*texts).sample(
        SAMPLED_ROWS / max(expected, SAMPLED_ROWS), seed=0
    )
    dictionary = F.broadcast(_build_encoding_dictionary(sample))
    code_cols = {name: f"_code_{name}" for name in texts}

    encoded = rows
    for name, code_col in code_cols.items():
        encoded = encoded.join(dictionary.toDF(name, code_col), name, "left")
    passthrough_cols = [name for name in rows.columns if name not in code_cols]
    fallback_cols = [
        F.when(F.isnull(code_col), F.col(name)).alias(name)
        for name, code_col in code_cols.items()
    ]
    shuffled = encoded.select(
        *passthrough_cols, *code_cols.values(), *fallback_cols
    ).repartition(*how)
    for name, code_col in code_cols.items():
        shuffled = shuffled.join(dictionary.toDF("_text", code_col), code_col, "left")
        shuffled = shuffled.withColumn(name, F.coalesce("_text", name)).drop("_text")
    return shuffled.select(*rows.columns)


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns that use the default binary collation."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def _build_encoding_dictionary(texts: DataFrame) -> DataFrame:
    """Map the most frequent values to integer codes, materialized so encoding and decoding agree."""
    return materialize(
        texts.select(F.explode(F.array(*texts.columns)).alias("text"))
        .filter(F.octet_length("text") <= MAX_ENCODED_VALUE_BYTES)
        .groupBy("text")
        .count()
        .orderBy(F.desc("count"))
        .limit(MOST_CODES)
        .select("text", F.monotonically_increasing_id().alias("code"))
    )
