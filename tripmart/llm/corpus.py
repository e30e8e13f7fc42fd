"""Shared corpus helpers for reading tables, tokenization, row keys and train/evaluation splits."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripmart.operators.joins import join_broadcast
from tripmart.operators.ordering import first_rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, matching ``bytes.split``."""
    normalized = null_to_empty(text)
    # Splitting on a single literal character is twice as fast as splitting on a regex.
    for whitespace in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark would otherwise recompute it for each element in an array function that references it,
    and in each branch of a conditional.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Build a null-safe join key that identifies a document even with a null or duplicate id."""
    # Match the stored type exactly so joins on the key avoid a cast and a second shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, nesting its columns under ``doc`` to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("doc"))


def make_text_udf(
    func: Callable[[str], Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each text, treating null as an empty string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or "") for text in texts], arrow_type)

    return F.arrow_udf(process_batch, return_type)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third evaluation holdout. Null ids never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, each as a ``doc`` struct with a ``label`` of 0 or 1.

    ``labels`` has the columns doc_id and label. Taking the ids with the lowest hashes keeps the
    sample deterministic and small enough to broadcast. Null ids and labels are ignored,
    conflicting labels resolve to 1, and documents are deduplicated by id.
    """
    deduplicated_labels = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
    )
    sampled_labels = first_rows(
        deduplicated_labels, [F.xxhash64("doc_id"), "doc_id"], max_rows
    )
    return (
        join_broadcast(
            docs.select("doc_id", F.struct("*").alias("doc")),
            sampled_labels,
            ["doc_id"],
        )
        .groupBy("doc_id", "label")
        .agg(F.min("doc").alias("doc"))
    )
