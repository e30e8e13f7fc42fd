"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including extra columns. Empty input yields empty output.
Each result is materialized as Parquet in the shared scratch directory for the next stage to read.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import decontamination, mixing, quality_rules, secret_scan, simhash
from tripmart.llm.corpus import read_table
from tripmart.llm.queries import (
    BENCHMARK_MATCHING,
    MAX_BIT_DISTANCE,
    MIXTURE,
    SHINGLE_WORDS,
)
from tripmart.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, BENCHMARK_MATCHING)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, keeping all rows. Null text stays null."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-blank documents to the target weights, with one row per document and ``epoch``."""
    return mixing.mix_documents(docs, MIXTURE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
