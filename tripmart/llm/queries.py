"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    decontamination,
    mixing,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    url_filter,
)
from tripmart.llm.corpus import is_held_out, read_table, words
from tripmart.operators.joins import lookup

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
# Matches any 60-character excerpt of a benchmark item; shorter items must match in full.
BENCHMARK_MATCHING = decontamination.MatchConfig(excerpt_chars=60, short_items=True)
MIXTURE = mixing.MixtureConfig(
    weights={
        "domain": {"web": 5, "books": 3, "news": 2},
        "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
    },
    domains={
        **{f"src{number}": "books" for number in range(10, 15)},
        **{f"src{number}": "news" for number in range(15, 20)},
    },
    max_epochs=2,
)
URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining words."""
    deduped = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(F.concat_ws(" ", words("text")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "quality")
    model = quality_model.fit_quality_model(docs, labels, metadata=["n_chars"])
    return _to_predictions(quality_model.score_quality(docs, model), threshold=0.5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of fixed-format spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, secret_scan.FORMAT_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.FORMAT_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("password"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance the corpus to ``MIXTURE`` while preserving its size."""
    return mixing.select_mixture(read_table(spark, data_dir, "documents"), MIXTURE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and matched benchmark item and passage counts per document."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(docs, benchmark, BENCHMARK_MATCHING)
    counts = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.count("*").alias("n_passages"),
    )
    return (
        lookup(docs.select("doc_id"), counts, ["doc_id"], "left", null_safe=True)
        .fillna({"n_items": 0, "n_passages": 0})
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "n_passages")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    weights = toxicity.learn_weights(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    scored = toxicity.score_toxicity(docs, toxicity.Lexicon(weights, words_per_hit=300))
    return _to_predictions(scored, threshold=0.7)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, a too-short-or-repetitive flag and its verdict."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents"), report=report
    )
    metrics = {name: F.col(name) for name in report}
    failed = quality_rules.TOO_SHORT.rejects(
        metrics
    ) | quality_rules.REPETITIVE.rejects(metrics)
    return results.select("doc_id", *report, failed.alias("base_failed"), "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model of its URL tokens."""
    pages = read_table(spark, data_dir, "pages")
    vocabulary = url_filter.fit_segmenter(pages)
    model = url_filter.fit_url_model(
        url_filter.label_by_host_words(pages, vocabulary), vocabulary
    )
    return url_filter.classify_urls(pages, model, URL_RULES)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
