"""Allow or block URLs using explicit rules, falling back to a classifier on URL tokens.

Hostnames concatenate words, so they are segmented by Viterbi search under a unigram model fitted on
the page text. Multinomial naive Bayes then scores the host and path tokens. Both models are fitted
on all rows and kept unpruned as materialized tables. Each distinct name is segmented by joining its
substrings to the word counts, and URLs are scored by joining their tokens to log-likelihood ratios.
"""

import math
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import null_to_empty, make_text_udf
from tripmart.operators.joins import lookup
from tripmart.session import materialize

# Keywords that indicate gambling, adult, pharmacy spam, piracy and advertising sites.
UNWANTED_WORDS = tuple("""
    bets betting casino gambling jackpot poker roulette slots adult escort porn xxx cialis pills
    viagra keygen warez ads adserver malware phishing spam
    """.split())
# Common hostname words, included in the vocabulary regardless of the corpus language.
SITE_WORDS = tuple("""
    best blog book buy cheap club com daily example farm free games home hotel info live mail net
    news online org play school shop site store tech track travel web wiki win world www
    """.split())
MAX_WORD_LENGTH = 24

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LETTERS = r"[\p{L}\p{Nl}\p{No}]+"
_MARKUP = r"<[^<>]*>|&#?\w+;"
# Seed words are assumed to be at least this frequent.
_LISTED_WORD_COST = -math.log(1e-4)
# An out-of-vocabulary word costs as much as a very rare word, plus a per-letter penalty.
_UNKNOWN_COST = -math.log(1e-6)
_LETTER_COST = math.log(10)
# Decimal sums are order-independent, so verdicts do not depend on partitioning.
_EVIDENCE_TYPE = "decimal(18, 15)"


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class Segmenter:
    """A unigram word segmenter built from ``word_counts`` and additional ``seed_words``.

    If ``word_counts`` is only a subset of the vocabulary, pass the overall count as ``total``.
    """

    def __init__(
        self,
        word_counts: Mapping[str, int],
        seed_words: Iterable[str] = (),
        total: int | None = None,
    ):
        total = total or sum(word_counts.values())
        self.costs = {
            word: math.log(total / count) for word, count in word_counts.items()
        }
        for word in seed_words:
            self.costs[word] = min(self.costs.get(word, math.inf), _LISTED_WORD_COST)

    def cost(self, word: str) -> float:
        """Return the word's negative log probability."""
        return self.costs.get(word, _UNKNOWN_COST + _LETTER_COST * len(word))

    def split(self, text: str) -> list[str]:
        """Segment ``text`` into the most likely words of up to ``MAX_WORD_LENGTH`` letters each."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = range(max(end - MAX_WORD_LENGTH, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(text[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


class Vocabulary(NamedTuple):
    """Materialized word ``counts`` (word, uses), their ``total``, and seed words (``listed``)."""

    counts: DataFrame
    total: int
    listed: tuple[str, ...] = ()


class UrlModel(NamedTuple):
    """Naive Bayes model: prior log odds of blocking and log-likelihood ratios (token, evidence)."""

    vocabulary: Vocabulary
    prior: float
    evidence: DataFrame


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allowed or blocked.

    Returns page_id, host, path, ``rule``, ``verdict`` (allow or block) and the model's
    ``block_probability``. The longest matching rule applies, with ties going to the first listed.
    If no rule matches, a URL is blocked when its probability exceeds 0.5. A URL that is null or
    lacks ``://`` has an empty host and path and is allowed. Unknown tokens are ignored, and a URL
    without tokens scores 0. Null ids, duplicate rows and long URLs need no special handling, and
    other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")

    def add_rule_branch(case_expr: Column, rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return case_expr.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched_rule = reduce(
        add_rule_branch,
        sorted_rules,
        F.when(F.lit(False), F.lit(None).cast("array<string>")),
    )
    urls = _parse_urls_with_ids(pages, "page_id")
    tokens = _tokenize_urls(urls, "row", ["host", "path"], model.vocabulary)
    log_odds = F.coalesce(F.sum("evidence").cast("double"), F.lit(0.0)) + model.prior
    scores = (
        lookup(tokens, model.evidence, ["token"], "left")
        .groupBy("row")
        .agg(((1 + F.tanh(log_odds / 2)) / 2).alias("block_probability"))
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return (
        urls.join(scores.hint("merge"), "row", "left")
        .fillna({"block_probability": 0.0})
        .withColumns(
            {
                "rule": matched_rule[0],
                "verdict": F.coalesce(matched_rule[1], model_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "block_probability")
    )


def fit_segmenter(
    pages: DataFrame, seed_words: Iterable[str] = UNWANTED_WORDS + SITE_WORDS
) -> Vocabulary:
    """Build the segmentation vocabulary from word counts over all ``pages`` (url, html).

    Words that occur on only one host are excluded. Otherwise a site that repeats its own name on
    every page would add that name to the vocabulary.
    """
    text = F.lower(F.regexp_replace("html", _MARKUP, " "))
    word_counts = materialize(
        pages.select(F.hash(extract_host("url")).alias("host"), "html")
        .select("host", F.explode(F.split(text, r"\P{L}+")).alias("word"))
        .filter(F.length("word").between(1, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"), (F.min("host") < F.max("host")).alias("shared")
        )
        .filter("shared")
        .drop("shared")
    )
    [(total,)] = word_counts.select(F.sum("uses")).collect()
    return Vocabulary(word_counts, total or 0, tuple(seed_words))


def segment_names(names: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words`` and materialize the result."""
    word_counts, total, seed_words = vocabulary

    def get_sliding_windows(name: str) -> list[str]:
        return sorted(
            {name[start : start + MAX_WORD_LENGTH] for start in range(len(name))}
        )

    def segment_batch(name_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
        words = [
            Segmenter(dict(counts.as_py() or ()), seed_words, total).split(name.as_py())
            for name, counts in zip(name_batch, counts_batch)
        ]
        return pa.array(words, pa.list_(pa.string()))

    # A long name explodes into many substrings, so key them by row id instead of the full name.
    distinct_names = _with_row_ids(names.select("name").distinct())
    substrings = (
        distinct_names.select(
            "row",
            F.explode(make_text_udf(get_sliding_windows, "array<string>")("name")),
        )
        .selectExpr(
            "row", "col AS stretch", "explode(sequence(1, length(col))) AS letters"
        )
        .selectExpr("row", "left(stretch, letters) AS word")
    )
    counts_by_name = (
        lookup(substrings, word_counts, ["word"])
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "uses"))).alias("known"))
    )
    words = F.arrow_udf(segment_batch, "array<string>")("name", "known").alias("words")
    return materialize(
        distinct_names.join(counts_by_name.hint("merge"), "row", "left").select(
            "name", words
        )
    )


def label_by_host_words(
    pages: DataFrame,
    vocabulary: Vocabulary,
    blocked_words: Iterable[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Generate weak labels (url, blocked), blocking hosts that contain any of ``blocked_words``.

    Use these when reviewed labels are unavailable. A model fitted on them also learns the host and
    path tokens that co-occur with the blocked words.
    """
    urls = pages.select("url", extract_host("url").alias("host"))
    hosts = _with_row_ids(urls.select("host").distinct())
    blocked_tokens = [f"host:{word}" for word in blocked_words]
    matches = _tokenize_urls(hosts, "row", ["host"], vocabulary).filter(
        F.col("token").isin(blocked_tokens)
    )
    blocked_hosts = materialize(
        hosts.join(matches.hint("merge"), "row", "left_semi").selectExpr(
            "host", "true AS blocked"
        )
    )
    return (
        lookup(urls, blocked_hosts, ["host"], "left")
        .select("url", "blocked")
        .fillna(False)
    )


def fit_url_model(labelled_urls: DataFrame, vocabulary: Vocabulary) -> UrlModel:
    """Fit naive Bayes with add-one smoothing on all tokens of ``labelled_urls`` (url, blocked).

    Rows with a null label are ignored. Unless both classes have at least one token, the model has
    an empty evidence table and blocks nothing.
    """
    urls = _parse_urls_with_ids(labelled_urls.filter("blocked IS NOT NULL"), "blocked")
    count_exprs = F.expr("count_if(blocked) AS bad"), F.expr(
        "count_if(NOT blocked) AS good"
    )
    tokens = _tokenize_urls(urls, "blocked", ["host", "path"], vocabulary)
    token_counts = materialize(tokens.groupBy("token").agg(*count_exprs))
    totals = token_counts.select(F.sum("bad"), F.sum("good"), F.count("*"))
    [(blocked_total, allowed_total, vocab_size)] = totals.collect()
    if not blocked_total or not allowed_total:
        empty_evidence = token_counts.select(
            "token", F.lit(0).cast(_EVIDENCE_TYPE).alias("evidence")
        ).limit(0)
        return UrlModel(vocabulary, -math.inf, empty_evidence)
    [class_counts] = urls.select(*count_exprs).collect()
    scale = (allowed_total + vocab_size) / (blocked_total + vocab_size)
    log_ratio = F.log(scale * (F.col("bad") + 1) / (F.col("good") + 1))
    evidence = token_counts.select(
        "token", log_ratio.cast(_EVIDENCE_TYPE).alias("evidence")
    )
    return UrlModel(
        vocabulary, math.log(class_counts.bad / class_counts.good), evidence
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique id column, ``row``, and materialize so the ids are stable across reads."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def _parse_urls_with_ids(df: DataFrame, passthrough_col: str) -> DataFrame:
    return _with_row_ids(
        df.select(
            passthrough_col,
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
    )


def _tokenize_urls(
    urls: DataFrame,
    passthrough_col: str,
    part_cols: Sequence[str],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Explode ``part_cols`` into tokens such as ``host:word``, keeping ``passthrough_col``."""
    text_by_part = F.map_from_arrays(F.lit(list(part_cols)), F.array(*part_cols))
    letter_runs = F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), 0)
    names = urls.select(
        passthrough_col, F.explode(text_by_part).alias("part", "text")
    ).select(passthrough_col, "part", F.explode(letter_runs).alias("name"))
    return (
        lookup(names, segment_names(names, vocabulary), ["name"])
        .select(passthrough_col, "part", F.explode("words").alias("word"))
        .select(passthrough_col, F.concat_ws(":", "part", "word").alias("token"))
    )
