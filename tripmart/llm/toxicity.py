"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations: homoglyphs, invisible characters and leetspeak. Terms
match whole words, stems match word prefixes, and matches inside an allowlisted phrase are ignored.
The lexicon can be written by hand, or learned for any language from labelled documents.
"""

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import sample_labelled_docs, make_text_udf
from tripmart.llm.simhash import hash_shingles
from tripmart.operators.joins import join_broadcast
from tripmart.session import materialize

# Common English insults. Terms that also have a benign meaning get a lower weight.
TOXIC_TERM_WEIGHTS = {
    **dict.fromkeys(
        "asshole bastard cretin dumbass idiot imbecile moron scumbag".split(), 1.0
    ),
    **dict.fromkeys(
        "dumb jerk loser pathetic scum stupid trash worthless".split(), 0.5
    ),
    **dict.fromkeys(["go to hell", "kill yourself", "piece of shit"], 1.0),
}
# Benign phrases that contain a toxic term.
ALLOWED_PHRASES = (
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Maps Cyrillic and Greek letters to their Latin look-alikes.
_HOMOGLYPHS = dict(
    zip("авекмнорстухіјѕ" "αβεικνορτυχ", "abekmhopctyxijs" "abeikvoptux")
)
# The digit 1 can mean i or l, so it is left as is and the matcher accepts either.
_LEET_DIGITS = str.maketrans("0345789", "oeastbg")
_LEET_DIGITS_AND_SYMBOLS = _LEET_DIGITS | str.maketrans("@$", "as")
_LEET_PATTERN = re.compile("[0-9@$][0-9@$]*")
_SPECIAL_CHAR_PATTERN = re.compile("[^\x00-\x7fß-öø-ÿ]")
_SEPARATORS = (string.punctuation + "".join(map(chr, range(32)))).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Prior assumptions: one word in a few hundred is a toxic term, and nearly all documents that
# contain such a term are toxic.
_PRIOR_ODDS = 0.003
_TERM_PRECISION = 0.95
_MIN_WEIGHT = 0.1
_ROWS_PER_BATCH = 2000
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# Near-duplicates in the sample are detected with a bottom-k sketch of their shingle hashes.
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 16


class Lexicon:
    """Weighted single- or multi-word terms, with an allowlist of phrases that suppress matches.

    A text scores ``1 - exp(-weight * words_per_hit / (words + padding))``, where ``weight`` is the
    total weight of its matches. One full-weight match per ``words_per_hit`` words therefore scores
    about 0.63, and ``padding`` stops a single mild term from dominating a very short text.

    A term ending in ``*`` is a stem: its last word is matched as a prefix. When several terms match
    the same span, only the highest-weighted one counts.
    """

    def __init__(
        self,
        weights: Mapping[str, float] = TOXIC_TERM_WEIGHTS,
        exceptions: Sequence[str] = ALLOWED_PHRASES,
        words_per_hit: float = 250,
        padding: float = 100,
    ):
        self.weights = {
            _normalize_term(term): weight
            for term, weight in weights.items()
            if weight > 0
        }
        self.exceptions = set(map(fold, exceptions))
        self.words_per_hit = words_per_hit
        self.padding = padding
        phrases_by_pattern = defaultdict(list)
        for phrase in sorted({*self.weights, *self.exceptions} - {"", "*"}):
            phrases_by_pattern[_to_match_text(phrase).removesuffix("* ")].append(phrase)
        self._automaton = ahocorasick.Automaton()
        for pattern, phrases in phrases_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), phrases))
        self._automaton.make_automaton()

    def assess(self, text: str) -> tuple[float, int, list[str]]:
        """Return the text's toxicity score, match count and distinct matched terms."""
        normalized = fold(text)
        terms_by_span, allowed_end = defaultdict(list), 0
        for start, is_term, end, phrase in sorted(self._matches(normalized)):
            if not is_term:
                allowed_end = max(allowed_end, end)
            elif end > allowed_end:
                terms_by_span[start, end].append(phrase)
        terms = [
            max(candidates, key=self.weights.get)
            for candidates in terms_by_span.values()
        ]
        density = sum(map(self.weights.get, terms)) / (
            normalized.count(" ") + 1 + self.padding
        )
        return (
            1 - math.exp(-density * self.words_per_hit),
            len(terms),
            sorted(set(terms)),
        )

    def _matches(self, normalized: str) -> Iterator[tuple[int, bool, int, str]]:
        if not len(self._automaton):
            return
        match_text = _to_match_text(normalized)
        for last_index, (length, phrases) in self._automaton.iter(match_text):
            start = last_index + 1 - length
            end = match_text.index(" ", last_index) - 1
            for phrase in phrases:
                char_pairs = zip(normalized[start:end], phrase.removesuffix("*"))
                if all(actual in (expected, "1") for actual, expected in char_pairs):
                    yield start, phrase not in self.exceptions, end, phrase
                    break


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_matches`` and matched ``terms`` for each row.

    Null and empty texts score 0. Each row is scored independently and in full, without a shuffle,
    so null ids, duplicate rows and long texts need no special handling. Other columns are ignored.
    """
    score_udf = make_text_udf(
        lexicon.assess, "struct<score: double, n_matches: long, terms: array<string>>"
    )
    return docs.select("doc_id", score_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def learn_weights(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> dict[str, float]:
    """Learn weights for all likely toxic words and stems, using ``labels`` (doc_id, label).

    A term's weight is the posterior probability that it indicates toxicity, rather than occurring
    in toxic documents by chance. Null labels and texts are ignored, and exact and near-duplicates
    count once. The result is empty unless both classes occur in the sample of at most
    ``sample_size`` documents. The lexicon size is bounded only by the sample.
    """
    sample = sample_labelled_docs(docs.select("doc_id", "text"), labels, sample_size)
    word_counts = materialize(
        _drop_near_duplicates(materialize(sample.select("doc_id", "doc.text", "label")))
        .mapInArrow(_count_words, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    [(clean_total, toxic_total)] = word_counts.select(
        F.sum("clean"), F.sum("toxic")
    ).collect()
    if not clean_total or not toxic_total:
        return {}
    base_rate = toxic_total / (clean_total + toxic_total)
    precision = base_rate + (1 - base_rate) * _TERM_PRECISION
    log_odds = (
        math.log(_PRIOR_ODDS)
        + F.col("toxic") * math.log(precision / base_rate)
        + F.col("clean") * math.log((1 - precision) / (1 - base_rate))
    )
    terms = word_counts.unionByName(_stem_counts(word_counts))
    weighted = terms.withColumns(
        {"log_odds": log_odds, "weight": (1 + F.tanh(log_odds / 2)) / 2}
    )
    toxic_terms = weighted.filter(
        (F.col("toxic") > 1) & (F.col("weight") >= _MIN_WEIGHT)
    )
    return dict(sorted(toxic_terms.select("term", "weight").collect()))


def fold(text: str) -> str:
    """Normalize text to lowercase, deobfuscated, space-separated words; keep accents and numbers."""
    text = _SPECIAL_CHAR_PATTERN.sub(
        _normalize_character, unicodedata.normalize("NFKC", text).lower()
    )
    text = _LEET_PATTERN.sub(_normalize_leetspeak, text)
    return b" ".join(text.encode().translate(_TO_SPACES).split()).decode()


def _normalize_term(term: str) -> str:
    return f"{fold(term)}*" if term.endswith("*") else fold(term)


def _normalize_character(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category[0] in "LMN":
        return _HOMOGLYPHS.get(match[0], match[0])
    return "" if category == "Cf" else " "


def _normalize_leetspeak(match: re.Match) -> str:
    """Decode leetspeak digits and symbols next to a letter, except symbols that end a word."""
    text, (start, end) = match.string, match.span()
    if text[end : end + 1].isalpha():
        return match[0].translate(_LEET_DIGITS_AND_SYMBOLS)
    return (
        match[0].translate(_LEET_DIGITS)
        if text[start - 1 : start].isalpha()
        else match[0]
    )


def _to_match_text(normalized: str) -> str:
    """Build the automaton's input: pad the text with spaces and map both l and 1 to i."""
    return f" {normalized} ".replace("l", "i").replace("1", "i")


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep documents that have the lowest id within their label for most shingles in their sketch.

    Otherwise every rare word in a heavily duplicated toxic text would look like a toxic term.
    """

    def compute_sketch(text: str) -> np.ndarray:
        return np.unique(hash_shingles(text, _SHINGLE_WORDS))[:_SKETCH_SIZE].astype(
            np.int64
        )

    unique_docs = (
        sample.select(
            "doc_id",
            "label",
            make_text_udf(compute_sketch, "array<long>")("text").alias("all"),
        )
        .selectExpr(
            "label",
            "struct(doc_id, size(all) AS size) AS doc",
            "explode(all) AS shingle",
        )
        .groupBy("label", "shingle")
        .agg(F.min("doc").alias("doc"))
        .groupBy("doc")
        .count()
        .filter("2 * count > doc.size")
    )
    return join_broadcast(sample, unique_docs.select("doc.doc_id"), ["doc_id"])


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix.

    A stem's toxic count excludes its most toxic one-letter extension. Otherwise a single insult
    would flag every word that shares a prefix with it.
    """
    prefix_lengths = f"sequence({_SHORTEST_STEM}, least(length(term), {_LONGEST_STEM}))"
    return (
        word_counts.filter(F.length("term") >= _SHORTEST_STEM)
        .withColumn("letters", F.expr(f"explode({prefix_lengths})"))
        .groupBy(
            F.expr("left(term, letters) || '*' AS stem"),
            F.expr("left(term, letters + 1)"),
        )
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .groupBy(F.col("stem").alias("term"))
        .agg(F.sum("clean").alias("clean"), F.expr("sum(toxic) - max(toxic) AS toxic"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-label document frequencies of normalized words, one chunk of rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            clean_counts, toxic_counts = Counter(), Counter()
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                (toxic_counts if row["label"] else clean_counts).update(
                    set(fold(row["text"] or "").split())
                )
            terms = list(clean_counts.keys() | toxic_counts.keys())
            yield pa.record_batch(
                {
                    "term": pa.array(terms, pa.string()),
                    "clean": pa.array(
                        [clean_counts.get(term, 0) for term in terms], pa.int64()
                    ),
                    "toxic": pa.array(
                        [toxic_counts.get(term, 0) for term in terms], pa.int64()
                    ),
                }
            )
