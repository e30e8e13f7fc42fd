"""Heuristic quality rules, evaluated as a short-circuit cascade of built-in functions.

Each rule's cost and rejection rate are profiled on a sample. The rules are then chained in one
``CASE`` expression, most rejections per nanosecond first, so evaluation stops at the first rule
that rejects a document. The order affects cost and the rejection reason, never which rows pass.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import let, null_to_empty, words
from tripmart.session import materialize

TextMetrics = Mapping[str, Column]


class Rule(NamedTuple):
    """A named rejection predicate on :func:`build_text_metrics`. A null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    Rule("duplicate_lines", lambda m: 3 * m["n_dup_lines"] > 2 * m["n_lines"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("numeric", lambda m: 2 * m["n_digits"] > m["word_chars"]),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``rejected_by`` and ``kept`` per row.

    Reported metrics are computed once for every document, the others only if the cascade reaches
    them. Null text is treated as empty, which the default rules reject as too short. Rows are
    evaluated independently and in full, so null ids, duplicate rows and long texts need no special
    handling. Other columns are ignored.
    """
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules, sample_rows))

    def build_verdict(metrics: TextMetrics) -> Column:
        def add_rejection_reason(reported: Column) -> Column:
            precomputed = {name: reported[name] for name in report}
            reason = _first_rejecting_rule(ordered_rules, {**metrics, **precomputed})
            return F.struct(reported.alias("reported"), reason.alias("rejected_by"))

        return let(
            F.struct(*[metrics[name].alias(name) for name in report]),
            add_rejection_reason,
        )

    return docs.select(
        "doc_id", _apply_to_metrics(build_verdict).alias("verdict")
    ).select(
        "doc_id",
        "verdict.reported.*",
        "verdict.rejected_by",
        F.isnull("verdict.rejected_by").alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Filter to rows that pass :func:`evaluate_rules`, keeping all columns, without a shuffle."""
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules, sample_rows))
    return docs.filter(
        _apply_to_metrics(lambda m: _first_rejecting_rule(ordered_rules, m)).isNull()
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[RuleProfile]:
    """Measure each rule's rejection rate and run time on about ``sample_rows`` random documents."""
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(m: TextMetrics) -> Column:
        return F.array(
            *[
                F.struct(
                    clock.alias("start"),
                    rule.rejects(m).alias("hit"),
                    clock.alias("end"),
                )
                for rule in rules
            ]
        )

    if not rules:
        return []
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = materialize(docs.select("text").sample(fraction, seed=0))
    rule_stats = (
        sample.select(
            F.posexplode(_apply_to_metrics(time_rules)).alias("number", "trial")
        )
        .groupBy("number")
        .agg(
            F.expr("avg(int(trial.hit <=> true))"),
            F.expr("avg(trial.end - trial.start)"),
        )
    )
    stats_by_index = {i: stats for i, *stats in rule_stats.collect()}
    return [
        RuleProfile(rule, *stats_by_index.get(i, (0, 0)))
        for i, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by lowest cost."""

    def sort_key(profile: RuleProfile) -> tuple[float, float]:
        return (
            -profile.rejection_rate / max(profile.nanoseconds, 1),
            profile.nanoseconds,
        )

    return [profile.rule for profile in sorted(profiles, key=sort_key)]


def build_text_metrics(text: Column, tokens: Column) -> TextMetrics:
    """Build the metric expressions available to rules. Unused metrics are never evaluated.

    Blank lines are not counted, and a duplicate line is one that equals an earlier line. Repeated
    words are those covered by a word trigram that occurs at least twice in the text.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_digits": _count_characters(text, "[0-9]"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.when(
            F.size(tokens) > 3, _count_repeated_words(tokens)
        ).otherwise(0),
    }
    return {"text": text, "words": tokens} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _apply_to_metrics(func: Callable[[TextMetrics], Column]) -> Column:
    return let(
        words("text"),
        lambda tokens: func(build_text_metrics(null_to_empty("text"), tokens)),
    )


def _first_rejecting_rule(rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    null_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.rejects(metrics), rule.name), rules, null_case
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by a repeated trigram, sorting to find repeats even in very long texts.

    Integers sort much faster than strings, so each trigram's hash and start offset are first packed
    into one long. Only trigrams that share a hash are then sorted again by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - 3)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_trigram), lambda x: F.shiftright(x, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda x: x["words"]
    )
    positions = F.transform(
        repeated["start"], lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return all elements with a duplicate ``key``, which must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
