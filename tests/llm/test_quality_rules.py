import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows
from tripmart.llm import quality_rules
from tripmart.llm.quality_rules import RULES, TOO_SHORT, Rule, RuleProfile

REPORT_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a", "é ", "#", "<b> ", "\n", "\n", "\r\n", "\t", "😀 "]
    input_rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    result = quality_rules.evaluate_rules(
        with_conflicting_columns(create_documents_df(spark, input_rows)),
        report=REPORT_METRICS,
    )
    expected = Counter(
        (row[0], *compute_reference_metrics(row[1])) for row in input_rows
    )
    assert rows(result, "doc_id", *REPORT_METRICS) == expected


def test_each_rule_rejects_expected_text_regardless_of_order(spark):
    # Each rejected text deliberately violates exactly one rule.
    texts = {
        None: generate_text(0, 50),
        "too_short": generate_text(0, 49),
        "repetitive": f"{generate_text(1, 30)} " * 2,
        "symbols": generate_text(2, 60).replace(" ", " | "),
        "word_length": " ".join(word * 6 for word in generate_text(3, 60).split()),
        "duplicate_lines": generate_text(4, 90) + "\nmenu" * 8,
        "shouting": generate_text(5, 60).upper(),
        "numeric": " ".join(map(str, range(1000, 1060))),
    }
    docs = with_conflicting_columns(create_documents_df(spark, texts.values()))
    expected = Counter((n, reason, reason is None) for n, reason in enumerate(texts))
    for rules in (RULES, RULES[::-1]):
        assert (
            rows(
                quality_rules.evaluate_rules(docs, rules),
                "doc_id",
                "rejected_by",
                "kept",
            )
            == expected
        )
    accepted_docs = quality_rules.drop_rejected(docs)
    assert rows(accepted_docs) == rows(docs.filter("doc_id = 0"))
    assert not any(
        node in get_executed_plan(accepted_docs)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_orders_rules_by_rejection_rate_per_unit_cost():
    rule_stats = [
        ("dear", 0.9, 900),
        ("cheap", 0.1, 10),
        ("idle_dear", 0, 50),
        ("idle", 0, 5),
    ]
    profiles = [
        RuleProfile(Rule(name, None), rate, cost) for name, rate, cost in rule_stats
    ]
    ordered = quality_rules.order_rules_by_efficiency(profiles)
    assert [rule.name for rule in ordered] == ["cheap", "dear", "idle", "idle_dear"]


def test_profiling_measures_selectivity_and_cost(spark):
    docs = create_documents_df(
        spark, [generate_text(n, 10 if n % 4 == 0 else 8000) for n in range(40)]
    )
    too_short, repetitive = quality_rules.profile_rules(
        docs, RULES[:2], sample_rows=1000
    )
    assert (too_short.rejection_rate, repetitive.rejection_rate) == (0.25, 0)
    assert 0 < too_short.nanoseconds < repetitive.nanoseconds


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metrics: F.raise_error(metrics["text"]).cast("boolean")
    )
    docs = create_documents_df(spark, ["too short", None])
    assert (
        quality_rules.drop_rejected(
            docs, [TOO_SHORT, raising_rule], sample_rows=0
        ).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.evaluate_rules(create_documents_df(spark, [])).collect() == []
