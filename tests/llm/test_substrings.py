import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from tripmart.llm.substrings import count_min_estimates, remove_repeated_passages


def brute_force_dedup(rows, window):
    tokenized = [(row[0], split_words(row[1])) for row in rows]
    ngram_counts = Counter(
        tuple(words[pos : pos + window])
        for _, words in tokenized
        for pos in range(len(words) - window + 1)
    )
    result = Counter()
    for doc_id, words in tokenized:
        starts = [
            pos
            for pos in range(len(words))
            if ngram_counts[tuple(words[pos : pos + window])] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return result


def summary(result):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result.collect()
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 500), (6, 300), (6, 1 << 20)])
def test_matches_brute_force_for_any_block_size(spark, window, block_bytes):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "b", "ab", "é", "A"], k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes
    )
    assert summary(result) == brute_force_dedup(rows, window)


def test_handles_edge_case_rows_and_frequently_repeated_passage(spark):
    shared = generate_text("shared", 35)
    too_short = generate_text("short", 34)
    rows = EDGE_CASE_ROWS + [
        (
            n,
            f"{generate_text(n, 20)} {too_short if n % 3 else shared} {generate_text(f'end{n}', 20)}",
        )
        for n in range(90)
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), 35, 40_000
    )
    assert summary(result) == brute_force_dedup(rows, 35)


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    rows = (
        [(None, generate_text("flood", 8))] * 3000
        + [(1, "a b")] * 5
        + [(2, generate_text("flood", 12))]
    )
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window=5, block_bytes=20_000
    )
    assert summary(result) == brute_force_dedup(rows, 5)
    assert "partial_count" in get_executed_plan(result)


def test_preserves_whitespace_and_shuffles_text_once(spark):
    docs = create_documents_df(spark, ["One\ntwo  x y z\tthree", "x\ny z", " alone\n"])
    result = remove_repeated_passages(docs, window=3)
    assert sorted(
        (row.text, list(map(tuple, row.removed))) for row in result.collect()
    ) == [
        ("", [(0, 3)]),
        (" alone\n", []),
        ("One\ntwo  three", [(2, 5)]),
    ]
    assert get_executed_plan(result).count("ReusedExchange") == 2


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.unique(
        np.random.default_rng(0).integers(1 << 32, size=20_000, dtype=np.uint32)
    )
    hash_stream = np.concatenate([hashes, hashes[:500]])
    assert (
        count_min_estimates(hash_stream, np.ones(len(hash_stream)), 64)[:500] > 1
    ).all()
    estimates = count_min_estimates(
        hash_stream, np.ones(len(hash_stream)), 4 * len(hash_stream)
    )
    assert (estimates[:500] > 1).all()
    assert (estimates[500 : len(hashes)] > 1).mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
