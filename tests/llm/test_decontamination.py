import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm.decontamination import (
    MatchConfig,
    QGramIndex,
    drop_contaminated,
    find_leaks,
)
from tripmart.llm.queries import BENCHMARK_MATCHING


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), str)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "y"]) + text[pos + 1 :]
    return text


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(edit_rate=0.2, q=4, min_chars=20)]
)
def test_qgram_search_matches_full_alignment(alphabet, matching):
    rng = random.Random(0)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [random_string(40, 120) for _ in range(6)]
    quotes = [apply_random_edits(rng, rng.choice(passages), n % 20) for n in range(80)]
    texts = [
        random_string(0, n % 3 * 20) + quote + random_string(0, n % 2 * 30)
        for n, quote in enumerate(quotes)
    ]
    budgets = matching.edit_budget(np.array(list(map(len, passages))))
    distances = [
        [min_substring_edit_distance(passage, text) for passage in passages]
        for text in texts
    ]
    expected = [
        {n: d for n, d in enumerate(row) if d <= budgets[n]} for row in distances
    ]
    assert QGramIndex(passages, matching).search(texts) == expected
    assert any(expected) and not all(expected)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_qgram_excerpt_search_matches_full_alignment(alphabet):
    rng = random.Random(1)
    matching = BENCHMARK_MATCHING
    passages = [
        "".join(rng.choices(alphabet, k=size)) for size in (45, 60, 61, 130, 255)
    ]
    excerpts = [rng.choice(passages)[n % 4 * 17 :][: 55 + n] for n in range(60)]
    texts = [
        "z" * n + apply_random_edits(rng, excerpt + "z" * 9, n % 8)
        for n, excerpt in enumerate(excerpts)
    ]

    def compute_reference_matches(text):
        matches = {}
        for passage_id, passage in enumerate(passages):
            for start, length in matching.spans(len(passage)):
                edits = min_substring_edit_distance(
                    passage[start : start + length], text
                )
                if edits <= length * matching.edit_rate:
                    matches[passage_id] = min(edits, matches.get(passage_id, edits))
        return matches

    expected = list(map(compute_reference_matches, texts))
    assert QGramIndex(passages, matching).search(texts) == expected
    assert any(expected) and not all(expected)


def test_matches_79_char_but_not_50_char_excerpts_at_any_offset():
    item = generate_text("item", 90)
    index = QGramIndex(BENCHMARK_MATCHING.passages(item), BENCHMARK_MATCHING)

    def make_padded_excerpts(length):
        return [
            f"{'#' * 30}{item[start : start + length]}#"
            for start in range(len(item) - length + 1)
        ]

    assert all(index.search(make_padded_excerpts(79)))
    assert not any(index.search(make_padded_excerpts(50)))


@pytest.mark.parametrize("edits", [0, 4])
def test_matches_every_60_char_excerpt(edits):
    rng = random.Random(2)
    item = generate_text("item", 90)
    index = QGramIndex(BENCHMARK_MATCHING.passages(item), BENCHMARK_MATCHING)
    excerpts = [
        apply_random_edits(rng, item[start : start + 60], edits)
        for start in range(len(item) - 59)
    ]
    assert all(
        matches and min(matches.values()) <= edits for matches in index.search(excerpts)
    )


def test_short_items_require_exact_full_match(spark):
    # The benchmark items and their modified variants are synthetic.
    items = [
        (1, "Who rules Zorq?"),
        (2, "who rules zorq?"),
        (3, "grolk"),
        (4, "天地"),
        (5, " "),
    ]
    contaminated = ["So WHO rules\nZorq? Nobody.", "grolk", "大天地人"]
    clean = ["who rules zorx?", "who rules", "grolks ungrolk", "", None]
    args = (
        create_documents_df(spark, contaminated + clean),
        create_benchmark_df(spark, items),
        BENCHMARK_MATCHING,
    )
    expected = [(0, 1, 0, 0), (0, 2, 0, 0), (1, 3, 0, 0), (2, 4, 0, 0)]
    assert rows(find_leaks(*args)) == Counter(expected)
    assert rows(drop_contaminated(*args), "text") == Counter((text,) for text in clean)


def test_drops_partial_matches_and_keeps_edge_case_rows(spark):
    item = generate_text("item", 38)
    docs = create_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 50)} {item[70:150]} {generate_text(2, 50)}"),
            *EDGE_CASE_ROWS,
        ],
    )
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, item)]), BENCHMARK_MATCHING
    )
    assert rows(clean_docs) == rows(create_documents_df(spark, EDGE_CASE_ROWS))
    assert rows(
        drop_contaminated(docs, create_benchmark_df(spark, []), BENCHMARK_MATCHING)
    ) == rows(docs)


def test_does_not_match_across_document_boundaries():
    passage = generate_text(0, 20)
    assert QGramIndex([passage], MatchConfig()).search(
        [passage[:60], passage[60:]]
    ) == [{}, {}]


def test_finds_matches_in_long_repetitive_text():
    passage = generate_text(0, 20)
    index = QGramIndex(["a" * 50 + "b" * 50, passage], MatchConfig())
    texts = ["a" * 60_000 + passage, "z" * 600_000 + passage + "z" * 600_000]
    assert [index.search([text]) for text in texts] == [[{1: 0}], [{1: 0}]]


@pytest.mark.parametrize("block_chars", [2_000_000, 400])
def test_finds_leaks_among_edge_case_rows_for_any_block_size(spark, block_chars):
    question = generate_text("question", 20)
    essay = generate_text("essay", 100)[:512]
    items = [
        (1, question),
        (1, question),
        (None, essay),
        (3, None),
        (4, ""),
        (5, "yes"),
    ]
    input_rows = [
        (1, f"{generate_text(1, 50)} {question.upper().replace(' ', chr(10) * 2)}"),
        (2, f"{question[:50]}#{question[51:]} {generate_text(2, 50)}"),
        (None, f"yes {essay[250:400]}"),
        (4, f"yes {question[:70]}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, input_rows))
    args = docs, create_benchmark_df(spark, items), MatchConfig(block_chars=block_chars)
    assert rows(find_leaks(*args)) == Counter(
        [(1, 1, 0, 0), (2, 1, 0, 1), (None, None, 2, 0)]
    )
    clean_docs = with_conflicting_columns(create_documents_df(spark, input_rows[3:]))
    assert rows(drop_contaminated(*args)) == rows(clean_docs)


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [generate_text(0, 30)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, generate_text(0, 30))]),
        ).collect()
        == []
    )


def test_rejects_configs_that_could_miss_matches():
    with pytest.raises(ValueError, match="lower q"):
        MatchConfig(edit_rate=0.2, q=10)
    with pytest.raises(ValueError, match="excerpt"):
        MatchConfig(excerpt_chars=20)
