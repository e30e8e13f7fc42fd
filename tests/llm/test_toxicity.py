"""All toxic terms in this module, obfuscated or not, are synthetic test data."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm.toxicity import Lexicon, fold, learn_weights, score_toxicity


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("you 1d10t, 1o$er", ["idiot", "loser"]),
        ("m\u043er\u03bfn", ["moron"]),
        ("ｓｔｕｐｉｄ sc\u200bum$$$", ["scum", "stupid"]),
        ("«Go  to\nh3ll»", ["go to hell"]),
        ("an oxymoron, closer to ioser", []),
        ("an idiot-proof trash can", []),
        ("take out the trash, you trash", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_without_false_positives(text, terms):
    assert Lexicon().assess(text)[1:] == (len(terms), terms)


def test_normalization_preserves_numbers_and_accents():
    assert fold("Café 455, $5 — h4ß") == "café 455 5 haß"


def test_scores_match_brute_force_phrase_search():
    weights = {"a": 0.1, "a b": 0.5, "b b": 1.0, "ab": 0.3}
    exceptions = ["c a b", "a a"]
    lexicon = Lexicon(weights, exceptions, words_per_hit=3, padding=2)
    rng = random.Random(0)
    for size in range(1, 200):
        words = rng.choices(["a", "b", "c", "ab"], k=size % 25 + 1)
        spans = [
            (start, end, " ".join(words[start:end]))
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        exception_spans = [
            (start, end) for start, end, phrase in spans if phrase in exceptions
        ]
        total_weight = sum(
            weights.get(phrase, 0)
            for start, end, phrase in spans
            if not any(low <= start and end <= high for low, high in exception_spans)
        )
        expected = 1 - math.exp(-3 * total_weight / (len(words) + 2))
        assert lexicon.assess(" ".join(words))[0] == pytest.approx(expected)


def test_learned_lexicon_detects_held_out_toxic_documents(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 300).split()
    toxic_terms = ["grolk", "snarv", "blêg"]
    texts = [
        " ".join(
            rng.choices(vocabulary, k=80) + rng.choices(toxic_terms, k=3 * (n % 5 == 0))
        )
        for n in range(400)
    ]
    docs_df = create_documents_df(spark, texts)
    weights = learn_weights(
        docs_df, create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    assert weights.keys() == set(toxic_terms)
    scored_rows = score_toxicity(
        docs_df.filter("doc_id >= 200"), Lexicon(weights)
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_large_lexicon_is_not_truncated(spark):
    rng = random.Random(0)
    toxic_terms = sorted({f"ê{word}" for word in generate_text("slurs", 2_500).split()})
    toxic_texts = [
        " ".join(rng.sample(toxic_terms, len(toxic_terms))) for _ in range(5)
    ]
    docs_df = create_documents_df(
        spark, toxic_texts + [generate_text(n, 2_500) for n in range(25)]
    )
    weights = learn_weights(
        docs_df, create_labels_df(spark, [(n, int(n < 5)) for n in range(30)])
    )
    assert weights.keys() >= set(toxic_terms)
    assert Lexicon(weights).assess(" ".join(toxic_terms))[1] == len(toxic_terms)


def test_stems_match_prefixes_and_highest_weight_term_counts_once():
    lexicon = Lexicon({"idiot*": 0.5, "idiots": 1, "idio*": 0.2, "*": 1}, ["idiomatic"])
    assert lexicon.assess("1d10tic idiots, idiot")[1:] == (3, ["idiot*", "idiots"])
    assert lexicon.assess("idiomatic, unidiotic ldiot idi")[1:] == (0, [])


def test_stem_learning_requires_multiple_word_forms(spark):
    toxic_texts = [
        f"snarv grolk{suffix}" for suffix in ("a", "en", "ig", "os", "um", "y")
    ]
    texts = [*toxic_texts, "snarvel", *[""] * 53]
    docs_df = create_documents_df(
        spark, [f"{generate_text(n, 40)} {text}" for n, text in enumerate(texts)]
    )
    weights = learn_weights(
        docs_df, create_labels_df(spark, [(n, int(n < 6)) for n in range(60)])
    )
    assert weights.keys() == {"snarv", "grolk*"}


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    near_duplicates = [
        f"{generate_text('copied', 100)} grolk {generate_text(-n, 2)}"
        for n in range(1, 21)
    ]
    distinct_texts = [
        f"{generate_text(100 + n, 100)} {'grolk' * (n < 4)}" for n in range(40)
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 24)) for n in range(60)])
    assert learn_weights(
        create_documents_df(spark, near_duplicates + distinct_texts), labels_df
    ).keys() == {"grolk"}


def test_edge_case_rows_score_zero_and_scores_are_length_normalized(spark):
    records = [
        *EDGE_CASE_ROWS,
        (1, "idiot"),
        (2, f"{generate_text('long', 70_000)} imbecile"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, records))
    assert (
        learn_weights(
            docs_df,
            create_labels_df(spark, [(1001, 1), (1004, 0), (None, 1), (1, None)]),
        )
        == {}
    )
    scored_df = score_toxicity(docs_df, Lexicon({"idiot": 1, "imbecile": 1}))
    assert rows(
        scored_df.selectExpr("doc_id", "round(score, 1)", "n_matches")
    ) == Counter([*((row[0], 0, 0) for row in EDGE_CASE_ROWS), (1, 0.9, 1), (2, 0, 1)])


def test_empty_inputs(spark):
    assert Lexicon({}, []).assess("idiot") == (0, 0, [])
    assert (
        learn_weights(create_documents_df(spark, []), create_labels_df(spark, [])) == {}
    )
    assert score_toxicity(create_documents_df(spark, []), Lexicon()).collect() == []
