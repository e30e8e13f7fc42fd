"""All sites in this module are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows
from tripmart.llm import url_filter
from tripmart.llm.queries import URL_RULES
from tripmart.llm.url_filter import SITE_WORDS, UNWANTED_WORDS, Segmenter, Vocabulary
from tripmart.session import materialize

WORD_COUNTS = {"garden": 50, "alphabets": 5, "alpha": 5}
SEGMENTER = Segmenter(WORD_COUNTS, UNWANTED_WORDS + SITE_WORDS)
# Map each id to a unique synthetic word.
ID_TO_WORD_SQL = "translate(string(id), '0123456789', 'bcdfghjklm')"


@pytest.fixture
def vocabulary(spark):
    counts_df = spark.createDataFrame(
        list(WORD_COUNTS.items()), "word string, uses long"
    ).coalesce(1)
    return Vocabulary(
        materialize(counts_df), sum(WORD_COUNTS.values()), UNWANTED_WORDS + SITE_WORDS
    )


def create_pages_df(spark, records):
    return spark.createDataFrame(list(records), "page_id long, url string").coalesce(1)


def create_labelled_urls_df(spark, records):
    return spark.createDataFrame(records, "url string, blocked boolean").coalesce(1)


def test_viterbi_finds_most_likely_segmentation():
    segmenter = Segmenter({"a": 9, "ab": 7, "bab": 3, "ba": 5, "cc": 1})
    rng = random.Random(0)
    for _ in range(100):
        name = "".join(rng.choices("abc", k=rng.randint(1, 8)))
        split_offsets = [
            offsets
            for n in range(len(name))
            for offsets in combinations(range(1, len(name)), n)
        ]
        splits = [
            [name[start:end] for start, end in pairwise([0, *offsets, len(name)])]
            for offsets in split_offsets
        ]
        words = segmenter.split(name)
        assert "".join(words) == name
        min_cost = min(sum(map(segmenter.cost, split)) for split in splits)
        assert sum(map(segmenter.cost, words)) == pytest.approx(min_cost)


def test_segments_names_into_known_and_unknown_words():
    assert SEGMENTER.split("bestfreecasino") == ["best", "free", "casino"]
    assert SEGMENTER.split("zorqpoker") == ["zorq", "poker"]
    assert SEGMENTER.split("alphabets") == ["alphabets"]


def test_vocabulary_requires_at_least_two_hosts_per_word(spark):
    records = [
        ("x://a/", "<p id=big>Garden winbig</p> winbig"),
        ("x://b/", "garden"),
        (None, None),
    ]
    fitted_vocab = url_filter.fit_segmenter(
        spark.createDataFrame(records, "url string, html string"), ()
    )
    assert Segmenter(
        dict(fitted_vocab.counts.collect()), (), fitted_vocab.total
    ).costs == {"garden": 0}


def test_rarest_word_in_large_vocabulary_is_not_split(spark):
    common_words_df = spark.range(100_001).selectExpr(
        f"repeat({ID_TO_WORD_SQL} || ' ', 2) AS html"
    )
    texts_df = common_words_df.union(spark.sql("VALUES ('alpha alpha alphabets')"))
    crawl_df = texts_df.selectExpr("explode(array('x://a/', 'x://b/')) AS url", "html")
    fitted_vocab = url_filter.fit_segmenter(crawl_df)
    pages_df = create_pages_df(
        spark, enumerate(["x://alphabets/", "x://alphapoker/", None])
    )
    labels = dict(url_filter.label_by_host_words(pages_df, fitted_vocab).collect())
    assert labels == {"x://alphabets/": False, "x://alphapoker/": True, None: False}


def test_join_based_segmentation_matches_in_memory_segmenter(
    spark, vocabulary, at_scale
):
    rng = random.Random(0)
    tokens = [*WORD_COUNTS, "bets", "win", "z", "é", "𐐨"]
    names = ["".join(rng.choices(tokens, k=n % 12 + 1)) for n in range(300)]
    names_df = spark.createDataFrame(
        [(name,) for name in names], "name string"
    ).coalesce(1)
    segmented_df = url_filter.segment_names(names_df, vocabulary)
    assert dict(segmented_df.collect()) == {
        name: SEGMENTER.split(name) for name in names
    }


def test_naive_bayes_matches_manual_calculation(spark, vocabulary):
    training_rows = [
        ("x://freecasino/win", True),
        ("x://freenews", False),
        ("x://news", False),
        ("", None),
    ]
    model = url_filter.fit_url_model(
        create_labelled_urls_df(spark, training_rows), vocabulary
    )
    [row] = url_filter.classify_urls(
        create_pages_df(spark, [(1, "x://casinocasino.zorq/win")]), model
    ).collect()
    block_score = 1 / 3 * (2 / 7) ** 3
    allow_score = 2 / 3 * (1 / 7) ** 3
    assert row.block_probability == pytest.approx(
        block_score / (block_score + allow_score)
    )


def test_rarest_token_in_large_model_affects_probability(spark):
    num_allowed = 200_001
    allowed_df = spark.range(num_allowed).selectExpr(
        f"'x:///' || {ID_TO_WORD_SQL} AS url", "false AS blocked"
    )
    training_df = allowed_df.union(
        create_labelled_urls_df(spark, [("x:///zorq", True)])
    )
    empty_vocab = url_filter.fit_segmenter(
        spark.createDataFrame([], "url string, html string"), ()
    )
    model = url_filter.fit_url_model(training_df, empty_vocab)
    [row] = url_filter.classify_urls(
        create_pages_df(spark, [(1, "x:///zorq")]), model
    ).collect()
    block_score = 2 / (num_allowed + 2)
    allow_score = num_allowed / (2 * num_allowed + 1)
    assert row.block_probability == pytest.approx(
        block_score / (block_score + allow_score)
    )


def test_words_cooccurring_with_blocked_terms_block_held_out_hosts(spark, vocabulary):
    hosts = [
        "winbigcasino",
        "pokerwin",
        "win-slots",
        "gardennews",
        "dailybook",
        "homegarden",
    ]
    training_df = create_pages_df(
        spark, enumerate(f"https://{host}.example/" for host in hosts * 10)
    )
    model = url_filter.fit_url_model(
        url_filter.label_by_host_words(training_df, vocabulary), vocabulary
    )
    held_out_hosts = ["slotspoker", "winwin", "bookgarden", "alphabetsnews"]
    classified_df = url_filter.classify_urls(
        create_pages_df(spark, enumerate(f"x://{h}/" for h in held_out_hosts)), model
    )
    assert [row.verdict for row in classified_df.collect()] == [
        "block",
        "block",
        "allow",
        "allow",
    ]


def test_rule_matching_and_edge_case_urls(spark, vocabulary):
    long_host = "z" * 20_000
    cases = [
        (
            "http://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("ftp://org/fr/x://net/", "org", "/fr/x://net/", "org/fr/", "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://PLANÉT/\n", "planÉt", "/\n", None, "allow"),
        (f"x://{long_host}", long_host, "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    model = url_filter.fit_url_model(create_labelled_urls_df(spark, []), vocabulary)
    assert model.prior == -math.inf
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [(None, case[0]) for case in cases])
    )
    classified_df = url_filter.classify_urls(pages_df, model, URL_RULES)
    assert rows(classified_df, "host", "path", "rule", "verdict") == Counter(
        case[1:] for case in cases
    )
    assert (
        url_filter.classify_urls(create_pages_df(spark, []), model, URL_RULES).collect()
        == []
    )
