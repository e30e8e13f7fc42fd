"""Tests for secret detection and redaction. All credentials in this module are fake."""

import random
from collections import Counter
from functools import cache

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm.guess_cost import SEGMENT_BITS, GuessModel, character_bits
from tripmart.llm.secret_scan import find_secrets, redact_secrets, scan

MODEL = GuessModel()


def scan_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in scan(text, MODEL)
    ]


def brute_force_min_bits(value):
    segments = list(MODEL.patterns(value))

    @cache
    def min_suffix_bits(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, sum(map(character_bits, value[start:end]))) for end in ends]
        candidates += [
            (segment.end, segment.bits)
            for segment in segments
            if segment.start == start
        ]
        return min(
            (SEGMENT_BITS + bits + min_suffix_bits(end) for end, bits in candidates),
            default=0,
        )

    return min_suffix_bits(0)


def test_segmentation_cost_matches_brute_force_minimum():
    rng = random.Random(0)
    fragments = [
        "pass",
        "word",
        "Adm1n",
        "1987",
        "07-03-",
        "qwer",
        "zaq1",
        "aaa",
        "x",
        "Q",
        "7",
        "#",
    ]
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=rng.randrange(7)))
        assert MODEL.bits(value) == pytest.approx(brute_force_min_bits(value))
        assert (
            "".join(
                value[segment.start : segment.end]
                for segment in MODEL.cheapest_split(value)
            )
            == value
        )


def test_segments_match_expected_patterns():
    value = "P@ssword1987-03-07xkxkxkxkzxcvbnm,Jd#"
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in MODEL.cheapest_split(value)
    ] == [
        ("word", "P@ssword"),
        ("date", "1987-03-07"),
        ("repeat", "xkxkxkxk"),
        ("keyboard_walk", "zxcvbnm,"),
        ("brute_force", "Jd#"),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_KEY' : 'changeme'", [("assign", "API_KEY' : 'changeme")]),
        ("token=1234567", []),
        ("to\u212aen=changeme", []),
        ("AKIA" + "Z" * 11, []),
        ("xAKIA" + "Z" * 12, [("access", "AKIA" + "Z" * 12)]),
        ("g" + "a" * 31, []),
        ("g" + "a1" * 20 + "G", [("hex", "a1" * 20)]),
        ("pwd: k9#Vq!2xLm.", [("password", "k9#Vq!2xLm")]),
        ("db://ana:k9#Vq!2xLm@host/x", [("password", "k9#Vq!2xLm")]),
        ("run --passphrase 'vuk omra zilt'", [("password", "vuk omra zilt")]),
        ("My password is hT7wq0Lz4, sadly", [("password", "hT7wq0Lz4")]),
        (
            "secret=hT7wq0Lz4",
            [("assign", "secret=hT7wq0Lz4"), ("password", "hT7wq0Lz4")],
        ),
        ("The password is extraordinarily long", []),
        (
            "pwd=xxxxxxxxxxxxxxxxxxxx pwd=qwertyuiop pwd=Summer2024 pwd=${DB_PASSWORD}",
            [],
        ),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert scan_secrets(text) == expected


def test_scores_long_values_without_truncation():
    assert scan_secrets("pwd=" + "x" * 100_000) == []
    assert [
        kind for kind, _ in scan_secrets("pwd=" + "x" * 100_000 + "k9#Vq!2xLm")
    ] == ["password"]


def test_redaction_replaces_only_secret_values(spark):
    text = f'é token = "{"ab12cd9" * 6}" and AKIA{"Q7" * 8}.'
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, text), *EDGE_CASE_ROWS])
    )
    assert rows(find_secrets(docs).selectExpr("doc_id", "size(secrets)")) == Counter(
        [(1, 4), *((row[0], 0) for row in EDGE_CASE_ROWS)]
    )
    redacted = redact_secrets(docs)
    expected_text = 'é token = "[REDACTED]" and [REDACTED].'
    assert rows(redacted) == rows(
        with_conflicting_columns(
            create_documents_df(spark, [(1, expected_text), *EDGE_CASE_ROWS])
        )
    )
    assert scan_secrets(expected_text) == []


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
