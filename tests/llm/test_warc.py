"""All WARC records in this module, valid or malformed, are synthetic test data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows
from tripmart.llm.warc import canonicalize_url, parse_records, resolve_revisits

URL = "http://example.org/"


def make_warc_record(
    record_id,
    day_offset,
    status,
    headers=('ETag: "1"',),
    payload=b"",
    url=URL,
    extra=(),
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1")
        + payload
    )
    warc_date = (
        "never"
        if day_offset is None
        else f"{(datetime(2024, 1, 1) + timedelta(day_offset)).isoformat()}Z"
    )
    fields = [
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"warc-record-id: {record_id}",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {url}",
        *extra,
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_test_records(spark, records):
    records_df = spark.createDataFrame(
        [(record,) for record in records], "record binary"
    ).coalesce(2)
    return with_conflicting_columns(parse_records(with_conflicting_columns(records_df)))


def test_parses_headers_and_preserves_payload_bytes(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\n"
    headers = ["A: 1:2", "a:\tx\r\n  y", "Server: caf\xe9"]
    [row] = parse_test_records(
        spark, [make_warc_record("r", 0, 200, headers, payload, "http://é.org/")]
    ).collect()
    assert (row.record_id, row.target_uri, row.status) == ("r", "http://é.org/", 200)
    assert list(map(tuple, row.headers)) == [
        ("a", "1:2"),
        ("a", "x y"),
        ("server", "caf\ufffd"),
    ]
    assert (row.payload, row.truncated) == (payload, False)


def test_canonicalizes_urls(spark):
    cases = [
        ("HTTP://ana@Example.ORG:80#top", URL),
        ("<https://x.org:443/A?b=2&utm_source=z&&a=1>", "https://x.org/A?a=1&b=2"),
        ("https://x.org:80/?utm_medium=z", "https://x.org:80/"),
        ("x.org/a", None),
        (None, None),
    ]
    urls_df = spark.createDataFrame(cases, "url string, expected string")
    assert rows(urls_df, "url", canonicalize_url("url")) == Counter(cases)


def test_revisit_updates_only_allowed_headers(spark):
    original_headers = [
        "Content-Length: 4",
        'ETag: "1"',
        "Vary: A",
        "Vary: B",
        "Expires: then",
    ]
    revisit_headers = ['ETAG: W/"1"', "Content-Length: 0", "Vary: C", "Set-Cookie: x"]
    records = [
        make_warc_record("full", 0, 200, original_headers, b"body"),
        make_warc_record("again", 1, 304, revisit_headers),
    ]
    [row] = resolve_revisits(parse_test_records(spark, records)).collect()
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "full", b"body")
    assert list(map(tuple, row.headers)) == [
        ("content-length", "4"),
        ("expires", "then"),
        ("etag", 'W/"1"'),
        ("vary", "C"),
    ]


def test_revisit_outcomes_for_edge_case_records(spark):
    validator_headers = ['ETag: "1"', "Last-Modified: Monday"]
    records = [
        None,
        b"",
        b"\xff\xfe garbage",
        make_warc_record("a", 1, 200, validator_headers, b"a"),
        *[make_warc_record("b", 1, 200, validator_headers, b"b")] * 2,
        make_warc_record("error", 2, 500),
        make_warc_record("flagged", 2, 200, extra=["WARC-Truncated: length"]),
        make_warc_record("cut", 2, 200, payload=b"x" * 50)[:-20],
        make_warc_record("undated", None, 200),
        make_warc_record("nowhere", 0, 200, url=""),
        make_warc_record("same instant", 1, 304),
        *[make_warc_record("twice", 3, 304, url="HTTP://example.org:80")] * 2,
        make_warc_record("", 3, 304, validator_headers[1:]),
        make_warc_record("tag decides", 3, 304, ['ETag: "2"', validator_headers[1]]),
        make_warc_record("bare", 3, 304, []),
        make_warc_record("no time", None, 304),
        make_warc_record("no url", 3, 304, url=""),
        make_warc_record(
            "other profile", 3, 304, extra=["WARC-Profile: x/identical-payload-digest"]
        ),
    ]
    resolved_df = resolve_revisits(parse_test_records(spark, records))
    assert rows(
        resolved_df, "record_id", "outcome", "original_id", "payload"
    ) == Counter(
        [
            ("same instant", "no_earlier_response", None, None),
            *[("twice", "resolved", "b", b"b")] * 2,
            (None, "resolved", "b", b"b"),
            ("tag decides", "validator_mismatch", "b", None),
            ("bare", "no_validator", "b", None),
            ("no time", "no_earlier_response", None, None),
            ("no url", "no_earlier_response", None, None),
        ]
    )


@pytest.mark.usefixtures("at_scale")
def test_as_of_join_matches_brute_force_with_skewed_url(spark):
    rng = random.Random(0)
    urls = [f"{URL}hot" if n % 3 else f"{URL}{n % 7}" for n in range(4000)]
    visits = [
        (f"{n:04}", rng.randrange(900), 304 if n % 50 else 200, url)
        for n, url in enumerate(urls)
    ]
    records = [
        make_warc_record(
            record_id, *day_and_status, payload=record_id.encode(), url=url
        )
        for record_id, *day_and_status, url in visits
    ]
    responses = sorted(
        (day, record_id, url) for record_id, day, status, url in visits if status == 200
    )

    def get_latest_prior_payload(day, url):
        return [
            None,
            *(
                resp_id.encode()
                for resp_day, resp_id, resp_url in responses
                if resp_url == url and resp_day < day
            ),
        ][-1]

    expected = [
        (record_id, get_latest_prior_payload(day, url))
        for record_id, day, status, url in visits
        if status == 304
    ]
    resolved_df = resolve_revisits(parse_test_records(spark, records))
    assert rows(resolved_df, "record_id", "payload") == Counter(expected)


def test_empty_archive_returns_no_rows(spark):
    assert resolve_revisits(parse_test_records(spark, [])).collect() == []
