"""Tests for ingesting landed text files into typed rows. The malformed lines are synthetic."""

import gzip
from decimal import Decimal

from tests.support import assert_rows, make_file_lines, create_df, settings
from tripmart.sources.feeds import FEED_LINES
from tripmart.sources.ingest import (
    FILE_REPORT,
    HOTELS_FILE,
    REJECTED_LINES,
    ingest_feed,
    ingest_feeds,
)
from tripmart.sources.landing import LandedFiles, read_lines


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_large_file_is_split_and_preserves_line_numbers(spark, tmp_path):
    line_texts = [
        f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 5001)
    ]
    write(tmp_path / "users.csv", "\r\n".join(line_texts).encode())
    write(tmp_path / "hotels.csv", b"another feed")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = read_lines(spark, str(tmp_path), "users.csv")
    assert len(lines.inputFiles()) > 10
    assert_rows(
        lines, [(0, "users.csv", n, text) for n, text in enumerate(line_texts, 1)]
    )


def test_line_numbers_restart_for_each_file_id(spark, tmp_path):
    write(tmp_path / "file_id=4" / "users.csv", b"a\nb\n")
    write(tmp_path / "file_id=5" / "users.csv", b"c\n")
    expected = [
        (4, "users.csv", 1, "a"),
        (4, "users.csv", 2, "b"),
        (5, "users.csv", 1, "c"),
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_part_files_are_read_in_natural_sort_order(spark, tmp_path):
    parts_dir = tmp_path / "file_name=users.csv" / "file_id=4"
    write(parts_dir / "part-9.gz", gzip.compress(b"a\nb\n"))
    write(parts_dir / "part-10.gz", gzip.compress(b"c\n"))
    lines = read_lines(spark, str(tmp_path))
    assert_rows(lines.select("line_no", "line_text"), [(1, "a"), (2, "b"), (3, "c")])


def test_lines_are_parsed_using_file_header_or_quarantined(spark, store):
    lines = make_file_lines(
        1,
        "hotels.csv",
        "date;total;price;days;place;name;userCode;travelCode",
        'soon;"10.5";NA;-2; Sul ;"Inn; ""Mar""";"";7',
        "",
        "1/2/2020;10;5;2;Sul;Inn;1",
        '1/2/2020;10;5;2;Sul;In"n;1;7',
        "1/2/2020;10,5;5;2;Sul;Inn;1;7",
        "1/2/2020;10;5;2147483648;Sul;Inn;1;7",
    ) + make_file_lines(
        2, "hotels.csv", "code;company;name;gender;age", "1;Alfa;Ana;female;30"
    )

    stays = ingest_feed(
        create_df(spark, FEED_LINES, lines), HOTELS_FILE, store, "today"
    )

    assert_rows(
        stays,
        [(1, 2, 7, None, 'Inn; "Mar"', " Sul ", -2, None, Decimal("10.5"), "soon")],
    )
    assert_rows(
        store.read(REJECTED_LINES).select("file_id", "line_no", "reason"),
        [
            *[(1, 4, "bad_layout"), (1, 5, "bad_layout")],
            *[(1, 6, "bad_number"), (1, 7, "bad_number")],
            *[(2, 1, "bad_header"), (2, 2, "bad_header")],
        ],
    )
    assert_rows(
        store.read(FILE_REPORT), [(1, "hotels.csv", 1, 4), (2, "hotels.csv", 0, 2)]
    )


def test_only_first_line_of_landed_file_is_treated_as_header(spark, store, tmp_path):
    header = "code;company;name;gender;age"
    feed_dir = tmp_path / "in" / "file_name=users.csv"
    valid_lines = [f"{code};Alfa;Ana;;" for code in range(300)]
    write(
        feed_dir / "file_id=1" / "part-9",
        "\n".join([header, *valid_lines, "", "x;;;;"]).encode(),
    )
    write(feed_dir / "file_id=1" / "part-10", header.encode())
    write(feed_dir / "file_id=2" / "part-0", f"\n{header}\n900;Alfa;Ana;;".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        feeds = ingest_feeds(LandedFiles(spark, str(tmp_path / "in")), store, "today")
    assert_rows(feeds.users.select("user_code"), [(code,) for code in range(300)])
    assert_rows(
        store.read(REJECTED_LINES).select("file_id", "line_no", "reason"),
        [(1, n, "bad_number") for n in (303, 304)]
        + [(2, n, "bad_header") for n in (2, 3)],
    )


def test_traveller_deduplication_keeps_first_record(spark, store):
    header = "code;company;name;gender;age"
    lines = make_file_lines(2, "users.csv", header, "1;Late;Ana;;", ";Nobody;Rui;;")
    lines += make_file_lines(
        1, "users.csv", header, "", "1;First;Ana;;", "1;Second;Ana;;"
    )
    feeds = ingest_feeds(create_df(spark, FEED_LINES, lines), store, "today")
    assert_rows(feeds.users, [(1, "First", "Ana", None, None)])
