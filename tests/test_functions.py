"""Tests for date functions, the time dimension and text expressions."""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_DATES
from tests.support import assert_rows, settings
from tripmart.functions.dates import timestamp_ntz_literal, parse_feed_date
from tripmart.functions.text import normalize_spelling, split_fields, unquote
from tripmart.plans.dimensions import build_time_dimension


def assert_maps(spark, expression, expected):
    texts_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert dict(texts_df.select("text", expression).collect()) == expected


def test_parses_only_valid_month_day_year_dates(spark):
    valid = {
        "3/7/2022": date(2022, 3, 7),
        "03/07/2022": date(2022, 3, 7),
        "2/29/2020": date(2020, 2, 29),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid = [
        *EDGE_CASE_DATES,
        "2/29/1900",
        "3/7 /2022",
        "3/7T/2022",
        "3/7/1/2022",
        "+3/7/2022",
    ]
    assert_maps(spark, parse_feed_date("text"), valid | dict.fromkeys(invalid))


def test_time_dimension_matches_python_datetime_over_thirty_years(spark):
    first_date = date(1995, 1, 1)
    last_date = date(2024, 12, 31)
    loaded_at = datetime(2025, 3, 1, 8, 30)

    def build_expected_row(day):
        monday = day - timedelta(days=day.weekday())
        is_leap_day = (day.month, day.day) == (2, 29)
        return (
            *(
                day,
                int(f"{day:%Y%m%d}"),
                day.isoweekday(),
                day.day,
                (day - first_date).days + 1,
            ),
            *(
                f"{day:%A}",
                f"{day:%a}",
                "Weekday" if day.isoweekday() < 6 else "Weekend",
            ),
            *(day.isocalendar().week, monday, int(f"{monday:%Y%m%d}")),
            *(day.month, f"{day:%B}", f"{day:%b}", (day.month + 2) // 3, day.year),
            int(f"{day:%Y%m}"),
            "Month End" if (day + timedelta(days=1)).day == 1 else "Not Month End",
            date(day.year - 1, 3, 1) if is_leap_day else day.replace(year=day.year - 1),
            loaded_at,
        )

    date_bounds_df = spark.sql(
        "SELECT ? AS first_date, ? AS last_date", [first_date, last_date]
    )
    days = map(
        date.fromordinal, range(first_date.toordinal(), last_date.toordinal() + 1)
    )
    assert_rows(
        build_time_dimension(date_bounds_df, loaded_at), map(build_expected_row, days)
    )


def test_load_timestamp_is_preserved_in_session_time_zone_dst_gap(spark):
    loaded_at = datetime(2024, 3, 31, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_rows(
            spark.range(1).select(timestamp_ntz_literal(loaded_at)), [(loaded_at,)]
        )


def test_split_fields_requires_valid_quoting(spark):
    expected = {
        "a;b": ["a", "b"],
        ";;": ["", "", ""],
        ' a ;"b;c";': [" a ", "b;c", ""],
        '"";"""";"say ""hi"""': ["", '"', 'say "hi"'],
        '"' + '""' * 50_000 + '"' + ";x" * 50_000: ['"' * 50_000, *["x"] * 50_000],
    }
    malformed_lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ;b', '"""', 'a;""b']
    fields = F.transform(split_fields(F.col("text")), unquote)
    assert_maps(spark, fields, expected | dict.fromkeys(malformed_lines))


def test_normalize_spelling_changes_only_accents_case_and_spaces(spark):
    expected = {
        "  SÃO   Luís ": "sao luis",
        "Tromsø": "tromsø",
        "a\tb": "a\tb",
        None: None,
    }
    assert_maps(spark, normalize_spelling("text"), expected)
