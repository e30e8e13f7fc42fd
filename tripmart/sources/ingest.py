"""Parse feed files into typed rows and quarantine invalid lines.

Spark's CSV reader binds a schema by position and silently repairs malformed quoting. Branch
offices send their columns in any order, and a repaired line could bill the wrong amount, so
lines are validated here against their own file's header instead.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.amounts import AMOUNT_TYPE
from tripmart.functions.text import null_if_missing, split_fields, unquote
from tripmart.operators.joins import choose_join
from tripmart.operators.ordering import first_per_group
from tripmart.session import materialize, run_concurrently
from tripmart.sources.feeds import (
    FEED_LINES,
    STAY_SCHEMA,
    TICKET_SCHEMA,
    TRAVELLER_SCHEMA,
    Feeds,
)
from tripmart.sources.landing import LandedFiles, NumberedLines
from tripmart.sources.store import Store
from tripmart.sources.tables import LoadMode, Table


class FeedFile(NamedTuple):
    """A feed file specification: file name, header names and the typed columns they map to."""

    name: str
    headers: Sequence[str]
    columns: Mapping[str, str]


# The file and header names that the booking system exports.
USERS_FILE = FeedFile(
    "users.csv", "code company name gender age".split(), TRAVELLER_SCHEMA
)
FLIGHTS_FILE = FeedFile(
    "flights.csv",
    "travelCode userCode from to flightType price time distance agency date".split(),
    TICKET_SCHEMA,
)
HOTELS_FILE = FeedFile(
    "hotels.csv",
    "travelCode userCode name place days price total date".split(),
    STAY_SCHEMA,
)
FEED_FILES = (USERS_FILE, FLIGHTS_FILE, HOTELS_FILE)

# Valid pattern per numeric type. A cast alone would also accept spaces, plus signs and exponents.
NUMBER_FORMATS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    AMOUNT_TYPE: r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z",
}

REJECTED_LINES = Table(
    "rejected_lines", {**FEED_LINES.columns, "reason": "string"}, LoadMode.APPENDS
)
FILE_REPORT = Table(
    "file_report",
    {
        "file_id": "bigint",
        "file_name": "string",
        "accepted": "bigint",
        "rejected": "bigint",
    },
    LoadMode.APPENDS,
)

_FILE_KEY = ["file_id", "file_name"]
_ACCEPTED_PREDICATE = "reason IS NULL AND line_no > 1"


def ingest_feed(
    lines: LandedFiles | DataFrame, feed: FeedFile, store: Store, load_name: str
) -> DataFrame:
    """Parse one feed's files into typed rows, with ``file_id`` and ``line_no`` as leading columns.

    Rejected lines and per-file counts are written to ``store``.
    """
    validated_df = validate_lines(lines, [feed])
    _write_validation_results(validated_df, store, load_name)
    return validated_df.filter(_ACCEPTED_PREDICATE).select(
        "file_id", "line_no", *feed.columns
    )


def ingest_feeds(lines: LandedFiles | DataFrame, store: Store, load_name: str) -> Feeds:
    """Parse all landed files into the three feeds.

    Rejected lines, including those from unrecognized file names, and per-file counts are written
    to ``store``. Flights and stays are not deduplicated. Travellers with a null ``user_code`` are
    dropped, and the rest are deduplicated on it, keeping the first by file ID and line number.
    """
    validated_df = validate_lines(lines, FEED_FILES, reject_others=True)
    _write_validation_results(validated_df, store, load_name)

    accepted_df = validated_df.filter(_ACCEPTED_PREDICATE)
    users, flights, hotels = (
        accepted_df.filter(_is_feed_file([feed])) for feed in FEED_FILES
    )
    users = first_per_group(
        users.dropna(subset="user_code"), ["user_code"], ["file_id", "line_no"]
    )
    return Feeds(
        users.select(*TRAVELLER_SCHEMA),
        flights.select(*TICKET_SCHEMA),
        hotels.select(*STAY_SCHEMA),
    )


def validate_lines(
    lines: LandedFiles | DataFrame,
    feeds: Sequence[FeedFile],
    reject_others: bool = False,
) -> DataFrame:
    """Parse and validate the feed files' non-empty lines on read, materializing them only once.

    A rejected line's ``reason`` is the first match among ``bad_header`` (the file's first line is
    not the feed's header names in some order), ``bad_layout`` (malformed quoting or a wrong field
    count) and ``bad_number``. ``line_text`` is null for accepted rows. Dates remain strings.
    """
    source = lines if isinstance(lines, LandedFiles) else NumberedLines(lines)
    headers = materialize(
        source.first_lines(_is_feed_file(feeds), [feed.headers[1] for feed in feeds])
    )
    join = choose_join(headers)

    def parse_feed(feed: FeedFile) -> DataFrame:
        positions = _resolve_column_positions(headers, feed)
        return _parse_lines(
            join(source.scan(_is_feed_file([feed])), positions, _FILE_KEY, "left"), feed
        )

    dfs = run_concurrently(
        headers.sparkSession, *[partial(parse_feed, feed) for feed in feeds]
    )
    if reject_others:
        reason = F.expr("if(line_text = '', 'empty', 'bad_header')")
        dfs.append(source.scan(~_is_feed_file(feeds)).withColumn("reason", reason))
    # Only the line number distinguishes the header from a later line with text in numeric fields.
    return (
        source.store(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )
        .filter("NOT reason <=> 'empty'")
        .withColumn(
            "reason", F.expr("if(line_no = 1 AND reason = 'bad_number', NULL, reason)")
        )
    )


def _is_feed_file(feeds: Sequence[FeedFile]) -> Column:
    return F.col("file_name").isin([feed.name for feed in feeds])


def _parse_lines(lines_with_positions: DataFrame, feed: FeedFile) -> DataFrame:
    fields_df = lines_with_positions.withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    strings_df = (
        fields_df.withColumns(
            {
                name: F.expr(f"get(fields, positions[{i}])")
                for i, name in enumerate(feed.columns)
            }
        )
        .withColumns({name: unquote(F.col(name)) for name in feed.columns})
        .withColumns({name: null_if_missing(F.col(name)) for name in feed.columns})
    )
    numeric_cols = {
        name: f"{name}_number"
        for name, dtype in feed.columns.items()
        if dtype != "string"
    }
    parsed_df = strings_df.withColumns(
        {
            alias: _parse_number(F.col(name), feed.columns[name])
            for name, alias in numeric_cols.items()
        }
    )
    has_bad_number = " OR ".join(
        f"{name} IS NOT NULL AND {alias} IS NULL"
        for name, alias in numeric_cols.items()
    )
    reason = f"""CASE
        WHEN line_text = '' THEN 'empty'
        WHEN positions IS NULL THEN 'bad_header'
        WHEN fields IS NULL OR size(fields) != {len(feed.headers)} THEN 'bad_layout'
        WHEN {has_bad_number} THEN 'bad_number'
    END"""
    return parsed_df.withColumn("reason", F.expr(reason)).selectExpr(
        *lines_with_positions.drop("line_text", "positions").columns,
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
        *[f"{numeric_cols.get(name, name)} AS {name}" for name in feed.columns],
    )


def _resolve_column_positions(headers: DataFrame, feed: FeedFile) -> DataFrame:
    """Return the field ``positions`` of the feed's columns for each file with a valid header."""
    names = F.col("names")
    positions = F.transform(
        F.lit(list(feed.headers)), lambda h: F.array_position(names, h) - 1
    )
    return (
        headers.filter(_is_feed_file([feed]))
        .withColumn("names", F.transform(split_fields(F.col("line_text")), unquote))
        .filter(F.sort_array(names) == F.lit(sorted(feed.headers)))
        .select(*_FILE_KEY, positions.cast("array<int>").alias("positions"))
    )


def _parse_number(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(NUMBER_FORMATS[dtype]), text.try_cast(dtype))


def _write_validation_results(
    validated_df: DataFrame, store: Store, load_name: str
) -> None:
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *REJECTED_LINES.columns
    )
    file_counts = validated_df.groupBy(*_FILE_KEY).agg(
        F.count_if(F.expr(_ACCEPTED_PREDICATE)).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    run_concurrently(
        store.spark,
        lambda: store.write(REJECTED_LINES, rejected_df, load_name),
        lambda: store.write(FILE_REPORT, file_counts, load_name),
    )
