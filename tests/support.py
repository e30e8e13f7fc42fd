"""Helpers for building small test feeds and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.cli import build_parser
from tripmart.sources.feeds import (
    FEED_LINES,
    FLIGHTS_FEED,
    HOTELS_FEED,
    USER_UPDATES,
    USERS_FEED,
)

FEED_TABLES = (USERS_FEED, FLIGHTS_FEED, HOTELS_FEED, USER_UPDATES, FEED_LINES)

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_BOOKING_DEFAULTS = {
    "travel_code": 1,
    "user_code": 1,
    "date_text": "3/7/2022",
    "received_at": datetime(2022, 3, 7),
}


def make_user(user_code, **overrides):
    defaults = {
        "company": "Alfa",
        "user_name": "Ana Lima",
        "gender": "female",
        "age": 30,
    }
    return {"user_code": user_code} | defaults | overrides


def update(update_id, user_code, changed_at, **overrides):
    return {"update_id": update_id, "changed_at": changed_at} | make_user(
        user_code, **overrides
    )


def make_flight(**overrides):
    route = {
        "origin": "Norte",
        "destination": "Sul",
        "flight_type": "saver",
        "agency": "Sky",
    }
    return (
        _BOOKING_DEFAULTS
        | route
        | {"price": 100, "flight_hours": 1.5, "distance_km": 600}
        | overrides
    )


def make_stay(**overrides):
    hotel = {"hotel_name": "Hotel A", "place": "Sul"}
    return (
        _BOOKING_DEFAULTS
        | hotel
        | {"stay_days": 2, "price": 50, "total": 100}
        | overrides
    )


def make_file_lines(file_id, file_name, *lines):
    return [
        {
            "file_id": file_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def to_arrow(table, records):
    def build_column(name, data_type):
        values = [record[name] for record in records]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def create_df(spark, table, records):
    return spark.createDataFrame(to_arrow(table, records), table.schema)


def write_data_dir(data_dir, records_by_table):
    for table in FEED_TABLES:
        records = records_by_table.get(table, [])
        pq.write_table(to_arrow(table, records), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def rows(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_rows(df, expected):
    assert rows(df) == Counter(expected)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in FEED_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    """Assert that column names, types and rows match DuckDB's, ignoring row order and with float tolerance."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted


def run_command(spark, *args):
    options = build_parser().parse_args(list(map(str, args)))
    options.run(spark, options)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
