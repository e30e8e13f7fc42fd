"""Check that larger inputs increase task count rather than task size, without changing results.

The rows-per-task target is lowered so that a few thousand rows are planned like many millions.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    make_flight,
    get_executed_plan,
    make_stay,
    make_user,
    write_data_dir,
)
from tripmart.catalog import QUERIES
from tripmart.definitions import get_sql_definition
from tripmart.operators import skew
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, USERS_FEED


@pytest.fixture(scope="module")
def many_trips(tmp_path_factory):
    """Write synthetic three-leg, two-day trips, with every tenth ticket duplicated."""
    flights = [
        make_flight(
            travel_code=n // 3,
            user_code=n % 7,
            origin="ABCD"[n % 4],
            destination="BCDAA"[n % 5],
            date_text=f"{1 + n // 3 % 12}/{1 + n % 2}/2022",
        )
        for n in range(6000)
    ]
    feeds = {
        USERS_FEED: [make_user(code, company="XY"[code % 2]) for code in range(6)],
        FLIGHTS_FEED: flights + flights[::10],
        HOTELS_FEED: [make_stay(travel_code=trip) for trip in range(0, 2000, 5)],
    }
    return write_data_dir(tmp_path_factory.mktemp("trips"), feeds)


@pytest.fixture(scope="module")
def many_owners(tmp_path_factory):
    """Write synthetic trips spanning quarters and years; one shared account owns every fourth trip."""
    flights = [
        make_flight(
            travel_code=n // 4,
            user_code=n // 8 if n // 4 % 4 else 0,
            date_text=f"{1 + n % 7}/1/{2021 + n % 3}",
        )
        for n in range(8000)
    ]
    feeds = {
        USERS_FEED: [
            make_user(code, company=["X", "Y", None][code % 3]) for code in range(990)
        ],
        FLIGHTS_FEED: flights,
        HOTELS_FEED: [make_stay(travel_code=trip) for trip in range(0, 2100, 5)],
    }
    return write_data_dir(tmp_path_factory.mktemp("owners"), feeds)


@pytest.fixture
def assert_bounded_tasks(spark, many_trips, monkeypatch):
    """Return a check that a query matches its SQL and sizes partitions by row count before aggregating."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def check_query(name):
        result_df = QUERIES[name](spark, many_trips)
        plans.append(get_executed_plan(result_df))
        repartition_pattern = (
            r"hashpartitioning\(travel_code.*, (\d+)\), REPARTITION_BY_NUM.*\n(.*)"
        )
        repartitions = re.findall(repartition_pattern, "\n".join(plans))
        assert (
            max((int(num_partitions) for num_partitions, _ in repartitions), default=0)
            >= 16
        )
        assert not any(
            "Aggregate" in child_operator for _, child_operator in repartitions
        )
        assert_matches_sql(result_df, get_sql_definition(name), many_trips)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return check_query


def test_spend_rollup_has_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks("client_spend_rollup")


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", ["client_spend_rollup", "client_monthly_statement"])
def test_owner_aggregation_and_join_have_bounded_task_size(
    spark, many_owners, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    result_df = QUERIES[name](spark, many_owners)
    partition_counts = re.findall(
        r"hashpartitioning\(owner_code#\w+, (\d+)\), REPARTITION",
        get_executed_plan(result_df),
    )
    assert partition_counts and int(partition_counts[0]) >= 16
    assert re.search(
        rf"hashpartitioning\(owner_code#\w+, {partition_counts[0]}\), ENSURE",
        get_executed_plan(result_df),
    )
    assert_matches_sql(result_df, get_sql_definition(name), many_owners)


def test_trip_classification_has_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks("trip_shapes")


def test_overnight_visit_detection_has_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks("overnight_destinations")


def test_incremental_flight_load_has_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks("incremental_flight_load")


def test_duplicate_ticket_detection_has_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks("repeated_tickets")
