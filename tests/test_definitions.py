"""Check each exact query against its SQL definition on sample, edge-case and empty feeds."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    make_flight,
    get_executed_plan,
    settings,
    make_stay,
    make_user,
    write_data_dir,
)
from tripmart.catalog import QUERIES
from tripmart.definitions import get_sql_definition
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, USERS_FEED

# These queries are covered by dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_travellers",
    "approx_trip_cost_quantiles",
    "demand_forecast",
    "fare_model",
    "hotel_need_model",
    "hotel_recommendations",
    "traveller_segments",
    "trip_itineraries",
}
# Keys assigned in unspecified row order. The first must be consecutive; any others need only be unique.
SURROGATE_KEY_COLUMNS = {
    "normalize_flights": ["id"],
    "normalize_stays": ["id"],
}


def assert_plan_scales(df):
    plan = get_executed_plan(df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_plan_scales(result_df)
    if name in SURROGATE_KEY_COLUMNS:
        dense_ids, *unique_id_columns = (
            result_df.select(*SURROGATE_KEY_COLUMNS[name])
            .toArrow()
            .to_pydict()
            .values()
        )
        assert sorted(dense_ids) == list(range(1, len(dense_ids) + 1))
        assert all(
            len(set(ids) - {None}) == len(dense_ids) for ids in unique_id_columns
        )
    assert_matches_sql(
        result_df.drop(*SURROGATE_KEY_COLUMNS.get(name, [])),
        get_sql_definition(name),
        data_dir,
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs.

    The edge-case feeds run with the large-scale config, and the plans of their intermediate
    Parquet writes are checked too.
    """
    large_scale_spark = spark.newSession()
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is large_scale_spark:
            assert_plan_scales(writer._df)
        original_write(writer, *args, **kwargs)

    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    with (
        settings(large_scale_spark, LARGE_SCALE_CONF),
        patch.object(DataFrameWriter, "parquet", check_plan_and_write),
        ThreadPoolExecutor(max_workers=6) as pool,
    ):
        return {
            (name, data_fixture): pool.submit(
                check,
                large_scale_spark if data_fixture == "awkward_dir" else spark,
                name,
                request.getfixturevalue(data_fixture),
            )
            for name, data_fixture in cases
        }


@pytest.mark.parametrize("name", ["top_hotels", "fact_reconciliation"])
def test_time_dimension_covers_no_stays_without_dated_flights(spark, name, tmp_path):
    feeds = {
        USERS_FEED: [make_user(1)],
        FLIGHTS_FEED: [make_flight(date_text=None)],
        HOTELS_FEED: [make_stay()],
    }
    check(spark, name, write_data_dir(tmp_path, feeds))
