"""Numbering and filtering large tables minimizes shuffling without changing rows or row numbers."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows, settings
from tripmart.operators import ordering, shuffles, skew
from tripmart.operators.joins import build_key_filter
from tripmart.operators.ordering import (
    assign_ids,
    join_and_number_by_period,
    number_by_period,
)


@pytest.fixture
def tickets(spark):
    """Return synthetic tickets, a few with a rare, null, empty, long or invalid UTF-8 city."""
    return spark.range(12_000, numPartitions=4).selectExpr(
        "id",
        "nullif(id DIV 3, 5) AS trip",
        "id % 2 AS month",
        """CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN repeat('ü', 200)
           WHEN 3 THEN string(id) WHEN 4 THEN string(X'FF')
           ELSE md5(string(id % 300)) END AS city""",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    def lower_size_thresholds():
        monkeypatch.setattr(shuffles, "MIN_CODED_ROWS", 0)
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
        monkeypatch.setattr(ordering, "SMALL_RANGE_ROWS", 100)

    return lower_size_thresholds


@pytest.mark.parametrize("most_codes", [5, 1000])
def test_repartition_preserves_encoded_and_unencoded_strings(
    tickets, as_if_large, monkeypatch, most_codes
):
    as_if_large()
    monkeypatch.setattr(shuffles, "MOST_CODES", most_codes)
    repartitioned_df = shuffles.repartition_encoded(
        tickets, [3, "trip"], ["city"], 12_000
    )
    comparison_cols = ["*", F.hex("city"), F.spark_partition_id()]
    assert (
        "_code_city"
        in get_executed_plan(repartitioned_df).split("Exchange hashpartitioning")[1]
    )
    assert rows(repartitioned_df, *comparison_cols) == rows(
        tickets.repartition(3, "trip"), *comparison_cols
    )


def test_assign_ids_on_large_table_uses_one_shuffle_with_more_partitions(
    tickets, as_if_large
):
    expected = rows(assign_ids(tickets, ["trip"], "n"))
    as_if_large()
    numbered_df = assign_ids(tickets, ["trip"], "n", texts=["city"])
    assert get_executed_plan(numbered_df).count("Exchange hashpartitioning") == 1
    assert numbered_df.rdd.getNumPartitions() == 24
    assert rows(numbered_df) == expected


@pytest.mark.usefixtures("at_scale")
def test_join_and_number_by_period_matches_separate_steps(spark, tickets, as_if_large):
    owners = spark.range(0, 4000, 2).selectExpr(
        "id AS trip", "nullif(id % 7, 0) AS owner"
    )
    numbering_args = "month", F.expr("id DIV 8"), "n"
    expected = rows(number_by_period(tickets.join(owners, "trip"), *numbering_args))
    as_if_large()
    numbered_df = join_and_number_by_period(tickets, owners, "trip", *numbering_args)
    assert get_executed_plan(numbered_df).count("Exchange hashpartitioning") == 1
    assert numbered_df.rdd.getNumPartitions() == 12
    assert rows(numbered_df) == expected


def test_key_filter_prunes_rows_before_shuffle_when_keys_exceed_broadcast_threshold(
    spark, tickets
):
    trips = spark.range(0, 4000, 10).toDF("trip")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df = build_key_filter(trips)(tickets, "trip")
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(filtered_df).split("Exchange hashpartitioning")[1]
        )
        assert rows(filtered_df, "id") == rows(
            tickets.join(trips, "trip", "left_semi"), "id"
        )
