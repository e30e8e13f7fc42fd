"""Operators match their built-in Spark equivalents while distributing hot keys across tasks."""

from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, get_executed_plan, rows, settings
from tripmart.operators import ordering
from tripmart.operators.joins import choose_join, join_broadcast, join_on, join_spread
from tripmart.operators.medians import exact_medians
from tripmart.operators.ordering import (
    assign_ids,
    nulls_last,
    number_rows,
    with_running,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third are identical and about a tenth have a null key."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 1000 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


def max_partition_share(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, at_scale, skewed, how, null_safe):
    lookup_df = spark.range(600).selectExpr(
        "nullif(id % 500, 499) AS key", "id AS label"
    )
    joined_df = join_spread(skewed, lookup_df, ["key"], how, null_safe)
    assert rows(joined_df) == rows(join_on(skewed, lookup_df, ["key"], how, null_safe))


def test_skew_join_distributes_hot_key_across_partitions(spark, at_scale, skewed):
    lookup_df = spark.range(1000).toDF("key")
    partition_id = F.spark_partition_id()
    assert (
        max_partition_share(join_on(skewed, lookup_df, ["key"], "left"), partition_id)
        > 1 / 3
    )
    assert (
        max_partition_share(
            join_spread(skewed, lookup_df, ["key"], "left"), partition_id
        )
        < 1 / 4
    )


def test_skew_join_matches_int_and_bigint_keys(spark, at_scale, skewed):
    lookup_df = spark.range(1).selectExpr("int(id) AS key")
    assert (
        join_spread(skewed, lookup_df, ["key"]).count()
        == skewed.filter("key = 0").count()
    )


def test_skew_join_broadcasts_neither_side(spark, skewed):
    assert "Broadcast" not in get_executed_plan(
        join_spread(skewed, spark.range(9).toDF("key"), ["key"])
    )


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        join_spread(skewed, skewed, ["key"], "full")


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert choose_join(spark.range(1000)) is join_broadcast
        assert choose_join(spark.range(10_000)) is join_spread
        assert (
            choose_join(spark.range(10).selectExpr("repeat('x', 10000) AS x"))
            is join_spread
        )


def test_number_rows_matches_global_window(at_scale, skewed):
    sort_cols = nulls_last("key", "value")
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*sort_cols)) + 9
    )
    assert rows(number_rows(skewed, sort_cols, "n", start=10)) == rows(expected)


def test_sort_distributes_duplicates_across_range_partitions(at_scale, skewed):
    assert (
        max_partition_share(
            ordering._sort_into_ranges(skewed, ["key", "value"]), "_range"
        )
        < 1 / 4
    )


def test_ids_are_dense_and_independent_of_partitioning_and_strategy(
    spark, skewed, monkeypatch
):
    sort_based_df = assign_ids(skewed, ["key"], "n", start=5)
    assert "Window" not in get_executed_plan(sort_based_df)
    assert_rows(sort_based_df.select("n"), [(n,) for n in range(5, 30_005)])

    monkeypatch.setattr(ordering, "SMALL_RANGE_ROWS", 30_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        hash_based_df = assign_ids(skewed.repartition(5), ["key"], "n", start=5)
        assert "Window" in get_executed_plan(hash_based_df)
        assert "SinglePartition" not in get_executed_plan(hash_based_df)
        assert rows(hash_based_df) == rows(sort_based_df)


@pytest.mark.parametrize(
    ("group", "has_hot"), [(["key"], True), (["small"], False), ([], True)]
)
def test_running_aggregates_match_window_functions(spark, at_scale, group, has_hot):
    df = spark.range(9000).selectExpr(
        "id",
        "id % 500 AS small",
        "CASE WHEN id % 3 = 0 THEN 20 WHEN id % 3 = 1 THEN id % 50 END AS key",
        "nullif(hash(id) % 1000, 0) AS value",
    )
    result = with_running(
        df,
        group,
        [F.desc("id")],
        earlier=ordering.count_before(),
        subtotal=ordering.sum_before("value"),
        highest=ordering.max_before("value"),
        lowest=ordering.min_after("value"),
    )
    assert ("_range" in get_executed_plan(result)) == has_hot
    window = Window.partitionBy(*group).orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert rows(result) == rows(expected)


def test_equal_values_share_a_rank(spark):
    scores = spark.sql("SELECT explode(array(5, 9, 9, 1, 5, 5)) AS score")
    assert_rows(
        ordering.descending_ranks(scores, "score", "rank"), [(9, 1), (5, 3), (1, 6)]
    )


def test_first_per_group_filters_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        ordering.first_per_group(skewed, ["key"], ["value"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_medians_are_exact_within_and_across_buckets(spark, at_scale):
    cents_expr = "pmod(hash(id), pow(10, 1 + int(sqrt(id)) % 6))"
    prices = spark.range(4000).selectExpr(
        "nullif(int(sqrt(id)), 9) AS market",
        f"CAST(1000 + {cents_expr} / 100 AS decimal(18,2)) AS price",
    )
    prices_by_market = prices.groupBy("market").agg(F.collect_list("price")).collect()
    expected = [(market, median(values)) for market, values in prices_by_market]
    assert_rows(exact_medians(prices, ["market"], "price"), expected)

    bimodal_prices = spark.sql(
        "SELECT 1 AS market, explode(array(1.00, 1.01, 900.00, 900.01)) AS price"
    )
    assert_rows(
        exact_medians(bimodal_prices, ["market"], "price"), [(1, Decimal("450.505"))]
    )
