"""Check that facts trace back to normalized rows and large-scale plans run expensive steps once."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows, settings
from tripmart.operators import joins
from tripmart.operators.ordering import number_by_period
from tripmart.plans import queries


@pytest.mark.usefixtures("at_scale")
def test_snapshot_detects_skewed_owner_keys_without_aggregation(
    spark, awkward_dir, monkeypatch
):
    sampled_plans = []
    monkeypatch.setattr(
        joins,
        "pieces_per_key",
        lambda df, _: sampled_plans.append(get_executed_plan(df)),
    )
    queries.travels_snap(spark, awkward_dir)
    assert len(sampled_plans) == 1 and "Aggregate" not in sampled_plans[0]


@pytest.mark.usefixtures("at_scale")
def test_row_numbers_follow_period_order_regardless_of_partitioning(spark):
    months_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 3) AS month"
    )
    numbered_df = number_by_period(months_df, "month", F.col("id"), "key")
    assert (
        len(
            {
                partition_id
                for _, partition_id in rows(numbered_df, "key", F.spark_partition_id())
            }
        )
        > 4
    )
    sorted_rows = sorted(rows(numbered_df, "key", "month").elements())
    assert sorted_rows == list(enumerate(sorted(month for _, month in sorted_rows), 1))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        renumbered_df = number_by_period(
            months_df.repartition(3), "month", F.col("id"), "key"
        )
        assert rows(renumbered_df) == rows(numbered_df)
