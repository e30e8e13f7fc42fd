"""Tests for table storage, the scratch directory and concurrent execution."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows, rows, settings
from tripmart.session import clear_scratch, materialize, run_concurrently, scratch_path
from tripmart.sources.store import MissingTableError, Store
from tripmart.sources.tables import LoadMode, Table

OVERWRITE_TABLE = Table("sales", {"item": "string", "month": "int"})
APPEND_TABLE = replace(OVERWRITE_TABLE, each_load=LoadMode.APPENDS)
PARTITIONED_TABLE = replace(
    OVERWRITE_TABLE, each_load=LoadMode.REPLACES_PARTITIONS, partition_by="month"
)


def create_sales_df(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS sales(item, month)")


def test_columns_are_matched_by_name(spark, store):
    assert (
        store.write(
            OVERWRITE_TABLE, spark.sql("SELECT 1L AS month, 'a' AS item"), "first"
        )
        == 1
    )
    assert store.read(OVERWRITE_TABLE).dtypes == [("item", "string"), ("month", "int")]
    with pytest.raises(ValueError, match="has columns"):
        store.write(OVERWRITE_TABLE, spark.sql("SELECT 'a' AS item"), "second")


@pytest.mark.parametrize(
    ("table", "expected", "superseded"),
    [
        (OVERWRITE_TABLE, [("c", 2)], ["load=000000001-z"]),
        (APPEND_TABLE, [("a", 1), ("b", 2), ("c", 2)], []),
        (PARTITIONED_TABLE, [("a", 1), ("c", 2)], ["month=2"]),
    ],
)
def test_second_load_respects_load_mode(spark, store, table, expected, superseded):
    assert store.write(table, create_sales_df(spark, "('a', 1), ('b', 2)"), "z") == 2
    assert store.write(table, create_sales_df(spark, "('c', 2)"), "y") == 1
    assert store.write(table, create_sales_df(spark, "('again', 1)"), "z") == 0
    assert_rows(store.read(table), expected)
    assert_rows(store.read(table, "z"), [("a", 1), ("b", 2)])
    assert [Path(directory).name for directory in store.superseded(table)] == superseded


def test_changes_are_merged_on_read_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tripmart.sources.store.CHANGES_PER_COMPACTION", 2)
    store = Store(spark, str(tmp_path), "keyed")
    keyed_table = replace(OVERWRITE_TABLE, key="item")
    store.create_database()
    store.write(
        keyed_table, create_sales_df(spark, "('a', 1), ('b', 1), ('c', 1)"), "first"
    )
    changes = {"second": "('a', 2), ('b', 0), ('d', 2)", "third": "('d', 0), ('b', 3)"}
    for load_name, values in changes.items():
        store.change(
            keyed_table,
            create_sales_df(spark, values).selectExpr("*", "month = 0 AS is_removed"),
            load_name,
        )
        store.register(keyed_table)
        store.compact(keyed_table)

    assert store.loads(keyed_table)[1:] == [
        "second.changes",
        "third.changes",
        "third.changes.compacted",
    ]
    assert_rows(
        store.read(keyed_table, "second.changes"), [("a", 2), ("c", 1), ("d", 2)]
    )
    for current_df in (store.read(keyed_table), spark.table("keyed.sales")):
        assert_rows(current_df, [("a", 2), ("b", 3), ("c", 1)])
    assert len(store.superseded(keyed_table)) == 3


def test_merge_limits_rows_per_task_regardless_of_compression_ratio(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tripmart.operators.skew.ROWS_PER_TASK", 100)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    sales_df = spark.range(100 * num_tasks, numPartitions=num_tasks).selectExpr(
        "'a' AS item", "1 AS month"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(2 * num_tasks)}):
        assert (
            store.merge(
                PARTITIONED_TABLE, sales_df, "first", lambda _, incoming_df: incoming_df
            )
            == 100 * num_tasks
        )
    assert (
        max(
            rows(store.read(PARTITIONED_TABLE).selectExpr("input_file_name()")).values()
        )
        <= 200
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write(OVERWRITE_TABLE, create_sales_df(spark, "('a', 1)"), "first")
    item_expr = "if(id < 99, 'b', raise_error('lost')) AS item"
    failing_df = spark.range(100).selectExpr(item_expr, "1 AS month")
    with pytest.raises(Exception, match="lost"):
        store.write(OVERWRITE_TABLE, failing_df, "second")
    assert_rows(store.read(OVERWRITE_TABLE), [("a", 1)])

    assert (
        store.write(OVERWRITE_TABLE, create_sales_df(spark, "('b', 1)"), "second") == 1
    )
    assert store.loads(OVERWRITE_TABLE) == ["first", "second"]


def test_only_incremental_tables_are_readable_before_first_load(store):
    assert (
        store.read(APPEND_TABLE).isEmpty() and store.read(PARTITIONED_TABLE).isEmpty()
    )
    with pytest.raises(MissingTableError):
        store.read(OVERWRITE_TABLE)


def test_write_rejects_path_traversal_in_load_name(spark, store):
    with pytest.raises(ValueError, match="load name"):
        store.write(OVERWRITE_TABLE, create_sales_df(spark, "('a', 1)"), "../elsewhere")


def test_catalog_table_points_to_latest_load(spark, tmp_path):
    store = Store(spark, str(tmp_path / "shop's data"), "shop")
    for load_name in ("a", "b"):
        store.create_database()
        store.write(
            OVERWRITE_TABLE, create_sales_df(spark, f"('{load_name}', 1)"), load_name
        )
        store.register(OVERWRITE_TABLE)
        assert_rows(spark.table("shop.sales"), [(load_name, 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )


def test_clear_scratch_removes_only_scratch_data(spark):
    scratch_store = Store.scratch(spark, "trial")
    persistent_store = Store(
        spark, spark.conf.get("spark.checkpoint.dir") + "/neighbour", "neighbour"
    )
    for store in (scratch_store, persistent_store):
        store.create_database()
        store.write(OVERWRITE_TABLE, create_sales_df(spark, "('a', 1)"), "first")
        store.register(OVERWRITE_TABLE)

    clear_scratch(spark)

    assert not Path(scratch_store.location).parent.exists()
    assert not spark.catalog.databaseExists(scratch_store.database)
    assert_rows(spark.table("neighbour.sales"), [("a", 1)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
