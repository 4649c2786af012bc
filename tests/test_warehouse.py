"""Tests for warehouse transactions, snapshots and partitions."""

import pytest
from pyspark.sql import functions as F

from swipewatch.session import new_scratch_path
from swipewatch.storage.warehouse import (
    DEFAULT_PARTITION,
    ConcurrentWriteError,
    Warehouse,
)
from tests.support import assert_same_rows


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.store("first", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.replace("first", spark.range(5))
        txn.append("second", spark.range(5))
        txn.set_mark("progress", 1)
        assert txn.read("first").count() == 5
        raise InterruptedError

    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert (snapshot.tables(), snapshot.mark("progress")) == (["first"], None)
    assert snapshot.read("first").count() == 1
    assert len(snapshot.unlisted_folders()) == 2


def test_snapshot_is_isolated_when_table_is_overwritten_from_itself(spark, warehouse):
    warehouse.store("numbers", spark.range(2))
    old_snapshot = warehouse.snapshot()
    warehouse.store(
        "numbers", old_snapshot.read("numbers").withColumn("id", F.col("id") + 10)
    )
    assert_same_rows(old_snapshot.read("numbers"), [(0,), (1,)])
    assert_same_rows(warehouse.read("numbers"), [(10,), (11,)])


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    partition_expr = F.nullif(F.col("id") % 3, F.lit(0))
    warehouse.store("numbers", spark.range(6), by=partition_expr)
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(7, 8), by=partition_expr, labels=["1", "2"])
    assert warehouse.snapshot().labels("numbers") == ["1", DEFAULT_PARTITION]
    assert_same_rows(warehouse.read("numbers", ["1", "absent"]), [(7,)])
    assert_same_rows(warehouse.read("numbers"), [(0,), (3,), (7,)])
    orphan_dirs = [
        path.rpartition("/")[2] for path in warehouse.snapshot().unlisted_folders()
    ]
    assert orphan_dirs == ["part=1", "part=2"]


def test_key_lookup_returns_only_matching_partitions(spark, warehouse):
    partition_expr = F.col("id") % 5
    warehouse.store("numbers", spark.range(10), by=partition_expr)
    partitions = warehouse.snapshot().labels_holding(
        "numbers", spark.range(8, 99), partition_expr
    )
    assert sorted(partitions) == ["3", "4"]


def test_compaction_merges_directories_and_preserves_rows(spark, warehouse):
    with warehouse.change() as txn:
        for row_id, partition in enumerate("aaab"):
            txn.append("numbers", spark.range(row_id, row_id + 1), by=partition)
        txn.consolidate("numbers", max_folders=2)
    assert_same_rows(warehouse.read("numbers", ["a"]), [(0,), (1,), (2,)])
    assert len(warehouse.snapshot().unlisted_folders()) == 3


def test_second_concurrent_commit_is_rejected(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.set_mark("winner", "first")
    second_txn.set_mark("winner", "second")
    warehouse.publish(first_txn)
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(second_txn)
    assert warehouse.snapshot().mark("winner") == "first"


def test_append_rejects_mismatched_columns(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    with pytest.raises(ValueError, match="numbers holds"), warehouse.change() as txn:
        txn.append("numbers", spark.range(1).toDF("other"))


def test_missing_table_reads_as_empty_only_with_schema(spark, warehouse):
    assert warehouse.read("absent", schema=spark.range(1).schema).isEmpty()
    with pytest.raises(KeyError):
        warehouse.read("absent")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(base_dir)
