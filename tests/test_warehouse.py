"""Tests that warehouse changes are atomic and that jobs on different tables are isolated."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, nullif

from cartwheel.operators.combine import run_concurrently
from cartwheel.plans.drops import apply_drops
from cartwheel.sources.scratch import checkpoint_root, materialize, scratch_scope
from cartwheel.sources.warehouse import Warehouse
from tests.support.fixtures import ids


def append(warehouse, table, start, end):
    with warehouse.change("append") as change:
        change.append(table, warehouse.spark.range(start, end, numPartitions=1))


def list_data_files(warehouse):
    return set(Path(warehouse.root, "data").rglob("*.parquet"))


def test_writes_are_invisible_until_commit(spark, warehouse):
    append(warehouse, "numbers", 0, 2)
    with warehouse.change("more") as change:
        change.append("numbers", spark.range(2, 3))
        assert ids(change.table("numbers")) == [0, 1, 2]
        assert ids(warehouse.table("numbers")) == [0, 1]
    assert ids(Warehouse(spark, warehouse.root).table("numbers")) == [0, 1, 2]


def test_failed_change_is_rolled_back(spark, warehouse):
    append(warehouse, "numbers", 0, 2)
    state_before = warehouse.latest(), list_data_files(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.change("broken") as change:
        change.replace("numbers", spark.range(5, 9))
        change.append("others", spark.range(1))
        raise ZeroDivisionError
    assert (warehouse.latest(), list_data_files(warehouse)) == state_before


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    append(warehouse, "numbers", 0, 2)
    snapshot_df = warehouse.table("numbers")
    with warehouse.change("replace") as change:
        change.replace("numbers", spark.range(7, 8))
    assert (ids(snapshot_df), ids(warehouse.table("numbers"))) == ([0, 1], [7])


def test_staging_files_are_removed_after_commit(spark, warehouse):
    with warehouse.change("route") as change:
        change.create("numbers", "id bigint")
        matched_df, unmatched_df = change.route(
            change.stage(spark.range(4)), {"numbers": nullif("id", lit(3)) > 1}
        ).values()
        assert (ids(matched_df), ids(unmatched_df)) == ([2], [0, 1, 3])
    assert {path.name for path in list_data_files(warehouse)} == {
        Path(uri).name for uri in matched_df.inputFiles()
    }


def test_partition_overwrite_leaves_other_partitions_untouched(spark, warehouse):
    partition_expr = expr("id div 10")
    with warehouse.change("fill") as change:
        change.replace_parts("numbers", [], spark.range(0, 30, 5), by=partition_expr)
    untouched_files = warehouse.table("numbers", ["0"]).inputFiles()
    with warehouse.change("update") as change:
        change.replace_parts(
            "numbers", ["1", "2"], spark.range(11, 12), by=partition_expr
        )
    assert ids(warehouse.table("numbers")) == [0, 5, 11]
    assert warehouse.table("numbers", ["0"]).inputFiles() == untouched_files


def test_consume_preserves_concurrently_appended_rows(warehouse):
    append(warehouse, "queue", 0, 2)
    with warehouse.change("consume") as change:
        change.append("done", change.consume("queue"))
        append(warehouse, "queue", 2, 3)
    assert (ids(warehouse.table("done")), ids(warehouse.table("queue"))) == (
        [0, 1],
        [2],
    )


def test_concurrent_append_does_not_restore_consumed_rows(spark, warehouse):
    append(warehouse, "queue", 0, 2)
    with warehouse.change("slow append") as slow_change:
        slow_change.append("queue", spark.range(2, 3))
        with warehouse.change("consume") as change:
            change.consume("queue")
    assert ids(warehouse.table("queue")) == [2]


def test_batch_metadata_size_does_not_grow_with_history(spark, warehouse):
    landed_df = spark.range(10, 22, numPartitions=1).selectExpr("int(id) AS drop_no")
    apply_drops(
        warehouse, landed_df, "append", lambda change, df: change.append("numbers", df)
    )
    file_sizes = [
        path.stat().st_size
        for path in sorted(Path(warehouse.root, "batches").glob("*.json"))
    ]
    assert len(file_sizes) == 12
    assert max(file_sizes[1:]) < file_sizes[0]


def test_history_excludes_noop_changes(spark, warehouse):
    with warehouse.change("load", drop_no=4) as change:
        change.append("numbers", spark.range(1))
    with warehouse.change("idle"):
        pass
    assert warehouse.history().collect() == [
        ("load", 4, change.loaded_at, warehouse.latest().committed_at)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert ids(df) == [0, 1, 2]
    assert all(
        checkpoint_root(spark).removeprefix("file:") in uri for uri in df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark, warehouse):
    scratch_dfs = [materialize(spark.range(1))]
    with scratch_scope(spark):
        scratch_dfs += [
            materialize(spark.range(1)),
            *run_concurrently(spark, materialize, [spark.range(1)]),
        ]
    scratch_dfs.append(materialize(spark.range(1)))
    assert [warehouse.files.exists(df.inputFiles()[0]) for df in scratch_dfs] == [
        True,
        False,
        False,
        True,
    ]
