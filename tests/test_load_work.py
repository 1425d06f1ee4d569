"""Loads balance work across tasks and limit shuffle and write volume. All test events are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, input_file_name, spark_partition_id

from cartwheel.operators.merge import find_new_keys, prune_by_bloom_filter
from cartwheel.operators.skew import join_on
from cartwheel.plans import star_load
from cartwheel.schemas import EVENT
from cartwheel.sources.csv_files import CsvFiles
from cartwheel.sources.scratch import materialize
from cartwheel.sources.warehouse import read_folders
from cartwheel.streaming import loading
from cartwheel.streaming.batches import run_available_now, read_landed_stream
from tests.support.fixtures import collect_multiset, ids
from tests.support.work import measured


def views(spark, start, end):
    """Generate one event per second, each in its own session. Every ninth is a cart event; the rest are views."""
    return spark.range(start, end, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS event_time",
        "IF(id % 9 = 0, 'cart', 'view') AS event_type",
        "id % 5 AS product_id",
        "1L AS category_id",
        "'acme' AS brand",
        "1D AS price",
        "id % 50 AS user_id",
        "string(id) AS user_session",
    )


def test_streaming_refresh_reads_each_drop_from_separate_files_in_warehouse_session(
    warehouse, tmp_path, monkeypatch
):
    spark = warehouse.spark
    landing_dir = str(tmp_path / "inbox")
    refresh_calls = []

    def record_refresh(txn, events_df):
        input_files = ids(events_df.select(input_file_name().alias("id")).distinct())
        refresh_calls.append(
            (
                events_df.count(),
                spark.read.parquet(*input_files).count(),
                events_df.sparkSession is spark,
            )
        )

    monkeypatch.setattr(star_load, "refresh", record_refresh)
    views(spark, 0, 100).withColumn("drop_no", expr("int(user_id % 2)")).write.parquet(
        landing_dir
    )
    run_available_now(
        loading.refresh_star(read_landed_stream(spark, landing_dir), warehouse)
    )
    assert refresh_calls == [(50, 50, True)] * 2


def test_file_listing_tasks_do_not_exceed_default_parallelism(spark, tmp_path):
    folders = [
        tmp_path / str(i) for i in range(100 + spark.sparkContext.defaultParallelism)
    ]
    for folder in folders:
        folder.mkdir()
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        read_folders(spark, "id bigint", list(map(str, folders)))
    assert metrics["tasks"] <= spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_event_join_sorts_by_event_time_first(spark, as_if_large, capsys):
    join_on(
        views(spark, 0, 9), views(spark, 5, 20).select(*EVENT.key), EVENT.key, "inner"
    ).explain()
    assert re.findall(r"Sort \[(\w+)#", capsys.readouterr().out) == [
        "event_time",
        "_right_event_time",
    ]


def test_single_csv_file_is_split_across_cores_and_preserves_line_numbers(
    spark, tmp_path
):
    (tmp_path / "a b+c.csv").write_text(
        "".join(f"{line_no:099}\n" for line_no in range(1, 80_001))
    )
    files = CsvFiles.below(spark, str(tmp_path))
    partition_sizes = collect_multiset(files.lines().select(spark_partition_id()))
    assert max(partition_sizes.values()) < 1.1 * 80_000 / min(
        spark.sparkContext.defaultParallelism, 4
    )
    numbered_df = files.renumber(files.lines()).selectExpr(
        "file_path", "line_no = bigint(line)"
    )
    assert collect_multiset(numbered_df) == {("a b+c.csv", True): 80_000}


def test_new_event_keys_are_shuffled_and_written_only_twice(
    spark, as_if_large, warehouse
):
    star_load.build_dimension(warehouse, EVENT, views(spark, 0, 1000))
    with measured(spark) as metrics, warehouse.change("load") as txn:
        star_load.merge_and_resolve(txn, EVENT, views(spark, 900, 21_000))
    assert 20_000 < metrics["shuffled_rows"] < 2.1 * 20_000 > metrics["written_rows"]
    dimension_df = warehouse.table(EVENT.table)
    assert collect_multiset(dimension_df.select(*EVENT.key)) == collect_multiset(
        views(spark, 0, 21_000).select(*EVENT.key)
    )
    assert len(set(ids(dimension_df, EVENT.id_column))) == 21_000


@pytest.mark.parametrize("null_safe", [False, True])
def test_find_new_keys_skips_shuffle_for_distinct_keys_that_cannot_match(
    spark, as_if_large, null_safe
):
    source_df, target_df = (
        materialize(spark.range(0, size, 1, 1).selectExpr("nullif(id, 0) AS id"))
        for size in (9000, 50)
    )
    with measured(spark) as metrics:
        new_keys = collect_multiset(
            find_new_keys(source_df, target_df, ["id"], null_safe, is_distinct=True)
        )
    assert new_keys == collect_multiset(
        find_new_keys(source_df, target_df, ["id"], null_safe)
    )
    assert metrics["shuffled_rows"] < 500


def test_broadcast_bloom_filter_has_far_fewer_rows_than_source(
    spark, as_if_large, monkeypatch
):
    target_df = materialize(spark.range(500_000))
    source_df = materialize(spark.range(0, 500_000, 5))
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    pruned_df = prune_by_bloom_filter(target_df, source_df, ["id"])
    assert 0 < sum(broadcast_row_counts) < 20_000
    assert pruned_df.filter("id % 5 = 0").count() == 100_000
    assert pruned_df.count() < 120_000
