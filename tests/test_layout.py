"""Refresh cost scales with the incoming batch, not with the stored data. All test events are synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cartwheel.plans import layout, maintenance, repairs, star_load
from cartwheel.schemas import EVENT, FACT_TABLE, STAR_SCHEMAS, STAR_TABLES, USER
from cartwheel.sources import warehouse as storage
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star
from tests.support.fixtures import collect_multiset, settings

# Disable AQE so that shuffle partitions are not coalesced and explain() shows the executed plan.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def views(spark, condition="true"):
    """Generate two view events per day from 2023-01-01 through 2024-01-01, filtered by `condition`."""
    return (
        spark.range(2 * 366)
        .withColumn("day", expr("id div 2"))
        .filter(condition)
        .selectExpr(
            "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 12 * id) AS event_time",
            "'view' AS event_type",
            "id % 5 AS product_id",
            "1L AS category_id",
            "'acme' AS brand",
            "1D AS price",
            "id % 50 AS user_id",
            "string(id) AS user_session",
        )
    )


def load(warehouse, load_fn, condition):
    with warehouse.change("load") as txn:
        load_fn(txn, views(warehouse.spark, condition))


def recorded_folder_reads(monkeypatch):
    """Patch `read_folders` and return a list that records every folder read from now on."""
    scanned_folders = []
    original_read = storage.read_folders
    for module in (storage, layout):
        monkeypatch.setattr(
            module,
            "read_folders",
            lambda *args: scanned_folders.extend(args[2]) or original_read(*args),
        )
    return scanned_folders


def get_scanned_dates(scanned_folders, snapshot, table):
    return sorted(
        storage.section_of(folder)
        for folder in set(scanned_folders).intersection(snapshot.folders_of(table))
    )


def test_refresh_scans_only_affected_date_partitions(
    spark, as_if_large, warehouse, monkeypatch
):
    load(warehouse, star_load.bootstrap, "day < 365")
    snapshot = warehouse.latest()
    scanned_folders = recorded_folder_reads(monkeypatch)
    load(warehouse, star_load.refresh, "day >= 364 OR id = 80")
    for table in (EVENT.table, FACT_TABLE):
        assert (
            len(snapshot.folders_of(table)),
            get_scanned_dates(scanned_folders, snapshot, table),
        ) == (365, ["2023-02-10", "2023-12-31"])
    assert collect_multiset(Star.of(warehouse).events()) == collect_multiset(
        views(spark)
    )


@pytest.mark.parametrize(
    "rewrite",
    [
        repairs.repair_keys,
        lambda warehouse: maintenance.compact(warehouse, STAR_TABLES, timedelta(0)),
    ],
)
def test_table_rewrite_preserves_date_partitions_and_buckets(
    spark, as_if_large, warehouse, monkeypatch, rewrite
):
    for day_filter in ("day < 3", "day BETWEEN 3 AND 5"):
        load(warehouse, star_load.refresh, day_filter)
    rewrite(warehouse)
    snapshot = warehouse.latest()
    scanned_folders = recorded_folder_reads(monkeypatch)
    load(warehouse, star_load.refresh, "day IN (1, 6)")
    assert (
        get_scanned_dates(scanned_folders, snapshot, EVENT.table)
        == get_scanned_dates(scanned_folders, snapshot, FACT_TABLE)
        == ["2023-01-02"]
    )
    assert any("buckets" in folder for folder in snapshot.folders_of(USER.table))
    assert collect_multiset(Star.of(warehouse).events()) == collect_multiset(
        views(spark, "day <= 6")
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_bucketed_join_does_not_shuffle_user_dimension(
    spark, as_if_large, warehouse, capsys, null_safe
):
    star_load.build_dimension(warehouse, USER, views(spark))
    keys_df = materialize(views(spark, "day < 10").select(*USER.key))
    with settings(spark, MULTI_PARTITION_CONF), warehouse.change("look") as txn:
        with layout.stored_matches(txn, USER, keys_df, null_safe) as matched_df:
            matched_df.explain()
            assert collect_multiset(matched_df.select(*USER.key)) == collect_multiset(
                keys_df
            )
    join_to_scan_fragments = re.findall(
        r"ShuffledHashJoin.*?Bucketed: true", capsys.readouterr().out, re.DOTALL
    )
    assert [fragment.count("Exchange") for fragment in join_to_scan_fragments] == [0]


def test_skewed_dimension_key_is_distributed_across_partitions(
    spark, as_if_large, warehouse
):
    users_df = spark.range(0, 9000, numPartitions=16).selectExpr(
        "id AS user_sk", "0L AS user_id", "'0' AS user_session"
    )
    keys_df = materialize(views(spark).select(*USER.key))
    with settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.files.maxPartitionBytes": "1m"}
    ), warehouse.change("look") as txn:
        txn.create(USER.table, STAR_SCHEMAS[USER.table])
        txn.append(USER.table, users_df)
        with layout.stored_matches(txn, USER, keys_df, null_safe=False) as matched_df:
            partition_sizes = collect_multiset(matched_df.select(spark_partition_id()))
    assert partition_sizes.total() == 9000 > 3 * max(partition_sizes.values())
