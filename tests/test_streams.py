"""Tests that streaming output is unchanged when file drops arrive in reverse order and batches replay after a restart."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col
from cartwheel.schemas import LANDED_SCHEMA
from cartwheel.sources.tables import landed_events, read_stored_star
from cartwheel.statements import statement
from cartwheel.streaming import activity, loading, queries, shoppers
from cartwheel.streaming.batches import run_available_now, read_landed_stream
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.fixtures import remove_last_checkpoint_commit, ids

JOBS = [
    (loading.deduplicate, loading.UNIQUE_EVENTS, queries.stream_dedup_events),
    (
        loading.enrich_purchases,
        loading.ENRICHED_PURCHASES,
        queries.stream_enrich_purchases,
    ),
    (
        activity.hourly_activity,
        activity.HOURLY_ACTIVITY,
        queries.stream_hourly_activity,
    ),
    (
        activity.trending_products,
        activity.TRENDING_PRODUCTS,
        queries.stream_trending_products,
    ),
    (shoppers.user_visits, shoppers.VISITS, queries.stream_user_visits),
    (shoppers.open_carts, shoppers.OPEN_CARTS, queries.stream_open_carts),
    (shoppers.cart_purchases, shoppers.CART_PURCHASES, queries.stream_cart_to_purchase),
]


def run_stream_with_restarts(
    landed_df, drop_numbers, job, stream_name, warehouse, input_dir
):
    """Run the stream once per file drop, simulating a crash before the first batch's checkpoint commit."""
    for index, drop_no in enumerate(drop_numbers):
        landed_df.filter(col("drop_no") == drop_no).write.parquet(
            f"{input_dir}/{drop_no}"
        )
        run_available_now(
            job(read_landed_stream(warehouse.spark, input_dir), warehouse)
        )
        if index == 0:
            remove_last_checkpoint_commit(warehouse, stream_name)


@pytest.mark.parametrize(("job", "table", "query"), JOBS)
def test_output_is_unaffected_by_arrival_order_and_restarts(
    spark, odd_dir, warehouse, tmp_path, job, table, query
):
    if job is loading.enrich_purchases:
        job = partial(job, star=read_stored_star(spark, odd_dir))
    landed_df = landed_events(spark, odd_dir)
    drop_numbers = ids(landed_df.select("drop_no").distinct(), "drop_no")
    run_stream_with_restarts(
        landed_df, drop_numbers[::-1], job, table, warehouse, str(tmp_path / "inbox")
    )
    expected = connect_duckdb(odd_dir).sql(statement(query)).to_arrow_table()
    assert_same_rows(warehouse.table(table).toArrow().to_pylist(), expected.to_pylist())


def test_late_event_rewrites_only_affected_week_partition(spark, warehouse, tmp_path):
    def ingest_views(drop_name, day_offsets):
        views = [
            (
                datetime(2024, 1, 3) + timedelta(days=day),
                "view",
                1,
                1,
                "acme",
                1.0,
                7,
                "s",
                1,
            )
            for day in day_offsets
        ]
        spark.createDataFrame(views, LANDED_SCHEMA).write.parquet(
            f"{tmp_path}/inbox/{drop_name}"
        )
        run_available_now(
            shoppers.user_visits(
                read_landed_stream(spark, f"{tmp_path}/inbox"), warehouse
            )
        )
        return set(warehouse.latest().folders_of(shoppers.VISITS))

    folders_before = ingest_views("weekly", range(0, 84, 7))
    folders_after = ingest_views("late", [7.01])
    assert (
        len(folders_before),
        len(folders_after),
        len(folders_after - folders_before),
    ) == (12, 12, 1)
    assert ids(warehouse.table(shoppers.VISITS), "events") == [1] * 11 + [2]
