"""Queries that run the streaming jobs against a directory of input tables.

Each query replays the landed drops through its job, restarting it halfway through, and returns the final table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.load_report import inserted_facts_by_drop
from cartwheel.sources.scratch import scratch_folder
from cartwheel.sources.tables import (
    landed_events,
    read_stored_star,
    create_working_copy,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming import activity, loading, shoppers
from cartwheel.streaming.batches import StreamJob
from cartwheel.streaming.replay import replay_drops


def _replay_into_warehouse(
    spark: SparkSession, sf_dir: str, job: StreamJob, warehouse: Warehouse | None = None
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    replay_drops(
        landed_events(spark, sf_dir), job, warehouse, scratch_folder(spark, "inbox")
    )
    return warehouse


def stream_refresh_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the facts inserted by refreshing the stored star schema with each drop."""
    return inserted_facts_by_drop(
        _replay_into_warehouse(
            spark, sf_dir, loading.refresh_star, create_working_copy(spark, sf_dir)
        )
    )


def stream_dedup_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated events."""
    return _replay_into_warehouse(spark, sf_dir, loading.deduplicate).table(
        loading.UNIQUE_EVENTS
    )


def stream_enrich_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase with its brand ID and whether its user and product exist in the stored star schema."""
    job = partial(loading.enrich_purchases, star=read_stored_star(spark, sf_dir))
    return _replay_into_warehouse(spark, sf_dir, job).table(loading.ENRICHED_PURCHASES)


def stream_hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event counts and total amounts per hour and event type."""
    return _replay_into_warehouse(spark, sf_dir, activity.hourly_activity).table(
        activity.HOURLY_ACTIVITY
    )


def stream_trending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most viewed products in each sliding 24-hour window."""
    return _replay_into_warehouse(spark, sf_dir, activity.trending_products).table(
        activity.TRENDING_PRODUCTS
    )


def stream_user_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's visits with their start and end times, event counts and purchase counts."""
    return _replay_into_warehouse(spark, sf_dir, shoppers.user_visits).table(
        shoppers.VISITS
    )


def stream_open_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products remaining in each user's cart after all events are processed."""
    return _replay_into_warehouse(spark, sf_dir, shoppers.open_carts).table(
        shoppers.OPEN_CARTS
    )


def stream_cart_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cart events joined to the same user's purchases of that product within the following hour."""
    return _replay_into_warehouse(spark, sf_dir, shoppers.cart_purchases).table(
        shoppers.CART_PURCHASES
    )
