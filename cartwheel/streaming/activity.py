"""Streaming activity aggregates. Each micro-batch rewrites only the affected monthly partitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, desc, lit, window
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.events import is_event_type, all_not_null, total
from cartwheel.functions.times import hour_start, month_start
from cartwheel.operators.combine import union_all
from cartwheel.operators.merge import prune_by_bloom_filter, prune_by_range
from cartwheel.operators.ordered import top_n_per_group
from cartwheel.operators.skew import join_on
from cartwheel.plans.summaries import upsert
from cartwheel.schemas import VIEW
from cartwheel.sources.warehouse import Transaction, Warehouse
from cartwheel.streaming.batches import create_foreach_batch_writer

HOURLY_ACTIVITY = "hourly_activity"
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, event_type string, events bigint, amount double"
)

TRENDING_PRODUCTS = "trending_products"
_TRENDING_SCHEMA = (
    "window_start timestamp_ntz, place int, product_id bigint, views bigint"
)
_SLOT_VIEWS = "slot_views"
_SLOT_SCHEMA = "slot_start timestamp_ntz, product_id bigint, views bigint"

# Duration and slide interval of the trending window. A slot is one slide interval.
_WINDOW_HOURS = 24
_SLOT_HOURS = 6


def hourly_activity(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the event count and total amount per hour and event type. Late rows update their event-time hour.

    The totals are held in Spark's state store (a few rows per hour), and each micro-batch receives only updated rows.
    """
    totals = (
        landed.filter(all_not_null("event_time"))
        .groupBy(hour_start("event_time").alias("hour_start"), "event_type")
        .agg(count("*").alias("events"), total("price").alias("amount"))
    )

    def merge_totals(target: DataFrame, updates: DataFrame) -> DataFrame:
        return join_on(
            target, updates, ["hour_start", "event_type"], "left_anti", null_safe=True
        ).unionByName(updates)

    def upsert_batch(txn: Transaction, updates: DataFrame) -> None:
        upsert(txn, HOURLY_ACTIVITY, updates, month_start("hour_start"), merge_totals)

    return create_foreach_batch_writer(
        totals, warehouse, HOURLY_ACTIVITY, _HOURLY_SCHEMA, upsert_batch
    )


def trending_products(
    landed: DataFrame, warehouse: Warehouse, places: int = 10
) -> DataStreamWriter:
    """Maintain the most viewed products per 24-hour window, sliding every six hours.

    Windows never close, so a state store would retain every window and product indefinitely. Instead, view counts per
    slot and product are appended to a table, and each micro-batch reads only the time range of the windows it affects.
    Counts never decrease, so a window's new top N can only come from its previous top N and the updated products.
    """

    def get_top_products(counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["window_start"], [desc("views"), "product_id"], places
        )

    def merge_rankings(target: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = target.unionByName(updates).groupBy("window_start", "product_id")
        return get_top_products(candidates.agg(F.max("views").alias("views")))

    def upsert_batch(txn: Transaction, views: DataFrame) -> None:
        updates = get_top_products(_recount_windows(txn, views))
        upsert(
            txn, TRENDING_PRODUCTS, updates, month_start("window_start"), merge_rankings
        )

    views = landed.filter(
        is_event_type(VIEW) & all_not_null("event_time", "product_id")
    ).select("event_time", "product_id")
    return create_foreach_batch_writer(
        views, warehouse, TRENDING_PRODUCTS, _TRENDING_SCHEMA, upsert_batch
    )


def _recount_windows(txn: Transaction, views: DataFrame) -> DataFrame:
    """Append the new per-slot view counts and return the total for each affected window and product."""
    txn.create(_SLOT_VIEWS, _SLOT_SCHEMA)
    existing_counts = txn.table(_SLOT_VIEWS)
    views_by_slot = views.groupBy(
        _window_start("event_time", _SLOT_HOURS).alias("slot_start"), "product_id"
    )
    new_counts = txn.append(_SLOT_VIEWS, views_by_slot.agg(count("*").alias("views")))

    in_range = prune_by_range(
        existing_counts,
        new_counts,
        "slot_start",
        margin=timedelta(hours=_WINDOW_HOURS - _SLOT_HOURS),
    )
    return (
        union_all(
            [
                prune_by_bloom_filter(in_range, new_counts, ["product_id"]),
                new_counts.withColumn("is_new", lit(True)),
            ]
        )
        .groupBy(
            _window_start("slot_start", _WINDOW_HOURS).alias("window_start"),
            "product_id",
        )
        .agg(F.sum("views").alias("views"), bool_or("is_new").alias("has_changed"))
        .filter("has_changed")
        .drop("has_changed")
    )


def _window_start(column: str, hours: int) -> Column:
    return window(column, f"{hours} hours", f"{_SLOT_HOURS} hours")["start"]
