"""Summary tables that are updated incrementally on each load instead of being fully recomputed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from cartwheel.functions.events import is_event_type, all_not_null, total
from cartwheel.functions.times import date_of, month_start
from cartwheel.operators.merge import prune_by_bloom_filter, prune_by_range
from cartwheel.operators.skew import skew_join
from cartwheel.plans.drops import apply_drops
from cartwheel.schemas import EVENT, PURCHASE, UNKNOWN_BRAND
from cartwheel.sources.warehouse import Transaction, Warehouse
from cartwheel.star import Star, is_loaded_as_of

PRODUCT_CURRENT = "product_current"
_PRODUCT_SCHEMA = (
    "product_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "category_id bigint, brand string, price double, "
    "category_id_seen timestamp_ntz, brand_seen timestamp_ntz, price_seen timestamp_ntz"
)

BRAND_TOTALS = "daily_brand_totals"
_TOTALS_SCHEMA = "event_date date, brand_id bigint, facts bigint, purchases bigint, revenue double, last_loaded_at timestamp_ntz"
_TOTALS_WATERMARK_KEY = "daily brand totals through"


def upsert(
    change: Transaction,
    table: str,
    updates: DataFrame,
    partition_by: Column,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite only the partitions affected by `updates` with `merge_fn(stored rows, updates)`.

    `partition_by` is the partition expression. It is a calendar period, so its cardinality is low.
    """
    updates = change.stage(updates)
    partitions = [
        row[0]
        for row in updates.select(partition_by.cast("string")).distinct().collect()
    ]
    if partitions:
        change.replace_parts(
            table,
            partitions,
            merge_fn(change.table(table, partitions), updates),
            partition_by,
        )


def update_products(change: Transaction, events: DataFrame) -> None:
    """Merge events into the table of each product's latest category, brand and price.

    Each attribute is stored with its last-seen timestamp, so late-arriving rows never overwrite newer values and the
    update is idempotent. A drop affects most products, so the whole table is rewritten.
    """
    validity_rules = {
        "category_id": all_not_null("category_id"),
        "brand": col("brand") != UNKNOWN_BRAND,
        "price": col("price") > 0,
    }
    updates = (
        events.filter(all_not_null("product_id", "event_time"))
        .groupBy(
            "product_id",
            *(
                when(condition, col(name)).alias(name)
                for name, condition in validity_rules.items()
            ),
        )
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumns(
            {
                f"{name}_seen": when(all_not_null(name), col("last_seen"))
                for name in validity_rules
            }
        )
    )
    latest = (
        updates.unionByName(change.table(PRODUCT_CURRENT))
        .groupBy("product_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(
                F.max(struct(f"{name}_seen", name)).alias(f"latest_{name}")
                for name in validity_rules
            ),
        )
        .select(
            "product_id",
            "first_seen",
            "last_seen",
            *(f"latest_{name}.*" for name in validity_rules),
        )
    )
    change.replace(PRODUCT_CURRENT, latest.fillna({"brand": UNKNOWN_BRAND}))


def update_current_products(warehouse: Warehouse, landed: DataFrame) -> None:
    """Apply each new drop in a landing table to the product table."""
    with warehouse.change("create products") as change:
        change.create(PRODUCT_CURRENT, _PRODUCT_SCHEMA)
    apply_drops(warehouse, landed, "update products", update_products)


def update_brand_totals(warehouse: Warehouse, star: Star, through: datetime) -> None:
    """Update the daily brand totals with facts loaded after the watermark, up to and including `through`."""
    with warehouse.change("update brand totals") as change:
        change.create(BRAND_TOTALS, _TOTALS_SCHEMA)
        watermark = _get_totals_watermark(change.notes)
        if through > watermark:
            facts = star.facts.filter(
                is_loaded_as_of(through) & ~is_loaded_as_of(watermark)
            )
            upsert(
                change,
                BRAND_TOTALS,
                _daily_totals(star, facts),
                month_start("event_date"),
                _merge_totals,
            )
            change.notes[_TOTALS_WATERMARK_KEY] = through.isoformat()


def catch_up_brand_totals(warehouse: Warehouse, star: Star) -> None:
    """Apply each fact table load after the watermark to the daily brand totals, oldest first."""
    pending_facts = star.facts.filter(
        ~is_loaded_as_of(_get_totals_watermark(warehouse.latest().notes))
    )
    for loaded_at in sorted(
        row[0] for row in pending_facts.select("loaded_at").distinct().collect()
    ):
        update_brand_totals(warehouse, star, loaded_at)


def _get_totals_watermark(notes: dict) -> datetime:
    return datetime.fromisoformat(
        notes.get(_TOTALS_WATERMARK_KEY, datetime.min.isoformat())
    )


def _daily_totals(star: Star, facts: DataFrame) -> DataFrame:
    events = prune_by_range(
        star.members(EVENT).filter(all_not_null("event_time")), facts, EVENT.id_column
    )
    return (
        skew_join(
            facts,
            prune_by_bloom_filter(events, facts, [EVENT.id_column]),
            [EVENT.id_column],
        )
        .groupBy(date_of("event_time").alias("event_date"), "brand_id")
        .agg(
            count("*").alias("facts"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            total(when(is_event_type(PURCHASE), col("price"))).alias("revenue"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy("event_date", "brand_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("facts", "purchases", "revenue")),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
