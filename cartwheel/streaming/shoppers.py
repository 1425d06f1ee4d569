"""User-level streaming tables: visits, open carts and cart-to-purchase conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.behaviour.visits import (
    MAX_INACTIVITY_GAP,
    build_activity_spans,
    merge_spans,
    get_affected_spans,
)
from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import (
    time_bucket,
    interval_literal,
    week_start,
    seconds_between,
)
from cartwheel.operators.combine import union_all
from cartwheel.operators.merge import prune_by_bloom_filter, prune_by_range
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import CART, PURCHASE, REMOVAL
from cartwheel.sources.warehouse import Transaction, Warehouse
from cartwheel.streaming.batches import create_foreach_batch_writer

VISITS = "visits"
_VISIT_SCHEMA = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, purchases bigint"

OPEN_CARTS = "open_carts"
_CART_SCHEMA = (
    "user_id bigint, product_id bigint, carted_at timestamp_ntz, price double"
)

CART_PURCHASES = "cart_purchases"
_CART_PURCHASE_SCHEMA = "user_id bigint, product_id bigint, carted_at timestamp_ntz, purchased_at timestamp_ntz, wait_seconds bigint"
_CART_STEPS = "cart_steps"
_CART_STEP_SCHEMA = (
    "user_id bigint, product_id bigint, event_time timestamp_ntz, event_type string"
)

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def user_visits(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Sessionize each user's events into visits. A late event can extend an existing visit or merge two visits.

    Visits are partitioned by the week in which they end. Each micro-batch merges only the visits of the users it
    contains and rewrites only the affected partitions.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        spans = txn.stage(build_activity_spans(batch).drop("slot"))
        lower_bound = spans.agg(
            (F.min("visit_start") - interval_literal(MAX_INACTIVITY_GAP)).alias(
                "earliest"
            )
        )
        first_week = lower_bound.select(week_start("earliest").cast("string")).first()[
            0
        ]
        if not first_week:
            return
        in_range = txn.table(
            VISITS, [week for week in txn.parts(VISITS) if week >= first_week]
        )
        users = spans.select("user_id").distinct()
        candidate_visits = prune_by_bloom_filter(in_range, spans, ["user_id"]).join(
            users, "user_id", "left_semi"
        )
        affected_spans = txn.stage(get_affected_spans(candidate_visits, spans))
        week = week_start("visit_end")
        affected_weeks = [
            row[0]
            for row in affected_spans.select(week.cast("string")).distinct().collect()
        ]
        outdated = affected_spans.filter("is_new IS NULL")
        unchanged = txn.table(VISITS, affected_weeks).join(
            outdated, ["user_id", "visit_start"], "left_anti"
        )
        txn.replace_parts(
            VISITS,
            affected_weeks,
            unchanged.unionByName(merge_spans(affected_spans)),
            by=week,
        )

    events = landed.select("user_id", "event_time", "event_type")
    return create_foreach_batch_writer(
        events, warehouse, VISITS, _VISIT_SCHEMA, merge_batch
    )


def open_carts(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the current contents of each user's cart, handling out-of-order events.

    The state store holds the latest event per user and product. On a timestamp tie, a removal or purchase takes
    precedence over a cart event. The table is partitioned by week, and only affected partitions are rewritten.
    """
    cart_state = struct(
        col("event_time").alias("carted_at"),
        (~is_event_type(CART)).alias("is_out"),
        "price",
    )
    latest_states = (
        landed.filter(
            is_event_type(CART, REMOVAL, PURCHASE)
            & all_not_null(*_USER_PRODUCT_KEYS, "event_time")
        )
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.max(cart_state).alias("step"))
        .select(*_USER_PRODUCT_KEYS, "step.*")
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        updates = txn.stage(batch)
        week = week_start("carted_at")
        open_items = updates.filter("NOT is_out").drop("is_out")
        existing = prune_by_bloom_filter(
            txn.table(OPEN_CARTS), updates, _USER_PRODUCT_KEYS
        )
        outdated = existing.join(updates, _USER_PRODUCT_KEYS, "left_semi")
        affected_weeks = [
            row[0]
            for row in union_all([open_items, outdated])
            .select(week.cast("string"))
            .distinct()
            .collect()
        ]
        unchanged = txn.table(OPEN_CARTS, affected_weeks).join(
            updates, _USER_PRODUCT_KEYS, "left_anti"
        )
        txn.replace_parts(
            OPEN_CARTS, affected_weeks, unchanged.unionByName(open_items), by=week
        )

    return create_foreach_batch_writer(
        latest_states, warehouse, OPEN_CARTS, _CART_SCHEMA, merge_batch
    )


def cart_purchases(
    landed: DataFrame, warehouse: Warehouse, minutes: int = 60
) -> DataStreamWriter:
    """Join cart events to the same user's purchases of that product within `minutes`, and append each new match.

    Either side may arrive weeks after the other, so past events are stored in a table. Each micro-batch reads only the
    time range it can match, and events are joined only within the same or adjacent time buckets.
    """
    conversion_window = timedelta(minutes=minutes)

    def append_conversions(txn: Transaction, batch: DataFrame) -> None:
        txn.create(_CART_STEPS, _CART_STEP_SCHEMA)
        incoming = txn.stage(batch.distinct())
        in_range = prune_by_range(
            txn.table(_CART_STEPS), incoming, "event_time", margin=conversion_window
        )
        existing = prune_by_bloom_filter(in_range, incoming, _USER_PRODUCT_KEYS)
        inserted = txn.append(
            _CART_STEPS, incoming.join(existing, incoming.columns, "left_anti")
        )
        conversions = [
            _join_carts_to_purchases(
                inserted, union_all([existing, inserted]), minutes
            ),
            _join_carts_to_purchases(existing, inserted, minutes),
        ]
        txn.append(CART_PURCHASES, union_all(conversions))

    events = landed.filter(
        is_event_type(CART, PURCHASE) & all_not_null(*_USER_PRODUCT_KEYS, "event_time")
    )
    events = events.select(*_USER_PRODUCT_KEYS, "event_time", "event_type")
    return create_foreach_batch_writer(
        events, warehouse, CART_PURCHASES, _CART_PURCHASE_SCHEMA, append_conversions
    )


def _join_carts_to_purchases(
    cart_side: DataFrame, purchase_side: DataFrame, minutes: int
) -> DataFrame:
    bucket = time_bucket("event_time", minutes)
    carts = cart_side.filter(is_event_type(CART)).select(
        *_USER_PRODUCT_KEYS, col("event_time").alias("carted_at"), bucket.alias("slot")
    )
    purchases = purchase_side.filter(is_event_type(PURCHASE)).select(
        *_USER_PRODUCT_KEYS,
        col("event_time").alias("purchased_at"),
        explode(array(bucket, bucket - 1)).alias("slot"),
    )
    window_end = col("carted_at") + interval_literal(timedelta(minutes=minutes))
    return (
        skew_join(carts, purchases, [*_USER_PRODUCT_KEYS, "slot"])
        .filter(col("purchased_at").between(col("carted_at"), window_end))
        .withColumn("wait_seconds", seconds_between("carted_at", "purchased_at"))
        .drop("slot")
    )
