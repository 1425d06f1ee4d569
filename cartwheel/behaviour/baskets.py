"""Market basket analysis: pairwise association rules with confidence and lift, and frequent itemsets of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.operators.combine import union_all
from cartwheel.operators.overlap import overlapping_pairs
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import PURCHASE, SESSION_KEY, USER
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star


def order_lines(events: DataFrame, buyer: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return one row per order (`group`) and distinct product (`item`).

    An order consists of all purchases with the same buyer and timestamp.
    """
    order_key = (*buyer, "event_time")
    purchases = events.filter(
        is_event_type(PURCHASE) & all_not_null(*order_key, "product_id")
    )
    return materialize(
        purchases.select(
            struct(*order_key).alias("group"), col("product_id").alias("item")
        ).distinct()
    )


def stored_order_lines(star: Star) -> DataFrame:
    """Return `order_lines` for the purchases in a star schema, identifying buyers by the user surrogate key."""
    return order_lines(star.purchases(), buyer=[USER.id_column])


def _find_frequent_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    return overlapping_pairs(
        lines, need=lambda *_: lit(min_orders), min_groups=min_orders
    )


def pair_rules(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with lift and confidence in both directions."""
    total_orders = lines.agg(count_distinct("group")).scalar()
    confidence_a_to_b = col("shared") / col("groups_a")
    return _find_frequent_pairs(lines, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("together"),
        confidence_a_to_b.alias("confidence_a_to_b"),
        (col("shared") / col("groups_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * total_orders / col("groups_b")).alias("lift"),
    )


def frequent_sets(
    lines: DataFrame, min_orders: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet both the `min_orders` and `min_support` thresholds.

    Each iteration extends an itemset by one product, which must form a frequent pair with every existing member.
    The support threshold allows at most (mean order size / min_support) such products regardless of data volume,
    which bounds the size of every array here.
    """
    total_orders = lines.select("group").distinct().count()
    threshold = max(min_orders, math.ceil(total_orders * min_support))
    pairs = materialize(_find_frequent_pairs(lines, threshold))
    partners = pairs.groupBy(col("item_a").alias("item")).agg(
        collect_list("item_b").alias("partners")
    )

    paired_items = pairs.select(
        explode(array("item_a", "item_b")).alias("item")
    ).distinct()
    baskets = (
        skew_join(lines, paired_items, ["item"], "left_semi")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("options"))
        .filter("size(options) > 2")
        .selectExpr(
            "cast(array() AS array<bigint>) AS product_ids",
            "options",
            "1L AS order_count",
        )
    )
    results = [
        pairs.selectExpr(
            "array(item_a, item_b) AS product_ids", "shared AS order_count"
        )
    ]
    singletons = materialize(_extend_itemsets(materialize(baskets), partners))
    prefixes = _extend_itemsets(singletons, partners)
    while not (
        candidates := materialize(_extend_itemsets(prefixes, partners))
    ).isEmpty():
        support_counts = candidates.groupBy("product_ids").agg(
            F.sum("order_count").alias("order_count")
        )
        frequent = support_counts.filter(col("order_count") >= threshold)
        results.append(frequent)
        prefixes = skew_join(
            candidates.filter("size(options) > 0"),
            frequent.select("product_ids"),
            ["product_ids"],
            "left_semi",
        )

    return union_all(results).select(
        "product_ids",
        size("product_ids").alias("set_size"),
        "order_count",
        try_divide("order_count", lit(total_orders)).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend each itemset by each of its `options`, then prune `options` to the added product's frequent partners."""
    exploded = skew_join(
        itemsets.withColumn("item", explode("options")), partners, ["item"], "left"
    )
    return exploded.groupBy(
        concat("product_ids", array("item")).alias("product_ids"),
        array_intersect("options", "partners").alias("options"),
    ).agg(F.sum("order_count").alias("order_count"))
