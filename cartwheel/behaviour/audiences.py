"""Product similarity based on audience overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col

from cartwheel.functions.events import all_not_null
from cartwheel.operators.overlap import overlapping_pairs
from cartwheel.sources.scratch import materialize


def similar_products(
    events: DataFrame, min_percent: int = 50, min_audience: int = 5
) -> DataFrame:
    """Find all product pairs whose audiences have a Jaccard similarity of at least `min_percent` percent.

    The search is exact. MinHash would perform worse here, because a guest account that appears in nearly every
    audience sends most low-traffic products to the same hash bucket.
    """
    user_products = events.filter(all_not_null("user_id", "product_id")).selectExpr(
        "user_id AS group", "product_id AS item"
    )

    def min_overlap(users_a: Column, users_b: Column) -> Column:
        """Return the minimum number of shared users: Jaccard >= t iff overlap >= (|A| + |B|) * t / (1 + t)."""
        return ceil((users_a + users_b) * min_percent / (100 + min_percent))

    pairs = overlapping_pairs(
        materialize(user_products.distinct()), min_overlap, min_groups=min_audience
    )
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_users"),
        (col("shared") / union_size).alias("jaccard"),
    )
