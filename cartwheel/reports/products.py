"""Product reports: price history, category history and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import time_bucket
from cartwheel.operators.ordered import (
    with_running_aggregates_by_range,
    with_next,
    with_previous,
)
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star


def price_history(star: Star) -> DataFrame:
    """Return each product's positive prices as contiguous validity intervals."""
    return _attribute_history(
        star.timed_facts(all_not_null("product_id") & (col("price") > 0)), "price"
    )


def category_history(star: Star) -> DataFrame:
    """Return each product's categories as contiguous validity intervals (an SCD Type 2 product dimension)."""
    return _attribute_history(
        star.timed_facts(all_not_null("product_id", "category_id")), "category_id"
    )


def _attribute_history(facts_df: DataFrame, attribute: str) -> DataFrame:
    """Build a validity interval for each change in a product's attribute. Timestamp ties use the maximum value."""
    keys = ["product_id"]
    order = ["valid_from"]
    bucket = time_bucket("valid_from")
    previous_column = f"previous_{attribute}"
    grouped = facts_df.groupBy("product_id", col("event_time").alias("valid_from"))
    lagged_df = with_previous(
        grouped.agg(F.max(attribute).alias(attribute)),
        keys,
        order,
        bucket,
        attribute,
        previous_column,
    )
    changes_df = lagged_df.filter(~col(attribute).eqNullSafe(col(previous_column)))
    intervals_df = with_next(changes_df, keys, order, bucket, "valid_from", "valid_to")
    return intervals_df.select(
        "product_id", "valid_from", "valid_to", attribute, previous_column
    )


def price_outliers(star: Star, factor: float = 4.0) -> DataFrame:
    """Find prices that are non-positive or more than `factor` times above or below the product's exact lower median."""
    price = col("price")
    fact_count = col("facts")
    median = col("median_price")
    prices_df = star.facts.filter(all_not_null("product_id", "price")).groupBy(
        "product_id", "price"
    )
    prices_df = materialize(prices_df.agg(count("*").alias("facts")))
    cumulative_df = with_running_aggregates_by_range(
        prices_df.filter(price > 0),
        ["product_id"],
        ["price"],
        sums={"up_to": fact_count},
        totals={"positive": fact_count},
    )
    medians_df = (
        cumulative_df.filter("up_to * 2 >= positive")
        .groupBy("product_id")
        .agg(F.min("price").alias("median_price"))
    )
    reason = when(price <= 0, "not_positive")
    reason = reason.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        skew_join(prices_df, medians_df, ["product_id"], "left")
        .select("product_id", "price", "median_price", reason.alias("reason"), "facts")
        .filter(all_not_null("reason"))
    )
