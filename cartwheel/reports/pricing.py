"""Pricing reports: month-over-month revenue bridge and markdown uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    median,
    try_divide,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null, price_cents
from cartwheel.functions.times import date_of, month_start
from cartwheel.schemas import PURCHASE, VIEW
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star

_PRODUCT_KEY = ("category_id", "product_id")


def _is_priced() -> Column:
    return all_not_null(*_PRODUCT_KEY) & (col("price") > 0)


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four effects that sum to it exactly.

    For products sold in both months, `volume_cents` is the change in units at the previous mean price and
    `price_cents` is the remainder. `gained_cents` covers products sold only in the current month, and `lost_cents`
    (zero or negative) covers those sold only in the previous month. The first month has no baseline and is excluded.
    """
    sales_df = materialize(
        star.purchases(_is_priced())
        .groupBy(month_start("event_time").alias("month_start"), *_PRODUCT_KEY)
        .agg(F.count("*").alias("units"), F.sum(price_cents()).alias("cents"))
    )
    previous_month_df = sales_df.selectExpr(
        "add_months(month_start, 1) AS month_start",
        *_PRODUCT_KEY,
        "units AS old_units",
        "cents AS old_cents",
    )
    first_month, last_month = (
        sales_df.agg(agg_func("month_start")).scalar() for agg_func in (F.min, F.max)
    )

    cents = col("cents")
    old_cents = col("old_cents")
    cents_at_old_price = expr(
        "(CAST(units AS decimal(18, 0)) * old_cents) div old_units"
    )
    metrics = {
        "previous_cents": old_cents,
        "volume_cents": cents_at_old_price - old_cents,
        "price_cents": cents - cents_at_old_price,
        "gained_cents": when(old_cents.isNull(), cents),
        "lost_cents": when(cents.isNull(), -old_cents),
        "revenue_cents": cents,
    }
    return (
        sales_df.join(previous_month_df, ["month_start", *_PRODUCT_KEY], "full")
        .filter((col("month_start") > first_month) & (col("month_start") <= last_month))
        .groupBy("month_start", "category_id")
        .agg(
            *(
                coalesce(F.sum(metric), lit(0)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def markdown_uplift(star: Star, min_percent: int = 5) -> DataFrame:
    """Compute each category's ratio of view-to-purchase conversion on markdown days to that on regular days.

    A product is marked down on a day if its lowest price is at least `min_percent` percent below the median of its
    daily lows. `uplift` is the Mantel-Haenszel rate ratio, stratified by product to control for which products get
    marked down. Products without views on both markdown and regular days are excluded.
    """
    daily_df = (
        star.event_facts(
            events=all_not_null("event_time") & is_event_type(VIEW, PURCHASE),
            facts=_is_priced(),
        )
        .groupBy(*_PRODUCT_KEY, date_of("event_time"))
        .agg(
            F.min(price_cents()).alias("cents"),
            count_if(is_event_type(VIEW)).alias("views"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
        # Each window partition holds only one row per day.
        .withColumn(
            "regular_cents", median("cents").over(Window.partitionBy(*_PRODUCT_KEY))
        )
    )
    is_marked_down = col("cents") * 100 <= col("regular_cents") * (100 - min_percent)
    counts = {
        f"{state}_{measure}": F.sum(when(condition, col(measure)).otherwise(0))
        for state, condition in (
            ("markdown", is_marked_down),
            ("regular", ~is_marked_down),
        )
        for measure in ("views", "purchases")
    }
    uplift = try_divide(
        expr(
            "sum(markdown_purchases * (regular_views / (markdown_views + regular_views)))"
        ),
        expr(
            "sum(regular_purchases * (markdown_views / (markdown_views + regular_views)))"
        ),
    )
    return (
        daily_df.groupBy(*_PRODUCT_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter("markdown_views > 0 AND regular_views > 0")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("products"),
            *(F.sum(name).alias(name) for name in counts),
            uplift.alias("uplift"),
        )
    )
