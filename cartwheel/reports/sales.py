"""Sales and activity reports. Facts are pre-aggregated by id before joining to the user or brand dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    hour,
    lag,
    lit,
    try_divide,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null, price_cents, total
from cartwheel.functions.times import day_of_week, month_start
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import (
    with_running_aggregates_by_range,
    top_n_per_group,
)
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import CART, PURCHASE, REMOVAL, VIEW
from cartwheel.star import Star

# A product gets the first class whose threshold exceeds the percentage of total revenue from higher-ranked products.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def calendar_rollup(star: Star) -> DataFrame:
    """Report purchases, revenue and distinct buyers by day, month and year, with a grand total."""
    date_columns = ("year", "month", "day")
    sessions_df = (
        star.event_facts(events=is_event_type(PURCHASE) & all_not_null(*date_columns))
        .groupBy(*date_columns, "user_sk")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .join(star.user_ids(), "user_sk", "left")
    )
    # A rollup of empty input returns no rows, so add an undated, zero-purchase row to guarantee a grand total.
    placeholder_df = sessions_df.sparkSession.sql("SELECT 0L AS purchases")
    level = get(lit(["day", "month", "year", "total"]), bit_count(grouping_id()))
    return (
        union_all([sessions_df, placeholder_df])
        .rollup(*date_columns)
        .agg(
            level.alias("level"),
            F.sum("purchases").alias("purchases"),
            total("revenue").alias("revenue"),
            count_distinct("user_id").alias("buyers"),
        )
        .select("level", *date_columns, "purchases", "revenue", "buyers")
        .filter("level = 'total' OR year IS NOT NULL")
    )


def brand_shares(star: Star) -> DataFrame:
    """Report each brand's monthly revenue, market share and month-over-month growth."""
    monthly_df = (
        star.purchases("price > 0")
        .groupBy(month_start("event_time").alias("month_start"), "brand_id")
        .agg(F.sum("price").alias("revenue"))
        .join(star.brands(), "brand_id")
        .groupBy("month_start", "brand")
        .agg(F.sum("revenue").alias("revenue"))
    )
    brand_window = Window.partitionBy("brand").orderBy("month_start")
    has_previous_month = lag("month_start").over(brand_window) == add_months(
        "month_start", -1
    )
    return monthly_df.withColumns(
        {
            "share": col("revenue")
            / F.sum("revenue").over(Window.partitionBy("month_start")),
            "previous_revenue": when(
                has_previous_month, lag("revenue").over(brand_window)
            ),
        }
    ).withColumn("growth_factor", col("revenue") / col("previous_revenue"))


def best_sellers(star: Star, places: int = 5) -> DataFrame:
    """Return the top `places` products by units sold for each category and month."""
    sales_df = (
        star.purchases(all_not_null("product_id", "category_id"))
        .groupBy(
            month_start("event_time").alias("month_start"), "category_id", "product_id"
        )
        .agg(F.count("*").alias("units"), total("price").alias("revenue"))
    )
    ranked_df = top_n_per_group(
        sales_df, ["month_start", "category_id"], [desc("units"), "product_id"], places
    )
    return ranked_df.select(
        "month_start", "category_id", "place", "product_id", "units", "revenue"
    )


def weekday_hour_grid(star: Star) -> DataFrame:
    """Count facts by event type for each of the 168 hours of the week."""
    event_types = {
        "views": VIEW,
        "carts": CART,
        "removals": REMOVAL,
        "purchases": PURCHASE,
    }
    group_keys = ("day_of_week", "hour_of_day")
    facts_df = star.timed_facts().select(
        day_of_week("event_time").alias("day_of_week"),
        hour("event_time").alias("hour_of_day"),
        "event_type",
        lit(True).alias("is_fact"),
    )
    hour_spine_df = facts_df.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS day_of_week", "int(pmod(id, 24)) AS hour_of_day"
    )
    counts = {
        name: count_if(is_event_type(event_type))
        for name, event_type in event_types.items()
    }
    counts["others"] = F.count("is_fact") - count_if(
        is_event_type(*event_types.values())
    )
    return (
        union_all([facts_df, hour_spine_df])
        .groupBy(*group_keys)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )


def conversion(star: Star) -> DataFrame:
    """Count sessions at each funnel step (view, cart, purchase) by category, by brand, by both and overall."""
    funnel_steps = {"viewing": VIEW, "carting": CART, "buying": PURCHASE}
    facts_df = star.event_facts(
        events=is_event_type(*funnel_steps.values()), facts=all_not_null("category_id")
    )
    sessions_df = (
        skew_join(facts_df, star.brands(), ["brand_id"], skew_of=star.facts)
        .groupingSets(
            [
                ["user_sk", "category_id", "brand"],
                ["user_sk", "category_id"],
                ["user_sk", "brand"],
                ["user_sk"],
            ],
            *("user_sk", "category_id", "brand"),
        )
        .agg(
            *(
                bool_or(is_event_type(event_type)).alias(name)
                for name, event_type in funnel_steps.items()
            )
        )
    )
    # Add a placeholder session with no activity to guarantee a grand total row when there are no facts.
    placeholder_df = sessions_df.sparkSession.sql("SELECT false AS viewing")
    level = (
        when(all_not_null("category_id", "brand"), "category_brand")
        .when(all_not_null("category_id"), "category")
        .when(all_not_null("brand"), "brand")
        .otherwise("total")
    )
    return (
        union_all([sessions_df, placeholder_df])
        .groupBy("category_id", "brand")
        .agg(*(count_if(name).alias(name) for name in funnel_steps))
        .select(
            level.alias("level"),
            "*",
            try_divide("buying", "viewing").alias("conversion"),
        )
    )


def abc_classes(star: Star) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share, avoiding a single-partition sort."""
    products_df = (
        star.event_facts(
            events=is_event_type(PURCHASE),
            facts=all_not_null("product_id") & (col("price") > 0),
        )
        .groupBy("product_id")
        .agg(F.sum(price_cents()).alias("revenue_cents"))
        .filter("revenue_cents > 0")
    )
    revenue = col("revenue_cents")
    ranked_df = with_running_aggregates_by_range(
        products_df,
        keys=[],
        order=[revenue.desc(), "product_id"],
        sums={"place": lit(1), "cumulative": revenue},
        totals={"overall": revenue},
    )
    preceding_revenue = (col("cumulative") - revenue).cast("decimal(20,0)")
    total_revenue = col("overall").cast("decimal(20,0)")
    classes = (
        when(preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in _ABC_THRESHOLDS.items()
    )
    return ranked_df.select(
        "product_id",
        "revenue_cents",
        "place",
        (col("cumulative") / col("overall")).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )
