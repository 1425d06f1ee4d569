"""Approximate distinct user counts, price quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import date_of, month_start, week_start
from cartwheel.operators.combine import union_all
from cartwheel.operators.skew import find_heavy_hitters
from cartwheel.plans.summaries import upsert
from cartwheel.sources.warehouse import Warehouse

REACH_SKETCHES = "brand_reach_sketches"

# 2^14 registers: at most about 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_KEY_COLUMNS = ("user_id", "user_session", "product_id", "category_id", "brand")


def update_reach_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert one HyperLogLog sketch of user ids per brand and day. Reprocessing events is idempotent.

    Sketches are partitioned by month, and only the months present in `events` are rewritten.
    """

    def merge_sketches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("brand", "day")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    daily_sketches_df = (
        events.filter(all_not_null("brand", "user_id", "event_time"))
        .groupBy("brand", date_of("event_time").alias("day"))
        .agg(hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"))
    )
    with warehouse.change("sketch reach") as transaction:
        transaction.create(REACH_SKETCHES, "brand string, day date, sketch binary")
        upsert(
            transaction,
            REACH_SKETCHES,
            daily_sketches_df,
            month_start("day"),
            merge_sketches,
        )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate each brand's weekly and all-time distinct users using only the daily sketches."""
    return (
        sketches_df.withColumn("week_start", week_start("day"))
        .groupingSets([["brand", "week_start"], ["brand"]], "brand", "week_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
        .selectExpr(
            "brand",
            "IF(week_start IS NULL, 'all', 'week') AS level",
            "week_start",
            "users",
        )
    )


def price_quantiles(
    facts_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate price quantiles per category and overall. The overall rows have a null `category_id`."""
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        facts_df.filter(all_not_null("category_id", "price"))
        .rollup("category_id")
        .agg(
            count("*").alias("facts"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("price"),
        )
        .select("category_id", "facts", inline(arrays_zip("percent", "price")))
        .select("category_id", "percent", "facts", "price")
    )


def find_frequent_keys(
    events: DataFrame, min_share: float = 0.01, columns: Sequence[str] = _KEY_COLUMNS
) -> DataFrame:
    """Find heavy hitters: every key value in at least `min_share` of rows, and none in less than half that share."""
    return union_all(
        find_heavy_hitters(events, col(name), min_share * 0.75).select(
            lit(name).alias("column_name"),
            col("value").cast("string").alias("key_value"),
            "estimated_rows",
        )
        for name in columns
    )
