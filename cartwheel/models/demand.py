"""Demand forecasting and price elasticity per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    inline,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import date_of, week_start
from cartwheel.models.learning import cutoff_date
from cartwheel.schemas import PURCHASE
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star

# Pseudo-count of purchases added to each weekday, which smooths the weekly seasonality towards uniform.
_SMOOTHING_PURCHASES = 50
_NEGLIGIBLE_SLOPE = 1e-9


def forecast(
    star: Star,
    horizon_days: int = 14,
    held_out_days: int = 14,
    half_life_days: float = 28,
) -> DataFrame:
    """Return forecast and actual daily purchases per category, training on all but the last `held_out_days`.

    The forecast is the category's exponentially weighted daily mean times a shop-wide weekday factor. Most
    categories have too few sales to estimate their own weekly seasonality.
    """
    purchases = star.purchases(all_not_null("category_id"))
    daily_counts = materialize(
        purchases.groupBy("category_id", date_of("event_time").alias("day")).count()
    )
    cutoff = cutoff_date(daily_counts, "day", held_out_days)
    decay = 0.5 ** (1 / half_life_days)
    age_days = date_diff(lit(cutoff), "day")
    history = daily_counts.filter(age_days >= 0).withColumn(
        "weighted", col("count") * F.pow(lit(decay), age_days)
    )

    shares = _weekday_shares(history, cutoff, decay)
    dates = [cutoff + timedelta(days=offset) for offset in range(1, horizon_days + 1)]
    date_shares = (
        struct(lit(day).alias("day"), lit(shares[day.weekday()]).alias("share"))
        for day in dates
    )
    return (
        history.groupBy("category_id")
        .agg(F.sum("weighted").alias("weighted"))
        .select("*", inline(array(*date_shares)))
        .join(daily_counts, ["category_id", "day"], "left")
        .fillna({"count": 0})
        .selectExpr(
            "category_id",
            "day AS forecast_date",
            "count AS actual",
            "weighted * share AS forecast",
        )
    )


def _weekday_shares(history: DataFrame, cutoff: date, decay: float) -> list[float]:
    """Return one day's expected share of a category's weighted purchase total, for each weekday from Monday."""
    weekday_stats = (
        history.groupBy(F.weekday("day")).agg(F.sum("weighted"), F.min("day")).collect()
    )
    purchases = {weekday: weighted for weekday, weighted, _ in weekday_stats}
    first_day = min((min_day for _, _, min_day in weekday_stats), default=cutoff)

    weights = [0.0] * 7
    for age_days in range((cutoff - first_day).days + 1):
        weights[(cutoff - timedelta(days=age_days)).weekday()] += decay**age_days
    daily_mean = sum(purchases.values()) / sum(weights)
    return [
        (purchases.get(weekday, 0.0) + _SMOOTHING_PURCHASES)
        / (daily_mean * weight + _SMOOTHING_PURCHASES)
        / sum(weights)
        for weekday, weight in enumerate(weights)
    ]


def elasticities(star: Star) -> DataFrame:
    """Regress log weekly purchases on log lowest price per category, with product fixed effects.

    The slope depends only on each product's variance and covariance, so the fit takes three aggregations.
    """
    x, y = log("lowest_price"), log1p("purchases")
    product_stats = (
        star.timed_facts(all_not_null("category_id", "product_id") & (col("price") > 0))
        .groupBy("category_id", "product_id", week_start("event_time"))
        .agg(
            F.min("price").alias("lowest_price"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
        .groupBy("category_id", "product_id")
        .agg(
            count("*").alias("weeks"),
            regr_sxy(y, x).alias("sxy"),
            regr_sxx(y, x).alias("sxx"),
            (F.min("lowest_price") < F.max("lowest_price")).alias("price_varies"),
        )
        .filter("price_varies")
    )
    slope = try_divide(F.sum("sxy"), F.sum("sxx"))
    return product_stats.groupBy("category_id").agg(
        count("*").alias("products"),
        F.sum("weeks").alias("observations"),
        when(F.abs(slope) >= _NEGLIGIBLE_SLOPE, slope)
        .otherwise(0.0)
        .alias("elasticity"),
    )
