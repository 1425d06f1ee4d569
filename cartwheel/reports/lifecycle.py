"""Customer lifecycle reports: acquisition, first purchase, brand switching and churn.

As in the other customer reports, per-user window partitions hold at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    isnull,
    lag,
    lit,
    product,
    struct,
    unix_date,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import date_of, week_start
from cartwheel.operators.skew import skew_join
from cartwheel.reports.customers import distinct_per_user
from cartwheel.schemas import PURCHASE, UNKNOWN_BRAND
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star


def growth_accounting(star: Star) -> DataFrame:
    """Split active users into new, retained and returning (reactivated) for each week with activity.

    `lost_users` counts churned users: active in the previous week but not in this one. The weekly change in active
    users always equals new + returning - lost, which separates sustained growth from growth that only offsets churn.
    """
    user_weeks_df = distinct_per_user(
        star, star.timed_facts(), week_start("event_time").alias("week_start")
    )
    previous_active_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    weekly_counts_df = (
        user_weeks_df.withColumn(
            "days_away", date_diff("week_start", previous_active_week)
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(isnull("days_away")).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
            count_if(col("days_away") > 7).alias("returning_users"),
        )
    )
    # This unpartitioned window only processes one row per week.
    previous_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    previous_active_users = coalesce(
        F.sum("active_users").over(previous_week_window), lit(0)
    )
    return weekly_counts_df.withColumn(
        "lost_users", previous_active_users - col("retained_users")
    )


def first_purchase_curve(star: Star) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of visitors who purchase within `days` of their first event.

    Recent visitors have had little time to buy (right censoring), so a naive share would be biased low. A visitor
    counts toward the risk set, `waiting`, only for as many days as they are observed.
    """
    day = date_of("event_time")
    cohorts_df = materialize(
        star.timed_facts()
        .groupBy("user_sk")
        .agg(
            F.min(day).alias("came"),
            F.min(when(is_event_type(PURCHASE), day)).alias("bought"),
            F.max(day).alias("seen"),
        )
        .join(star.user_ids(), "user_sk")
        .groupBy("user_id")
        .agg(
            F.min("came").alias("came"),
            F.min("bought").alias("bought"),
            F.max("seen").alias("seen"),
        )
        .groupBy("came", "bought")
        .agg(count("*").alias("users"), F.max("seen").alias("seen"))
    )
    censor_date = cohorts_df.agg(F.max("seen")).scalar()
    durations_df = (
        cohorts_df.withColumn(
            "days", date_diff(coalesce("bought", censor_date), "came")
        )
        .groupBy("days")
        .agg(
            F.sum("users").alias("users"),
            F.sum(when(all_not_null("bought"), col("users")).otherwise(0)).alias(
                "first_purchases"
            ),
        )
    )
    # These unpartitioned windows only process one row per distinct duration in days.
    users_at_risk = F.sum("users").over(Window.orderBy(desc("days")))
    survival_probability = product(1 - col("first_purchases") / col("waiting")).over(
        Window.orderBy("days")
    )
    return durations_df.withColumn("waiting", users_at_risk).select(
        "days",
        "waiting",
        "first_purchases",
        (1 - survival_probability).alias("share_bought"),
    )


def brand_switches(star: Star) -> DataFrame:
    """Count brand-to-brand transitions between buyers' successive purchase days in the same category.

    Each day uses the brand of the buyer's last purchase in the category, excluding 'other'. `share` is the fraction
    of all transitions out of `from_brand`, so it measures brand loyalty when `from_brand` equals `to_brand`.
    """
    known_brands_df = star.brands().filter(col("brand") != UNKNOWN_BRAND)
    daily_brands_df = (
        skew_join(
            star.purchases(all_not_null("category_id")),
            known_brands_df,
            ["brand_id"],
            skew_of=star.facts,
        )
        .groupBy("user_sk", "category_id", date_of("event_time").alias("day"))
        .agg(F.max(struct("event_time", "brand")).alias("last"))
        .join(star.user_ids(), "user_sk")
        .groupBy("user_id", "category_id", "day")
        .agg(F.max("last")["brand"].alias("to_brand"))
    )
    user_window = Window.partitionBy("user_id", "category_id").orderBy("day")
    return (
        daily_brands_df.withColumn("from_brand", lag("to_brand").over(user_window))
        .filter(all_not_null("from_brand"))
        .groupBy("from_brand", "to_brand")
        .agg(count("*").alias("choices"))
        .withColumn(
            "share",
            col("choices") / F.sum("choices").over(Window.partitionBy("from_brand")),
        )
    )
