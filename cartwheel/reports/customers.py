"""Customer reports.

Facts are aggregated to daily or weekly grain before any per-user window, so window partition size is bounded by the
date range, even for the most active user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from cartwheel.functions.events import all_not_null, price_cents
from cartwheel.functions.times import date_of, week_start
from cartwheel.operators.ordered import with_running_aggregates_by_range
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star

_SCORE_BUCKETS = 5
_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def distinct_per_user(
    star: Star, facts_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the distinct values of `columns` for each known user."""
    sessions_df = facts_df.select("user_sk", *columns).distinct()
    return sessions_df.join(star.user_ids(), "user_sk").drop("user_sk").distinct()


def rfm_scores(star: Star) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower.

    Only the distinct values of each measure are ranked. This gives the minimum value for each score, and buyers are
    then compared against those twelve thresholds.
    """
    purchases_df = skew_join(
        star.purchases(), star.user_ids(), ["user_sk"], skew_of=star.facts
    )
    buyers_df = materialize(
        purchases_df.groupBy("user_id").agg(
            F.max(unix_date(date_of("event_time"))).cast("bigint").alias("last_day"),
            count_distinct("event_time").alias("order_count"),
            F.sum(when(col("price") > 0, price_cents()).otherwise(0)).alias(
                "spend_cents"
            ),
        )
    )
    measures = {
        "last_day": "r_score",
        "order_count": "f_score",
        "spend_cents": "m_score",
    }
    histogram_df = (
        buyers_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    count = col("count")
    ranked_df = with_running_aggregates_by_range(
        histogram_df,
        ["measure"],
        ["value"],
        sums={"up_to": count},
        totals={"buyers": count},
    )
    score = expr(f"1 + ({_SCORE_BUCKETS} * (up_to - count)) div buyers")
    min_values = array(
        *(
            F.min(when(score >= bucket, col("value")))
            for bucket in range(2, _SCORE_BUCKETS + 1)
        )
    )
    summary_df = ranked_df.groupBy("measure").agg(
        array_compact(min_values).alias("steps"), F.max("value").alias("best")
    )
    stats_by_measure = {row.measure: row for row in summary_df.collect()}

    def score_measure(measure: str) -> Column:
        thresholds = stats_by_measure[measure].steps if stats_by_measure else []
        return sum(
            ((col(measure) >= threshold).cast("int") for threshold in thresholds),
            lit(1),
        )

    latest_day = stats_by_measure["last_day"].best if stats_by_measure else 0
    return buyers_df.select(
        "user_id",
        (latest_day - col("last_day")).cast("int").alias("recency_days"),
        "order_count",
        "spend_cents",
        *(score_measure(measure).alias(name) for measure, name in measures.items()),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first event."""
    user_weeks_df = distinct_per_user(
        star, star.timed_facts(), week_start("event_time").alias("week")
    )
    week_offset = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def active_users(star: Star) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for every date.

    Each active day opens an interval that ends after the window length or on the user's next active day, whichever
    comes first. A running sum of interval starts minus ends avoids a distinct count per window.
    """
    user_days_df = distinct_per_user(
        star, star.timed_facts(), date_of("event_time").alias("day")
    )
    user_days_df = user_days_df.withColumn(
        "next_day", lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    )

    def make_boundary(date: Column, ends_span: int) -> Column:
        return struct(date.alias("date"), lit(ends_span).alias("ends_span"))

    interval_ends = (
        make_boundary(least(date_add("day", span), "next_day"), span)
        for span in _ACTIVE_WINDOW_DAYS
    )
    deltas_df = (
        user_days_df.select(inline(array(make_boundary(col("day"), 0), *interval_ends)))
        .groupBy("date")
        .agg(
            count_if(col("ends_span") == 0).alias("starts"),
            *(
                count_if(col("ends_span") == span).alias(f"ends_{span}")
                for span in _ACTIVE_WINDOW_DAYS
            ),
        )
    )

    # These unpartitioned windows only process one row per date.
    date_window = Window.orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        f"users_{span}d": F.sum(col("starts") - col(f"ends_{span}")).over(date_window)
        for span in _ACTIVE_WINDOW_DAYS
    }
    date_bounds = {
        "last_date": F.max(when(col("starts") > 0, col("date"))).over(unbounded_window),
        "holds_until": date_sub(lead("date").over(date_window), 1),
    }
    return (
        deltas_df.withColumns(counts | date_bounds)
        .filter("date <= last_date")
        .select(explode(sequence("date", "holds_until")).alias("event_date"), *counts)
    )


def repeat_intervals(star: Star) -> DataFrame:
    """Report buyers, repeat buyers and the exact median number of days between purchases for each category."""
    purchases_df = star.purchases(all_not_null("category_id"))
    user_days_df = distinct_per_user(
        star, purchases_df, "category_id", date_of("event_time").alias("day")
    )
    user_window = Window.partitionBy("user_id", "category_id").orderBy("day")
    histogram_df = (
        user_days_df.withColumns(
            {
                "gap": date_diff("day", lag("day").over(user_window)),
                "nth": row_number().over(user_window),
            }
        )
        .groupBy("category_id", "gap")
        .agg(
            count_if(col("nth") == 1).alias("buyers"),
            count_if(col("nth") == 2).alias("repeat_buyers"),
            F.count("gap").alias("gaps"),
        )
    )
    category_window = Window.partitionBy("category_id")
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum("gaps").over(category_window.orderBy("gap")),
            "all_gaps": F.sum("gaps").over(category_window),
        }
    )
    lower_median = F.min(when(col("up_to") * 2 >= col("all_gaps"), col("gap")))
    upper_median = F.min(when(col("up_to") * 2 > col("all_gaps"), col("gap")))
    return cumulative_df.groupBy("category_id").agg(
        *(F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "gaps")),
        ((lower_median + upper_median) / 2).alias("median_gap_days"),
    )
