"""Per-user visits and peak event rates. Visits use time gaps, as session tokens can be null, shared or never expire."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import (
    MICROSECOND,
    epoch_micros,
    time_bucket,
    interval_literal,
)
from cartwheel.operators.combine import union_all
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import EVENT_COLUMNS, PURCHASE

# A visit ends after more than this many minutes of inactivity.
_INACTIVITY_GAP_MINUTES = 30
MAX_INACTIVITY_GAP = timedelta(minutes=_INACTIVITY_GAP_MINUTES)


def _event_time_bucket() -> Column:
    return time_bucket("event_time", _INACTIVITY_GAP_MINUTES).alias("slot")


def build_activity_spans(events: DataFrame) -> DataFrame:
    """Aggregate events into one span per user and 30-minute bucket, with the columns of a visit.

    A span cannot contain a visit boundary, and each user has at most 48 spans per day. This makes it safe to
    partition a window by user, even for hot keys.
    """
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", _event_time_bucket())
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )


def _with_visit_no(spans: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("visit_start") <= previous_end + interval_literal(
        MAX_INACTIVITY_GAP
    )
    flagged_spans = spans.withColumn("opens_visit", ~is_same_visit.eqNullSafe(True))
    return flagged_spans.withColumn(
        "visit_no", count_if("opens_visit").over(user_window)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's spans into visits. The input may contain overlapping spans and previously merged visits."""
    return (
        _with_visit_no(spans)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit_no")
    )


def get_affected_spans(visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the new `spans`, flagged with `is_new`, and the existing `visits` that they would merge with."""
    numbered_spans = _with_visit_no(
        union_all([visits, spans.withColumn("is_new", lit(True))])
    )
    is_touched = bool_or("is_new").over(Window.partitionBy("user_id", "visit_no"))
    return (
        numbered_spans.withColumn("is_touched", is_touched)
        .filter("is_touched")
        .select(*visits.columns, "is_new")
    )


def number_visits(events: DataFrame) -> DataFrame:
    """Add the user's visit number and visit start to each row. Both are null if the user or timestamp is null."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    visit_start = (
        F.max(when(col("opens_visit"), col("visit_start")))
        .over(user_window)
        .alias("visit_start")
    )
    visit_lookup = _with_visit_no(build_activity_spans(events)).select(
        "user_id", "slot", "visit_no", visit_start
    )
    return skew_join(
        events.select("*", _event_time_bucket()),
        visit_lookup,
        ["user_id", "slot"],
        "left",
    ).drop("slot")


def peak_rates(events: DataFrame) -> DataFrame:
    """Compute each user's peak distinct event count over sliding one-minute and one-hour windows.

    A window spans at most two consecutive clock hours. Each timestamp is therefore replicated to its own hourly
    bucket and the previous one, so a window partition never holds more than two hours of a user's events.
    """
    hour_bucket = time_bucket("event_time")
    event_counts = (
        events.filter(all_not_null("user_id", "event_time"))
        .select(*EVENT_COLUMNS)
        .distinct()
        .groupBy("user_id", "event_time")
        .count()
        .withColumn("micros", epoch_micros("event_time"))
        .withColumn("start_hour", explode(array(hour_bucket, hour_bucket - 1)))
    )
    user_hour_window = Window.partitionBy("user_id", "start_hour").orderBy("micros")

    def count_events_within(duration: timedelta) -> Column:
        # Subtracting two cumulative sums takes linear time, whereas a sliding frame is recomputed for each row.
        total_at_end, total_at_start = (
            F.sum("count").over(
                user_hour_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (duration // MICROSECOND - 1, Window.currentRow)
        )
        return total_at_end - total_at_start + col("count")

    sliding_counts = {
        "in_minute": count_events_within(timedelta(minutes=1)),
        "in_hour": count_events_within(timedelta(hours=1)),
    }
    return (
        event_counts.withColumns(sliding_counts)
        .filter(col("start_hour") == hour_bucket)
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("events"),
            F.max("in_minute").alias("peak_minute"),
            F.max("in_hour").alias("peak_hour"),
            max_by("event_time", struct("in_minute", -col("micros"))).alias(
                "peak_minute_start"
            ),
        )
    )
