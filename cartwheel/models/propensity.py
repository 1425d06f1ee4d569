"""Purchase propensity and lapse (churn) models. Both score a period later than their training period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_diff, lit, log1p, when

from cartwheel.behaviour.sessions import filter_session_events
from cartwheel.functions.events import is_event_type
from cartwheel.functions.times import date_of, interval_literal, seconds_between
from cartwheel.models.learning import cutoff_date, predict_probability
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import CART, PURCHASE, REMOVAL, SESSION_KEY, VIEW
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star


def score_sessions(
    events: DataFrame,
    opening: timedelta = timedelta(minutes=2),
    held_out_days: int = 14,
) -> DataFrame:
    """Predict the purchase probability of each session in the last `held_out_days` from its `opening` window."""
    events = filter_session_events(events)
    cutoff = lit(cutoff_date(events, "event_time", held_out_days))
    session_starts = events.groupBy(*SESSION_KEY).agg(
        F.min("event_time").alias("started_at")
    )
    is_held_out = date_of("started_at") > cutoff

    in_feature_window = col("event_time") <= col("started_at") + interval_literal(
        opening
    )
    is_feature_event = in_feature_window & ~col("event_type").eqNullSafe(PURCHASE)
    event_types = {"views": VIEW, "carts": CART, "removals": REMOVAL}
    sessions = materialize(
        skew_join(events, session_starts, SESSION_KEY)
        .filter(is_held_out | (date_of("event_time") <= cutoff))
        .groupBy(*SESSION_KEY, "started_at")
        .agg(
            (count_if(is_event_type(PURCHASE)) > 0).alias("purchased"),
            *(
                count_if(is_feature_event & is_event_type(event_type)).alias(name)
                for name, event_type in event_types.items()
            ),
            F.max(
                when(
                    is_feature_event, seconds_between("started_at", "event_time")
                ).otherwise(0)
            ).alias("active_seconds"),
        )
    )
    features = [
        *(log1p(name) for name in (*event_types, "active_seconds")),
        col("carts") > 0,
    ]
    scored = predict_probability(
        sessions.filter(is_held_out),
        sessions.filter(~is_held_out),
        features,
        outcome="purchased",
        rule_of_thumb=col("carts") / (col("carts") + 1),
    )
    return scored.select(*SESSION_KEY, "purchased", "score")


def score_lapse(
    star: Star, horizon_days: int = 28, held_out_days: int = 28
) -> DataFrame:
    """Predict which users will be inactive for `horizon_days`, as of `held_out_days` before the data ends.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known at the cutoff.
    """
    activity = materialize(
        star.timed_facts()
        .groupBy("user_sk", date_of("event_time").alias("day"))
        .agg(count_if(is_event_type(PURCHASE)).alias("purchases"))
        .join(star.user_ids(), "user_sk")
        .groupBy("user_id", "day")
        .agg((F.sum("purchases") > 0).alias("bought"))
    )
    cutoff = cutoff_date(activity, "day", held_out_days)
    train_df = materialize(
        _user_features_as_of(
            activity, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    features = [
        log1p(name)
        for name in (
            "idle_days",
            "known_days",
            "active_days",
            "recent_days",
            "buying_days",
        )
    ]
    scored = predict_probability(
        _user_features_as_of(activity, cutoff, horizon_days),
        train_df,
        features,
        outcome="lapsed",
        rule_of_thumb=col("idle_days") / (col("idle_days") + horizon_days),
    )
    return scored.select("user_id", "idle_days", "lapsed", "score")


def _user_features_as_of(
    activity: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Return each user's features at `as_of_date`, with a `lapsed` label for no activity in the following horizon."""
    age_days = date_diff(lit(as_of_date), "day")
    is_observed = age_days >= 0
    return (
        activity.groupBy("user_id")
        .agg(
            F.min(when(is_observed, age_days)).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            count_if(is_observed).alias("active_days"),
            count_if(is_observed & (age_days < horizon_days)).alias("recent_days"),
            count_if(is_observed & col("bought")).alias("buying_days"),
            (count_if(age_days.between(-horizon_days, -1)) == 0).alias("lapsed"),
        )
        .filter("active_days > 0")
    )
