"""Session analytics: summaries, funnels, cart abandonment and purchase attribution.

Each job reduces events with partial aggregation before the shuffle, so an unbounded guest session does not cause
task skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cartwheel.functions.events import is_event_type, all_not_null, total
from cartwheel.functions.times import date_of, time_bucket, interval_literal
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import with_running_aggregates, with_next
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import CART, EVENT_COLUMNS, PURCHASE, REMOVAL, SESSION_KEY, VIEW
from cartwheel.sources.scratch import materialize

_SESSION_PRODUCT_KEY = (*SESSION_KEY, "product_id")
_USER_PRODUCT_KEY = ("user_id", "product_id")

# Sessions are sorted in time buckets of this size, which spreads the skewed guest session over 288 tasks per day.
_STEP_BUCKET_MINUTES = 5

# Attribution timeline markers. Timestamp ties sort as window start, view, window end, so both bounds are inclusive.
_OPENING, _VIEWING, _CLOSING = range(3)


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events that can be assigned to a session: those with a non-null user, session token and timestamp."""
    return events.filter(all_not_null(*SESSION_KEY, "event_time"))


def build_session_steps(
    events: DataFrame, column: str, *passthrough_cols: str
) -> DataFrame:
    """Return each session's distinct (event_time, `column`) rows, with the next value of `column` in `following`.

    Timestamp ties are ordered by ascending value. `passthrough_cols` are extra columns to keep, which must be
    constant within a session.
    """
    steps = (
        filter_session_events(events)
        .filter(all_not_null(column))
        .select(*SESSION_KEY, "event_time", column, *passthrough_cols)
    )
    bucket = time_bucket("event_time", _STEP_BUCKET_MINUTES)
    return with_next(
        steps.distinct(),
        SESSION_KEY,
        ["event_time", column],
        bucket,
        column,
        "following",
    )


def _event_time_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_time"))


def summaries(events: DataFrame) -> DataFrame:
    """Summarise each session's deduplicated events: time range, activity, products, revenue and entry product."""
    event_types = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    session_products = (
        filter_session_events(events)
        .select(*EVENT_COLUMNS)
        .distinct()
        .groupBy(*_SESSION_PRODUCT_KEY)
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            count("*").alias("events"),
            *(
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in event_types.items()
            ),
            F.sum(when(is_event_type(PURCHASE), col("price"))).alias("revenue"),
        )
    )
    entry_product = F.min(
        when(all_not_null("product_id"), struct("first_at", "product_id"))
    )
    return session_products.groupBy(*SESSION_KEY).agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("events", *event_types)),
        count("product_id").alias("products"),
        total("revenue").alias("revenue"),
        entry_product["product_id"].alias("entry_product_id"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count the (session, product) pairs that reach view, cart and purchase in order, by date of first view.

    The steps are in order if and only if the last cart event at or before the last purchase does not precede the
    first view. Only cart events therefore need a join, and views, the bulk of the events, are aggregated once.
    """
    events = filter_session_events(events).filter(all_not_null("product_id"))
    purchases = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*_SESSION_PRODUCT_KEY)
        .agg(F.max("event_time").alias("last_purchase"))
    )
    carts = skew_join(
        events.filter(is_event_type(CART)), purchases, _SESSION_PRODUCT_KEY, "left"
    )
    return (
        union_all([events.filter(is_event_type(VIEW)), carts])
        .groupBy(*_SESSION_PRODUCT_KEY)
        .agg(
            F.min(_event_time_if_type(VIEW)).alias("first_view"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
            F.max(
                when(col("event_time") <= col("last_purchase"), col("event_time"))
            ).alias("bought_cart"),
        )
        .filter(all_not_null("first_view"))
        .groupBy(date_of("first_view").alias("view_date"))
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") >= col("first_view")).alias("carted"),
            count_if(col("bought_cart") >= col("first_view")).alias("purchased"),
        )
    )


def abandoned(events: DataFrame) -> DataFrame:
    """Find sessions with products left in the cart that the user did not buy within 24 hours."""
    events = events.filter(all_not_null(*_USER_PRODUCT_KEY, "event_time"))
    last_cart = F.max(
        when(is_event_type(CART), struct(col("event_time").alias("carted_at"), "price"))
    )
    left_in_cart = (
        events.filter(all_not_null("user_session") & is_event_type(CART, REMOVAL))
        .groupBy(*_SESSION_PRODUCT_KEY)
        .agg(
            last_cart.alias("cart"),
            F.max(_event_time_if_type(REMOVAL)).alias("removed_at"),
        )
        .filter("cart.carted_at > removed_at OR removed_at IS NULL")
        .select(*_SESSION_PRODUCT_KEY, "cart.*")
        .withColumn("day", date_of("carted_at"))
    )
    # The 24-hour window spans two dates, so only the cart day's last purchase and the next day's first one matter.
    is_same_day = col("day") == date_of("event_time")
    daily_purchases = (
        events.filter(is_event_type(PURCHASE))
        .withColumn(
            "day",
            explode(array(date_of("event_time"), date_sub(date_of("event_time"), 1))),
        )
        .groupBy(*_USER_PRODUCT_KEY, "day")
        .agg(
            F.max(when(is_same_day, col("event_time"))).alias("last_that_day"),
            F.min(when(~is_same_day, col("event_time"))).alias("first_next_day"),
        )
    )
    carts = events.filter(is_event_type(CART)).withColumn("day", date_of("event_time"))
    return (
        skew_join(
            left_in_cart,
            daily_purchases,
            [*_USER_PRODUCT_KEY, "day"],
            "left",
            skew_of=carts,
        )
        .filter(
            "(last_that_day >= carted_at OR first_next_day <= carted_at + INTERVAL 24 HOURS) IS NOT TRUE"
        )
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("products"),
            total("price").alias("cart_value"),
            F.max("carted_at").alias("last_cart_at"),
        )
    )


def attribute_purchases(
    events: DataFrame, look_back: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Attribute each purchase to the user's latest view of the product within `look_back`, and count such views.

    To avoid a range join, purchases and views are unioned into one timeline per user and product. A running view
    count and the latest view are then evaluated at the start and end of each purchase's lookback window.
    """
    lookback_start = col("purchased_at") - interval_literal(look_back)
    is_view = col("mark") == _VIEWING
    is_lookback_end = col("mark") == _CLOSING
    view = struct(
        col("at").alias("viewed_at"), col("user_session").alias("view_session")
    )
    running_totals = with_running_aggregates(
        _build_lookback_timeline(events, lookback_start),
        _USER_PRODUCT_KEY,
        ["at", "mark"],
        time_bucket("at"),
        sums={"views": is_view.cast("int")},
        maxima={"view": when(is_view, view)},
    )
    return (
        running_totals.filter(~is_view)
        .groupBy(*_USER_PRODUCT_KEY, "purchased_at")
        .agg(
            F.max(when(col("view.viewed_at") >= lookback_start, col("view"))).alias(
                "view"
            ),
            F.sum(when(is_lookback_end, col("views")).otherwise(-col("views"))).alias(
                "views"
            ),
        )
        .select(*_USER_PRODUCT_KEY, "purchased_at", "view.*", "views")
    )


def _build_lookback_timeline(events: DataFrame, lookback_start: Column) -> DataFrame:
    """Return (`at`, `mark`) rows for each purchase's lookback bounds and each time its user viewed the product."""
    events = events.filter(all_not_null(*_USER_PRODUCT_KEY, "event_time"))
    purchases = events.filter(is_event_type(PURCHASE)).selectExpr(
        *_USER_PRODUCT_KEY, "event_time AS purchased_at"
    )
    purchases = materialize(purchases.distinct())
    views = (
        skew_join(
            events.filter(is_event_type(VIEW)),
            purchases.select(*_USER_PRODUCT_KEY).distinct(),
            _USER_PRODUCT_KEY,
            "left_semi",
        )
        .groupBy(*_USER_PRODUCT_KEY, col("event_time").alias("at"))
        .agg(F.min("user_session").alias("user_session"), lit(_VIEWING).alias("mark"))
    )
    bounds = (
        struct(timestamp.alias("at"), lit(marker).alias("mark"))
        for timestamp, marker in (
            (lookback_start, _OPENING),
            (col("purchased_at"), _CLOSING),
        )
    )
    return materialize(
        union_all([views, purchases.select("*", inline(array(*bounds)))])
    )
