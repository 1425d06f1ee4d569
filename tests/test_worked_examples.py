"""Tests that reports match hand-calculated results. All events are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from cartwheel.behaviour import sessions
from cartwheel.graphs import paths
from cartwheel.quality import drift
from cartwheel.reports import customers, lifecycle, pricing, sales
from cartwheel.schemas import EVENT_SCHEMA
from cartwheel.sources.tables import read_stored_star
from tests.support.fixtures import collect_multiset
from tests.support.odd_tables import ONE_MICROSECOND, write_tables

MONDAY = datetime(2024, 1, 1)
DAY = timedelta(days=1)


@pytest.fixture
def star_of(spark, tmp_path):
    """Return a factory that builds a star schema from (day offset, event type, user ID, product ID, price) tuples."""

    def build_star(*events):
        tables_dir = write_tables(
            tmp_path,
            stored_dim_event=[
                (
                    event_id,
                    event_type,
                    MONDAY + timedelta(days=day),
                    *[None] * 4,
                    MONDAY,
                )
                for event_id, (day, event_type, *_) in enumerate(events)
            ],
            stored_dim_user=[
                (user_id, user_id, "token", MONDAY)
                for user_id in {event[2] for event in events}
            ],
            stored_fact_price=[
                (event_id, product_id, 1, 1, user_id, price, MONDAY)
                for event_id, (*_, user_id, product_id, price) in enumerate(events)
            ],
        )
        return read_stored_star(spark, tables_dir)

    return build_star


def test_revenue_bridge_effects_sum_to_revenue_change(star_of):
    january = [(0, "purchase", 1, 1, 10.0)] * 2 + [(0, "purchase", 1, 2, 4.0)]
    february = [(31, "purchase", 1, 1, 9.0)] * 3 + [(31, "purchase", 1, 3, 7.0)]
    (bridge,) = pricing.revenue_bridge(star_of(*january, *february)).collect()
    assert tuple(bridge) == (date(2024, 2, 1), 1, 2400, 1000, -300, 700, -400, 3400)


def test_markdown_shows_no_uplift_when_product_conversion_rates_are_unchanged(star_of):
    def make_daily_events(day, product_id, price, views, purchases):
        return [
            (day, event_type, 1, product_id, price)
            for event_type in ["view"] * views + ["purchase"] * purchases
        ]

    popular = make_daily_events(0, 1, 10.0, views=2, purchases=1) + make_daily_events(
        1, 1, 5.0, views=40, purchases=20
    )
    unpopular = make_daily_events(
        0, 2, 10.0, views=40, purchases=4
    ) + make_daily_events(1, 2, 5.0, views=10, purchases=1)
    (category,) = pricing.markdown_uplift(star_of(*popular, *unpopular)).collect()
    assert (category.markdown_purchases, category.markdown_views) == (21, 50)
    assert (category.regular_purchases, category.regular_views) == (5, 42)
    assert category.uplift == pytest.approx(1)


def test_first_purchase_curve_accounts_for_right_censored_users(star_of):
    early_events = [
        (0, "view", 1, 1, 1.0),
        (3, "purchase", 1, 1, 1.0),
        (0, "view", 2, 1, 1.0),
    ]
    last_day_events = [(9, "view", user_id, 1, 1.0) for user_id in (3, 4)]
    curve_df = lifecycle.first_purchase_curve(star_of(*early_events, *last_day_events))
    assert set(collect_multiset(curve_df)) == {
        (0, 4, 0, 0.0),
        (3, 2, 1, 0.5),
        (9, 1, 0, 0.5),
    }


def test_growth_accounting_tracks_new_churned_and_returning_users(star_of):
    retained_user_events = [(day, "view", 1, 1, 1.0) for day in (6, 7, 14)]
    returning_user_events = [(day, "view", 2, 1, 1.0) for day in (0, 20)]
    weeks = sorted(
        lifecycle.growth_accounting(
            star_of(*retained_user_events, *returning_user_events)
        ).collect()
    )
    assert [week[1:] for week in weeks] == [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        (2, 0, 1, 1, 0),
    ]


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    composed, decomposed = "café", "café"
    brands = ["acme"] * 3 + [
        "ACME",
        " acme ",
        composed,
        composed,
        decomposed,
        "cafe",
        "B",
        "b",
        "",
        None,
    ]
    variants_df = drift.spelling_variants(
        spark.createDataFrame([(brand,) for brand in brands], "brand string")
    )
    assert set(collect_multiset(variants_df)) == {
        ("ACME", 1, "acme", 3),
        (" acme ", 1, "acme", 3),
        (decomposed, 1, composed, 2),
        ("b", 1, "B", 1),
    }


def make_events(spark, *events):
    """Build an events DataFrame from (event time, event type, user ID, session ID, product ID, price) tuples."""
    rows = [
        (ts, event_type, product_id, 1, "acme", price, user_id, session_id)
        for ts, event_type, user_id, session_id, product_id, price in events
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(spark):
    offsets_by_user = {1: (0, 0, 0), 2: (1, 0, 2), 3: (0, 2, 1), 4: (-1, 0, 10**12)}
    steps = [
        (MONDAY + offset * ONE_MICROSECOND, event_type, user_id, "s", 1, 1.0)
        for user_id, offsets in offsets_by_user.items()
        for offset, event_type in zip(
            offsets, ("view", "cart", "purchase"), strict=True
        )
    ]
    daily_funnel_df = sessions.funnel(make_events(spark, *steps))
    assert set(collect_multiset(daily_funnel_df)) == {
        (date(2023, 12, 31), 1, 1, 1),
        (MONDAY.date(), 3, 2, 1),
    }


def test_cart_item_is_abandoned_unless_removed_in_session_or_purchased_within_one_day(
    spark,
):
    cart_events = [
        (MONDAY, "cart", 1, "s", product_id, 2.0**product_id) for product_id in range(6)
    ]
    related_events = [
        (MONDAY + DAY, "purchase", 1, None, 0, 1.0),
        (MONDAY + DAY + ONE_MICROSECOND, "purchase", 1, "s", 1, 1.0),
        (MONDAY - ONE_MICROSECOND, "purchase", 1, "s", 2, 1.0),
        (MONDAY, "remove_from_cart", 1, "s", 3, 1.0),
        (MONDAY, "remove_from_cart", 1, "other", 4, 1.0),
        (MONDAY + ONE_MICROSECOND, "cart", 1, "s", 5, None),
    ]
    assert sessions.abandoned(
        make_events(spark, *cart_events, *related_events)
    ).collect() == [(1, "s", 4, 2 + 4 + 16, MONDAY + ONE_MICROSECOND)]


def test_purchase_attribution_uses_inclusive_seven_day_lookback(spark):
    week_ago = MONDAY - 7 * DAY
    views = {
        1: [(week_ago, "a"), (MONDAY, "c"), (MONDAY, "b"), (MONDAY, None)],
        2: [(week_ago - ONE_MICROSECOND, "a"), (MONDAY + ONE_MICROSECOND, "a")],
    }
    view_events = [
        (ts, "view", 1, session_id, product_id, 1.0)
        for product_id in views
        for ts, session_id in views[product_id]
    ]
    purchase_events = [
        (MONDAY, "purchase", 1, "s", product_id, 1.0) for product_id in (1, 1, 2)
    ]
    attributed_df = sessions.attribute_purchases(
        make_events(spark, *view_events, *purchase_events)
    )
    assert collect_multiset(attributed_df) == {
        (1, 1, MONDAY, MONDAY, "b", 2): 1,
        (1, 2, MONDAY, None, None, 0): 1,
    }


def test_rfm_scores_use_minimum_rank_for_ties(star_of):
    purchases = [
        (0, 1, -5.0),
        (4, 2, 1.0),
        (4, 3, 0.5),
        (4, 3, 0.5),
        (8, 4, 0.125),
        (9, 4, 1.0),
        (9, 5, 9.0),
    ]
    scores_df = customers.rfm_scores(
        star_of(
            *((day, "purchase", user_id, 1, price) for day, user_id, price in purchases)
        )
    )
    assert sorted(scores_df.collect()) == [
        (1, 9, 1, 0, 1, 1, 1),
        (2, 5, 1, 100, 2, 1, 2),
        (3, 5, 1, 100, 2, 1, 2),
        (4, 0, 2, 113, 4, 5, 4),
        (5, 0, 1, 900, 4, 1, 5),
    ]


def test_abc_class_ends_at_product_exactly_on_cumulative_share_threshold(star_of):
    revenue = {9: 40.0, 3: 40.0, 5: 15.0, 1: 5.0, 7: 0.004}
    classes_df = sales.abc_classes(
        star_of(
            *(
                (0, "purchase", 1, product_id, price)
                for product_id, price in revenue.items()
            )
        )
    )
    assert set(collect_multiset(classes_df)) == {
        (3, 4000, 1, 0.4, "A"),
        (9, 4000, 2, 0.8, "A"),
        (5, 1500, 3, 0.95, "B"),
        (1, 500, 4, 1, "C"),
    }


def test_pagerank_redistributes_dangling_node_rank_uniformly(spark):
    views = [
        (MONDAY, "view", 1, "s", 2, 1.0),
        (MONDAY, "view", 1, "s", 1, 1.0),
        (MONDAY, "view", 2, "s", 3, 1.0),
    ]
    # The only edge is 1 -> 2. All three products get the same base rank, and product 2 also gets 0.85 of product 1's rank.
    base_rank = 1 / 3.85
    assert dict(paths.pagerank(make_events(spark, *views)).collect()) == pytest.approx(
        {1: base_rank, 2: 1.85 * base_rank, 3: base_rank}
    )
