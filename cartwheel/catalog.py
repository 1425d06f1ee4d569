"""Registry of the queries, reports and streaming jobs that can be run by name.

A query takes a SparkSession and a directory of input tables. A report takes a star schema, regardless of where it is
stored. A streaming job incrementally updates warehouse tables from incoming file drops.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartwheel.behaviour import audiences, baskets, sessions, visits
from cartwheel.graphs import communities, identities, paths
from cartwheel.models import (
    anomalies,
    brands,
    demand,
    propensity,
    recommendations,
    segments,
    vectors,
)
from cartwheel.quality import drift, star_checks
from cartwheel.reports import customers, lifecycle, pricing, products, sales
from cartwheel.schemas import USER
from cartwheel.sketches import estimates
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star
from cartwheel.streaming import activity, loading, shoppers
from cartwheel.streaming.batches import StreamJob

Query = Callable[[SparkSession, str], DataFrame]
Report = Callable[[Star], DataFrame]

PACKAGES = (
    "plans",
    "quality",
    "reports",
    "behaviour",
    "streaming",
    "graphs",
    "sketches",
    "models",
)


def _make_event_report(analysis: Callable[[DataFrame], DataFrame]) -> Report:
    """Wrap an event analysis as a report. Most scan the events several times, so the star join is materialized once."""
    return lambda star: analysis(materialize(star.events()))


def _make_order_report(analysis: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda star: analysis(baskets.stored_order_lines(star))


REPORTS: dict[str, Report] = {
    # Star schema data quality
    "growth": star_checks.growth_history,
    "freshness": star_checks.freshness,
    "duplicate-keys": star_checks.duplicate_keys,
    "orphan-keys": star_checks.orphan_keys,
    "unused-members": star_checks.unused_members,
    "repeated-facts": star_checks.repeated_facts,
    "silences": _make_event_report(drift.longest_silences),
    "brand-spellings": _make_event_report(drift.spelling_variants),
    # Sales and prices
    "revenue": sales.calendar_rollup,
    "revenue-bridge": pricing.revenue_bridge,
    "brand-shares": sales.brand_shares,
    "best-sellers": sales.best_sellers,
    "weekly-rhythm": sales.weekday_hour_grid,
    "conversion": sales.conversion,
    "abc-classes": sales.abc_classes,
    "price-history": products.price_history,
    "category-history": products.category_history,
    "price-outliers": products.price_outliers,
    "price-quantiles": lambda star: estimates.price_quantiles(star.facts),
    "markdowns": pricing.markdown_uplift,
    "elasticity": demand.elasticities,
    # Customers
    "rfm": customers.rfm_scores,
    "retention": customers.cohort_retention,
    "active-users": customers.active_users,
    "repeat-purchases": customers.repeat_intervals,
    "user-growth": lifecycle.growth_accounting,
    "first-purchases": lifecycle.first_purchase_curve,
    "brand-switches": lifecycle.brand_switches,
    "identities": lambda star: identities.find_user_components(star.members(USER)),
    # Behaviour
    "sessions": _make_event_report(sessions.summaries),
    "funnel": _make_event_report(sessions.funnel),
    "abandoned-carts": _make_event_report(sessions.abandoned),
    "attribution": _make_event_report(sessions.attribute_purchases),
    "visits": _make_event_report(visits.number_visits),
    "peak-rates": _make_event_report(visits.peak_rates),
    "similar-products": _make_event_report(audiences.similar_products),
    "pagerank": _make_event_report(paths.pagerank),
    "purchase-chance": _make_event_report(paths.purchase_chance),
    "bought-together": _make_order_report(baskets.pair_rules),
    "bundles": _make_order_report(baskets.frequent_sets),
    "communities": _make_order_report(communities.find_communities),
    # Models. Predictive models train on all facts here, whereas their queries hold out the last weeks.
    "forecast": lambda star: demand.forecast(star, held_out_days=0).drop("actual"),
    "lapse-risk": lambda star: propensity.score_lapse(star, held_out_days=0).drop(
        "lapsed"
    ),
    "recommendations": _make_event_report(
        partial(recommendations.recommend, held_out_days=0)
    ),
    "propensity": _make_event_report(propensity.score_sessions),
    "segments": segments.segment_users,
    "missing-brands": _make_event_report(brands.impute_brands),
    "anomalies": _make_event_report(anomalies.score_anomalies),
    "product-vectors": _make_event_report(vectors.product_vectors),
}

STREAM_JOBS: dict[str, StreamJob] = {
    "star": loading.refresh_star,
    "unique-events": loading.deduplicate,
    "enriched-purchases": lambda landed, warehouse: loading.enrich_purchases(
        landed, warehouse, Star.of(warehouse)
    ),
    "hourly-activity": activity.hourly_activity,
    "trending-products": activity.trending_products,
    "visits": shoppers.user_visits,
    "open-carts": shoppers.open_carts,
    "cart-purchases": shoppers.cart_purchases,
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module."""
    modules = (import_module(f"cartwheel.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
