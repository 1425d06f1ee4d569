"""Behaviour analytics queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.behaviour import audiences, baskets, sessions, visits
from cartwheel.sources.tables import landed_events, read_stored_star


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each session's time range, activity, entry product and revenue."""
    return sessions.summaries(landed_events(spark, sf_dir))


def ordered_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily funnel from view to cart to purchase, requiring the steps to occur in order."""
    return sessions.funnel(landed_events(spark, sf_dir))


def abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions with products left in the cart that the user did not buy within 24 hours."""
    return sessions.abandoned(landed_events(spark, sf_dir))


def purchase_view_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest view of that product in the preceding seven days."""
    return sessions.attribute_purchases(landed_events(spark, sf_dir))


def assign_visit_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a visit number and start time to each landed row, using a 30-minute inactivity timeout."""
    return visits.number_visits(landed_events(spark, sf_dir))


def peak_user_event_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's peak events per minute and per hour, to help detect crawlers and shared accounts."""
    return visits.peak_rates(landed_events(spark, sf_dir))


def bought_together_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs that co-occur in two or more orders, with confidence and lift."""
    return baskets.pair_rules(baskets.order_lines(landed_events(spark, sf_dir)))


def frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets in the star schema's orders, as candidates for product bundles."""
    return baskets.frequent_sets(
        baskets.stored_order_lines(read_stored_star(spark, sf_dir))
    )


def similar_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs whose audiences have a Jaccard similarity of at least 0.5."""
    return audiences.similar_products(landed_events(spark, sf_dir))
