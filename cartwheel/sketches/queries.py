"""Approximate queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import USER
from cartwheel.sketches import estimates, membership
from cartwheel.sources.tables import landed_events, read_stored_star
from cartwheel.sources.warehouse import Warehouse


def approx_brand_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per brand, weekly and overall, from persisted daily sketches."""
    warehouse = Warehouse.scratch(spark)
    estimates.update_reach_sketches(warehouse, landed_events(spark, sf_dir))
    return estimates.estimate_reach(warehouse.table(estimates.REACH_SKETCHES))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quantiles per category and across the whole fact table."""
    return estimates.price_quantiles(read_stored_star(spark, sf_dir).facts)


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the landed rows and would skew a load."""
    return estimates.find_frequent_keys(landed_events(spark, sf_dir))


def approx_known_session_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each landed user key for possible membership in a persisted Bloom filter of the user dimension."""
    warehouse = Warehouse.scratch(spark)
    membership.write_bloom_filter(
        warehouse,
        "known_sessions",
        read_stored_star(spark, sf_dir).members(USER),
        USER.key,
    )
    return membership.screen(
        warehouse, "known_sessions", landed_events(spark, sf_dir), USER.key
    )
