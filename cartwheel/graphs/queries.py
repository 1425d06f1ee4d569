"""Entry points that run the graph jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.behaviour.baskets import order_lines
from cartwheel.graphs import communities, identities, paths
from cartwheel.operators.combine import union_all
from cartwheel.schemas import USER
from cartwheel.sources.tables import landed_events, read_stored_star


def product_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's PageRank in the browsing graph. The scores sum to 1."""
    return paths.pagerank(landed_events(spark, sf_dir))


def category_purchase_chance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that a view in each category leads to a purchase."""
    return paths.purchase_chance(landed_events(spark, sf_dir))


def identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of landed and stored user ids linked by shared session tokens."""
    return identities.find_user_components(
        union_all(
            [
                landed_events(spark, sf_dir),
                read_stored_star(spark, sf_dir).members(USER),
            ]
        )
    )


def product_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find communities of co-purchased products, regardless of category."""
    return communities.find_communities(order_lines(landed_events(spark, sf_dir)))
