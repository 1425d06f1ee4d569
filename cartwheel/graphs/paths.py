"""Browsing path analysis: product PageRank and purchase probability by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from cartwheel.behaviour.sessions import filter_session_events, build_session_steps
from cartwheel.functions.events import is_event_type
from cartwheel.operators.combine import union_all
from cartwheel.operators.graph import propagate
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import PURCHASE, SESSION_KEY, VIEW
from cartwheel.sources.scratch import materialize


def pagerank(events: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Rank viewed products by weighted PageRank over the transitions between consecutive views in a session.

    A score is the sum of incoming edge contributions and a base score shared by all products. The base is stored in a
    virtual node with a null id, so each iteration is a single matrix multiplication, with no global sum to compute
    and broadcast between iterations.
    """
    views = build_session_steps(events.filter(is_event_type(VIEW)), "product_id")
    transitions = materialize(
        views.groupBy(
            col("product_id").alias("source"),
            nullif("following", "product_id").alias("target"),
        ).count()
    )
    out_weight = F.sum(when(isnotnull("target"), col("count")))
    products = transitions.groupBy("source").agg(out_weight.alias("leaving"))
    uniform_probability = 1 / max(products.count(), 1)

    product_edges = skew_join(
        transitions.filter("target IS NOT NULL"), products, ["source"]
    ).select(
        "source", "target", (damping * col("count") / col("leaving")).alias("weight")
    )
    teleport_probability = when(isnull("leaving"), 1.0).otherwise(1 - damping)
    edges_to_base = products.select(
        "source", (teleport_probability * uniform_probability).alias("weight")
    )
    edges = union_all([product_edges, edges_to_base])
    # Every product's score includes the base, so the virtual node's outgoing weights are the sums over all products.
    edges_from_base = edges.groupBy("target").agg(F.sum("weight").alias("weight"))

    score_terms = propagate(
        union_all([edges, edges_from_base]),
        _build_virtual_node(events, uniform_probability),
        steps,
    )
    base_score = score_terms.filter("node IS NULL").agg(F.sum("value")).scalar()
    contributions = score_terms.withColumnRenamed("node", "source")
    return products.join(contributions, "source", "left").select(
        col("source").alias("product_id"),
        (coalesce("value", lit(0.0)) + base_score).alias("score"),
    )


def purchase_chance(events: DataFrame, steps: int = 20) -> DataFrame:
    """Estimate the probability that a view in each category leads to a purchase within `steps` transitions.

    Each session's views up to its first purchase form a path in a Markov chain over categories, ending in a purchase
    or an exit. Probabilities propagate backwards from the absorbing purchase state, a virtual node with a null id.
    """
    events = filter_session_events(events)
    purchases = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_time").alias("bought_at"))
    )
    views = (
        skew_join(events.filter(is_event_type(VIEW)), purchases, SESSION_KEY, "left")
        .filter("bought_at IS NULL OR event_time <= bought_at")
        .withColumn("bought", isnotnull("bought_at"))
    )
    transitions = materialize(
        build_session_steps(views, "category_id", "bought")
        .groupBy(
            "category_id",
            "following",
            expr("following IS NULL AND NOT bought AS leaves"),
        )
        .count()
    )
    categories = transitions.groupBy("category_id").agg(
        F.sum("count").alias("transitions")
    )
    reversed_edges = skew_join(
        transitions.filter("NOT leaves"), categories, ["category_id"]
    ).selectExpr(
        "following AS source", "category_id AS target", "count / transitions AS weight"
    )
    purchase_node = _build_virtual_node(events, 1.0)
    self_loop = purchase_node.selectExpr(
        "node AS source", "node AS target", "value AS weight"
    )

    probabilities = propagate(
        union_all([reversed_edges, self_loop]), purchase_node, steps
    ).withColumnRenamed("node", "category_id")
    return categories.join(probabilities, "category_id", "left").select(
        "category_id",
        "transitions",
        coalesce("value", lit(0.0)).alias("purchase_chance"),
    )


def _build_virtual_node(events: DataFrame, value: float) -> DataFrame:
    one_row = events.sparkSession.range(0, 1, numPartitions=1)
    return one_row.select(
        lit(None).cast("bigint").alias("node"), lit(value).alias("value")
    )
