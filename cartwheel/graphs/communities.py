"""Community detection on the product co-purchase graph.

The edge weight between two products is the number of orders that contain both. Communities are built with the local
moving phase of the Louvain method (Blondel et al., 2008), using sampled candidates (Traag, 2015): in each iteration,
every order supplies its largest community and a random one as candidates for its products, and a product moves to the
candidate with the highest modularity gain.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cartwheel.operators.combine import union_all
from cartwheel.operators.overlap import SMALL_GROUP_SIZE, with_group_size
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize

# Fraction of items allowed to move per iteration. If all moved at once, neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.7


def find_communities(
    lines: DataFrame, min_gain: float = 0.01, small_order: int = SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each co-purchased product with its strength (weighted degree) and its community's minimum product id.

    `lines` contains orders (`group`) and their distinct products (`item`). Each subsequent level treats the current
    communities as items and merges them into larger ones. Iterations and levels continue while they improve modularity
    by at least `min_gain`. `small_order` affects only the execution strategy, not the result.
    """
    lines = materialize(with_group_size(lines).filter("group_size > 1"))
    products, gain = _run_local_moving(
        lines.withColumn("weight", lit(1)), min_gain, small_order
    )
    while gain >= min_gain:
        coarse_lines = (
            skew_join(lines, products, ["item"])
            .groupBy("group", "group_size", col("community").alias("item"))
            .agg(F.count("*").alias("weight"))
        )
        assignments, gain = _run_local_moving(
            materialize(coarse_lines), min_gain, small_order
        )
        joined = skew_join(
            products,
            assignments.selectExpr("item AS community", "community AS larger"),
            ["community"],
        )
        products = materialize(
            joined.selectExpr("item", "strength", "larger AS community")
        )

    community_ids = products.groupBy("community").agg(
        F.min("item").alias("community_id")
    )
    return skew_join(products, community_ids, ["community"]).selectExpr(
        "item AS product_id", "strength", "community_id"
    )


def _run_local_moving(
    lines: DataFrame, min_gain: float, small_order: int
) -> tuple[DataFrame, Fraction]:
    """Run local moving to convergence. Return the items with their strength and community, and the modularity gain.

    `weight` is the number of products that an item represents in an order.
    """
    is_large = col("group_size") > small_order
    small_order_lines = lines.filter(~is_large).select("group", "item", "weight")
    has_large_orders = not lines.filter(is_large).isEmpty()
    edges = materialize(
        small_order_lines.join(
            small_order_lines.toDF("group", "neighbour", "neighbour_weight"), "group"
        )
        .filter("item <> neighbour")
        .groupBy("item", "neighbour")
        .agg(expr("sum(weight * neighbour_weight) AS pull"))
    )
    strength = expr("sum(weight * (group_size - 1)) AS strength")
    best_items = items = materialize(
        lines.groupBy("item").agg(strength, col("item").alias("community"))
    )
    total_strength = items.agg(F.sum("strength")).first()[0] or 1
    modularity_history = []

    for iteration in count():
        assigned_lines = skew_join(lines, items.drop("strength"), ["item"])
        community_counts = assigned_lines.groupBy(
            "group", "group_size", col("community").alias("candidate")
        )
        community_counts = materialize(
            community_counts.agg(F.sum("weight").alias("seats"))
        )
        modularity_history.append(_modularity(community_counts, total_strength))
        if modularity_history[-1] == max(modularity_history):
            best_items = items
        # A single iteration can sample poor candidates, so check convergence over the last two.
        if (
            iteration >= 2
            and max(modularity_history) - max(modularity_history[:-2]) < min_gain
        ):
            break
        candidates = _get_candidate_communities(
            lines, community_counts, items, iteration
        )
        neighbour_communities = items.selectExpr(
            "item AS neighbour", "community AS candidate"
        )
        edge_weights = [
            skew_join(edges, neighbour_communities, ["neighbour"]),
            candidates.withColumn("is_proposed", lit(True)),
        ]
        if has_large_orders:
            edge_weights.append(
                _compute_implicit_edge_weights(
                    assigned_lines.filter(is_large),
                    community_counts.filter(is_large),
                    candidates.distinct(),
                )
            )
        items = materialize(
            _reassign_communities(
                items, union_all(edge_weights), lines, total_strength, iteration
            )
        )
    return best_items, max(modularity_history) - modularity_history[0]


def _modularity(community_counts: DataFrame, total_strength: int) -> Fraction:
    """Compute modularity with exact arithmetic, so that convergence does not depend on summation order."""
    aggregations = (
        expr("sum(seats * (seats - 1)) AS inside"),
        expr("sum(seats * (group_size - 1)) AS volume"),
    )
    totals = ("sum(inside)", "sum(cast(volume AS decimal(18, 0)) * volume)")
    internal_weight, squared_volume_sum = (
        community_counts.groupBy("candidate")
        .agg(*aggregations)
        .selectExpr(*totals)
        .first()
    )
    return Fraction(internal_weight or 0, total_strength) - Fraction(
        int(squared_volume_sum or 0), total_strength**2
    )


def _get_candidate_communities(
    lines: DataFrame, community_counts: DataFrame, items: DataFrame, iteration: int
) -> DataFrame:
    """Return the candidate communities for each item, including its current community."""
    sample_hash = xxhash64(lit(iteration), "group", "candidate")
    largest = max_by("candidate", struct("seats", sample_hash))
    sampled = min_by("candidate", sample_hash)
    order_candidates = community_counts.groupBy("group").agg(
        array(largest, sampled).alias("offers")
    )
    item_candidates = skew_join(lines, order_candidates, ["group"]).select(
        "item", explode("offers").alias("candidate")
    )
    return item_candidates.union(items.select("item", "community"))


def _compute_implicit_edge_weights(
    assigned_lines: DataFrame, community_counts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute item-to-candidate edge weights for the given orders without enumerating their item pairs."""
    joined = skew_join(
        skew_join(assigned_lines, candidates, ["item"]),
        community_counts.drop("group_size"),
        ["group", "candidate"],
    )
    return joined.selectExpr(
        "item",
        "candidate",
        "weight * (seats - IF(candidate = community, weight, 0)) AS pull",
    )


def _reassign_communities(
    items: DataFrame,
    edge_weights: DataFrame,
    lines: DataFrame,
    total_strength: int,
    iteration: int,
) -> DataFrame:
    aggregations = expr("coalesce(sum(pull), 0) AS pull"), bool_or("is_proposed").alias(
        "is_proposed"
    )
    candidates = (
        edge_weights.groupBy("item", "candidate")
        .agg(*aggregations)
        .filter("is_proposed")
    )
    members = items.withColumnRenamed("community", "candidate")
    volumes = members.groupBy("candidate").agg(F.sum("strength").alias("volume"))
    candidate_stats = skew_join(
        skew_join(candidates, volumes, ["candidate"], skew_of=members),
        items,
        ["item"],
        skew_of=lines,
    )

    is_current = col("candidate") == col("community")
    volume_without_item = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("pull") - volume_without_item / total_strength * col("strength")
    can_move = (
        shiftrightunsigned(xxhash64(lit(iteration), "item"), 32)
        < _MOVE_FRACTION * 2**32
    )
    best_candidate = max_by(
        "candidate", struct(can_move | is_current, gain, is_current, "candidate")
    )
    return candidate_stats.groupBy("item", "strength").agg(
        best_candidate.alias("community")
    )
