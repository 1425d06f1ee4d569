"""Product embeddings learned from product transitions within sessions."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from cartwheel.functions.events import all_not_null
from cartwheel.models.recommendations import count_product_transitions
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import with_running_aggregates_by_range
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize

_TRANSITIONS_PER_BLOCK = 2_000_000
_MIN_BLOCKS = 4


def product_vectors(
    events: DataFrame, size: int = 16, iterations: int = 6, seed: int = 1
) -> DataFrame:
    """Return each product's event count and unit-length embedding. A high dot product indicates a substitute.

    The product transition matrix is factorised with implicit ALS. Unlike Word2Vec, which replicates all vectors on
    every executor, ALS keeps them partitioned. Transitions are deduplicated per user, so a crawler has the same weight
    as any other user.
    """
    event_counts = (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("events"))
    )
    # ALS requires 32-bit ids.
    products = materialize(
        with_running_aggregates_by_range(
            event_counts, [], ["product_id"], sums={"id": lit(1)}
        )
    )
    if products.isEmpty():
        return products.selectExpr(
            "product_id", "events", "cast(array() AS array<double>) AS vector"
        )

    transitions = materialize(count_product_transitions(events))
    indexed_transitions = skew_join(
        transitions, products.drop("events"), ["product_id"]
    )
    neighbours = products.selectExpr("product_id AS neighbour", "id AS context")
    indexed_transitions = skew_join(
        indexed_transitions, neighbours, ["neighbour"], skew_of=transitions
    )
    # Add each product as its own context, so that direct neighbours get similar embeddings and every product gets one.
    context_pairs = union_all(
        [indexed_transitions, products.selectExpr("id", "id AS context", "1L AS users")]
    )

    num_blocks = _MIN_BLOCKS + transitions.count() // _TRANSITIONS_PER_BLOCK
    als = ALS(
        userCol="id",
        itemCol="context",
        ratingCol="weight",
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        rank=size,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=5,
        seed=seed,
    )
    model = als.fit(
        context_pairs.select("id", "context", log1p("users").alias("weight"))
    )
    return materialize(
        products.join(_unit_vectors(model), "id").select(
            "product_id", "events", "vector"
        )
    )


def _unit_vectors(model: ALSModel) -> DataFrame:
    """Sum each product's ALS user and item factors and L2-normalise the result.

    The transition matrix is symmetric, so both describe the same product and their sum is less noisy than either.
    """
    factors = model.userFactors.join(
        model.itemFactors.withColumnRenamed("features", "as_context"), "id"
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform(
        "vector", lambda x: coalesce(try_divide(x, "length"), lit(0.0))
    )
    summed = factors.withColumn(
        "vector", zip_with("features", "as_context", lambda left, right: left + right)
    )
    return summed.withColumn("length", norm).select("id", unit_vector.alias("vector"))
