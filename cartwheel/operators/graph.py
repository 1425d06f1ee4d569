"""Iterative graph operators on edge tables. State is checkpointed every few iterations to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartwheel.operators.sizing import choose_partition_count
from cartwheel.operators.skew import (
    find_hot_keys,
    replicate_per_salt,
    salt_count,
    skew_join,
)
from cartwheel.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def _null_safe_key(column: str, alias: str) -> Column:
    """Wrap a node id in a struct so that joins on it are null-safe."""
    return struct(F.col(column).alias("id")).alias(alias)


def propagate(
    edges: DataFrame, initial_vector: DataFrame, iterations: int
) -> DataFrame:
    """Multiply a sparse vector (node, value) by a matrix (source, target, weight) `iterations` times.

    Null is a valid node id, so it can represent one extra state. The edges are partitioned once, with hot source
    nodes salted, so each iteration shuffles only the vector.
    """
    matrix = materialize(edges).select(
        _null_safe_key("source", "source"), _null_safe_key("target", "target"), "weight"
    )
    hot_keys = find_hot_keys(matrix, ["source"])
    num_salts = salt_count(["source"], hot_keys)
    join_keys = ["source", "lane"] if hot_keys else ["source"]
    matrix = matrix.withColumn("lane", pmod(F.hash("target"), num_salts))
    matrix = matrix.repartition(choose_partition_count(matrix), *join_keys).persist()
    try:
        vector = initial_vector.select(_null_safe_key("node", "source"), "value")
        for iteration in range(1, iterations + 1):
            salted_vector = (
                replicate_per_salt(vector, num_salts) if hot_keys else vector
            )
            vector = (
                matrix.join(salted_vector.hint("shuffle_hash"), join_keys)
                .groupBy(F.col("target").alias("source"))
                .agg(expr("sum(weight * value) AS value"))
            )
            if iteration == iterations or iteration % _CHECKPOINT_INTERVAL == 0:
                vector = materialize(vector)
    finally:
        matrix.unpersist()
    return vector.selectExpr("source.id AS node", "value")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge (a, b) to another node with its `component`, the id of a representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    smallest hash. The graph shrinks by a constant factor per iteration, even along long chains, and the neighbours of
    a high-degree node are only aggregated, never collected into a list.
    """
    contractions = []
    for iteration in count():
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if contractions and edges.isEmpty():
            break
        ranked = (
            struct(xxhash64(lit(iteration), col).alias("rank"), F.col(col).alias("id"))
            for col in ("a", "b")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), least(*ranked).alias("winner")
        )
        contractions.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("winner")["id"].alias("component"))
            )
        )
        edges = _relabel(
            _relabel(edges, "a", contractions[-1], edges), "b", contractions[-1], edges
        )

    labels = contractions.pop()
    while contractions:
        previous_labels = contractions.pop()
        labels = materialize(
            _relabel(previous_labels, "component", labels, previous_labels)
        )
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skew_of: DataFrame
) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    labelled = skew_join(df, label_lookup, [column], "left", skew_of=skew_of)
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
