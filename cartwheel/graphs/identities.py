"""Identity resolution: group user ids that share session tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartwheel.functions.events import all_not_null
from cartwheel.operators.graph import connected_components
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import SESSION_KEY
from cartwheel.sources.scratch import materialize


def find_user_components(user_sessions: DataFrame) -> DataFrame:
    """Return each user with the minimum user id and the size of its connected component in the shared-token graph.

    Users of a token are linked only to that token's minimum user id, so a widely shared token adds one edge per
    user. Null and empty tokens create no edges.
    """
    pairs = materialize(
        user_sessions.filter(all_not_null("user_id")).select(*SESSION_KEY).distinct()
    )
    tokens = pairs.filter("user_session <> ''")
    token_stats = tokens.groupBy("user_session").agg(
        F.min("user_id").alias("b"), count("*").alias("users")
    )
    edges = skew_join(
        tokens, token_stats.filter("users > 1"), ["user_session"]
    ).selectExpr("user_id AS a", "b")

    labels = connected_components(edges).withColumnRenamed("node", "user_id")
    component_stats = labels.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        pairs.select("user_id")
        .distinct()
        .join(skew_join(labels, component_stats, ["component"]), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
