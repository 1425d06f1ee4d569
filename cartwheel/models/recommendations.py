"""Item-to-item recommendations based on product transitions within sessions, blended with popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cartwheel.behaviour.sessions import build_session_steps
from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import date_of
from cartwheel.models.contenders import find_candidates
from cartwheel.models.learning import cutoff_date
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import (
    with_running_aggregates_by_range,
    top_n_per_group,
)
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.sources.scratch import materialize

# Implicit feedback weight per event type, used as the user's interest in a product.
_EVENT_WEIGHTS = {VIEW: 1.0, CART: 1.5, PURCHASE: 2.0}
# Pseudo-count added to each product's transition total to down-weight rarely seen products.
_SHRINKAGE = 10
# A pair's first transition gets half weight when popularity alone predicts this many transitions.
_HALF_CONFIDENCE_SHARE = 0.01
# Weight of the popularity list, as an equivalent number of seen products.
_POPULARITY_WEIGHT = 1.0
# Scan depth is multiplied by this after each pass, for the users who remain unresolved.
_DEPTH_GROWTH_FACTOR = 10
# Maximum number of score contributions that a single task aggregates for one user.
_VOTES_PER_USER = 2**22


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count the distinct `users` with a direct transition between a product and a `neighbour`, in either direction."""
    pair_cols = ("product_id", "following")
    symmetric_pairs_expr = (
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (product_id, neighbour)"
    )
    return (
        build_session_steps(events, "product_id")
        .filter("following <> product_id")
        .groupBy(least(*pair_cols).alias("a"), greatest(*pair_cols).alias("b"))
        .agg(count_distinct("user_id").alias("users"))
        .selectExpr(symmetric_pairs_expr, "users")
    )


def recommend(
    events: DataFrame, places: int = 10, held_out_days: int = 14, first_depth: int = 64
) -> DataFrame:
    """Recommend the top `places` unseen products for each user, training on all but the last `held_out_days`.

    Each product a user has seen contributes to its neighbours' scores in proportion to their share of its transitions,
    and every product also gets a popularity score. The top-k result is exact, but users are not scored against the
    full catalogue: each ranked neighbour list is scanned only as deep as can affect the result (Fagin, Lotem and Naor,
    2001). `first_depth` affects performance only, never the result.
    """
    events = events.filter(
        is_event_type(*_EVENT_WEIGHTS)
        & all_not_null("user_id", "product_id", "event_time")
    )
    train_df = events.filter(
        date_of("event_time") <= lit(cutoff_date(events, "event_time", held_out_days))
    )
    interest = coalesce(
        *(
            when(is_event_type(event_type), weight)
            for event_type, weight in _EVENT_WEIGHTS.items()
        )
    )
    interactions = materialize(
        train_df.groupBy("user_id", "product_id").agg(F.max(interest).alias("interest"))
    )

    # Model popularity as an extra list, keyed by a null product_id, in which every user has an interest.
    entries = union_all(
        [_neighbour_similarities(train_df), _popularity(interactions)]
    ).select(_product_list_key(), "neighbour", "closeness")
    similarity_order = [desc("closeness"), "neighbour"]
    ranked_lists = materialize(
        with_running_aggregates_by_range(
            entries, ["list"], similarity_order, sums={"depth": lit(1)}
        )
    )
    popularity_interests = interactions.select(
        "user_id", lit(_POPULARITY_WEIGHT).alias("interest")
    ).distinct()
    interests = materialize(
        union_all([interactions, popularity_interests]).select(
            "user_id", _product_list_key(), "interest"
        )
    )

    contributions, depth = [], first_depth
    while not contributions or not interests.isEmpty():
        resolved_contributions, interests = _score_candidates_to_depth(
            interests, ranked_lists, depth, places
        )
        contributions.append(resolved_contributions)
        depth *= _DEPTH_GROWTH_FACTOR
    # Round to single precision so that non-deterministic floating-point sums do not reorder tied scores.
    score = F.sum("score").cast("float").cast("double").alias("score")
    scored = union_all(contributions).groupBy("user_id", "product_id").agg(score)
    top_products = top_n_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], places
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _product_list_key() -> Column:
    """Wrap product_id in a struct to make a null-safe join key."""
    return struct("product_id").alias("list")


def _score_candidates_to_depth(
    interests: DataFrame, ranked_lists: DataFrame, depth: int, places: int
) -> tuple[DataFrame, DataFrame]:
    """Return all candidate score contributions for users resolved at `depth`, and the interests of unresolved users.

    There are few candidates, so their missing contributions are looked up with a join. A user with too many
    contributions for one task, such as a shared guest account, is aggregated across tasks instead.
    """
    contributions = []
    list_counts = interests.groupBy("user_id").count()
    skewed_users = materialize(
        list_counts.filter(col("count") > _VOTES_PER_USER // depth).select("user_id")
    )
    if not skewed_users.isEmpty():
        contributions.append(
            _score_exhaustively(
                materialize(
                    skew_join(interests, skewed_users, ["user_id"], "left_semi")
                ),
                ranked_lists,
            )
        )
        interests = materialize(
            skew_join(interests, skewed_users, ["user_id"], "left_anti")
        )
        if interests.isEmpty():
            return union_all(contributions), interests

    candidates = materialize(find_candidates(interests, ranked_lists, depth, places))
    lookups = candidates.selectExpr(
        "user_id", "product_id AS neighbour", "inline(unread)"
    )
    tail_matches = skew_join(
        lookups, ranked_lists.filter(col("depth") > depth), ["list", "neighbour"]
    )
    contributions.append(candidates.filter(all_not_null("product_id")).drop("unread"))
    contributions.append(
        tail_matches.selectExpr(
            "user_id", "neighbour AS product_id", "interest * closeness AS score"
        )
    )
    unresolved_users = materialize(
        candidates.filter("product_id IS NULL").select("user_id")
    )
    return union_all(contributions), materialize(
        skew_join(interests, unresolved_users, ["user_id"], "left_semi")
    )


def _score_exhaustively(interests: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Score unseen products for a small set of users by scanning their lists in full."""
    contributions = skew_join(ranked_lists, interests, ["list"]).selectExpr(
        "user_id", "neighbour AS product_id", "interest * closeness AS score"
    )
    interactions = interests.select("user_id", "list.product_id", "interest").filter(
        all_not_null("product_id")
    )
    return (
        union_all([contributions, interactions])
        .groupBy("user_id", "product_id")
        .agg(F.sum("score").alias("score"), count("interest").alias("times_seen"))
        .filter("times_seen = 0")
        .drop("times_seen")
    )


def _neighbour_similarities(train_df: DataFrame) -> DataFrame:
    """Return each product's neighbours with their similarity, `closeness`: their smoothed share of its transitions.

    With so many long-tail products, a single transition to one is weak evidence. A pair's first transition is
    therefore discounted, more heavily when popularity alone predicts fewer transitions between the two.
    """
    transitions = materialize(count_product_transitions(train_df))
    totals = materialize(
        transitions.groupBy("product_id").agg(F.sum("users").alias("all_moves"))
    )
    popularity = col("all_moves") / totals.agg(F.sum("all_moves")).scalar()
    neighbours = totals.select(
        col("product_id").alias("neighbour"), popularity.alias("popularity")
    )
    pairs = skew_join(
        skew_join(transitions, totals, ["product_id"]),
        neighbours,
        ["neighbour"],
        skew_of=transitions,
    )

    discount = _HALF_CONFIDENCE_SHARE / (
        col("all_moves") * col("popularity") + _HALF_CONFIDENCE_SHARE
    )
    similarity = (col("users") - discount) / (col("all_moves") + _SHRINKAGE)
    return materialize(
        pairs.select("product_id", "neighbour", similarity.alias("closeness"))
    )


def _popularity(interactions: DataFrame) -> DataFrame:
    share = count("*") * (_POPULARITY_WEIGHT / max(interactions.count(), 1))
    return interactions.groupBy(col("product_id").alias("neighbour")).agg(
        share.alias("closeness")
    )
