"""Generate each user's top-k recommendation candidates from the prefixes of ranked neighbour lists.

Every product a user has seen yields dozens of score contributions, so these are aggregated within the task and never
shuffled. Users are hashed into blocks of bounded size, and each block gets one copy of every list prefix it needs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when, xxhash64

from cartwheel.operators.sizing import choose_partition_count
from cartwheel.sources.scratch import materialize

# Approximate upper bound on prefix entries per block. There are far fewer when lists are short or shared.
_VOTES_PER_BLOCK = 2**24

_EMPTY_INDICES = np.empty(0, np.int64)


def find_candidates(
    interests: DataFrame, ranked_lists: DataFrame, depth: int, top_k: int
) -> DataFrame:
    """Scan `ranked_lists` to `depth` and return the unseen products that could rank in each user's `top_k`.

    Each row has user_id, product_id, the partial `score` and `unread`: the lists, with the user's interest in each,
    that may still contribute beyond `depth`. A user unresolved at this depth gets one row with a null product_id.
    """
    parallelism = interests.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        min(choose_partition_count(interests), parallelism),
        1 + interests.count() * depth // _VOTES_PER_BLOCK,
    )
    block_interests = interests.withColumn(
        "block", pmod(xxhash64("user_id"), lit(num_blocks))
    )
    required_lists = materialize(block_interests.select("list", "block").distinct())
    in_prefix = col("depth") <= depth
    prefixes = (
        ranked_lists.filter(col("depth") <= depth + 1)
        .join(required_lists, "list", "left_semi")
        .groupBy("list")
        .agg(
            collect_list(when(in_prefix, struct("neighbour", "closeness"))).alias(
                "head"
            ),
            F.max(when(in_prefix, 0.0).otherwise(col("closeness"))).alias("rest"),
        )
        .join(required_lists, "list")
        .select("block", "list.product_id", "head.neighbour", "head.closeness", "rest")
    )

    dtypes = dict(interests.dtypes + ranked_lists.dtypes)
    schema = (
        f"user_id {dtypes['user_id']}, product_id {dtypes['neighbour']}, score double, "
        f"unread array<struct<list: {dtypes['list']}, interest: double>>"
    )
    # Blocks are small but compute-heavy, so set the partition count explicitly to prevent coalescing.
    num_partitions = min(2 * num_blocks, 4 * choose_partition_count(ranked_lists))
    users, prefixes = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (block_interests, prefixes)
    )
    return users.cogroup(prefixes).applyInArrow(
        lambda left, right: _score_block(left, right, top_k), schema
    )


def _score_block(interests: pa.Table, prefixes: pa.Table, top_k: int) -> pa.Table:
    interests = interests.sort_by("user_id")
    user_ids, list_keys, weights = (
        interests[name].combine_chunks() for name in ("user_id", "list", "interest")
    )
    neighbours = (
        pc.list_flatten(prefixes["neighbour"]).combine_chunks().dictionary_encode()
    )
    codes = neighbours.indices.to_numpy()
    similarities = pc.list_flatten(prefixes["closeness"]).to_numpy()
    seen = (
        pc.index_in(list_keys.field("product_id"), neighbours.dictionary)
        .fill_null(-1)
        .to_numpy()
    )

    # A product without neighbours gets index -1, which points to an empty sentinel prefix appended at the end.
    prefix_idx = (
        pc.index_in(
            list_keys.field("product_id"), prefixes["product_id"].combine_chunks()
        )
        .fill_null(-1)
        .to_numpy()
    )
    sizes = np.append(pc.list_value_length(prefixes["neighbour"]).to_numpy(), 0)
    offsets = (np.cumsum(sizes) - sizes)[prefix_idx]
    lengths = sizes[prefix_idx]
    interest = weights.to_numpy()
    tail_bounds = np.append(prefixes["rest"].to_numpy(), 0)[prefix_idx] * interest

    results = []
    for start, end in pairwise([0, *pc.run_end_encode(user_ids).run_ends.to_pylist()]):
        user_rows = slice(start, end)
        list_idx = np.repeat(np.arange(end - start), lengths[user_rows])
        entry_idx = (
            offsets[user_rows] + lengths[user_rows] - np.cumsum(lengths[user_rows])
        )[list_idx] + np.arange(len(list_idx))
        contributions = similarities[entry_idx] * interest[user_rows][list_idx]
        products, scores, counts, unread = _select_user_candidates(
            list_idx,
            codes[entry_idx],
            contributions,
            tail_bounds[user_rows],
            seen[user_rows],
            top_k,
        )
        results.append(
            (np.full(len(products), start), products, scores, counts, unread + start)
        )

    row_idx, products, scores, counts, unread = map(
        np.concatenate, zip(*results, strict=True)
    )
    list_idx = pa.StructArray.from_arrays(
        [list_keys, weights], ["list", "interest"]
    ).take(unread)
    return pa.table(
        {
            "user_id": user_ids.take(row_idx),
            "product_id": neighbours.dictionary.take(
                pa.array(products, mask=products < 0)
            ),
            "score": scores,
            "unread": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts)), list_idx
            ),
        }
    )


def _select_user_candidates(
    list_idx: np.ndarray,
    product_codes: np.ndarray,
    contributions: np.ndarray,
    tail_bounds: np.ndarray,
    seen: np.ndarray,
    top_k: int,
) -> tuple[np.ndarray, ...]:
    """Return one user's candidates, their partial scores, unread list counts and flattened unread list indices.

    `max_remaining` is an upper bound on what the unread list tails can add to a score, and `threshold` is the k-th
    highest partial score. The user is resolved once no product outside the prefixes can reach the top k, and the
    remaining lookups do not outnumber the contributions already read.
    """
    products, product_idx = np.unique(product_codes, return_inverse=True)
    scores = np.bincount(product_idx, contributions)
    is_unseen = ~np.isin(products, seen)
    unseen_scores = scores[is_unseen]
    max_remaining = tail_bounds.sum()
    truncated_lists = np.flatnonzero(tail_bounds)
    # The tolerance keeps products that tie with the threshold after rounding.
    threshold = (
        np.partition(unseen_scores, -top_k)[-top_k] * (1 - 1e-6)
        if 0 < top_k <= len(unseen_scores)
        else 0
    )
    is_candidate = is_unseen & (
        scores + max_remaining - np.bincount(product_idx, tail_bounds[list_idx])
        >= threshold
    )
    candidates = np.flatnonzero(is_candidate)
    if max_remaining and (
        max_remaining >= threshold
        or len(candidates) * len(truncated_lists) > len(contributions)
    ):
        return np.array([-1]), np.zeros(1), np.array([0]), _EMPTY_INDICES

    is_unread = np.ones((len(candidates), len(truncated_lists)), bool)
    was_read = is_candidate[product_idx] & (tail_bounds[list_idx] > 0)
    is_unread[
        np.searchsorted(candidates, product_idx[was_read]),
        np.searchsorted(truncated_lists, list_idx[was_read]),
    ] = False
    return (
        products[candidates],
        scores[candidates],
        is_unread.sum(axis=1),
        truncated_lists[np.nonzero(is_unread)[1]],
    )
