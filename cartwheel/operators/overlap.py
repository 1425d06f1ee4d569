"""Set similarity join: find item pairs that co-occur in many groups, such as products with the same orders or users.

Enumerating the pairs of every group is quadratic in the size of the largest one, such as a guest account that has
viewed the whole catalogue. Only small groups are self-joined. Large ones are handled exactly by prefix and size
filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008), followed by candidate verification.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from cartwheel.operators.ordered import top_n_per_group
from cartwheel.operators.sizing import get_shuffle_partitions
from cartwheel.operators.skew import replicate_per_salt, skew_join
from cartwheel.sources.scratch import materialize

# Groups up to this size are self-joined directly. This affects only performance, never the result.
SMALL_GROUP_SIZE = 64

# Skipping fewer of an item's large groups only adds candidates, and a fixed top-N limit applies before the shuffle.
_MAX_SKIPPED_GROUPS = 32

# Items whose group counts are within this factor of each other may fall in the same size band.
_BAND_FACTOR = 1.1

OverlapThreshold = Callable[[Column, Column], Column]

_ITEM_COLUMNS = ("item", "groups", "large_groups")
_PAIR_COLUMNS = tuple(f"{column}_{side}" for side in "ab" for column in _ITEM_COLUMNS)


def with_group_size(memberships: DataFrame) -> DataFrame:
    """Add `group_size` to distinct (group, item) rows."""
    return skew_join(
        memberships,
        memberships.groupBy("group").agg(count("*").alias("group_size")),
        ["group"],
    )


def overlapping_pairs(
    memberships: DataFrame,
    need: OverlapThreshold,
    min_groups: int,
    small_group: int = SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return every item pair whose number of shared groups meets its overlap threshold.

    `memberships` holds distinct (group, item) rows and is scanned several times. `need` maps the two items' group
    counts to the required overlap, and must be symmetric and non-decreasing in both arguments. Items in fewer than
    `min_groups` groups are excluded. The result has item_a < item_b, their group counts in groups_a and groups_b, and
    the exact overlap in `shared`.
    """
    sized = materialize(with_group_size(memberships))
    is_large = col("group_size") > small_group
    item_stats = (
        sized.groupBy("item")
        .agg(count("*").alias("groups"), count_if(is_large).alias("large_groups"))
        .filter(col("groups") >= min_groups)
    )
    small, large = (
        skew_join(sized.filter(size_filter), item_stats, ["item"])
        for size_filter in (~is_large, is_large)
    )
    min_overlap = need(col("groups_a"), col("groups_b"))

    # The self-join multiplies rows, so use all shuffle partitions even for a small input.
    small = small.repartition(get_shuffle_partitions(memberships.sparkSession), "group")
    pairs = (
        _select_pair_side(small, "a", "group")
        .join(_select_pair_side(small, "b", "group"), "group")
        .filter("item_a < item_b")
    )
    pairs = pairs.filter(least("groups_a", "groups_b") >= min_overlap).select(
        *_PAIR_COLUMNS, lit(1).alias("shared")
    )
    has_large_groups = not sized.filter(is_large).isEmpty()
    if has_large_groups:
        candidates = _large_group_candidates(large, need, min_groups, small_group)
        pairs = pairs.unionByName(candidates.withColumn("shared", lit(0)))
    pairs = pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))

    if has_large_groups:
        pairs_to_verify = pairs.filter(
            col("shared") + least("large_groups_a", "large_groups_b") >= min_overlap
        )
        pairs = _add_large_overlap(
            materialize(pairs_to_verify), sized.filter(is_large).select("group", "item")
        )
    return pairs.filter(col("shared") >= min_overlap).select(
        "item_a", "item_b", "groups_a", "groups_b", "shared"
    )


def _select_pair_side(df: DataFrame, side: str, *keys: str) -> DataFrame:
    return df.select(
        *keys, *(col(column).alias(f"{column}_{side}") for column in _ITEM_COLUMNS)
    )


def _large_group_candidates(
    large: DataFrame, need: OverlapThreshold, min_groups: int, small_group: int
) -> DataFrame:
    """Return candidate pairs that could meet their overlap threshold through large groups alone.

    Prefix filter: a pair with threshold t still shares a group after each item skips its t - 1 largest groups. The
    item in fewer groups needs at least the overlap it would with an item of equal group count, so it can skip more.
    This eliminates the very largest groups. Size filter: in the remaining groups, an item is joined only to the size
    bands whose threshold its large groups could meet. That join is salted to spread it across tasks.
    """
    group_count = col("groups")
    min_overlap_any = need(lit(min_groups), group_count)
    min_overlap_larger = need(group_count, group_count)
    eligible = large.filter(col("large_groups") >= min_overlap_any)
    largest_groups = top_n_per_group(
        eligible, ["item"], [desc("group_size"), "group"], _MAX_SKIPPED_GROUPS
    )
    eligible = materialize(
        eligible.join(
            largest_groups.select("item", "group", "place"), ["item", "group"], "left"
        )
    )

    def filter_prefix(min_overlap: Column) -> DataFrame:
        return eligible.filter(coalesce("place", "large_groups") >= min_overlap)

    smaller_items = filter_prefix(min_overlap_larger).withColumn(
        "band", floor(log(_BAND_FACTOR, group_count))
    )
    bands = smaller_items.groupBy("group", "band").agg(
        F.min("groups").alias("least"), F.max("large_groups").alias("most")
    )
    larger_items = skew_join(filter_prefix(min_overlap_any), bands, ["group"]).filter(
        (col("least") <= group_count)
        & (least("large_groups", "most") >= need(col("least"), group_count))
    )
    num_salts = least(
        ceil(col("group_size") / small_group),
        lit(get_shuffle_partitions(large.sparkSession)),
    )
    keys = ["group", "band", "lane"]
    salted = smaller_items.withColumn("lane", pmod(xxhash64("item"), num_salts))
    pairs = _select_pair_side(salted, "a", *keys).join(
        _select_pair_side(replicate_per_salt(larger_items, num_salts), "b", *keys), keys
    )
    ordered_pair_exprs = (
        f"IF(item_a < item_b, {column}_{side}, {column}_{other}) AS {column}_{side}"
        for side, other in ("ab", "ba")
        for column in _ITEM_COLUMNS
    )
    return pairs.filter(
        "groups_a < groups_b OR groups_a = groups_b AND item_a < item_b"
    ).selectExpr(*ordered_pair_exprs)


def _add_large_overlap(pairs: DataFrame, large_memberships: DataFrame) -> DataFrame:
    """Add the number of large groups containing both items to `shared`, probing from the item that has fewer."""
    a_has_fewer = col("large_groups_a") <= col("large_groups_b")
    probes = pairs.withColumns(
        {
            "probe": when(a_has_fewer, col("item_a")).otherwise(col("item_b")),
            "item": when(a_has_fewer, col("item_b")).otherwise(col("item_a")),
        }
    )
    probe_groups = skew_join(
        probes, large_memberships.withColumnRenamed("item", "probe"), ["probe"]
    )
    matches = probe_groups.join(
        large_memberships, ["group", "item"], "left_semi"
    ).select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    return (
        pairs.unionByName(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
