"""Building blocks of an insert-only merge: find unmatched rows, prune the target and assign surrogate ids.

The target holds years of data, while the source holds one delivery. `prune_by_range` avoids scanning most of the
target, and `prune_by_bloom_filter` avoids shuffling most of the rest. Neither changes the result.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    spark_partition_id,
    try_add,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from cartwheel.functions.times import month_start, interval_literal
from cartwheel.operators.bloom import BloomFilter
from cartwheel.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    is_small,
    get_shuffle_partitions,
)
from cartwheel.operators.skew import coerce_join_keys, join_on, skew_join

# Maximum size of the broadcast Bloom filter, in rows of two longs. The false positive rate is 3 percent at 30 million
# keys and 25 percent at 90 million.
_FILTER_WORDS = 2**22
_FILTER_BITS_PER_KEY = 3
# Scale the filter down for fewer keys at the same fill ratio, as each non-empty word is a row to collect and broadcast.
_KEYS_PER_WORD = 7
_MIN_FILTER_WORDS = 2**12

# An id bucket spans about a billion ids. A source with over `_MAX_RANGES` buckets or months gets one overall range.
_RANGE_BUCKET_BITS = 30
_MAX_RANGES = 32

# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
PARTITION_ROW_MASK = 2**33 - 1


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the source rows, including duplicates, that match no target row on `keys`.

    As in SQL's MERGE, a key containing a null never matches unless `null_safe` is set.
    """
    return skew_join(
        source,
        _candidate_target_keys(target, source, keys),
        keys,
        "left_anti",
        null_safe=null_safe,
    )


def find_new_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    *,
    is_distinct: bool = False,
) -> DataFrame:
    """Return the distinct source keys that match no target row. Both sides are deduplicated map-side before shuffling.

    If `is_distinct` is set and the source is much larger than the target, only keys that may match are shuffled.
    """
    source_keys = source.select(*keys)
    target_keys = _candidate_target_keys(target, source, keys)
    if not is_distinct:
        return join_on(
            source_keys.distinct(), target_keys, keys, "left_anti", null_safe
        )
    if (
        is_small(source_keys)
        or is_broadcastable(target_keys)
        or 2 * estimate_size_bytes(target_keys) > estimate_size_bytes(source_keys)
    ):
        return join_on(source_keys, target_keys, keys, "left_anti", null_safe)
    flagged = _with_may_match(source_keys, target, keys)
    unmatched = join_on(
        flagged.filter("may_match"), target_keys, keys, "left_anti", null_safe
    )
    return flagged.filter("NOT may_match").union(unmatched).drop("may_match")


def _candidate_target_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys that may occur in the source, deduplicated if they are too large to broadcast."""
    target_keys = prune_by_bloom_filter(target, source, keys).select(*keys)
    return target_keys if is_broadcastable(target_keys) else target_keys.distinct()


def prune_by_range(
    target: DataFrame, source: DataFrame, column: str, margin: timedelta | None = None
) -> DataFrame:
    """Filter out target rows that cannot match because the timestamp or id in `column` is outside the source's ranges.

    The bounds are literals, so Parquet statistics let the scan skip older loads. Each month or id bucket has its own
    range, so one outlier timestamp does not force a scan of all the years in between. Rows with a null are kept if the
    source also has a null.
    """
    if is_small(target):
        return target
    data_type = target.schema[column].dataType
    bucket = (
        month_start(column)
        if data_type == TimestampNTZType()
        else shiftright(column, _RANGE_BUCKET_BITS)
    )
    ranges = _collect_ranges(source, column, bucket)
    if len(ranges) > _MAX_RANGES:
        ranges = _collect_ranges(source, column, isnull(column))

    def in_range(min_value: str | None, max_value: str | None) -> Column:
        if min_value is None:
            return isnull(column)
        low = lit(min_value).cast(data_type)
        high = lit(max_value).cast(data_type)
        if margin:
            low = low - interval_literal(margin)
            high = high + interval_literal(margin)
        return col(column).between(low, high)

    return target.filter(
        reduce(operator.or_, (in_range(*bounds) for bounds in ranges), lit(False))
    )


def _collect_ranges(source: DataFrame, column: str, bucket: Column) -> list[Row]:
    """Return each bucket's min and max as strings. A result of `_MAX_RANGES` + 1 rows means the limit was exceeded."""
    bounds = source.groupBy(bucket.alias("stretch")).agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    )
    return bounds.drop("stretch").take(_MAX_RANGES + 1)


def prune_by_bloom_filter(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter out, at scan time, most target rows whose `keys` are not in the source. Matching rows are always kept.

    A Bloom filter of the source keys is broadcast. Its size grows with the key count up to a cap, so a very large
    source only makes it less selective. Pruning is skipped if the target is no larger than the source.
    """
    target_keys = target.select(*keys)
    if is_small(target_keys) or estimate_size_bytes(target_keys) <= estimate_size_bytes(
        source.select(*keys)
    ):
        return target
    return _with_may_match(target, source, keys).filter("may_match").drop("may_match")


def _with_may_match(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the Bloom filter flag `may_match`, which is false only for rows whose `keys` are not in `build_df`."""
    key_exprs = coerce_join_keys(keys, probe_df, build_df)
    num_words = (
        build_df.agg(approx_count_distinct(xxhash64(*map(expr, key_exprs)))).first()[0]
        // _KEYS_PER_WORD
    )
    bloom_filter = BloomFilter(
        key_exprs,
        min(max(num_words, _MIN_FILTER_WORDS), _FILTER_WORDS),
        _FILTER_BITS_PER_KEY,
    )
    return bloom_filter.test(
        probe_df, broadcast(bloom_filter.build(build_df)), "may_match"
    )


def assign_missing_ids(df: DataFrame, column: str, above: int) -> DataFrame:
    """Fill nulls in `column` with unique ids greater than `above`, without a shuffle or a count.

    With n partitions, each uses every n-th id. Gaps grow only with partition imbalance, so 64 bits suffice for any
    number of loads. The ids are nondeterministic across task retries: write the result once and use only the ids read
    back from that write.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    offset = (
        monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK) * num_partitions
        + spark_partition_id()
        + 1
    )
    overflow_error = raise_error(lit(f"no 64-bit ids are left above {above}"))
    new_id = try_add(offset, lit(above).cast("bigint"))
    return df.coalesce(num_partitions).withColumn(
        column, coalesce(column, new_id, overflow_error)
    )


def get_max_id(df: DataFrame, column: str, at_least: int = 0) -> int:
    """Return the maximum id in `column`, or `at_least` if none is greater. Each task returns only its local maximum."""
    max_row = (
        df.select(column).filter(col(column) > at_least).orderBy(desc(column)).first()
    )
    return max_row[0] if max_row else at_least
