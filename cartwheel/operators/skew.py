"""Salted joins that spread hot keys across tasks.

A guest account, the brand 'other' or one heavily duplicated row can make up a third of a table. Adaptive query
execution splits such a key only for some plan shapes and only when shuffle statistics are exact, so `skew_join` salts
it explicitly. The salt is stored in the `lane` column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from cartwheel.operators.sizing import (
    is_broadcastable,
    is_small,
    get_shuffle_partitions,
)

# At this capacity the sketch's error is under 0.05 percent of rows, so it finds every key with 0.1 percent or more.
_SKETCH_CAPACITY = 4096
_MIN_HOT_KEY_SHARE = 0.001
_MERGE_TASKS = 512
# A hot key is split into salt buckets that each hold this fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.25


def find_heavy_hitters(
    df: DataFrame, value: Column, min_share: float, capacity: int = _SKETCH_CAPACITY
) -> DataFrame:
    """Return (value, estimated_rows, total_rows) for non-null values estimated to fill at least `min_share` of rows.

    Runs in one pass with bounded memory. The per-task sketches are merged in two levels, so that no single task has
    to read all of them.
    """
    partial_sketches = (
        df.select(
            value.alias("value"),
            pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(value, {capacity}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
    )
    return (
        partial_sketches.groupBy(lit(True))
        .agg(expr(top_k_expr).alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("value", "estimated_rows"), "total_rows")
        .filter(
            isnotnull("value")
            & (col("estimated_rows") >= col("total_rows") * min_share)
        )
    )


def coerce_join_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> list[str]:
    """Return SQL casting each join key to the sides' common type. Equal values of different types hash differently."""
    common_types = left.select(*keys).union(right.select(*keys)).dtypes
    return [f"CAST(`{key}` AS {data_type})" for key, data_type in common_types]


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key value that would overload a task to its salt count, up to about 1,000 values per key.

    Each of `keys` is a list of SQL expressions. All of them are profiled in a single pass.
    """
    if is_small(df):
        return {}
    bucket_share = (
        _SALT_BUCKET_FRACTION / get_shuffle_partitions(df.sparkSession) / len(keys)
    )
    hashes = df.select(
        explode(array(*(expr(_hash(key)) for key in keys))).alias("hash")
    )
    min_share = max(bucket_share, _MIN_HOT_KEY_SHARE / len(keys))
    capacity = _SKETCH_CAPACITY * len(keys)
    heavy_hitters = find_heavy_hitters(
        hashes, col("hash"), min_share, capacity
    ).collect()
    return {
        row.value: math.ceil(row.estimated_rows / row.total_rows / bucket_share)
        for row in heavy_hitters
    }


def salt_count(key_exprs: Sequence[str], hot: Mapping[int, int]) -> Column:
    """Return the salt count for a row's key, or 1 if it is not hot. Pass the same expressions as to `find_hot_keys`."""
    if not hot:
        return lit(1)
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot.items()
    )
    return expr(
        f"IF({_hash(key_exprs)} IN ({hashes}), map({map_entries})[{_hash(key_exprs)}], 1)"
    )


def _hash(key_exprs: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_exprs)})"


def replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per salt value, numbered from 0 in the `lane` column."""
    return df.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on `keys`, keeping the left side's key columns. With `null_safe`, null matches null."""
    # Put string keys last: sorting is fast only with a selective first key, which strings like event type rarely are.
    string_columns = (
        {name for name, data_type in right.dtypes if data_type == "string"}
        if len(keys) > 1
        else set()
    )
    right_aliases = {
        key: f"_right_{key}"
        for key in sorted(keys, key=lambda key: key in string_columns)
    }
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    skew_of: DataFrame | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key; `how` is inner, left, left_semi or left_anti.

    A lookup table within the broadcast threshold uses a plain join. Otherwise, rows with a hot key are salted by
    their input partition id, and the matching lookup rows are replicated for every salt value. This spreads even
    identical rows and is deterministic across task retries.

    Hot keys are detected in `skew_of`, if given: an upstream DataFrame with the same keys that is cheaper to compute.
    Pass a result of `find_hot_keys` as `hot` to skip detection.
    """
    if hot is None:
        profiled_df = df if skew_of is None else skew_of
        hot = (
            {}
            if is_small(profiled_df) or is_broadcastable(lookup_df)
            else find_hot_keys(profiled_df, coerce_join_keys(keys, df, lookup_df))
        )
    if not hot or is_broadcastable(lookup_df):
        return join_on(df, lookup_df, keys, how, null_safe)
    num_salts = salt_count(coerce_join_keys(keys, df, lookup_df), hot)
    salted = df.withColumn("lane", pmod(spark_partition_id(), num_salts))
    return join_on(
        salted,
        replicate_per_salt(lookup_df, num_salts),
        [*keys, "lane"],
        how,
        null_safe,
    ).drop("lane")
