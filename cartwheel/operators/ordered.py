"""Skew-resistant window operations.

A window partitioned by user or product sends all rows of a hot key to a single task. These operators split each key's
rows into consecutive blocks, such as hours or value ranges. Windows are evaluated within each block, and only one or
two rows per block are combined across the blocks of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from cartwheel.operators.sizing import get_shuffle_partitions
from cartwheel.sources.scratch import materialize

Order = Sequence[Column | str]

_BLOCK = "_block"
_NUMBERS_PER_CHUNK = 100_000


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key running `sums` and `maxima`, including the current row, and `totals` over all rows of the key.

    Keys must not be null, and `block` must be non-decreasing when rows are sorted by `order`.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    rows = rows.withColumns({_BLOCK: block, **sums, **maxima, **totals})

    key_window = Window.partitionBy(*keys)
    preceding_blocks = key_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_aggregates = rows.groupBy(*keys, _BLOCK).agg(
        *(
            coalesce(F.sum(F.sum(name)).over(preceding_blocks), lit(0)).alias(
                f"_{name}"
            )
            for name in sums
        ),
        *(
            F.max(F.max(name)).over(preceding_blocks).alias(f"_{name}")
            for name in maxima
        ),
        *(F.sum(F.sum(name)).over(key_window).alias(f"_{name}") for name in totals),
    )

    running_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = {
        **{name: F.sum(name).over(running_window) + col(f"_{name}") for name in sums},
        **{
            name: greatest(F.max(name).over(running_window), col(f"_{name}"))
            for name in maxima
        },
        **{name: col(f"_{name}") for name in totals},
    }
    return (
        rows.join(block_aggregates, [*keys, _BLOCK])
        .withColumns(results)
        .drop(_BLOCK, *(f"_{name}" for name in results))
    )


def with_running_aggregates_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `with_running_aggregates`, for orderings without natural blocks. With no keys, it ranks the whole table.

    Range partitioning produces evenly sized blocks. Its bounds are sampled, so the blocks are materialized once.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(_BLOCK, spark_partition_id())
    )
    return with_running_aggregates(
        partitioned, keys, order, col(_BLOCK), sums=sums, totals=totals
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    column: str,
    name: str,
) -> DataFrame:
    """Add the per-key lead of the non-null `column` as `name`. It is null for the last row of each key."""
    return _with_adjacent_value(rows, keys, order, block, column, name, lead)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    column: str,
    name: str,
) -> DataFrame:
    """Add the per-key lag of the non-null `column` as `name`. It is null for the first row of each key."""
    return _with_adjacent_value(rows, keys, order, block, column, name, lag)


def _with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    column: str,
    name: str,
    offset_fn: Callable[[str], Column],
) -> DataFrame:
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    is_boundary = (
        lag(column).over(block_window).isNull()
        | lead(column).over(block_window).isNull()
    )
    flagged = rows.withColumn(_BLOCK, block).withColumns(
        {name: offset_fn(column).over(block_window), "_on_edge": is_boundary}
    )
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = flagged.filter("_on_edge").withColumn(
        name, coalesce(name, offset_fn(column).over(key_window))
    )
    return (
        flagged.filter("NOT _on_edge")
        .unionByName(boundary_rows)
        .drop(_BLOCK, "_on_edge")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def explode_count(
    rows: DataFrame, count_column: str, name: str, chunk: int = _NUMBERS_PER_CHUNK
) -> DataFrame:
    """Explode each row into rows numbered 1 to its positive `count_column`. Large counts are split across tasks."""
    chunks = rows.withColumn(
        "_start", explode(sequence(lit(1), col(count_column), lit(chunk)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    numbers = sequence("_start", least(col(count_column), col("_start") + (chunk - 1)))
    return repartitioned.withColumn(name, explode(numbers)).drop("_start", count_column)
