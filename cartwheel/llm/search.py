"""Exact top-k search by integer inner product, over sparse or dense vectors.

Documents are partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard and
runs one query block against it using `max_score`, then the per-shard top-k results are merged. Nothing is broadcast,
so both sides can be large.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from cartwheel.llm.max_score import ShardIndex
from cartwheel.llm.tasks import ship_package
from cartwheel.operators.ordered import top_n_per_group
from cartwheel.operators.sizing import get_shuffle_partitions
from cartwheel.sources.scratch import materialize

_COGROUP_KEY = ("shard", "block")
# Inputs with fewer weights than this are not split just to increase parallelism.
_MIN_ENTRIES_PER_TASK = 2**16


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return `id` and `weights`, a map from each dimension to floor(scale * component).

    Vectors that are null or contain a null, infinite or NaN component are dropped.
    """
    vectors_df = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    finite_df = vectors_df.filter(forall("vector", lambda x: F.abs(x) < float("inf")))
    entries = transform("vector", lambda x, i: struct(i, floor(x * scale)))
    return finite_df.select("id", map_from_entries(entries).alias("weights"))


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_entries: int = 2**20,
    block_entries: int = 2**20,
) -> DataFrame:
    """Return up to k top-scoring documents per query, as query_id, rank (1-based), doc_id and score.

    Both inputs have an integer `id` and `weights`, a map from integer terms to integer weights. Missing or null
    weights count as 0, so vectors may differ in length or be empty. Ties are broken by ascending id. Rows with a null
    id or map are dropped. Neither input is deduplicated: each document row is a separate candidate, and each query row
    gets its own results. `skip_own_id` excludes documents with the same id as the query. Other columns are ignored,
    empty input gives empty output, and weights whose scores would overflow 64 bits raise an error.

    A task holds about `shard_entries` document weights and at most about `block_entries` query weights. Each side is
    shuffled once per partition of the other, which is cheapest when the two sizes are equal. Smaller blocks are used
    only when cores would otherwise be idle.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents, n_shards = _partition_evenly(documents, "shard", shard_entries)
    queries, n_blocks = _partition_evenly(
        queries,
        "block",
        block_entries,
        2 * spark.sparkContext.defaultParallelism // n_shards,
    )

    def replicate_and_group(df: DataFrame, partition_column: str, n_partitions: int):
        replicated_df = df.withColumn(
            partition_column,
            explode(sequence(lit(0).cast("bigint"), lit(n_partitions - 1))),
        )
        # Each (shard, block) group is small but compute-heavy, so partitions must not be coalesced by size.
        return replicated_df.repartition(
            get_shuffle_partitions(spark), *_COGROUP_KEY
        ).groupBy(*_COGROUP_KEY)

    cogrouped = replicate_and_group(queries, "shard", n_shards).cogroup(
        replicate_and_group(documents.drop("row"), "block", n_blocks)
    )
    candidates_df = cogrouped.applyInArrow(
        partial(_search_shard, k, skip_own_id),
        "row long, query_id long, doc_id long, score long",
    )
    top_k_df = top_n_per_group(candidates_df, ["row"], [desc("score"), "doc_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "doc_id", "score")


def _partition_evenly(
    df: DataFrame,
    partition_column: str,
    entries_per_partition: int,
    target_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Assign row ids and hash them evenly into partitions. The ids are materialized to be stable across retries."""
    indexed_df = materialize(
        df.filter("id IS NOT NULL AND weights IS NOT NULL").select(
            monotonically_increasing_id().alias("row"),
            col("id").cast("bigint"),
            map_keys("weights").alias("terms"),
            map_values("weights").cast("array<bigint>").alias("weights"),
        )
    )
    n_entries = indexed_df.select(F.sum(size("terms") + 1)).first()[0] or 0
    n_partitions = max(
        n_entries // entries_per_partition + 1,
        min(target_partitions, n_entries // _MIN_ENTRIES_PER_TASK + 1),
    )
    return (
        indexed_df.withColumn(
            partition_column, pmod(xxhash64("row"), lit(n_partitions))
        ),
        n_partitions,
    )


def _search_shard(
    k: int, skip_own_id: bool, queries: pa.Table, documents: pa.Table
) -> pa.Table:
    documents = documents.sort_by("id")
    terms = documents["terms"].combine_chunks()
    weights = documents["weights"].combine_chunks()
    index = ShardIndex(
        documents["id"].to_numpy(),
        pc.list_parent_indices(terms).to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().fill_null(0).to_numpy(),
    )
    results = [np.empty((4, 0), np.int64)]
    for query in queries.to_pylist():
        query_weights = dict(zip(query["terms"], query["weights"], strict=True))
        ids, scores = index.search(
            query_weights, k, query["id"] if skip_own_id else None
        )
        results.append(
            np.stack(np.broadcast_arrays(query["row"], query["id"], ids, scores))
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["row", "query_id", "doc_id", "score"]
    )
