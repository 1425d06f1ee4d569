"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are scanned once to compute fingerprints. Later steps work on distinct fingerprints, so exact duplicates collapse
into one node: `anchors` finds pairs within a Hamming distance, and distributed graph contraction finds the connected
components.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from cartwheel.llm.anchors import find_hamming_pairs
from cartwheel.llm.arrays import as_list
from cartwheel.llm.tasks import sanitize_text, with_text_fields
from cartwheel.operators.graph import connected_components
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `fingerprint` column with the SimHash of each full text, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every shingle, including duplicates, is
    hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text with fewer than
    `shingle_words` words is treated as one shingle. A null or empty text has fingerprint 0.
    """
    return with_text_fields(
        documents,
        text_column,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum `doc_id` in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most `max_distance`. Texts with
    no words form a group like any other. Duplicate rows are preserved. Null ids are ignored when choosing
    `component_id`, so it is null only if every `doc_id` in the group is. Other columns are ignored, and empty input
    gives empty output.
    """
    fingerprints_df = materialize(
        with_fingerprints(documents, shingle_words).select("doc_id", "fingerprint")
    )
    return _with_component_min(fingerprints_df, "doc_id", max_distance).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to one row with the minimum `doc_id`, keeping all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, then arbitrarily.
    """
    fingerprints_df = materialize(
        with_fingerprints(documents, shingle_words).select(
            _row_key().alias("key"), "fingerprint"
        )
    )
    canonical_df = _with_component_min(fingerprints_df, "key", max_distance).filter(
        "key = least"
    )
    # Use a string join key: Spark would cast a struct key to match the materialized one and shuffle the texts again.
    canonical_keys_df = canonical_df.select(col("key").cast("string")).distinct()
    keyed_df = documents.select(
        _row_key().cast("string").alias("key"), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of one UTF-8 text."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, list[int]]:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words)
            for text in as_list(texts.cast(pa.large_binary()))
        ]
    }


def _row_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(sanitize_text("text")).alias("text_hash"),
    )


def _with_component_min(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Add `least`, the minimum of `column` over the connected component of each row's fingerprint."""
    nodes_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(column).alias("least"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        find_hamming_pairs(nodes_df, "fingerprint", max_distance)
    )
    labeled_df = nodes_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    # Most fingerprints have a single row and no edges. They are their own minimum, so exclude them from the lookup.
    duplicates_df = materialize(
        labeled_df.filter("copies > 1 OR component IS NOT NULL")
    )
    connected_df = duplicates_df.filter("component IS NOT NULL")
    component_min_df = connected_df.groupBy("component").agg(
        F.min("least").alias("least")
    )
    lookup_df = skew_join(
        connected_df.drop("least"), component_min_df, ["component"]
    ).unionByName(duplicates_df.filter("component IS NULL"))
    joined_df = skew_join(
        df, lookup_df.select("fingerprint", "least"), ["fingerprint"], "left"
    )
    return joined_df.withColumn("least", coalesce("least", column))
