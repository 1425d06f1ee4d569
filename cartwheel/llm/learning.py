"""Training utilities shared by the two classifiers: bounded stratified sampling and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from cartwheel.llm.tasks import sanitize_text
from cartwheel.operators.combine import union_all
from cartwheel.sources.scratch import materialize

_HASH_RANGE = 2**53
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


def sample_by_label(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` full texts per label (0 and 1), returning `doc_id`, `text`, `label` and `text_hash`.

    `labels` has the columns `doc_id` and `label`. Sampling is based on a hash of `doc_id`, so it is independent of
    partitioning. Null labels, conflicting labels and empty texts are dropped. Exact duplicates and most near-duplicates
    are removed so that a model does not overfit to the rare words of a heavily duplicated text. Only the sampled ids
    are broadcast, and only their texts are shuffled.
    """
    valid_df = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", col("label").cast("int")
    )
    label_counts = dict(valid_df.groupBy("label").count().collect())
    # Pre-filter to about twice the sample size so that few rows need sorting.
    fractions = array(
        *(lit(2 * max_per_label / label_counts.get(label, 1)) for label in (0, 1))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    candidates_df = consistent_df.withColumn("label", col("label").cast("int")).filter(
        sample_key < fractions[col("label")]
    )
    sampled_df = limit_per_label(candidates_df, [sample_key, "doc_id"], max_per_label)

    texts_df = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    unique_docs_df = (
        texts_df.filter("text <> ''")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    deduped_df = unique_docs_df.groupBy(_min_shingle_hash(), "label").agg(
        expr("min(struct(doc_id, text)) AS one")
    )
    return materialize(
        deduped_df.select("one.*", "label", xxhash64("one.text").alias("text_hash"))
    )


def limit_per_label(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per label. Unlike ranking over a large window, each task emits only its local top `n`."""
    return union_all(
        df.filter(col("label") == label).orderBy(*order_by).limit(n) for label in (0, 1)
    )


def _min_shingle_hash() -> Column:
    """Return the MinHash of the five-word shingles in `text`. The collision probability is the Jaccard similarity."""
    words = split("text", " ")
    shingles = arrays_zip(
        *(F.slice(words, start, size(words)) for start in range(1, 6))
    )
    return array_min(transform(shingles, lambda shingle: xxhash64(shingle)))


def probability(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic (sigmoid) function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on targets in [0, 1] and return its coefficients and intercept.

    Uses Newton's method, halving any step that would increase the loss. The intercept has its own weak penalty, so
    single-class input yields a finite model and empty input yields one that always predicts 0.5.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)

    def compute_loss(coefs: np.ndarray) -> float:
        logits = design @ coefs.astype(design.dtype)
        return (
            np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
            + penalties @ coefs**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = probability(design @ coefs.astype(design.dtype))
        gradient = (weights * (predicted - targets)).astype(
            design.dtype
        ) @ design + penalties * coefs
        scaled = (
            design
            * np.sqrt(weights * predicted * (1 - predicted)).astype(design.dtype)[
                :, None
            ]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        previous_loss = compute_loss(coefs)
        while (new_loss := compute_loss(coefs - step)) > previous_loss:
            step /= 2
        coefs -= step
        if previous_loss - new_loss <= _CONVERGENCE_TOLERANCE * previous_loss:
            break
    return coefs[:-1], float(coefs[-1])
