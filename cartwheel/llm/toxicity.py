"""A toxicity classifier trained with weak supervision (Ratner et al., 2017).

1. Hand-written lexicon and regex labelling functions are extended with lexicons mined from any available labels.
2. All labelling functions are applied to every document, and Spark counts the vote patterns.
3. From these counts, `label_model` estimates the accuracies and correlations of the labelling functions.
4. A linear classifier over terms is trained on the posterior labels. Only this classifier is used for inference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    when,
)

from cartwheel.llm.arrays import group_items_by_row
from cartwheel.llm.label_model import LabelModel, fit_label_model
from cartwheel.llm.learning import fit_logistic, sample_by_label, probability
from cartwheel.llm.tasks import with_text_fields
from cartwheel.llm.terms import Terms
from cartwheel.llm.voters import (
    ENGLISH_LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
    get_lexicon_terms,
    build_lexicons,
)
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize

# Capped because n labelling functions produce up to 2**n vote patterns, whose counts are collected to the driver.
_MAX_LABELLING_FUNCTIONS = 20
# A discriminative term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 8.0
# A feature is a term's count per this many words, clipped to 1. Each text's length is smoothed by adding the same
# number of words, so that a single hit does not give a short text a high density.
_DENSITY_WORDS = 100
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityClassifier:
    """A picklable linear model over terms, with the labelling functions and label model used to train it."""

    vocabulary: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    voters: tuple[LabellingFunction, ...]
    label_model: LabelModel

    def score(
        self, documents: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add or replace `score_col` with the probability that each text as a whole is toxic. Requires no shuffle.

        A null or empty text gets the same score as any text with no vocabulary terms. Rows are scored independently,
        so duplicate rows get equal scores and empty input produces empty output.
        """
        return with_text_fields(
            documents,
            text_col,
            lambda texts: {score_col: self.probabilities(texts)},
            f"`{score_col}` double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must not be null."""
        rows, cols, values = _extract_sparse_features(self.vocabulary, texts)
        return probability(
            np.bincount(rows, values * self.coefficients[cols], len(texts))
            + self.intercept
        )


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabellingFunction] = ENGLISH_LABELLING_FUNCTIONS,
    texts_per_label: int = 5000,
    max_terms: int = 500,
) -> ToxicityClassifier:
    """Train a classifier on `documents` (doc_id, text) and optional `labels` (doc_id, label), where 1 means toxic.

    The label model is fitted on the votes for all documents. Lexicons are mined from at most `texts_per_label` labelled
    texts per class. The classifier is fitted on a sample stratified by whether any labelling function fired, with the
    same limit per stratum, and reweighted to match the corpus; see `sample_by_label`. Its vocabulary consists of the
    lexicon terms and at most `max_terms` others. If `documents` is empty, the classifier always predicts 0.5.
    """
    if labels is None:
        labels = documents.select("doc_id", lit(0).alias("label")).limit(0)
    mined_terms = _select_discriminative_terms(
        sample_by_label(documents, labels, texts_per_label), "label", max_terms
    )
    voters = (*voters, *build_lexicons(mined_terms))
    if len(voters) > _MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"there are {len(voters)} voters with the mined ones; join some to get to {_MAX_LABELLING_FUNCTIONS}"
        )

    with_votes_df = with_text_fields(
        documents, "text", partial(_compute_vote_masks, voters), "ballot int"
    )
    votes_df = materialize(with_votes_df.select("doc_id", "ballot"))
    gold_df = (
        labels.groupBy("doc_id")
        .agg(avg("label").alias("known"))
        .filter("known IN (0, 1)")
    )
    votes, n_unlabelled, n_labelled = _count_vote_patterns(
        skew_join(votes_df, gold_df, ["doc_id"], "left"), len(voters)
    )
    label_model = fit_label_model(votes, n_unlabelled, n_labelled)

    def compute_posteriors(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "toxic": label_model.posterior(
                apply_labelling_functions(voters, Terms(texts))
            )
        }

    sample_df = sample_by_label(
        documents,
        votes_df.selectExpr("doc_id", "int(ballot <> 0) AS label"),
        texts_per_label,
    )
    scored_df = with_text_fields(
        sample_df.join(gold_df, "doc_id", "left"),
        "text",
        compute_posteriors,
        "toxic double",
    )
    # Gold labels take precedence over the label model's posterior.
    train_df = materialize(scored_df.withColumn("toxic", coalesce("known", "toxic")))
    vocabulary = tuple(
        sorted(
            {
                *get_lexicon_terms(voters),
                *_select_discriminative_terms(train_df, "toxic", max_terms),
            }
        )
    )
    stratum_sizes = np.bincount(
        votes.any(axis=1), n_unlabelled + n_labelled.sum(axis=0), 2
    )
    return ToxicityClassifier(
        vocabulary,
        *_fit_term_weights(train_df, vocabulary, stratum_sizes),
        voters,
        label_model,
    )


def _compute_vote_masks(
    voters: Sequence[LabellingFunction], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Encode each text's votes as a bitmask with one bit per labelling function."""
    return {
        "ballot": apply_labelling_functions(voters, Terms(texts))
        @ (1 << np.arange(len(voters)))
    }


def _count_vote_patterns(
    votes_df: DataFrame, voters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate vote bitmasks (`ballot`) and nullable gold labels (`known`) into the arguments of `fit_label_model`."""
    count_exprs = count("*"), expr("count_if(known = 0)"), expr("count_if(known = 1)")
    counts = votes_df.groupBy("ballot").agg(*count_exprs).toArrow()
    patterns, totals, clean, toxic = (
        column.to_numpy() for column in counts.sort_by("ballot").columns
    )
    return (
        (patterns[:, None] >> np.arange(voters) & 1).astype(bool),
        totals - clean - toxic,
        np.stack([clean, toxic]),
    )


def _select_discriminative_terms(
    df: DataFrame, label_col: str, limit: int
) -> list[str]:
    """Return the terms most indicative of toxicity, most significant first. `label_col` holds values from 0 to 1.

    Larger samples contain more spurious associations, so a term's likelihood ratio must reach the number of texts.
    """
    n_texts, n_toxic = df.agg(count("*"), F.sum(label_col)).first()
    if not n_toxic or n_toxic == n_texts:
        return []
    n_clean = n_texts - n_toxic
    terms_df = with_text_fields(
        df,
        "text",
        lambda texts: {"terms": Terms(texts).distinct()},
        "terms array<string>",
    )
    term_counts_df = (
        terms_df.select(explode("terms").alias("term"), col(label_col).alias("share"))
        .groupBy("term")
        .agg(F.sum("share").alias("toxic"), F.sum(1 - col("share")).alias("clean"))
    )

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / (count_a + count_b))).otherwise(0)
            for n in (count_a, count_b)
        )

    toxic_freq = col("toxic")
    clean_freq = col("clean")
    split_loglik = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    significant_df = (
        term_counts_df.filter(toxic_freq / n_toxic >= _MIN_LIFT * clean_freq / n_clean)
        .withColumn(
            "significance", split_loglik - log_likelihood(lit(n_toxic), lit(n_clean))
        )
        .filter(col("significance") >= math.log(n_texts))
    )
    return [
        row.term
        for row in significant_df.orderBy(
            F.round("significance", 6).desc(), "term"
        ).take(limit)
    ]


def _extract_sparse_features(
    vocabulary: Sequence[str], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format: row indices, column indices and values."""
    terms = Terms(texts)
    rows, cols, counts = terms.counts(pa.array(vocabulary, pa.string()))
    return (
        rows,
        cols,
        np.minimum(1, counts * _DENSITY_WORDS / (terms.n_words[rows] + _DENSITY_WORDS)),
    )


def _fit_term_weights(
    train_df: DataFrame, vocabulary: Sequence[str], stratum_sizes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the classifier to the soft labels in `toxic`. `stratum_sizes` is the corpus document count per `label`."""

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        rows, cols, values = _extract_sparse_features(vocabulary, texts)
        return {
            "places": group_items_by_row(rows, cols, len(texts)),
            "values": group_items_by_row(rows, values, len(texts)),
        }

    features_df = with_text_fields(
        train_df, "text", featurize, "places array<int>, values array<float>"
    )
    table = features_df.drop("text").toArrow().sort_by("text_hash")
    cols = table["places"].combine_chunks()
    values = table["values"].combine_chunks()
    features = np.zeros((len(table), len(vocabulary)), np.float32)
    features[pc.list_parent_indices(cols).to_numpy(), cols.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )

    strata = table["label"].to_numpy()
    sample_weights = (
        stratum_sizes[strata]
        / np.bincount(strata, minlength=2)[strata]
        * len(table)
        / max(stratum_sizes.sum(), 1)
    )
    return fit_logistic(
        features, table["toxic"].to_numpy(), _L2_PENALTY, sample_weights
    )
