"""Tests for the quality and toxicity classifiers, covering held-out accuracy and edge-case inputs.

The insults and low-quality text in this file are synthetic test data.
"""

import pickle
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwheel.llm import queries
from cartwheel.llm.compression_quality import train_compression_classifier
from cartwheel.llm.label_model import fit_label_model
from cartwheel.llm.learning import fit_logistic, sample_by_label, probability
from cartwheel.llm.terms import Terms
from cartwheel.llm.toxicity import train_toxicity_classifier
from cartwheel.llm.voters import ENGLISH_LABELLING_FUNCTIONS, apply_labelling_functions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    compute_confusion_matrix,
    generate_text,
    sample,
)
from tests.support.fixtures import collect_multiset, get_sample_dir

LABEL_SCHEMA = "doc_id bigint, label int"
TRAINERS = [train_compression_classifier, train_toxicity_classifier]


def compute_recall(confusion_matrix, label):
    return confusion_matrix[label, label] / (
        confusion_matrix[label, 0] + confusion_matrix[label, 1]
    )


def test_quality_classifier_recall_and_calibration_on_held_out_documents(spark):
    scores = (
        queries.quality_scores(spark, get_sample_dir("sf0.1"))
        .filter("held_out")
        .persist()
    )
    confusion_matrix = compute_confusion_matrix(scores, "quality", "sf0.1")
    assert compute_recall(confusion_matrix, 1) > 0.99
    assert compute_recall(confusion_matrix, 0) > 0.85
    positive_rate = (
        confusion_matrix[1, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total()
    assert scores.selectExpr("avg(score)").first()[0] == pytest.approx(
        positive_rate, abs=0.03
    )
    scores.unpersist()


def test_toxicity_classifier_recall_on_held_out_documents(spark):
    confusion_matrix = compute_confusion_matrix(
        queries.toxicity_scores(spark, get_sample_dir("sf0.1")), "toxic", "sf0.1"
    )
    assert compute_recall(confusion_matrix, 0) > 0.99
    assert compute_recall(confusion_matrix, 1) > 0.9


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, tmp_path, query
):
    labels = [
        (
            row | {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in sample("labels", "sf0.001").to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        sample("documents", "sf0.001").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert collect_multiset(query(spark, str(tmp_path))) == collect_multiset(
        query(spark, get_sample_dir("sf0.001"))
    )


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1), (6, 1)],
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (5, None),
            (None, 1),
            (6, 1),
            (7, 0),
            (8, 0),
            (8, 1),
            (9, 0),
        ],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_scores_all_edge_case_rows(spark, train, labels):
    documents = frame(spark, EDGE_CASE_ROWS)
    classifier = pickle.loads(
        pickle.dumps(train(documents, frame(spark, labels, LABEL_SCHEMA)))
    )
    rows = classifier.score(documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert len({(row.text or "", round(row.score, 12)) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_empty_training_set_falls_back_to_uniform_prior(spark, train):
    classifier = train(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert classifier.score(frame(spark, [])).collect() == []
    assert classifier.probabilities(pa.array(["any text"])).tolist() == [0.5]


def test_sample_by_label_is_bounded_distinct_and_independent_of_partitioning(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )
    labels = documents.selectExpr("doc_id", "int(doc_id < 20) AS label")
    samples = [
        collect_multiset(
            sample_by_label(documents.repartition(n), labels.repartition(n), 100)
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert set(samples[0].values()) == {1}
    assert 14 + 50 < len(samples[0]) <= 14 + 100


def test_weakly_supervised_classifier_generalizes_beyond_labelling_functions(spark):
    insults = [
        "you stupid clown",
        "pathetic scum",
        "shut up you idiot",
        "disgusting moron",
    ]
    rows = [
        (
            doc_id,
            generate_text(60, doc_id)
            + (f" {insults[doc_id // 5 % 4]} grobnik" if doc_id % 5 == 0 else ""),
        )
        for doc_id in range(500)
    ]
    classifier = train_toxicity_classifier(frame(spark, rows))
    texts = [
        generate_text(40, 999) + suffix
        for suffix in ("", " Grobnik!", " worthless “GROBNIK”, you idiot")
    ]
    clean_score, unlisted_term_score, abusive_score = classifier.probabilities(
        pa.array(texts)
    )
    assert clean_score < 0.05 < 0.5 < unlisted_term_score < abusive_score


def test_labelling_functions_match_whole_words_and_require_minimum_density():
    texts = [
        "You're such a LOSER.",
        "closer to the trashcan",
        "idiot " + generate_text(600),
        "f**k off",
    ]
    votes = apply_labelling_functions(
        ENGLISH_LABELLING_FUNCTIONS, Terms(pa.array(texts))
    )
    fired = [
        {
            lf.name
            for lf, vote in zip(ENGLISH_LABELLING_FUNCTIONS, row, strict=True)
            if vote
        }
        for row in votes
    ]
    assert fired == [
        {"contempt", "personal_attack"},
        set(),
        set(),
        {"masked_profanity"},
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(100_000) < 0.15
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.toxic_share == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        is_toxic @ votes.astype(int) / votes.sum(axis=0), abs=0.02
    )
    assert model.parents[5] == 4
    assert model.correlations[4, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool)) < 0.05


def test_logistic_regression_recovers_parameters_from_soft_targets():
    features = np.random.default_rng(1).normal(size=(500, 2))
    coefficients, intercept = fit_logistic(
        features, probability(features @ [2.0, -1.0] + 0.5), penalty=1e-6
    )
    assert [*coefficients, intercept] == pytest.approx([2, -1, 0.5], abs=0.01)
