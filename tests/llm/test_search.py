"""Tests that MaxScore returns the exact top-k documents and skips most postings when score bounds allow."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries
from cartwheel.llm.max_score import Postings, ShardIndex
from cartwheel.llm.search import quantize, top_k
from cartwheel.statements import statement
from tests.llm.corpus import frame, many_examples, sample
from tests.support.fixtures import collect_multiset, get_sample_dir

VECTORS = st.dictionaries(
    st.integers(0, 3) | st.integers(0, 25), st.integers(-4, 9), max_size=8
)
WEIGHTS_SCHEMA = "id bigint, weights map<bigint, bigint>"


def make_shard_index(documents):
    entries = [
        (doc_index, *entry)
        for doc_index, weights in enumerate(documents)
        for entry in weights.items()
    ]
    return ShardIndex(
        np.arange(len(documents)), *np.array(entries, np.int64).reshape(-1, 3).T
    )


def compute_reference_top_k(query, documents, k, excluded_id=None):
    def score(weights):
        return sum(
            (query_weight or 0) * (weights.get(term) or 0)
            for term, query_weight in query.items()
        )

    hits = [
        (doc_id, score(weights))
        for doc_id, weights in documents
        if doc_id != excluded_id
    ]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


@many_examples
@given(documents=st.lists(VECTORS, min_size=15, max_size=40), k=st.integers(1, 18))
def test_shard_search_matches_brute_force(documents, k):
    index = make_shard_index(documents)
    for query_id, query in enumerate(documents):
        assert list(
            zip(*index.search(query, k, query_id), strict=True)
        ) == compute_reference_top_k(query, enumerate(documents), k, query_id)


def test_frequent_low_weight_term_is_only_probed_for_top_candidates(monkeypatch):
    index = make_shard_index(
        [{0: 1 + i % 3} | ({1: 50 + i} if i % 100 == 0 else {}) for i in range(2000)]
    )
    traverse = Postings.traverse
    probe = Postings.probe
    traversed = []
    probed = []
    monkeypatch.setattr(
        Postings,
        "traverse",
        lambda self, *args: traversed.append(self) or traverse(self, *args),
    )
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda self, documents: probed.extend(documents) or probe(self, documents),
    )
    assert index.search({0: 1, 1: 1}, 3)[0].tolist() == [1900, 1800, 1700]
    assert (len(traversed), len(set(probed))) == (1, 3)


@pytest.mark.parametrize(
    ("weight", "factor"),
    [(2**13, 2**11), (2**14, 2**15), (2**29, 1), (2**40, 2), (1, 2**40)],
)
def test_scores_near_and_beyond_int32_limits_are_exact(weight, factor):
    rng = random.Random(3)
    documents = [
        {term: weight * rng.randint(-4, 4) for term in rng.sample(range(9), 2)}
        for _ in range(200)
    ]
    documents.append({9: 0})
    query = {term: factor * rng.randint(-4, 4) for term in range(9)} | {9: 2**62}
    actual = zip(*make_shard_index(documents).search(query, 7), strict=True)
    assert list(actual) == compute_reference_top_k(query, enumerate(documents), 7)


def test_int64_score_overflow_raises():
    with pytest.raises(OverflowError):
        make_shard_index([{0: 2**40}]).search({0: 2**40}, 1)


def test_top_k_across_shards_and_blocks_is_exact_for_edge_case_rows(spark):
    rng = random.Random(2)
    valid_rows = [
        (doc_id, {term: rng.randint(-3, 3) for term in rng.sample(range(8), 4)})
        for doc_id in range(60)
    ]
    valid_rows += [(doc_id, {0: 3, 1: 3}) for doc_id in range(100, 140)]
    valid_rows += [
        (-5, {}),
        (7, {1: None, 2: 9}),
        (7, {1: None, 2: 9}),
        (200, dict.fromkeys(range(5000), 1)),
    ]
    vectors_df = frame(
        spark, [*valid_rows, (None, {0: 99}), (300, None)], WEIGHTS_SCHEMA
    )
    result_df = top_k(
        vectors_df,
        vectors_df,
        5,
        skip_own_id=True,
        shard_entries=1000,
        block_entries=2500,
    )
    assert collect_multiset(result_df) == Counter(
        (query_id, rank, *hit)
        for query_id, query in valid_rows
        for rank, hit in enumerate(
            compute_reference_top_k(query, valid_rows, 5, query_id), 1
        )
    )


def test_top_k_handles_fewer_than_k_documents_and_empty_inputs(spark):
    single_row_df = frame(spark, [(1, {0: -2})], WEIGHTS_SCHEMA)
    empty_df = frame(spark, [], WEIGHTS_SCHEMA)
    assert top_k(single_row_df, single_row_df, 3).collect() == [(1, 1, 1, 4)]
    assert (
        top_k(single_row_df, empty_df, 3).collect()
        == top_k(empty_df, single_row_df, 3).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")]]
    df = frame(
        spark,
        list(enumerate([[0.5, -0.001, 0.0], [], *invalid_vectors])),
        "vec_id bigint, embedding array<float>",
    )
    assert dict(quantize(df, "vec_id", "embedding", 64).collect()) == {
        0: {0: 32, 1: -1, 2: 0},
        1: {},
    }


def test_sample_table_nearest_vectors_match_reference_sql(spark):
    connection = duckdb.connect()
    connection.register("embeddings", sample("embeddings", "sf0.1"))
    expected = connection.sql(statement(queries.nearest_vectors)).fetchall()
    assert collect_multiset(
        queries.nearest_vectors(spark, get_sample_dir("sf0.1"))
    ) == Counter(expected)
