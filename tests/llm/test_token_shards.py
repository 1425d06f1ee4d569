"""Tests that grammar-compressed token shards are lossless, preserve order and support random access."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries, re_pair
from cartwheel.llm.token_shards import TokenFile, read_token_shards, write_token_shards
from cartwheel.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    encode_with_reference_tokenizer,
    many_examples,
    generate_text,
    load_sample_rows,
)
from tests.support.fixtures import collect_multiset, get_sample_dir, settings

VOCABULARY_FILE = "byte_bpe_50k.json"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

PHRASES = st.lists(
    st.sampled_from([0, 1, 2, 50_256, re_pair.ID_LIMIT - 1]), min_size=1, max_size=8
)
REPEATED_PHRASES = st.lists(
    st.tuples(PHRASES, st.integers(1, 150)), min_size=1, max_size=8
)


@many_examples
@given(repeats=REPEATED_PHRASES, data=st.data())
def test_grammar_decodes_arbitrary_ranges(repeats, data):
    ids = np.array([token for phrase, count in repeats for token in phrase * count])
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    grammar = re_pair.Grammar(re_pair.compress(ids))
    assert grammar.read(0, len(ids)).tolist() == ids.tolist()
    assert grammar.read(start, stop).tolist() == ids[start:stop].tolist()


def test_replaces_most_frequent_pair_first_and_nests_rules():
    sequence, rules, lengths = re_pair.replace_pairs(
        np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 1, 2, 5, 1, 2]), first_rule=6
    )
    assert (sequence.tolist(), rules.tolist()) == (
        [7, 3, 7, 4, 7, 5, 6],
        [[1, 2], [0, 6]],
    )
    assert lengths[6:].tolist() == [2, 3]


def test_repeated_passage_compresses_with_low_overhead():
    passage = np.random.default_rng(1).integers(0, 50_000, 2000)
    assert len(re_pair.compress(np.tile(passage, 200))) < 4 * len(
        re_pair.compress(passage)
    )


def test_rejects_out_of_range_token_ids():
    with pytest.raises(ValueError, match="each below"):
        re_pair.compress(np.array([re_pair.ID_LIMIT]))


def write(spark, rows, output_dir, **options):
    with settings(spark, NO_COALESCE_CONF):
        write_token_shards(
            frame(spark, rows),
            str(output_dir),
            get_tokenizer_path(VOCABULARY_FILE),
            end_id=2,
            **options,
        )


def test_edge_case_rows_round_trip_as_one_ordered_stream(spark, tmp_path):
    output_dir = tmp_path / "a földer 100%"
    write(spark, EDGE_CASE_ROWS, output_dir, shard_tokens=5000)
    rows = read_token_shards(spark, str(output_dir)).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter(
        encode_with_reference_tokenizer(VOCABULARY_FILE, EDGE_CASE_ROWS, 2)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) // 4 for row in rows[:-1]), initial=0)
    )


def test_reads_by_doc_id_range_and_token_offset(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 90, doc_id)) for doc_id in range(0, 400, 2)]
    write(spark, rows, tmp_path, shard_tokens=700)
    full_df = read_token_shards(spark, str(tmp_path))
    for min_id, max_id in ((101, 260), (51, 51)):
        assert collect_multiset(
            read_token_shards(spark, str(tmp_path), (min_id, max_id))
        ) == collect_multiset(full_df.filter(full_df.doc_id.between(min_id, max_id)))

    stream = b"".join(
        ids for _, ids in encode_with_reference_tokenizer(VOCABULARY_FILE, rows, 2)
    )
    with pa.OSFile(str(min((tmp_path / "tokens").iterdir()))) as source:
        assert TokenFile(source).read(650, 1450).tobytes() == stream[4 * 650 : 4 * 1450]


def test_large_partition_is_split_into_ordered_files(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(120)]
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
    ):
        write(spark, rows, tmp_path, shard_tokens=300, file_tokens=500)
    encoded = encode_with_reference_tokenizer(VOCABULARY_FILE, rows, 2)
    token_counts = [
        row.n_tokens for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert len(token_counts) > 10
    assert max(token_counts) < 500 + max(len(ids) // 4 for _, ids in encoded)
    starts = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, ids)
        for (doc_id, ids), start in zip(encoded, starts, strict=False)
    ]
    assert collect_multiset(read_token_shards(spark, str(tmp_path))) == Counter(
        expected
    )


def test_heavily_duplicated_rows_are_distributed_across_files(spark, tmp_path):
    write(spark, [(1, "again")] * 900, tmp_path)
    doc_counts = [
        row.n_documents
        for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(doc_counts) == 900 > 2 * max(doc_counts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_sample_table_checksums_match_reference_tokenizer(spark):
    encoded = encode_with_reference_tokenizer(
        VOCABULARY_FILE, sorted(load_sample_rows()), 2
    )
    starts = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts, strict=False)
    ]
    assert collect_multiset(
        queries.stored_token_ids(spark, get_sample_dir("sf0.01"))
    ) == Counter(expected)
