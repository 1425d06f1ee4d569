"""Tests for sequence packing: exactly-once token coverage, low padding overhead and sum-of-squares placement."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from cartwheel.llm import queries
from cartwheel.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    explode_sequence_pieces,
)
from cartwheel.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    encode_with_reference_tokenizer,
    load_sample_rows,
)
from tests.support.fixtures import get_sample_dir

VOCABULARY_FILE = "word_bpe_49k.json"


def make_document(doc_id, size):
    return Piece(doc_id, size, 0, np.arange(size))


def test_packer_picks_fullest_level_that_minimizes_sum_of_squares():
    capacity, rng, level_counts = 20, random.Random(1), Counter()
    packer = SumOfSquaresPacker(capacity)

    def simulate_placement(level, size):
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < capacity}
        )

    for doc_id in range(600):
        size = rng.choice([3, 7, 11, 12, rng.randint(1, capacity)])
        candidates = [level for level in (0, *level_counts) if level + size <= capacity]
        _, best_level = max(
            (
                -sum(count**2 for count in simulate_placement(level, size).values()),
                level,
            )
            for level in candidates
        )
        assert packer.best_level(size) == best_level
        assert len(packer.place(make_document(doc_id, size))) == (
            best_level + size == capacity
        )
        level_counts = simulate_placement(best_level, size)


def test_documents_that_fit_together_are_not_split():
    sizes = [34, 33, 33, 60, 40] * 50
    windows = list(
        SumOfSquaresPacker(100, tolerated_gap=100).pack(
            make_document(*item) for item in enumerate(sizes)
        )
    )
    assert sum(map(len, windows)) == len(sizes)
    assert len(windows) <= 103


@pytest.mark.parametrize("most_open_tokens", [5000, 10**6])
def test_documents_that_do_not_fit_together_are_split_to_fill_windows(most_open_tokens):
    windows = list(
        SumOfSquaresPacker(100, 0, most_open_tokens).pack(
            make_document(doc_id, 51) for doc_id in range(500)
        )
    )
    assert len(windows) <= 260
    packed_tokens = sorted(
        (piece.doc_id, token)
        for window in windows
        for piece in window
        for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id in range(500) for token in range(51)
    ]


def assert_valid_packing(pieces, rows, capacity):
    """Check token coverage, piece offsets and capacity, then return the length of each sequence."""

    def iter_tokens(doc_id, doc_tokens, start, ids):
        return (
            (doc_id, doc_tokens, start + i, token)
            for i, token in enumerate(np.frombuffer(ids, "<u4").tolist())
        )

    packed_tokens = Counter(
        token
        for p in pieces
        for token in iter_tokens(p.doc_id, p.doc_tokens, p.start, p.ids)
    )
    encoded = encode_with_reference_tokenizer(VOCABULARY_FILE, rows, 1)
    assert packed_tokens == Counter(
        token
        for doc_id, ids in encoded
        for token in iter_tokens(doc_id, len(ids) // 4, 0, ids)
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.length == len(piece.ids) > 0
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        lengths.append(length)
    assert max(lengths) <= capacity
    return lengths


def test_packs_edge_case_rows_without_losing_tokens(spark):
    sequences_df = pack_documents(
        frame(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=1,
        capacity=300,
    )
    assert_valid_packing(
        explode_sequence_pieces(sequences_df).collect(), EDGE_CASE_ROWS, 300
    )


@pytest.mark.parametrize(
    ("text", "ids"), [("a a a", [320, 320, 320, 1]), ("a a", [320, 320, 1, 9, 9, 9])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, ids):
    (sequence,) = pack_documents(
        frame(spark, [(1, text)]), get_tokenizer_path(VOCABULARY_FILE), 1, 6, pad_id=9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids


def test_empty_input_returns_no_rows(spark):
    assert queries.training_pieces(frame(spark, [])).collect() == []


def test_packs_sample_table_with_low_padding_overhead(spark):
    pieces = queries.training_pieces(
        queries.read(spark, get_sample_dir("sf0.001"), "documents")
    ).collect()
    lengths = assert_valid_packing(pieces, load_sample_rows("sf0.001"), 2048)
    assert len(lengths) <= sum(lengths) // 2048 + 2
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert queries.packed_pieces(spark, get_sample_dir("sf0.001")).collect() == [
        piece[:-1] for piece in pieces
    ]
