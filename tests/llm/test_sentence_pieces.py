"""Tests that streaming Viterbi tokenization matches the SentencePiece library and round-trips through decoding."""

import random
import struct
from collections import Counter
from functools import cache
from itertools import chain, cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartwheel.llm import queries
from cartwheel.llm.piece_model import PieceType, PieceModel
from cartwheel.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from cartwheel.llm.tokenizing import get_tokenizer_path
from cartwheel.llm.viterbi import MergeViterbi, UnigramViterbi
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    frame,
    many_examples,
    load_sample_rows,
)
from tests.support.fixtures import get_sample_dir

MODEL_FILE = get_tokenizer_path("piece_bpe_32k.model")
# Synthetic user-defined pieces, some of which overlap each other or normal pieces.
SYMBOLS = ["<mask>", "<mask>>", "sk><", "\n\n", "b▁ba▁a", "é漢"]


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text, score=0.0, kind=PieceType.NORMAL):
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def make_unigram_model():
    """Build a serialized unigram model with a synthetic a/b vocabulary. Integer scores make many paths tie."""
    rng = random.Random(5)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    normal_pieces = [
        piece(text, -rng.randint(1, 6))
        for text in ["a", "b", "▁", "ac", *rng.sample(ngrams, 40)]
    ]
    return b"".join(
        [
            piece("<unk>", kind=PieceType.UNKNOWN),
            piece("<s>", kind=PieceType.CONTROL),
            *normal_pieces,
        ]
    )


@cache
def codec_and_library(kind):
    model_proto = (
        MODEL_FILE.read_bytes() if kind.startswith("bpe") else make_unigram_model()
    )
    if kind.endswith("with symbols"):
        model_proto += b"".join(
            piece(symbol, kind=PieceType.USER_DEFINED) for symbol in SYMBOLS
        )
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


def assert_matches_reference_tokenizer(kind, texts):
    codec, reference = codec_and_library(kind)
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@many_examples
@given(
    texts=st.lists(
        EDGE_CASE_TEXTS | st.text(" a=", max_size=60), min_size=1, max_size=20
    )
)
def test_bpe_pieces_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer("bpe", texts)


@many_examples
@given(texts=st.lists(st.text("aabb c?", max_size=50), min_size=1, max_size=20))
def test_unigram_pieces_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer("unigram", texts)


@pytest.mark.parametrize("kind", ["bpe with symbols", "unigram with symbols"])
@many_examples
@given(
    parts=st.lists(
        st.lists(
            st.sampled_from([*SYMBOLS, *"ab \n><é", "<ma", "b ba a"]), max_size=20
        ),
        min_size=1,
    )
)
def test_user_defined_pieces_match_reference_tokenizer(kind, parts):
    assert_matches_reference_tokenizer(
        kind, ["".join(fragments) for fragments in parts]
    )


@pytest.mark.parametrize("decoder", [UnigramViterbi, MergeViterbi])
def test_emits_pieces_incrementally_from_unbounded_stream(decoder):
    consumed = []
    stream = (consumed.append(char) or char for char in cycle("abcab"))
    pieces = list(
        islice(
            decoder(
                {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "abc": -2.5}
            ).segment(stream),
            500,
        )
    )
    assert len(consumed) - len("".join(pieces)) <= 3


def test_emits_no_pieces_until_paths_converge():
    decoder = UnigramViterbi({"a": -5, "b": -5, "ab": -1, "ba": -1, "bc": -1, "c": -20})
    assert list(decoder.segment("ab" * 20)) == ["ab"] * 20
    assert list(decoder.segment(chain("ab" * 20, "c"))) == ["a", *["ba"] * 19, "bc"]


def test_edge_case_rows_round_trip(spark):
    _, reference = codec_and_library("bpe")
    rows = decode_pieces(
        encode_pieces(frame(spark, EDGE_CASE_ROWS), MODEL_FILE),
        MODEL_FILE,
        text="title",
    ).collect()
    assert Counter((row.doc_id, row.title) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        row.ids == reference.encode(row.text or "") and row.piece == "extra"
        for row in rows
    )


def test_decode_handles_null_empty_control_and_invalid_ids(spark):
    ids_by_case = {
        "null": None,
        "none": [],
        "marks": [1, 415, 2],
        "outside": [None, -1, 32000],
        "half": [3 + 0xC3],
    }
    decoded_df = decode_pieces(
        spark.createDataFrame(ids_by_case.items(), "name string, ids array<int>"),
        MODEL_FILE,
    )
    expected = {
        "null": "",
        "none": "",
        "marks": "The",
        "outside": " ⁇ " * 3,
        "half": "�",
    }
    assert dict(decoded_df.select("name", "text").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(encode_pieces(frame(spark, []), MODEL_FILE), MODEL_FILE).collect()
        == []
    )


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        PieceModel(make_unigram_model() + piece("<mask>", kind=PieceType.UNUSED))


def test_sample_table_ids_match_reference_tokenizer(spark):
    _, reference = codec_and_library("bpe")
    rows = queries.sentence_piece_ids(spark, get_sample_dir("sf0.001")).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in load_sample_rows("sf0.001")
    }
    assert all(row.round_trips for row in rows)
