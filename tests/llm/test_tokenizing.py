"""Tests that cached fragment encoding yields the same token IDs as running the reference tokenizer on the full text."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm.fragments import FragmentEncoder
from cartwheel.llm.tokenizing import load_encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, many_examples, generate_text


@cache
def encoder_and_library(name, normalizer):
    config = json.loads(get_tokenizer_path(name).read_bytes())
    tokenizer_json = json.dumps(
        config | {"normalizer": {"type": normalizer}} if normalizer else config
    ).encode()
    reference = Tokenizer.from_buffer(tokenizer_json)
    reference.encode_special_tokens = True
    return load_encoder(tokenizer_json), reference


@pytest.mark.parametrize(
    ("name", "normalizer"),
    [
        ("byte_bpe_50k.json", None),
        ("word_bpe_49k.json", None),
        ("byte_bpe_50k.json", "NFKC"),
    ],
)
@many_examples
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=20))
def test_token_ids_match_reference_tokenizer(name, normalizer, texts):
    encoder, reference = encoder_and_library(name, normalizer)
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def make_recording_encoder(calls, capacity):
    def encode_fragment(fragment):
        calls.append(fragment)
        return list(fragment.encode())

    return FragmentEncoder(lambda data: data[1:] == ord(" "), encode_fragment, capacity)


def test_undersized_cache_does_not_change_token_ids():
    encoder = make_recording_encoder([], capacity=16)
    for seed in range(20):
        text = generate_text(300, seed) + f" {'y' * 23}{seed} a\0 a"
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.astype(np.uint8).tobytes().decode() == text


def test_repeated_fragments_are_encoded_once():
    calls = []
    encoder = make_recording_encoder(calls, capacity=1000)
    for _ in range(2):
        list(encoder.encode(pa.array(["a b b", "a b"])))
    assert calls == ["a", " b"]
