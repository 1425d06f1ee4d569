"""Fast corpus-scale tokenization using a JSON tokenizer file from the `tokenizers` library.

No special tokens are added. Special-token strings in the input are encoded as ordinary text, so a document cannot
inject an end-of-document token.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartwheel.llm.fragments import FragmentEncoder

# Two common (normalizer, pre-tokenizer) configurations for byte-level BPE, as they appear in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_LOWERCASE_WORDS_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Neither configuration splits a word matching this pattern, so it can be passed directly to the BPE model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_LETTER, _VISIBLE = 1, 2


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> FragmentEncoder:
    """Return the result of `build_encoder`, memoized per process so that its cache is reused across tasks."""
    return build_encoder(definition)


def build_encoder(definition: bytes) -> FragmentEncoder:
    """Build an encoder from the contents of a tokenizer file.

    Any tokenizer is supported. Unrecognized preprocessing falls back to encoding whole texts, which is slower.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    normalize_word = _get_word_normalizer(json.loads(definition))
    if normalize_word is None:
        return FragmentEncoder(lambda data: np.zeros_like(data[1:], bool), encode_text)
    tokenize_word = tokenizer.model.tokenize

    def encode_fragment(fragment: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(fragment):
            return encode_text(fragment)
        byte_level_word, _ = codecs.charmap_decode(
            normalize_word(fragment).encode(), "strict", _BYTE_TO_UNICODE
        )
        return [token.id for token in tokenize_word(byte_level_word)]

    return FragmentEncoder(_find_word_boundaries, encode_fragment)


def encode_documents(
    encoder: FragmentEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's `doc_id` and the token ids of its `text` with `end_id` appended. `text` must not be null."""
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            yield doc_id, np.concatenate([token_ids, end_token])


def _get_word_normalizer(config: dict) -> Callable[[str], str] | None:
    """Return the normalization applied to a plain word before BPE merging, or None if the config is unrecognized."""
    if not all(token["special"] for token in config["added_tokens"]):
        return None
    preprocessing = (config["normalizer"], config["pre_tokenizer"])
    if preprocessing == _SPACE_PRESERVING_CONFIG:
        return str
    if preprocessing == _LOWERCASE_WORDS_CONFIG:
        return lambda word: word.lstrip().lower()
    return None


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag whitespace after a visible character, and punctuation after a letter. No token spans these boundaries."""
    byte_flags, required_prev_flags = np.zeros((2, 256), np.uint8)
    byte_flags[33:] = _VISIBLE
    byte_flags[list(string.ascii_letters.encode())] |= _LETTER
    required_prev_flags[list(string.whitespace.encode())] = _VISIBLE
    required_prev_flags[list(string.punctuation.encode())] = _LETTER
    is_boundary = (
        byte_flags.take(data[:-1]) & required_prev_flags.take(data[1:])
    ).astype(bool)
    # In UTF-8, non-ASCII whitespace is a two-byte sequence starting with C2 or a three-byte sequence starting with
    # E1 to E3, so characters with those lead bytes are never treated as visible.
    is_boundary[1:] &= data[:-2] != 0xC2
    is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary
