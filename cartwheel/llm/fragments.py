"""Cache tokenization so that each distinct word is encoded roughly once instead of at every occurrence.

A tokenizer never merges across certain boundaries, such as the end of a word. Splitting there gives fragments whose
concatenated token ids are exactly those of the full text. Most fragments are cache hits and need only a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from cartwheel.llm.arrays import (
    as_list,
    lengths_to_offsets,
    to_byte_buffers,
    split_by_bytes,
    span_positions,
    from_byte_buffers,
)

_SLICE_BYTES = 2**18
# A cache key is the fragment's bytes packed into three 64-bit words, padded with 0xFF, which never occurs in UTF-8.
_KEY_WORDS = 3
_PADDING_MASKS = np.array(
    [2**64 - 2 ** (8 * num_bytes) for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FragmentEncoder:
    """Wraps a tokenizer with a direct-mapped cache of `capacity` fragments, using about 50 bytes per fragment.

    `find_boundaries` takes UTF-8 bytes and returns a mask that marks, for each byte after the first, whether a fragment
    can start there. `encode_fragment` returns the token ids of one fragment.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_fragment: Callable[[str], list[int]],
        capacity: int = 1_500_000,
    ) -> None:
        self._may_cut = find_boundaries
        self._encode_fragment = encode_fragment
        self._capacity = capacity
        self._slot_bits = capacity.bit_length() + 1
        self._slots = np.zeros(2**self._slot_bits, np.int32)
        # Entry 0 is a sentinel (the empty fragment, never looked up). Entry n's ids are _ids[_bounds[n]:_bounds[n + 1]].
        self._entries = 1
        self._keys = np.full((1, _KEY_WORDS), _PADDING_MASKS[0])
        self._bounds = np.zeros(2, np.int32)
        self._ids = np.empty(0, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, as little-endian unsigned 32-bit integers."""
        for batch in filter(len, split_by_bytes(texts, _SLICE_BYTES)):
            data, offsets = to_byte_buffers(batch)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = self._may_cut(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)

            entries = self._look_up(data, boundaries)
            starts = self._bounds.take(entries)
            lengths = self._bounds.take(entries + 1) - starts
            token_ids = self._ids.take(span_positions(starts, lengths))
            yield from np.split(
                token_ids,
                lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets[1:-1])],
            )

    def _look_up(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the cache entry index of each fragment, encoding and inserting any cache misses."""
        while (
            self._entries > self._capacity
            or self._bounds[self._entries] > 8 * self._capacity
        ):
            # Evict the newer half: frequent words tend to appear early, so it holds the rare ones.
            self._entries //= 2
            self._slots[self._slots >= self._entries] = 0

        keys, hashes = _compute_keys_and_hashes(data, boundaries)
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        entries = self._slots.take(slots).astype(np.int64)
        is_miss = np.diff(boundaries) >= 8 * _KEY_WORDS
        for key_mismatch in (self._keys.take(entries, axis=0) != keys).T:
            is_miss |= key_mismatch

        miss_indices = np.flatnonzero(is_miss)
        new_fragments = (
            from_byte_buffers(data, boundaries).take(miss_indices).dictionary_encode()
        )
        self._slots[slots[miss_indices]] = entries[miss_indices] = (
            self._entries + new_fragments.indices.to_numpy()
        )
        self._append(
            list(map(self._encode_fragment, as_list(new_fragments.dictionary)))
        )
        self._keys[entries[miss_indices]] = keys[miss_indices]
        return entries

    def _append(self, encoded: list[list[int]]) -> None:
        first_entry, self._entries = self._entries, self._entries + len(encoded)
        offsets = self._bounds[first_entry] + lengths_to_offsets(
            list(map(len, encoded))
        )
        self._keys, self._bounds = _ensure_capacity(
            self._keys, self._entries
        ), _ensure_capacity(self._bounds, self._entries + 1)
        self._ids = _ensure_capacity(self._ids, offsets[-1])
        self._bounds[first_entry : self._entries + 1] = offsets
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), "<u4"
        )


def _compute_keys_and_hashes(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([data, np.zeros(8 * _KEY_WORDS, np.uint8)])
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    keys = np.empty((len(starts), _KEY_WORDS), np.uint64)
    hashes = np.uint64(0)
    for i in range(_KEY_WORDS):
        keys[:, i] = word = word_view[8 * i :][starts] | _PADDING_MASKS.take(
            sizes - 8 * i, mode="clip"
        )
        hashes = (hashes ^ word ^ word >> np.uint64(32)) * _HASH_MULTIPLIER
    return keys, hashes


def _ensure_capacity(values: np.ndarray, min_capacity: int) -> np.ndarray:
    if min_capacity <= len(values):
        return values
    resized = np.empty((min_capacity * 3 // 2, *values.shape[1:]), values.dtype)
    resized[: len(values)] = values
    return resized
