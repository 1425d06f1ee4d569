"""NumPy and Arrow helpers for vectorized text processing within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive batches, each exceeding `batch_bytes` by at most one text."""
    _, offsets = to_byte_buffers(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array, the inverse of `to_byte_buffers`. Offsets must fall on character boundaries."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def as_list(texts: pa.Array) -> list:
    """Convert to a list of Python strings or bytes, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def flatten_and_encode(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten and dictionary-encode string lists, dropping empty strings. Return (row indices, codes, dictionary)."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        pc.list_parent_indices(lists).to_numpy()[is_non_empty],
        codes[is_non_empty].astype(np.int64),
        encoded.dictionary,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the offsets, from 0 to the total, of consecutive spans with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_items_by_row(
    row_indices: np.ndarray, items: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Group items into `num_rows` lists by row index. `row_indices` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
            np.int32
        ),
        items,
    )


def span_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))
