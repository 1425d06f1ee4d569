"""Pack tokenised documents into training sequences using Sum-of-Squares online bin packing (Csirik et al., 2006).

A histogram counts the open context windows (bins) at each fill level. Each document is assigned to the level that
minimises the sum of squared counts. This keeps many gap sizes available, so later documents tend to find an exact fit.
Each task packs its own partition in a streaming pass, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from cartwheel.llm.tasks import map_batches, sanitize_text
from cartwheel.llm.tokenizing import encode_documents, build_encoder

_SEQUENCE_FIELDS = (
    "n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_TOKENS_PER_BATCH = 2**19
# To bound memory use, a task flushes all open windows once their total capacity reaches this many tokens.
_MAX_OPEN_TOKENS = 2**24


class Piece(NamedTuple):
    """A contiguous span of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder, which may be empty."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding_ratio: float = 0.005,
) -> DataFrame:
    """Encode each `text` with a `tokenizers` file, append `end_id`, and pack into sequences of up to `capacity` tokens.

    Each output row has a unique `sequence_id`, `n_tokens`, `ids` (little-endian uint32) and `pieces` (doc_id, start in
    the document, length, doc_tokens and offset in the sequence). `ids` is padded to `capacity` unless the token count
    is a power of two.

    Documents longer than `capacity` are split into full sequences, and the remainder is packed like any other document.
    At the end of a partition, the least-filled windows are split to fill the others, so the unused fraction is at most
    `max_padding_ratio` in all but one.

    Null or empty text is encoded as just `end_id`. Every row is packed, even with a null or duplicate `doc_id`. Ties
    between fill levels go to the highest. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    texts_df = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    pack = partial(
        _pack_partition,
        Path(tokenizer).read_bytes(),
        end_id,
        capacity,
        pad_id,
        max_padding_ratio,
    )
    return map_batches(texts_df, pack, _SEQUENCE_FIELDS).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `ids`."""
    pieces_df = sequences.select("sequence_id", "ids", explode("pieces").alias("piece"))
    token_ids = expr("substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))")
    return pieces_df.select("piece.*", "sequence_id", token_ids.alias("ids"))


class SumOfSquaresPacker:
    """Online bin packer that tracks the open windows for a stream of documents. Each window is a list of pieces."""

    def __init__(
        self,
        capacity: int,
        tolerated_gap: int = 0,
        max_open_tokens: int = _MAX_OPEN_TOKENS,
    ) -> None:
        self._capacity = capacity
        self._tolerated_gap = tolerated_gap
        self._most_open = max(2, max_open_tokens // capacity)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield windows as they fill up, flushing the rest at the open window limit and at the end of the input."""
        for piece in documents:
            while len(piece.ids) > self._capacity:
                full_piece, piece = piece.split(self._capacity)
                yield [full_piece]
            # Copy the slice so it does not keep already emitted tokens in memory.
            yield from self.place(piece._replace(ids=piece.ids.copy()))
            if self._counts.sum() >= self._most_open:
                yield from self.close()
        yield from self.close()

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece of `size` tokens. Level 0 means a new window."""
        # Moving a window from a level with count a to one with count b adds (2b + 1) - (2a - 1) to the sum of squares.
        # Empty and full windows are not counted.
        counts = self._counts[: self._capacity - size + 1]
        increase = 2 * self._counts[size:] + 1
        decrease = np.where(counts > 0, 2.0 * counts - 1, -np.inf)
        increase[-1] = decrease[0] = 0
        return len(counts) - 1 - int(np.argmin((increase - decrease)[::-1]))

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece of at most `capacity` tokens to a window. Return `[window]` if it is now full, otherwise `[]`."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            self._counts[level] -= 1
            window = self._windows[level].pop()
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return [window]
        self._counts[level] += 1
        self._windows[level].append(window)
        return []

    def close(self) -> Iterator[list[Piece]]:
        """Flush all open windows, filling gaps in the fullest ones with tokens from the emptiest."""
        windows = deque(
            chain.from_iterable(
                self._windows.pop(level) for level in sorted(self._windows)
            )
        )
        self._counts[:] = 0
        while windows:
            window = windows.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while windows and gap > self._tolerated_gap:
                moved, remainder = windows[0].pop().split(gap)
                window.append(moved)
                gap -= len(moved.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window


def _pack_partition(
    tokenizer: bytes,
    end_id: int,
    capacity: int,
    pad_id: int,
    padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    # Workers are shared with upstream stages, so the encoder is not cached across tasks.
    encoded = encode_documents(build_encoder(tokenizer), end_id, batches)
    documents = (Piece(doc_id, len(ids), 0, ids) for doc_id, ids in encoded)
    windows = SumOfSquaresPacker(capacity, int(capacity * padding)).pack(documents)
    sequences = (_sequence(window, capacity, pad_id) for window in windows)
    while rows := list(islice(sequences, max(1, _TOKENS_PER_BATCH // capacity))):
        yield dict(
            zip(("n_tokens", "ids", "pieces"), zip(*rows, strict=True), strict=True)
        )


def _sequence(
    window: list[Piece], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in window), initial=0)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, "<u4"
    )
    pieces = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets, strict=True)
    ]
    return (
        n_tokens,
        np.concatenate([*(piece.ids for piece in window), padding]).tobytes(),
        pieces,
    )
