"""Streaming Viterbi segmentation, which emits the best sequence of pieces incrementally as the text is read.

The decoder keeps a window of trailing characters that form a prefix of some piece, so the window is never longer than
the longest piece. Each boundary in the window has a backpointer to the start of the last piece on its best path. The
final path passes through one of these boundaries, so once their paths converge, everything before that point is final.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import groupby, islice, pairwise

# An out-of-vocabulary character scores this much less than the least likely piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# A user-defined symbol scores this much for each byte after its first, also as in SentencePiece.
_SYMBOL_BONUS = 0.1
_STEP_CACHE_SIZE = 2**16
_PAIR_CACHE_SIZE = 2**18


class StreamingViterbi(ABC):
    """Segments text into vocabulary pieces. Any single character is a valid piece, even if out of vocabulary."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._step = lru_cache(_STEP_CACHE_SIZE)(self._read_window)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path as soon as no later character can change it."""
        window = ""
        # For each boundary since the last emitted piece: the last piece of its best path, and that path's score.
        pieces, path_scores = [""], [0.0]
        for character in characters:
            window, candidates, survivor_mask = self._step(window + character)
            piece, path_score = self._best_ending(candidates, pieces, path_scores)
            pieces.append(piece)
            path_scores.append(path_score)
            if len(window) < len(pieces) - 1 and (
                convergence_point := _find_convergence_point(pieces, survivor_mask)
            ):
                yield from _backtrack(convergence_point, pieces)
                del pieces[:convergence_point], path_scores[:convergence_point]
        yield from _backtrack(len(pieces) - 1, pieces)

    def _read_window(self, text: str) -> tuple[str, tuple[str, ...], int]:
        """Return the next window, the pieces that are suffixes of `text` (longest first), and the survivor bitmask.

        Bit n of the mask is set if the path ending n characters back can still be extended.
        """
        suffixes = [text[start:] for start in range(len(text))]
        active_prefixes = [
            suffix for suffix in suffixes if suffix in self._prefixes
        ] + [""]
        candidates = tuple(
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return (
            active_prefixes[0],
            candidates,
            sum(1 << len(prefix) for prefix in active_prefixes),
        )

    @abstractmethod
    def _best_ending(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> tuple[str, float]:
        """Return the last piece and the score of the best path to the new boundary."""


class UnigramViterbi(StreamingViterbi):
    """Unigram decoder. A path's score is the sum of its pieces' log probabilities; ties go to the longer last piece.

    `symbols` are additional user-defined pieces that score higher than all others.
    """

    def __init__(
        self, scores: Mapping[str, float], symbols: Collection[str] = ()
    ) -> None:
        super().__init__(
            {
                **scores,
                **{
                    symbol: _SYMBOL_BONUS * (len(symbol.encode()) - 1)
                    for symbol in symbols
                },
            }
        )
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

    def _best_ending(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> tuple[str, float]:
        scores = [
            path_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        best_score = max(scores)
        return candidates[scores.index(best_score)], best_score


class MergeViterbi(StreamingViterbi):
    """Computes the BPE segmentation, where scores are merge ranks and cannot be summed.

    A sequence of pieces is the BPE segmentation if and only if running BPE on each adjacent pair in isolation returns
    that same pair. Transitions are therefore either zero-cost or invalid, and exactly one path reaches each boundary.

    `symbols` are additional user-defined pieces. They are matched wherever they occur, longest first, and never merged.
    """

    def __init__(
        self, scores: Mapping[str, float], symbols: Collection[str] = ()
    ) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._symbols = frozenset(symbols)
        self._lookahead = max(map(len, symbols), default=0)
        self._unit = re.compile(
            "|".join([*map(re.escape, sorted(symbols, key=len, reverse=True)), "."]),
            re.DOTALL,
        )

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield user-defined symbols unchanged, and the BPE pieces of the text between them."""
        return (
            self._segment_around_symbols(iter(characters))
            if self._symbols
            else super().segment(characters)
        )

    def _segment_around_symbols(self, characters: Iterator[str]) -> Iterator[str]:
        for is_symbol, units in groupby(
            self._units(characters), self._symbols.__contains__
        ):
            yield from units if is_symbol else super().segment(units)

    def _units(self, characters: Iterator[str]) -> Iterator[str]:
        """Yield symbols and single characters, with lookahead limited to the length of the longest symbol."""
        buffer = ""
        while buffer := buffer + "".join(
            islice(characters, self._lookahead - len(buffer))
        ):
            unit = self._unit.match(buffer)[0]
            yield unit
            buffer = buffer[len(unit) :]

    def _best_ending(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> tuple[str, float]:
        for piece in candidates[:-1]:
            if self._may_follow(pieces[-len(piece)], piece):
                return piece, 0.0
        return candidates[-1], 0.0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on `left + right` produces `right` as the last piece.

        The highest-scoring merge is applied first, and ties go to the leftmost.
        """
        parts, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[-1] == right


def _find_convergence_point(pieces: list[str], survivor_mask: int) -> int:
    """Return the boundary where all survivor paths converge, by repeatedly following the latest one's backpointer."""
    while remaining_mask := survivor_mask & (survivor_mask - 1):
        latest_bit = survivor_mask ^ remaining_mask
        survivor_mask = remaining_mask | latest_bit << len(
            pieces[-latest_bit.bit_length()]
        )
    return len(pieces) - survivor_mask.bit_length()


def _backtrack(boundary: int, pieces: list[str]) -> list[str]:
    path = []
    while boundary:
        path.append(pieces[boundary])
        boundary -= len(pieces[boundary])
    return path[::-1]
