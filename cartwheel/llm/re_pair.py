"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols, producing a shorter sequence and the
rules that expand it. Each rule's expansion length is also stored, so any range of ids can be decoded without
expanding the preceding symbols.
"""

from __future__ import annotations

import struct

import numpy as np

from cartwheel.llm.arrays import lengths_to_offsets

# A symbol pair and its position are packed into one 64-bit sort key. Ids use half the symbol space, rules the rest.
_SYMBOL_BITS = 21
_SYMBOL_MASK = 2**_SYMBOL_BITS - 1
MAX_TOKENS = 2**_SYMBOL_BITS
ID_LIMIT = 2 ** (_SYMBOL_BITS - 1)

# Storing a rule costs about 2.5 symbols, so it only saves space when used at least three times.
_MIN_PAIR_COUNT = 3
# Stop when a pass replaces no more than this fraction of its candidate pairs.
_MIN_GAIN = 0.01
# An odd multiplier scrambles the ranks of equally frequent pairs, so a long repeat shrinks by a third in each pass.
_HASH_MULTIPLIER = 0x13C6EF
_SYMBOLS_PER_INDEX_ENTRY = 256

# Fields: first rule symbol, rule count, sequence length, bits per symbol, bits per expansion length.
_HEADER = struct.Struct("<5I")


def compress(ids: np.ndarray) -> bytes:
    """Compress 1 to `MAX_TOKENS` ids, each below `ID_LIMIT`, into the binary format read by `Grammar`.

    The header is followed by an index with the token offset of every 256th symbol, then the rules, their expansion
    lengths and the sequence, each bit-packed to the width it needs.
    """
    first_rule = int(ids.max()) + 1
    if len(ids) > MAX_TOKENS or first_rule > ID_LIMIT:
        raise ValueError(
            f"a shard holds at most {MAX_TOKENS} ids, each below {ID_LIMIT}"
        )
    sequence, rules, lengths = replace_pairs(ids, first_rule)
    seek_index = lengths_to_offsets(lengths[sequence])[
        :-1:_SYMBOLS_PER_INDEX_ENTRY
    ].astype("<u4")
    symbol_bits = len(lengths).bit_length()
    length_bits = int(lengths.max()).bit_length()
    header = _HEADER.pack(
        first_rule, len(rules), len(sequence), symbol_bits, length_bits
    )
    packed = (
        _pack_bits(rules.ravel(), symbol_bits),
        _pack_bits(lengths[first_rule:], length_bits),
        _pack_bits(sequence, symbol_bits),
    )
    return b"".join([header, seek_index.tobytes(), *packed])


def replace_pairs(
    ids: np.ndarray, first_rule: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the final sequence, the two symbols of each rule, and the expansion length of every symbol.

    Each pass replaces many pairs. When two overlap, the more frequent takes priority, as in sequential replacement.
    """
    symbols = ids.astype(np.int64)
    is_active = np.ones(len(ids), bool)
    rules = [np.empty((0, 2), np.int64)]
    lengths = np.ones(first_rule, np.int64)
    # Start offsets of each candidate pair's two symbols. Rare pairs never become frequent, so these arrays only shrink.
    left = np.arange(len(ids) - 1, dtype=np.int32)
    right = np.arange(1, len(ids), dtype=np.int32)
    while len(left):
        pairs, counts, pair_ids = _count_pairs(
            symbols.take(left) << _SYMBOL_BITS | symbols.take(right)
        )
        overlaps = right[:-1] == left[1:]
        selected = _select_non_overlapping_pairs(counts, pair_ids, overlaps)
        is_frequent = (
            np.bincount(pair_ids[selected], minlength=len(pairs)) >= _MIN_PAIR_COUNT
        )
        selected = selected[is_frequent[pair_ids[selected]]]

        symbols[left[selected]] = (len(lengths) - 1 + np.cumsum(is_frequent))[
            pair_ids[selected]
        ]
        is_active[right[selected]] = False
        rules.append(
            np.column_stack(
                [pairs[is_frequent] >> _SYMBOL_BITS, pairs[is_frequent] & _SYMBOL_MASK]
            )
        )
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
        if len(selected) <= _MIN_GAIN * len(left):
            break

        overlap_indices = selected[np.append(overlaps, False)[selected]]
        left[overlap_indices + 1] = left[overlap_indices]
        is_candidate = (counts >= _MIN_PAIR_COUNT).take(pair_ids)
        is_candidate[selected] = False
        candidate_indices = np.flatnonzero(is_candidate)
        left = left.take(candidate_indices)
        right = right.take(candidate_indices)
    return symbols[is_active], np.concatenate(rules), lengths


def _count_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their counts, and the inverse indices. Overwrites `keys` in place."""
    keys <<= _SYMBOL_BITS
    keys |= np.arange(len(keys))
    keys.sort()
    positions = keys & _SYMBOL_MASK
    keys >>= _SYMBOL_BITS
    is_first = np.append(True, keys[1:] != keys[:-1])
    group_starts = np.flatnonzero(is_first)
    pair_ids = np.empty(len(keys), np.int32)
    pair_ids[positions] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys.take(group_starts), np.diff(group_starts, append=len(keys)), pair_ids


def _select_non_overlapping_pairs(
    counts: np.ndarray, pair_ids: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return the positions of the pairs that outrank every pair they overlap."""
    rank = (
        counts << _SYMBOL_BITS
        | np.arange(len(counts)) * _HASH_MULTIPLIER & _SYMBOL_MASK
    ).take(pair_ids)
    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    repeats = np.flatnonzero(overlaps & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    rank[repeats[(repeats - run_starts) % 2 == 0]] = 0

    next_ranks_higher = rank[1:] > rank[:-1]
    is_outranked = np.append(overlaps & next_ranks_higher, False)
    is_outranked[1:] |= overlaps & ~next_ranks_higher
    return np.flatnonzero(~is_outranked)


class Grammar:
    """Random-access reader for a compressed shard. Only the rules are unpacked eagerly."""

    def __init__(self, data: bytes) -> None:
        self._first_rule, n_rules, self._symbols, self._symbol_bits, length_bits = (
            _HEADER.unpack_from(data)
        )
        self._marks = np.frombuffer(
            data, "<u4", -(-self._symbols // _SYMBOLS_PER_INDEX_ENTRY), _HEADER.size
        )
        body = data[_HEADER.size + self._marks.nbytes :] + bytes(3)
        # View a 32-bit word at every byte offset. Each word fully contains any value that starts in its first byte.
        words = np.ndarray(len(body) - 3, "<u4", body, strides=1)
        section_sizes = [
            -(-2 * n_rules * self._symbol_bits // 8),
            -(-n_rules * length_bits // 8),
        ]
        packed_rules, packed_lengths, self._sequence = np.split(
            words, np.cumsum(section_sizes)
        )
        self._left, self._right = (
            _unpack_bits(packed_rules, self._symbol_bits, 0, 2 * n_rules)
            .reshape(-1, 2)
            .T.copy()
        )
        self._lengths = np.append(
            np.ones(self._first_rule, np.int64),
            _unpack_bits(packed_lengths, length_bits, 0, n_rules),
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the range `[start, stop)`, expanding only the rules that overlap it."""
        first_entry = int(np.searchsorted(self._marks, start, side="right")) - 1
        symbol_stop = min(
            int(np.searchsorted(self._marks, stop)) * _SYMBOLS_PER_INDEX_ENTRY,
            self._symbols,
        )
        symbols = _unpack_bits(
            self._sequence,
            self._symbol_bits,
            first_entry * _SYMBOLS_PER_INDEX_ENTRY,
            symbol_stop,
        )
        positions = lengths_to_offsets(self._lengths.take(symbols))[:-1] + (
            int(self._marks[first_entry]) - start
        )

        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            in_range = (positions < len(ids)) & (
                positions + self._lengths.take(symbols) > 0
            )
            is_rule = symbols >= self._first_rule
            terminal_indices = np.flatnonzero(in_range & ~is_rule)
            rule_indices = np.flatnonzero(in_range & is_rule)
            ids[positions.take(terminal_indices)] = symbols.take(terminal_indices)
            rules = symbols.take(rule_indices) - self._first_rule
            positions = positions.take(rule_indices)
            left = self._left.take(rules)
            symbols = np.concatenate([left, self._right.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return ids


def _pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :bit_width], bitorder="little").tobytes()


def _unpack_bits(
    words: np.ndarray, bit_width: int, start: int, stop: int
) -> np.ndarray:
    bit_offsets = np.arange(start * bit_width, stop * bit_width, bit_width)
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bit_width - 1)
