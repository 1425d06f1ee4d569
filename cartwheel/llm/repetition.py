"""Text quality rules based on repetition metrics.

Rolling hashes of word n-grams are computed in NumPy over batches of texts. An n-gram can only repeat if its prefix
does, so hashes are extended to the next size only at the few remaining candidate positions.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartwheel.llm.arrays import to_byte_buffers, flatten_and_encode
from cartwheel.llm.tasks import with_text_fields

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Odd 64-bit multipliers with well-mixed bits, from SplitMix64.
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# Maximum fraction of characters in repeated n-grams, keyed by n. These are twice the thresholds of Rae et al. (2021),
# which reject a short text just for repeating its heading at the end.
_NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to be kept. All thresholds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=_NGRAM_LIMITS.copy)


def apply_quality_rules(
    documents: DataFrame,
    rules: RepetitionRules | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text, in one pass without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. The added columns are:

    - `n_words`, `word_chars` and `n_symbols`: counts of words, characters in words, and the characters `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in any repeated 3-word window, including its first occurrence;
    - `line_coverage` and `ngram_coverage_<n>`: the fraction of `word_chars` in repeats of earlier lines or n-grams;
    - `base_failed`: true if there are too few words or too many repeated words;
    - `kept`: true if the base checks and all coverage checks pass.

    A null or empty text has all-zero metrics and fails the minimum word count. Rows are evaluated independently, so
    duplicate rows get the same result and empty input gives empty output. Existing columns with these names are
    replaced; all others are preserved.
    """
    rules = rules or RepetitionRules()
    limits = {"line_coverage": rules.max_line_coverage}
    limits |= {
        f"ngram_coverage_{size}": limit
        for size, limit in rules.max_ngram_coverage.items()
    }
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    schema_ddl = ", ".join(
        [
            *(f"{name} bigint" for name in count_columns),
            *(f"{name} double" for name in limits),
        ]
    )
    metrics_df = with_text_fields(
        documents,
        text_column,
        partial(measure, sizes=tuple(rules.max_ngram_coverage)),
        schema_ddl,
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    coverage_checks: list[Column] = [
        col(name) <= limit for name, limit in limits.items()
    ]
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": reduce(operator.and_, coverage_checks, ~base_failed),
        }
    )


def measure(texts: pa.Array, sizes: Collection[int]) -> dict[str, np.ndarray]:
    """Compute the `apply_quality_rules` metrics for non-null texts, with coverage for each n-gram size (2 or more)."""
    row_indices, codes, vocabulary = flatten_and_encode(
        pc.ascii_split_whitespace(texts)
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]

    def sum_by_row(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    word_chars = sum_by_row(row_indices, word_lengths)
    dup_line_rows, dup_line_chars = _find_repeated_lines(texts)
    data, offsets = to_byte_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    metrics = {
        "n_words": sum_by_row(row_indices),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        "n_dup_lines": sum_by_row(dup_line_rows),
        "line_coverage": sum_by_row(dup_line_rows, dup_line_chars)
        / np.maximum(word_chars, 1),
    }
    for size, starts, is_duplicate in _find_repeated_ngrams(
        row_indices, codes, max([_REPEAT_WINDOW, *sizes])
    ):
        if size == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_row(
                row_indices[starts], _count_non_overlapping_words(starts, size)
            )
        if size in sizes:
            dup_starts = starts[is_duplicate]
            dup_chars = _sum_spans(
                word_lengths, dup_starts, _count_non_overlapping_words(dup_starts, size)
            )
            metrics[f"ngram_coverage_{size}"] = sum_by_row(
                row_indices[dup_starts], dup_chars
            ) / np.maximum(word_chars, 1)
    return metrics


def _find_repeated_ngrams(
    row_indices: np.ndarray, codes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n >= 2, yield n, the offsets of n-grams repeated within a text, and a mask of non-first occurrences."""
    # Salt each word's hash with its row index so that hashes only match within the same text.
    word_hashes = (row_indices << 32 | codes).astype(np.uint64) + _ROLL
    for _ in range(2):
        word_hashes = (word_hashes ^ word_hashes >> np.uint64(31)) * _MIX
    word_hashes ^= word_hashes >> np.uint64(31)
    has_next = np.append(row_indices[1:] == row_indices[:-1], False)

    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    for size in range(2, max_size + 1):
        can_extend = has_next[starts + size - 2]
        starts = starts[can_extend]
        hashes = hashes[can_extend] * _ROLL + word_hashes[starts + size - 1]
        # Dictionary codes follow first-occurrence order, so a hash is new exactly where the running maximum increases.
        group_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_duplicate = np.diff(np.maximum.accumulate(group_ids), prepend=-1) == 0
        repeated_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[repeated_indices]
        hashes = hashes[repeated_indices]
        yield size, starts, is_duplicate[repeated_indices]


def _count_non_overlapping_words(starts: np.ndarray, size: int) -> np.ndarray:
    """Count the words in each window that precede the next window, to avoid double-counting overlaps."""
    return np.minimum(np.diff(starts, append=starts[-1:] + size), size)


def _sum_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(starts), np.int64)
    for offset in range(lengths.max(initial=0)):
        sums += values[starts + offset] * (offset < lengths)
    return sums


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word character count of each non-blank line already seen in the same text."""
    row_indices, codes, lines = flatten_and_encode(pc.split_pattern(texts, "\n"))
    keys = np.sort(row_indices << 32 | codes)
    dup_keys = keys[1:][keys[1:] == keys[:-1]]
    line_indices, word_codes, vocabulary = flatten_and_encode(
        pc.ascii_split_whitespace(lines.take(dup_keys & 0xFFFFFFFF))
    )
    char_counts = np.bincount(
        line_indices, pc.utf8_length(vocabulary).to_numpy()[word_codes], len(dup_keys)
    )
    return (dup_keys >> 32)[char_counts > 0], char_counts[char_counts > 0]
