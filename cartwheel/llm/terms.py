"""Term extraction for toxicity scoring: lowercased words and their prefix stems, such as `stup*`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.arrays import (
    to_byte_buffers,
    flatten_and_encode,
    group_items_by_row,
    from_byte_buffers,
)

STEM_MARKER = "*"
# A stem is a prefix of a longer word. Two lengths cover languages with both short and long words.
_STEM_LENGTHS = (4, 6)
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—·。，、！？"
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class Terms:
    """Words and stems extracted from an array of non-null texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.lower_case = pc.utf8_lower(texts)
        data, offsets = to_byte_buffers(self.lower_case)
        normalized = from_byte_buffers(_SEPARATOR_TO_SPACE.take(data), offsets)
        self._owners, self._codes, words = flatten_and_encode(
            pc.utf8_split_whitespace(normalized)
        )
        self.n_words = np.bincount(self._owners, minlength=len(texts))

        words = pc.utf8_trim(words.cast(pa.string()), _UNICODE_PUNCTUATION)
        self._forms = [words]
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
            )
            self._forms.append(
                pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)
            )

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as parallel arrays of row indices, `vocabulary` indices and counts."""
        keys = []
        for form in self._forms:
            term_indices = (
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy().take(self._codes)
            )
            matches = np.flatnonzero(term_indices >= 0)
            keys.append(self._owners[matches] << 32 | term_indices[matches])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts

    def distinct(self) -> pa.Array:
        """Return a list of distinct terms for each text."""
        vocabulary = pa.concat_arrays(self._forms).drop_null().unique()
        row_indices, term_indices, _ = self.counts(vocabulary)
        return group_items_by_row(
            row_indices, vocabulary.take(term_indices), len(self.n_words)
        )
