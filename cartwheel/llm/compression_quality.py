"""A compression-based document quality classifier.

Zstandard dictionaries are trained separately on texts labelled good and bad. A document is compressed with both, and
the size difference, normalized by document length, is calibrated into the probability that it is good.

The labelled texts are split into folds, and each dictionary pair is trained with one fold held out. Calibration thus
uses only out-of-fold texts, matching the unseen texts at scoring time, and averaging over the pairs reduces variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartwheel.llm.arrays import as_list
from cartwheel.llm.learning import (
    limit_per_label,
    fit_logistic,
    sample_by_label,
    probability,
)
from cartwheel.llm.tasks import with_text_fields

# Compress texts in blocks of at most this size; otherwise a long text would act as its own dictionary.
_BLOCK_BYTES = 1024
_DICTIONARY_BYTES = 110 * 1024
_LEVEL = 3
_FOLDS = 3
# Text length at which the size difference gets half weight. Neither dictionary helps much on very short texts.
_HALF_WEIGHT_BYTES = 200
_L2_PENALTY = 0.001


@dataclass(frozen=True)
class DictionaryPair:
    """Serialized compression dictionaries for good and bad texts."""

    good: bytes
    bad: bytes

    def sizes(self, blocks: Sequence[bytes]) -> list[int]:
        """Return the total compressed size of the blocks with each dictionary."""
        return [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        ]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        make_compressor = partial(
            zstandard.ZstdCompressor,
            _LEVEL,
            write_dict_id=False,
            write_content_size=False,
        )
        return [
            make_compressor(zstandard.ZstdCompressionDict(content))
            for content in (self.good, self.bad)
        ]

    def __reduce__(self) -> tuple:
        return DictionaryPair, (self.good, self.bad)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionary pairs and their calibration parameters. The model is under a megabyte and can be pickled."""

    pairs: tuple[DictionaryPair, ...]
    coefficients: np.ndarray
    intercept: float

    def score(
        self, documents: DataFrame, text: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add or replace `score_column` with the probability that each full text is good. Requires no shuffle.

        Null and empty texts have all-zero features and get the calibration's base rate. Rows are scored independently,
        so duplicates get the same score and empty input produces empty output.
        """
        return with_text_fields(
            documents,
            text,
            lambda texts: {score_column: self.probabilities(texts)},
            f"`{score_column}` double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score non-null texts."""
        features = _compute_compression_features(self.pairs, texts).mean(axis=1)
        return probability(features @ self.coefficients + self.intercept)


def train_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 5000,
    blocks_per_label: int = 8000,
) -> CompressionClassifier:
    """Train a classifier on `documents` (doc_id, text) and `labels` (doc_id, label), where 1 is good and 0 is bad.

    At most `texts_per_label` texts per label are used; see `sample_by_label`. The dictionaries are trained on the
    driver, from at most `blocks_per_label` 1 KiB blocks sampled across those texts. Unless both labels are present, the
    dictionaries are empty and scores reflect the available label, or are 0.5 if there is none.
    """
    sample = sample_by_label(documents, labels, texts_per_label)
    sample = sample.withColumn("fold", pmod("text_hash", lit(_FOLDS)).cast("int"))
    blocks = _sample_blocks(sample, blocks_per_label).collect()

    def get_training_blocks(held_out_fold: int, label: int) -> list[bytes]:
        return [
            bytes(row.block)
            for row in sorted(blocks)
            if row.label == label and row.fold != held_out_fold
        ]

    pairs = tuple(
        _train_dictionary_pair(
            get_training_blocks(fold, 1), get_training_blocks(fold, 0)
        )
        for fold in range(_FOLDS)
    )

    def compute_fold_features(texts: pa.Array) -> dict[str, list]:
        return {"evidence": _compute_compression_features(pairs, texts).tolist()}

    featurized = with_text_fields(
        sample, "text", compute_fold_features, "evidence array<array<double>>"
    )
    held_out_rows = sorted(
        featurized.selectExpr("label", "evidence[fold] AS evidence").collect()
    )
    features = np.array([row.evidence for row in held_out_rows]).reshape(-1, 2)
    return CompressionClassifier(
        pairs,
        *fit_logistic(
            features, np.array([row.label for row in held_out_rows]), _L2_PENALTY
        ),
    )


def _sample_blocks(sample: DataFrame, blocks_per_label: int) -> DataFrame:
    """Sample blocks in hash order, round-robin across texts, so that long texts do not dominate."""
    block_indices = sequence(
        lit(0), ((octet_length("text") - 1) / _BLOCK_BYTES).cast("int")
    )
    shuffled = array_sort(
        transform(
            block_indices, lambda n: struct(xxhash64("text_hash", n), n.alias("number"))
        )
    )
    ranked_blocks = sample.select(
        "text_hash", "label", posexplode(shuffled["number"]).alias("turn", "number")
    )
    selected_blocks = limit_per_label(
        ranked_blocks, ["turn", "text_hash"], blocks_per_label
    )
    block = substring(
        col("text").cast("binary"), col("number") * _BLOCK_BYTES + 1, _BLOCK_BYTES
    )
    joined = sample.join(broadcast(selected_blocks), ["text_hash", "label"])
    return joined.select("label", "turn", "text_hash", "fold", block.alias("block"))


def _train_dictionary_pair(
    good_blocks: list[bytes], bad_blocks: list[bytes]
) -> DictionaryPair:
    """Train both dictionaries with the same target size, since a larger one would compress any text better."""
    size = min(
        _DICTIONARY_BYTES,
        *(sum(map(len, blocks)) for blocks in (good_blocks, bad_blocks)),
    )
    try:
        dictionaries = [
            zstandard.train_dictionary(size, blocks, k=200, d=8, level=_LEVEL)
            for blocks in (good_blocks, bad_blocks)
        ]
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using them as raw-content dictionaries.
        return DictionaryPair(b"".join(good_blocks)[:size], b"".join(bad_blocks)[:size])
    return DictionaryPair(*(dictionary.as_bytes() for dictionary in dictionaries))


def _compute_compression_features(
    pairs: Sequence[DictionaryPair], texts: pa.Array
) -> np.ndarray:
    """Return two features per text and pair: the length-weighted size difference per byte, and the length weight."""
    encoded = as_list(texts.cast(pa.large_binary()))
    sizes = np.array(
        [
            [pair.sizes(blocks) for pair in pairs]
            for blocks in map(_split_into_blocks, encoded)
        ]
    )
    size_differences = np.diff(sizes.reshape(-1, len(pairs), 2))
    lengths = np.broadcast_to(
        np.reshape(list(map(len, encoded)), (-1, 1, 1)), size_differences.shape
    )
    return np.concatenate([size_differences, lengths], axis=-1) / (
        lengths + _HALF_WEIGHT_BYTES
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]
