"""SentencePiece encoding (using streaming Viterbi) and decoding. Both run in one pass without a shuffle.

The model file is read on the driver and serialized with the tasks. The `sentencepiece` library is used only for the
model's character normalization; `viterbi` handles segmentation.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from cartwheel.llm.arrays import as_list, lengths_to_offsets
from cartwheel.llm.fragments import FragmentEncoder
from cartwheel.llm.piece_model import SPACE, TEXT_PIECE_TYPES, PieceType, PieceModel
from cartwheel.llm.tasks import ship_package, with_text_fields
from cartwheel.llm.viterbi import MergeViterbi, UnigramViterbi


def encode_pieces(
    df: DataFrame,
    model_file: str | Path,
    text: str = "text",
    ids: str = "ids",
    decoded: str | None = None,
) -> DataFrame:
    """Add or replace the `ids` column with the piece ids of each full text, without BOS or EOS tokens.

    A null or empty text produces no ids. Out-of-vocabulary characters fall back to byte pieces, or to one unknown id
    per consecutive run if the model has no byte pieces. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output.

    `decoded` names an optional extra column holding the `decode_pieces` result for the ids. Computing it in the same
    pass avoids a second Python worker per task.
    """
    model_bytes = _read_model(df, model_file)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        codec = load_codec(model_bytes)
        encoded = codec.encode(texts)
        return (
            {ids: encoded, decoded: codec.decode(encoded)}
            if decoded
            else {ids: encoded}
        )

    return with_text_fields(
        df,
        text,
        encode,
        f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else ""),
    )


def decode_pieces(
    df: DataFrame, model_file: str | Path, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add or replace the `text` column with the text decoded from the piece ids.

    A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-vocabulary ids decode to
    the unknown marker, and invalid UTF-8 bytes become U+FFFD. A round trip returns the text as normalized by the
    model, with U+2581 decoded as a space.
    """
    model_bytes = _read_model(df, model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return load_codec(model_bytes).decode(id_lists)

    return df.withColumn(
        text, arrow_udf(decode, "string")(coalesce(ids, array().cast("array<int>")))
    )


def _read_model(df: DataFrame, model_file: str | Path) -> bytes:
    """Return the model file's bytes, after validating them and shipping the package to the executors."""
    content = Path(model_file).read_bytes()
    PieceModel(content)
    ship_package(df.sparkSession)
    return content


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._ids = {
            piece.text: piece.id
            for piece in model.pieces
            if piece.kind in TEXT_PIECE_TYPES
        }
        self._byte_ids = {
            piece.byte: piece.id for piece in model.of_kind(PieceType.BYTE)
        }
        self._surfaces = pa.array(map(model.surface, model.pieces), pa.binary())

        scores = {piece.text: piece.score for piece in model.of_kind(PieceType.NORMAL)}
        user_symbols = [piece.text for piece in model.of_kind(PieceType.USER_DEFINED)]
        self._viterbi = (
            MergeViterbi(scores, user_symbols)
            if model.is_bpe
            else UnigramViterbi(scores, user_symbols)
        )
        # Every segmentation splits between characters that no piece spans, so these positions are fragment boundaries.
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, self._ids):
            is_boundary[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        self._fragments = FragmentEncoder(
            lambda data: is_boundary[data[:-1], data[1:]], self._encode_fragment
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a non-empty array as a list of ids."""
        normalized = pa.array(map(self._normalize, as_list(texts)), pa.large_string())
        encoded = list(self._fragments.encode(normalized))
        if not self._byte_ids:
            encoded = list(map(self._join_unknowns, encoded))
        offsets = lengths_to_offsets([len(ids) for ids in encoded]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(encoded).view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        return pa.array(
            (self._spell(ids.values) for ids in id_lists),
            pa.string(),
            size=len(id_lists),
        )

    def _encode_fragment(self, fragment: str) -> list[int]:
        ids = []
        for piece in self._viterbi.segment(fragment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._model.unknown_id)
        return ids

    def _join_unknowns(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._model.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))

    def _spell(self, raw_ids: pa.Array) -> str:
        model = self._model
        ids = raw_ids.fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(model.pieces)), model.unknown_id, ids)
        surfaces = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        text = pc.binary_join(surfaces, b"")[0].as_py().decode(errors="replace")
        visible_pieces = (
            model.pieces[piece_id]
            for piece_id in ids
            if model.pieces[piece_id].kind != PieceType.CONTROL
        )
        return (
            text[1:]
            if text
            and model.hides_first_space
            and next(visible_pieces).text.startswith(SPACE)
            else text
        )


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> PieceCodec:
    """Return the codec for a serialized model, cached per process."""
    return PieceCodec(content)
