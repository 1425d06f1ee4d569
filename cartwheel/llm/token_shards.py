"""Write a tokenized corpus to grammar-compressed binary files, and read it back.

The token ids of all documents are concatenated into one stream, ordered by `doc_id`. An output folder contains:

- `tokens/*.rpt`: files of whole documents. Each holds fixed-size token shards compressed independently by `re_pair`,
  then the shard byte offsets, the document token offsets and ids, and a trailer with the sizes of these arrays.
- `manifest`: a Parquet table that lists each file with its offset in the stream and its range of document ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cartwheel.llm import re_pair, storage
from cartwheel.llm.arrays import lengths_to_offsets
from cartwheel.llm.tasks import map_batches, sanitize_text
from cartwheel.llm.tokenizing import encode_documents, load_encoder
from cartwheel.sources.files import FileSystem
from cartwheel.sources.scratch import materialize

_MAGIC = b"RPT1"
# Tokens per shard, shard count, document count and magic bytes.
_TRAILER = struct.Struct("<3Q4s")
_FILE_FIELDS = (
    "file string, n_documents bigint, n_tokens bigint, first_id bigint, last_id bigint"
)
_TOKENS_PER_BATCH = 2**18
# Capped because both the writer and the reader hold a file's document index in memory.
_DOCUMENTS_PER_FILE = 2**19

_Document = tuple[int | None, np.ndarray]


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: str | Path,
    end_id: int,
    shard_tokens: int = 2**20,
    file_tokens: int = 2**28,
) -> None:
    """Tokenize each `text` with a `tokenizers` file, append `end_id`, and write the token ids to a new folder.

    A null or empty text produces only `end_id`, and a long text may span several shards. Every row is written: null
    ids sort first, and rows with the same id are ordered deterministically by text hash. Other columns are ignored.
    Empty input produces an empty manifest.

    The text is shuffled once, and each task holds one shard at a time. A file is closed after the document that brings
    it to `file_tokens`, so neither file size nor memory usage grows with partition size.
    """
    input_df = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    # The source partition id acts as a salt, so range partitioning can split up a heavily duplicated row.
    sort_cols = ["doc_id", "text_hash", "source"]
    sorted_df = (
        input_df.withColumns(
            {"text_hash": xxhash64("text"), "source": spark_partition_id()}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    uri = FileSystem(documents.sparkSession).uri(folder)
    write_partition = partial(
        _write_files,
        uri,
        Path(tokenizer).read_bytes(),
        end_id,
        shard_tokens,
        file_tokens,
    )
    files_df = materialize(map_batches(sorted_df, write_partition, _FILE_FIELDS))
    # An unpartitioned window is safe here: there is only one small row per file.
    window = Window.orderBy("file")
    files_df.withColumn(
        "start", F.sum("n_tokens").over(window) - col("n_tokens")
    ).write.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, and token `ids` packed as little-endian uint32.

    If `between` is given, only documents in that inclusive id range are decoded, and only their files are opened.
    """
    files_df = spark.read.schema(f"{_FILE_FIELDS}, start bigint").parquet(
        f"{folder}/manifest"
    )
    if between:
        files_df = files_df.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    read_partition = partial(_read_files, FileSystem(spark).uri(folder), between)
    return map_batches(
        storage.repartition_by_file(files_df),
        read_partition,
        "doc_id bigint, start bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for an open token file, also usable by a data loader outside Spark.

    Offsets are relative to the file's first token. Document n has the id `doc_ids[n]` and spans `doc_bounds[n]`
    (inclusive) to `doc_bounds[n + 1]` (exclusive).
    """

    def __init__(self, source: pa.NativeFile) -> None:
        footer_end = source.size() - _TRAILER.size
        self._shard_tokens, n_shards, n_documents, magic = _TRAILER.unpack(
            source.read_at(_TRAILER.size, footer_end)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        array_lengths = [n_shards + 1, n_documents + 1, n_documents]
        footer_size = 8 * sum(array_lengths) + n_documents
        footer = source.read_at(footer_size, footer_end - footer_size)
        footer_values = np.frombuffer(footer, "<i8", sum(array_lengths))
        self._shard_bounds, self.doc_bounds, doc_ids = np.split(
            footer_values, np.cumsum(array_lengths[:-1])
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(footer, bool, offset=footer_values.nbytes)
        )
        self._source = source
        self._last_shard: dict[int, re_pair.Grammar] = {}

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from offset `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= self.doc_bounds[-1]:
            raise IndexError(f"the file has no positions from {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            shard_index, offset = divmod(start, self._shard_tokens)
            chunks.append(
                self._grammar(shard_index).read(
                    offset, min(self._shard_tokens, offset + stop - start)
                )
            )
            start += len(chunks[-1])
        return np.concatenate(chunks)

    def _grammar(self, shard_index: int) -> re_pair.Grammar:
        if shard_index not in self._last_shard:
            start, stop = self._shard_bounds[shard_index : shard_index + 2].tolist()
            self._last_shard = {
                shard_index: re_pair.Grammar(self._source.read_at(stop - start, start))
            }
        return self._last_shard[shard_index]


def _write_files(
    folder: str,
    tokenizer: bytes,
    end_id: int,
    shard_tokens: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    documents = encode_documents(load_encoder(tokenizer), end_id, batches)
    file_prefix = storage.new_file_name("")
    for file_index, first_document in enumerate(documents):
        file_name = f"tokens/{file_prefix}-{file_index:06d}.rpt"
        with storage.create(f"{folder}/{file_name}") as sink:
            file_stats = _write_token_file(
                sink, chain([first_document], documents), shard_tokens, file_tokens
            )
        yield {"file": [file_name], **file_stats}


def _write_token_file(
    sink: pa.NativeFile,
    documents: Iterator[_Document],
    shard_tokens: int,
    file_tokens: int,
) -> dict:
    """Write documents until the file reaches its token or document limit, and return its manifest statistics."""
    written_doc_ids, doc_bounds = [], [0]

    def iter_token_ids() -> Iterator[np.ndarray]:
        for doc_id, token_ids in documents:
            written_doc_ids.append(doc_id)
            doc_bounds.append(doc_bounds[-1] + len(token_ids))
            yield token_ids
            if (
                doc_bounds[-1] >= file_tokens
                or len(written_doc_ids) == _DOCUMENTS_PER_FILE
            ):
                return

    shard_sizes = [
        sink.write(re_pair.compress(shard))
        for shard in _rechunk(iter_token_ids(), shard_tokens)
    ]
    doc_ids = pa.array(written_doc_ids, pa.int64())
    footer_values = np.concatenate(
        [lengths_to_offsets(shard_sizes), doc_bounds, doc_ids.fill_null(0).to_numpy()]
    )
    sink.write(
        footer_values.astype("<i8").tobytes() + np.asarray(doc_ids.is_null()).tobytes()
    )
    sink.write(
        _TRAILER.pack(shard_tokens, len(shard_sizes), len(written_doc_ids), _MAGIC)
    )
    return {
        "n_documents": [len(written_doc_ids)],
        "n_tokens": [doc_bounds[-1]],
        "first_id": [pc.min(doc_ids).as_py()],
        "last_id": [pc.max(doc_ids).as_py()],
    }


def _rechunk(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup token ids into chunks of length `size`. The last chunk may be shorter."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= size:
            *full_chunks, remainder = np.split(
                np.concatenate(buffer), range(size, n_buffered + 1, size)
            )
            buffer, n_buffered = [remainder], len(remainder)
            yield from full_chunks
    if n_buffered:
        yield np.concatenate(buffer)


def _read_files(
    folder: str, between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with storage.open_seekable(f"{folder}/{manifest_entry['file']}") as source:
            file = TokenFile(source)
            start, stop = (
                _find_document_range(file.doc_ids, *between)
                if between
                else (0, len(file.doc_ids))
            )
            batch_starts = start + np.flatnonzero(
                np.diff(file.doc_bounds[start:stop] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for batch_start, batch_stop in pairwise([*batch_starts.tolist(), stop]):
                bounds = file.doc_bounds[batch_start : batch_stop + 1]
                token_ids = file.read(int(bounds[0]), int(bounds[-1]))
                yield {
                    "doc_id": file.doc_ids[batch_start:batch_stop],
                    "start": bounds[:-1] + manifest_entry["start"],
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(token_ids, bounds[1:-1] - bounds[0])
                    ],
                }


def _find_document_range(doc_ids: pa.Array, low: int, high: int) -> tuple[int, int]:
    valid_ids = doc_ids.drop_null().to_numpy()
    n_nulls = doc_ids.null_count
    return n_nulls + int(np.searchsorted(valid_ids, low)), n_nulls + int(
        np.searchsorted(valid_ids, high, side="right")
    )
