"""Archive web pages as WARC records in seekable Zstandard bundles, with payload deduplication.

An archive folder contains `bundles/*.warc.zst` and `index`, a Parquet table that maps each record id to its bundle, its
frame, and its offset and length within that frame. Fetching a record therefore decompresses only one small frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    sha2,
    struct,
    unhex,
    when,
)

from cartwheel.llm import storage
from cartwheel.llm.seekable import SeekableReader, SeekableWriter
from cartwheel.llm.tasks import map_batches, sanitize_text
from cartwheel.llm.warc_records import (
    RECORD_FIELDS,
    Page,
    Record,
    format_record,
    parse_records,
)
from cartwheel.operators.combine import union_all
from cartwheel.operators.skew import skew_join
from cartwheel.sources.files import FileSystem
from cartwheel.sources.scratch import materialize

_INDEX_COLUMNS = {
    "record_id": "string",
    "page_id": "bigint",
    "bundle": "string",
    "frame": "int",
    "offset": "bigint",
    "length": "bigint",
}
_INDEX_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in _INDEX_COLUMNS.items())
_ROWS_PER_SLICE = 256
_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class BundleLayout:
    """Bundle size and compression settings. Larger frames compress better; smaller ones make point lookups cheaper."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**28
    records_per_bundle: int = 200_000
    compression_level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: BundleLayout | None = None,
) -> None:
    """Write one record for each row (page_id, url, html) to a new archive folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest `page_id` becomes the response
    record and the others become revisit records. Rows tied for the lowest id are all responses, and null ids sort last.
    Null html becomes an empty payload, a null url becomes `about:blank`, and duplicate rows produce duplicate records.
    A page larger than a frame gets its own frame. Other columns are ignored, and empty input produces an empty index.

    Grouping uses only payload hashes. Pages are shuffled at most once, and skewed payloads are spread across tasks.
    """
    hashed_df = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_struct = when(isnotnull("page_id"), struct("page_id", "url"))
    originals_df = materialize(
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .select("content", page_struct.alias("page"))
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records_df = (
        skew_join(hashed_df, originals_df, ["content"], "left")
        .withColumn("original", original)
        .drop("content")
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_bundles,
        FileSystem(pages.sparkSession).uri(folder),
        date,
        layout or BundleLayout(),
    )
    map_batches(records_df, write_partition, _INDEX_FIELDS).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(_INDEX_FIELDS).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every bundle, one per task, into the columns of `warc_records.Record`. Payload digests are verified."""
    bundles_df = materialize(read_index(spark, folder).select("bundle").distinct())
    return map_batches(
        storage.repartition_by_file(bundles_df),
        partial(_scan, FileSystem(spark).uri(folder)),
        RECORD_FIELDS,
    )


def fetch_records(wanted: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose `record_id` is in `wanted`, reading only their frames. Uses the `read_archive` schema."""
    spark = wanted.sparkSession
    index_df = skew_join(
        read_index(spark, folder),
        wanted.select("record_id").distinct(),
        ["record_id"],
        "left_semi",
    )
    sorted_df = index_df.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return map_batches(
        sorted_df,
        partial(_fetch_partition, FileSystem(spark).uri(folder)),
        RECORD_FIELDS,
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for every record, resolving each revisit to the payload of its response.

    Only payloads referenced by revisits are fetched and shuffled, once each, and skewed ones are spread across tasks.
    Pages are returned as `write_archive` stored them, so null html is empty and duplicate rows are preserved.
    """
    records_df = read_archive(spark, folder)
    revisits_df = records_df.filter("record_type = 'revisit'").selectExpr(
        "page_id", "url", "refers_to_record AS record_id"
    )
    revisits_df = materialize(revisits_df)
    payloads_df = materialize(
        fetch_records(revisits_df, folder)
        .select("record_id", "payload")
        .dropDuplicates(["record_id"])
    )
    page_dfs = (
        records_df.filter("record_type = 'response'"),
        skew_join(revisits_df, payloads_df, ["record_id"]),
    )
    return union_all(
        df.selectExpr("page_id", "url", "string(payload) AS html") for df in page_dfs
    )


def _write_bundles(
    folder: str, date: str, layout: BundleLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows = _iter_rows(batches)
    for first_row in rows:
        file_name = f"bundles/{storage.new_file_name('.warc.zst')}"
        index_entries = []
        with storage.create(f"{folder}/{file_name}") as sink:
            writer = SeekableWriter(sink, layout.frame_bytes, layout.compression_level)
            for row in chain([first_row], rows):
                original = row["original"] and Page(**row["original"])
                record_id, record = format_record(
                    Page(row["page_id"], row["url"]), row["payload"], date, original
                )
                index_entries.append(
                    (
                        record_id,
                        row["page_id"],
                        file_name,
                        *writer.add(record),
                        len(record),
                    )
                )
                if (
                    sink.tell() >= layout.bundle_bytes
                    or len(index_entries) == layout.records_per_bundle
                ):
                    break
            writer.finish()
        yield _rows_to_columns(_INDEX_COLUMNS, index_entries)


def _scan(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in _iter_rows(batches):
        with storage.open_seekable(f"{folder}/{row['bundle']}") as source:
            reader = SeekableReader(source)
            yield from _parse_in_batches(map(reader.frame, range(len(reader))))


def _fetch_partition(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for bundle, index_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with storage.open_seekable(f"{folder}/{bundle}") as source:
            yield from _parse_in_batches(
                _read_record_bytes(SeekableReader(source), index_entries)
            )


def _read_record_bytes(
    reader: SeekableReader, places: Iterable[dict]
) -> Iterator[bytes]:
    for frame_index, frame_entries in groupby(places, itemgetter("frame")):
        frame = reader.frame(frame_index)
        for entry in frame_entries:
            yield frame[entry["offset"] : entry["offset"] + entry["length"]]


def _parse_in_batches(parts: Iterable[bytes]) -> Iterator[dict]:
    records, batch_bytes = [], 0
    for part in parts:
        records.extend(parse_records(part))
        batch_bytes += len(part)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield _rows_to_columns(Record._fields, records)
            records, batch_bytes = [], 0
    if records:
        yield _rows_to_columns(Record._fields, records)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _rows_to_columns(column_names: Iterable[str], rows: list[tuple]) -> dict:
    return dict(zip(column_names, zip(*rows, strict=True), strict=True))
