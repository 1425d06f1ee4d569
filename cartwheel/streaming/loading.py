"""Streaming ingestion jobs that clean and land files, load the star schema, and deduplicate or enrich events."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.events import is_event_type
from cartwheel.operators.combine import run_concurrently, union_all
from cartwheel.operators.merge import prune_by_bloom_filter, prune_by_range
from cartwheel.operators.skew import skew_join
from cartwheel.plans import cleaning, landing, star_load
from cartwheel.plans.cleaning import DONE, Folders
from cartwheel.plans.drops import split_drops
from cartwheel.schemas import EVENT_COLUMNS, EVENT_SCHEMA, PRODUCT, PURCHASE
from cartwheel.sources.csv_files import CsvFiles, file_stream_options
from cartwheel.sources.files import FileSystem
from cartwheel.sources.scratch import materialize, scratch_folder, scratch_scope
from cartwheel.sources.warehouse import Transaction, Warehouse
from cartwheel.star import Star
from cartwheel.streaming.batches import (
    create_foreach_batch_writer,
    create_checkpointed_writer,
    create_polling_writer,
    write_partitioned_by_drop,
)

UNIQUE_EVENTS = "unique_events"

ENRICHED_PURCHASES = "enriched_purchases"
_ENRICHED_SCHEMA = (
    "event_time timestamp_ntz, product_id bigint, brand string, price double, user_id bigint, "
    "brand_id bigint, known_user boolean, known_product boolean"
)

# Maximum micro-batch size when ingesting a backlog of cleaned files. It does not affect the resulting rows.
_BYTES_PER_BATCH = 2**40
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Partition columns of each run written by `clean_raw_files`.
UPLOAD_PARTITION_COLUMNS = ("file_path",)
_LAST_UPLOADS_KEY = "raw files of the last load"


def auto_ingest(
    cleaned_dir: str, warehouse: Warehouse, bytes_per_batch: int = _BYTES_PER_BATCH
) -> DataStreamWriter:
    """Ingest each CSV file in a run directory under `cleaned_dir` exactly once, quarantining invalid lines.

    The stream carries only file paths. Files from an in-progress run are deferred until its `.done` marker arrives.
    """
    spark = warehouse.spark
    root_pattern = re.compile(
        f"^[^/]*(//[^/]*)?{re.escape(warehouse.files.absolute(cleaned_dir).rstrip('/'))}/"
    )

    def ingest_batch(txn: Transaction, new_files: DataFrame) -> None:
        paths = {root_pattern.sub("", row.path) for row in new_files.collect()}
        runs = {path.split("/")[0].removesuffix(DONE) for path in paths}
        files = CsvFiles.below(
            spark,
            cleaned_dir,
            sorted(
                runs.intersection(
                    cleaning.list_completed_runs(warehouse.files, cleaned_dir)
                )
            ),
        )
        ready_paths = {
            path
            for path in files.paths
            if path in paths or path.split("/")[0] + DONE in paths
        }
        landing.land_files(txn, files.only(ready_paths))

    options = {
        "pathGlobFilter": f"*{{.csv,{DONE}}}",
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
    }
    new_files = spark.readStream.load(
        cleaned_dir,
        "binaryFile",
        _FILE_SCHEMA,
        **options,
        **file_stream_options(bytes_per_batch),
    )
    return create_foreach_batch_writer(
        new_files.select("path"),
        warehouse,
        landing.LANDING,
        landing.LANDING_SCHEMA,
        ingest_batch,
    )


def clean_raw_files(spark: SparkSession, folders: Folders) -> DataStreamWriter:
    """On each trigger, clean the pending raw uploads into a new run, partitioned by upload.

    Producers may reuse file names. An upload is archived only once its run is complete, and a restart finishes any
    interrupted archiving first, so every upload is cleaned exactly once.
    """
    fs = FileSystem(spark)

    def clean_pending_uploads() -> None:
        cleaning.archive_sources(fs, folders)
        uploads = cleaning.list_pending_uploads(spark, folders)
        if uploads.paths:
            cleaning.write_run(
                uploads,
                folders,
                cleaning.next_available_run_time(fs, folders.cleaned),
                UPLOAD_PARTITION_COLUMNS,
            )
            cleaning.archive_sources(fs, folders)

    return create_polling_writer(spark, clean_pending_uploads)


def load_raw_files(
    folders: Folders, warehouse: Warehouse, null_safe: bool = False
) -> DataStreamWriter:
    """On each trigger, load all pending raw uploads directly into the star schema in a single transaction.

    Inserts the same rows as `run_delivery` with lower latency, because it skips writing and re-parsing cleaned CSV.
    Each load records the uploads it read and archives only those, so file names may be reused.
    Do not run both jobs on the same raw directory.
    """

    def archive_loaded_uploads() -> None:
        if last_load := warehouse.latest().notes.get(_LAST_UPLOADS_KEY):
            cleaning.archive_uploads(warehouse.files, folders, *last_load)

    def load_pending_uploads() -> None:
        archive_loaded_uploads()
        uploads = cleaning.list_pending_uploads(warehouse.spark, folders)
        if uploads.paths:
            with warehouse.change(star_load.REFRESH) as txn:
                events = landing.validate_and_stage_events(
                    txn, cleaning.clean_uploads(uploads).drop("file_path")
                )
                cleaning.confirm_unchanged(uploads)
                star_load.refresh(txn, events, null_safe)
                run_name = f"{txn.loaded_at.strftime(cleaning.RUN_NAME_FORMAT)}-{uuid4().hex[:8]}"
                txn.notes[_LAST_UPLOADS_KEY] = [run_name, uploads.versions]
            archive_loaded_uploads()

    with warehouse.change("create star") as txn:
        star_load.create_star(txn)
    return create_polling_writer(warehouse.spark, load_pending_uploads)


def refresh_star(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Refresh the star schema once per drop, in drop order, even if a micro-batch contains several drops."""
    progress_key = "last streamed batch and drop"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage to Parquet: a refresh scans its events repeatedly, and micro-batches get no column or row pruning.
        with scratch_scope(warehouse.spark):
            staging_dir = scratch_folder(warehouse.spark, "drops")
            write_partitioned_by_drop(batch, staging_dir)
            # Use the warehouse's session. Each stream start gets a new one, which would recompile all generated code.
            for drop_no, events in split_drops(
                warehouse.spark.read.schema(batch.schema).parquet(staging_dir)
            ):
                with warehouse.change(star_load.REFRESH, drop_no) as txn:
                    if [batch_id, drop_no] > txn.notes.get(progress_key, []):
                        star_load.refresh(txn, events)
                        txn.notes[progress_key] = [batch_id, drop_no]

    with warehouse.change("create star") as txn:
        star_load.create_star(txn)
    return create_checkpointed_writer(landed, warehouse, "star").foreachBatch(
        process_batch
    )


def deduplicate(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append only the first occurrence of each event, no matter how late its duplicates arrive.

    The output table serves as the deduplication state. A state store would retain a second copy of every event
    indefinitely and send all duplicates of an event to one task. Instead, a single aggregation with map-side combine
    removes both duplicates within the micro-batch and events that are already stored.
    """

    def append_new_events(txn: Transaction, batch: DataFrame) -> None:
        in_range = prune_by_range(txn.table(UNIQUE_EVENTS), batch, "event_time")
        existing = prune_by_bloom_filter(in_range, batch, EVENT_COLUMNS).withColumn(
            "is_stored", lit(True)
        )
        events = (
            union_all([batch, existing])
            .groupBy(*EVENT_COLUMNS)
            .agg(count("is_stored").alias("stored_copies"))
        )
        # Sorting clusters null event times together, so later batches can skip the remaining data.
        new_events = (
            events.filter("stored_copies = 0")
            .drop("stored_copies")
            .sortWithinPartitions("event_time")
        )
        txn.append(UNIQUE_EVENTS, new_events)

    return create_foreach_batch_writer(
        landed.select(*EVENT_COLUMNS),
        warehouse,
        UNIQUE_EVENTS,
        EVENT_SCHEMA,
        append_new_events,
    )


def enrich_purchases(
    landed: DataFrame, warehouse: Warehouse, star: Star
) -> DataStreamWriter:
    """Append each purchase with its brand ID and flags for whether its user and product exist in the dimensions.

    The dimensions are deduplicated by join key once at startup, so duplicate keys cannot cause join fan-out.
    """
    lookups_by_key = {
        "brand": star.brands()
        .groupBy("brand")
        .agg(F.min("brand_id").alias("brand_id")),
        "user_id": star.user_ids()
        .selectExpr("user_id", "true AS known_user")
        .distinct(),
        "product_id": star.members(PRODUCT)
        .selectExpr("product_id", "true AS known_product")
        .distinct(),
    }
    materialized_lookups = run_concurrently(
        warehouse.spark, materialize, list(lookups_by_key.values())
    )

    def append_enriched(txn: Transaction, batch: DataFrame) -> None:
        enriched = batch
        for key, lookup in zip(lookups_by_key, materialized_lookups, strict=True):
            enriched = skew_join(
                enriched,
                prune_by_bloom_filter(lookup, batch, [key]),
                [key],
                "left",
                skew_of=batch,
            )
        txn.append(ENRICHED_PURCHASES, enriched.fillna(False))

    purchases = landed.filter(is_event_type(PURCHASE)).select(
        "event_time", "product_id", "brand", "price", "user_id"
    )
    return create_foreach_batch_writer(
        purchases, warehouse, ENRICHED_PURCHASES, _ENRICHED_SCHEMA, append_enriched
    )
