"""Shared streaming helpers for reading data drops and writing each micro-batch to a warehouse exactly once.

A job takes a stream and a warehouse and returns an unstarted writer. The caller chooses the trigger:
`run_available_now` for a scheduled run, or `writer.trigger(processingTime=...).start()` for a long-running query.
No job sets a watermark, because rows can arrive weeks late and must not be discarded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.plans.drops import Step
from cartwheel.schemas import LANDED_SCHEMA
from cartwheel.sources.csv_files import file_stream_options
from cartwheel.sources.scratch import scratch_folder
from cartwheel.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

# Each row group is read by one task, so small row groups let all cores read a single drop in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def write_partitioned_by_drop(
    landed: DataFrame, output_dir: str, partition_column: str = "drop_no"
) -> None:
    """Write landed rows to a new Parquet directory, partitioned by the drop number in `partition_column`."""
    landed.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        partition_column
    ).parquet(output_dir)


def read_landed_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream landed rows from Parquet files under `input_dir`. Publish a drop by moving its entire directory there."""
    reader = spark.readStream.schema(LANDED_SCHEMA).options(
        **file_stream_options(bytes_per_batch=None)
    )
    return reader.option("recursiveFileLookup", True).parquet(input_dir)


def create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints under the warehouse root, alongside its target tables."""
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{job_name}"
    )


def create_foreach_batch_writer(
    stream: DataFrame, warehouse: Warehouse, table: str, schema: str, batch_fn: Step
) -> DataStreamWriter:
    """Create `table` and return a writer that updates it by calling `batch_fn` on each micro-batch.

    Writes are idempotent: the batch ID is committed with the data, so a batch replayed after a restart is skipped.
    """
    last_batch_key = f"last batch into {table}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.change(f"stream into {table}") as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                batch_fn(txn, batch)
                txn.notes[last_batch_key] = batch_id
            else:
                # Force evaluation, because stateful operators only save their state when the batch is computed.
                batch.write.format("noop").mode("append").save()

    with warehouse.change(f"create {table}") as txn:
        txn.create(table, schema)
    return (
        create_checkpointed_writer(stream, warehouse, table)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def create_polling_writer(
    spark: SparkSession, poll_fn: Callable[[], None]
) -> DataStreamWriter:
    """Return a writer that calls `poll_fn` once per trigger, for jobs that find input and track progress themselves.

    Spark's file source processes each path only once, so it cannot handle a directory where file names are reused.
    """
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks.writeStream.option(
        "checkpointLocation", scratch_folder(spark, "beats")
    )
    return writer.foreachBatch(lambda *_: poll_fn())


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
