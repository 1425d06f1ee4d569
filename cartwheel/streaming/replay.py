"""Replay a landing table's history through a streaming job, for backfills or test runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.batches import (
    StreamJob,
    run_available_now,
    read_landed_stream,
    write_partitioned_by_drop,
)


def replay_drops(
    landed: DataFrame,
    job: StreamJob,
    warehouse: Warehouse,
    input_dir: str,
    num_runs: int = 2,
) -> None:
    """Publish the drops to `input_dir` in order, split across `num_runs` runs of the job, stopping after each run."""
    staging_dir = f"{input_dir}/_waiting"
    write_partitioned_by_drop(
        landed.withColumn("drop", col("drop_no")), staging_dir, "drop"
    )
    drop_numbers = sorted(
        int(name.removeprefix("drop="))
        for name in warehouse.files.names(f"{staging_dir}/drop=*")
    )

    drops_per_run = math.ceil(len(drop_numbers) / num_runs)
    for run_index in range(num_runs):
        for drop_no in drop_numbers[
            run_index * drops_per_run : (run_index + 1) * drops_per_run
        ]:
            warehouse.files.move(
                f"{staging_dir}/drop={drop_no}", f"{input_dir}/drop-{drop_no}"
            )
        run_available_now(
            job(read_landed_stream(warehouse.spark, input_dir), warehouse)
        )
