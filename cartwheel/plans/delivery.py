"""End-to-end jobs: initial setup, the scheduled load from raw files to the star schema, and backlog processing."""

from __future__ import annotations

import logging
import operator
import time
from collections.abc import Callable
from dataclasses import dataclass
from queue import SimpleQueue
from typing import TypeVar

from cartwheel.operators.combine import run_concurrently
from cartwheel.plans import cleaning, landing, star_load
from cartwheel.plans.cleaning import Folders
from cartwheel.schemas import FACT_TABLE
from cartwheel.sources.csv_files import CsvFiles
from cartwheel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class NoDelivery(TimeoutError):
    """No raw CSV file arrived before the timeout."""


class AlreadySetUp(RuntimeError):
    """Initial setup was run on a warehouse whose fact table is already populated."""


@dataclass(frozen=True)
class Patience:
    """How long a run polls for files and how many times it retries a failed step."""

    poll_seconds: float = 60
    timeout_seconds: float = 360
    retries: int = 1
    sleep: Callable[[float], None] = time.sleep

    def attempt(
        self, step: Callable[..., Result], *args: object, **kwargs: object
    ) -> Result:
        """Run an idempotent step, retrying on failure."""
        for _ in range(self.retries):
            try:
                return step(*args, **kwargs)
            except Exception:
                log.warning("%s failed and is run again", step.__name__, exc_info=True)
        return step(*args, **kwargs)


def initialise_warehouse(warehouse: Warehouse, cleaned_dir: str) -> None:
    """Ingest all cleaned runs as one load, backfill missing brands and build the star schema.

    An interrupted setup can be rerun. A completed one cannot, because the star schema would be rebuilt from only the
    rows that have landed since.
    """
    if warehouse.latest().parts_of(FACT_TABLE):
        raise AlreadySetUp(f"{warehouse.root} has a star already")
    landing.load_runs(
        warehouse, cleaned_dir, landing.list_unloaded_runs(warehouse, cleaned_dir)
    )
    landing.backfill_brands(warehouse)
    star_load.bootstrap_from_landing(warehouse)


def run_delivery(
    warehouse: Warehouse,
    folders: Folders,
    drop_no: int | None = None,
    patience: Patience | None = None,
    null_safe: bool = False,
) -> str:
    """Wait for raw files, clean and ingest them, refresh the star schema, and return the run name.

    Each step starts as soon as the previous one commits, with no fixed delay. Work left by an interrupted run is
    completed first, as a separate load. `drop_no` labels the load in the warehouse history.
    """
    patience = patience or Patience()

    def load_cleaned_runs(label: int | None) -> None:
        patience.attempt(cleaning.archive_sources, warehouse.files, folders)
        for pending_run in landing.list_unloaded_runs(warehouse, folders.cleaned):
            patience.attempt(
                landing.load_runs, warehouse, folders.cleaned, [pending_run]
            )
            patience.attempt(
                star_load.refresh_from_landing, warehouse, null_safe, label
            )

    patience.attempt(star_load.refresh_from_landing, warehouse, null_safe)
    load_cleaned_runs(label=None)

    _await_files(warehouse, folders.raw, patience)
    run_at = cleaning.next_available_run_time(
        warehouse.files, folders.cleaned, landing.get_loaded_runs(warehouse)
    )

    def clean() -> str:
        return cleaning.write_run(
            cleaning.list_pending_uploads(warehouse.spark, folders), folders, run_at
        )

    run_name = patience.attempt(clean)
    load_cleaned_runs(label=drop_no)
    return run_name


def _await_files(warehouse: Warehouse, raw_dir: str, patience: Patience) -> None:
    waited_seconds = 0.0
    while not patience.attempt(CsvFiles.below, warehouse.spark, raw_dir).paths:
        if waited_seconds >= patience.timeout_seconds:
            raise NoDelivery(
                f"no CSV file arrived in {raw_dir} within {patience.timeout_seconds:g} seconds"
            )
        patience.sleep(patience.poll_seconds)
        waited_seconds += patience.poll_seconds


def process_pending_runs(
    warehouse: Warehouse, cleaned_dir: str, null_safe: bool = False
) -> None:
    """Ingest each pending run and refresh the star schema once per run, overlapping the refresh with the next ingest.

    Ingest and refresh run concurrently and could be separate applications. Ingest writes only the landing tables.
    Refresh writes only the star schema, sees a run only once it is fully loaded, and marks only that run as consumed.
    """
    ingest_signals: SimpleQueue[bool] = SimpleQueue()

    def ingest() -> None:
        try:
            for run in landing.list_unloaded_runs(warehouse, cleaned_dir):
                landing.load_runs(warehouse, cleaned_dir, [run])
                ingest_signals.put(True)
        finally:
            ingest_signals.put(False)

    def refresh() -> None:
        with warehouse.change("create star") as txn:
            star_load.create_star(txn)
        while ingest_signals.get():
            star_load.refresh_per_load(warehouse, null_safe)
        star_load.refresh_per_load(warehouse, null_safe)

    run_concurrently(warehouse.spark, operator.call, [ingest, refresh])
