"""Apply the drops (delivery batches) of a landing table sequentially, each exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from cartwheel.operators.skew import skew_join
from cartwheel.sources.warehouse import Transaction, Warehouse

Step = Callable[[Transaction, DataFrame], object]


def split_drops(landing_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each drop's number and rows, in delivery order."""
    for drop_no in sorted(
        row.drop_no for row in landing_df.select("drop_no").distinct().collect()
    ):
        yield drop_no, landing_df.filter(col("drop_no") == drop_no)


def _finished_drop_key(job: str, drop_no: int | str = "") -> str:
    return f"{job} finished drop {drop_no}"


def get_finished_drops(txn: Transaction, job: str) -> dict[str, str]:
    """Return the completion markers of the drops that `job` has finished, mapped to their load timestamps."""
    return {
        key: loaded_at
        for key, loaded_at in txn.notes.items()
        if loaded_at and key.startswith(_finished_drop_key(job))
    }


def apply_drops(
    warehouse: Warehouse, landing_df: DataFrame, job: str, step: Step
) -> None:
    """Run `step` on each drop that `job` has not finished. A drop's writes and completion marker commit atomically."""
    for drop_no, events in split_drops(landing_df):
        with warehouse.change(job, drop_no) as txn:
            if not txn.notes.get(_finished_drop_key(job, drop_no)):
                step(txn, events)
                txn.notes[_finished_drop_key(job, drop_no)] = txn.loaded_at.isoformat()


def reset_drops(txn: Transaction, job: str, after: datetime) -> dict[str, str]:
    """Clear and return the completion markers of the drops that `job` loaded after the given time."""
    markers = {
        key: loaded_at
        for key, loaded_at in get_finished_drops(txn, job).items()
        if datetime.fromisoformat(loaded_at) > after
    }
    txn.notes.update(dict.fromkeys(markers))
    return markers


def loaded_drops(warehouse: Warehouse, output_column: str = "drop_no") -> DataFrame:
    """Return the load timestamp and drop number of every applied drop."""
    return (
        warehouse.history()
        .filter(isnotnull("drop_no"))
        .select("loaded_at", col("drop_no").alias(output_column))
    )


def with_drop_no(
    df: DataFrame, warehouse: Warehouse, output_column: str = "drop_no"
) -> DataFrame:
    """Add the number of the drop that inserted each star schema row, or null if it did not come from a drop."""
    return skew_join(df, loaded_drops(warehouse, output_column), ["loaded_at"], "left")
