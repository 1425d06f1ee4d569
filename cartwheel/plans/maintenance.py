"""Star schema maintenance: point-in-time restore, compaction of old loads and denormalized export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from cartwheel.functions.times import epoch_micros, timestamp_literal
from cartwheel.operators.combine import run_concurrently
from cartwheel.plans import layout
from cartwheel.plans.drops import reset_drops
from cartwheel.plans.star_load import REFRESH
from cartwheel.schemas import CALENDAR_COLUMNS, EVENT_COLUMNS, FACT_TABLE, STAR_TABLES
from cartwheel.sources.warehouse import (
    MIXED_PART,
    Transaction,
    Warehouse,
    load_parts_as_of,
)
from cartwheel.star import Star, is_loaded_as_of

FLAT_STAR = "flat_star"

# Loads within this interval of the latest load keep their original load timestamp when a table is compacted.
HISTORY_RETENTION = timedelta(days=28)

_RESTORE = "restore"
_REVERTED_DROPS_KEY = "drops that the last restore undid"


class HistoryFolded(ValueError):
    """The requested as-of timestamp is earlier than the table's compaction watermark."""


class WouldEmpty(ValueError):
    """A restore would remove every row from a non-empty table."""


class NothingToUndo(RuntimeError):
    """The last transaction on the star schema was not a restore."""


def _compaction_watermark_key(table: str) -> str:
    return f"{table} folded up to"


def clone_name(table: str) -> str:
    """Return the name of the clone that `clone_as_of` creates for a table."""
    return f"{table}_clone"


def _backup_name(table: str, created_at: datetime) -> str:
    return f"{table}_backup_{created_at:%Y%m%d_%H%M%S_%f}"


def list_backups(change: Transaction, table: str) -> list[str]:
    """Return the names of the backup tables created by restores of `table`."""
    return [
        name for name in change.contents.schemas if name.startswith(f"{table}_backup_")
    ]


def clone_as_of(
    warehouse: Warehouse,
    as_of: datetime,
    tables: Sequence[str] = STAR_TABLES,
    allow_empty: bool = True,
) -> None:
    """Create a point-in-time clone of each table, containing the loads completed by `as_of`.

    A clone shares the folders of complete earlier loads, so rolling back a load copies no data. Only parts that mix
    several loads, such as an attached table, are filtered and rewritten. The live tables are not modified.
    """
    with warehouse.change("clone") as change:
        cutoff = change.contents.loaded_through(STAR_TABLES, as_of)

        def clone_table(table: str) -> None:
            watermark = change.notes.get(_compaction_watermark_key(table))
            if watermark and cutoff < datetime.fromisoformat(watermark):
                raise HistoryFolded(
                    f"{table} is compacted and cannot be taken back to before {watermark}"
                )
            clone = clone_name(table)
            parts = change.parts(table)
            mixed_df = change.table(table, [MIXED_PART])
            change.copy(table, clone)
            change.clear(clone, set(parts).difference(load_parts_as_of(parts, cutoff)))
            if MIXED_PART in parts:
                change.append(
                    clone,
                    layout.apply_write_layout(
                        change,
                        table,
                        mixed_df.filter(is_loaded_as_of(cutoff)),
                        mixed_df,
                    ),
                    MIXED_PART,
                )
            if (
                not allow_empty
                and change.table(clone).isEmpty()
                and not change.table(table).isEmpty()
            ):
                raise WouldEmpty(f"{table} had no rows yet at {as_of}")

        run_concurrently(warehouse.spark, clone_table, tables)


def restore(
    warehouse: Warehouse,
    as_of: datetime,
    tables: Sequence[str] = STAR_TABLES,
    allow_empty: bool = True,
) -> None:
    """Restore tables to `as_of`: clone them, then swap in and drop all the clones in one transaction.

    Each replaced table is retained as `<table>_backup_<time>`. Once the facts are restored, the reverted drops can be
    reloaded. Their ids are not reused.
    """
    clone_as_of(warehouse, as_of, tables, allow_empty)
    with warehouse.change(_RESTORE) as change:
        cutoff = change.contents.loaded_through(STAR_TABLES, as_of)
        for table in tables:
            change.copy(table, _backup_name(table, change.loaded_at))
            change.copy(clone_name(table), table)
            change.drop(clone_name(table))
        change.notes[_REVERTED_DROPS_KEY] = (
            reset_drops(change, REFRESH, after=cutoff) if FACT_TABLE in tables else {}
        )


def undo_restore(warehouse: Warehouse) -> None:
    """Revert the last restore using its backups. Fails if a load has run since, because that load would be lost."""
    with warehouse.change("undo restore") as change:
        star_batches = [
            batch
            for batch in change.contents.batches.values()
            if not batch.tables.isdisjoint(STAR_TABLES)
        ]
        last_restore = (
            star_batches[-1]
            if star_batches and star_batches[-1].job == _RESTORE
            else None
        )
        backups = {
            table: _backup_name(table, last_restore.loaded_at)
            for table in STAR_TABLES
            if last_restore and table in last_restore.tables
        }
        if not backups or not change.contents.schemas.keys() >= set(backups.values()):
            raise NothingToUndo(
                "the last change to the star was not a restore whose backups are still there"
            )
        for table, backup in backups.items():
            change.copy(backup, table)
            change.drop(backup)
        change.notes.update(change.notes[_REVERTED_DROPS_KEY])


def write_by_load(
    change: Transaction, table: str, df: DataFrame, replacing: Sequence[str] = ()
) -> None:
    """Write `df` to a star table as one part per load, matching the layout that refreshes produce."""
    change.replace_parts(
        table,
        replacing,
        layout.apply_write_layout(change, table, df, df),
        by=epoch_micros("loaded_at"),
    )


def compact(
    warehouse: Warehouse,
    tables: Sequence[str] = (FACT_TABLE,),
    keep: timedelta = HISTORY_RETENTION,
) -> None:
    """Compact the loads that are at least `keep` older than the latest one into a single load per table.

    As-of reads after that cutoff return the same rows as before, and later loads are not rewritten. Backups older
    than `keep` are dropped.
    """
    with warehouse.change("compact") as change:
        horizon = Star(change.table).last_loaded_at(tables) - keep
        run_concurrently(
            warehouse.spark, partial(_compact_loads, change, horizon), tables
        )
        for table in tables:
            for backup in list_backups(change, table):
                if backup < _backup_name(table, change.loaded_at - keep):
                    change.drop(backup)


def _compact_loads(change: Transaction, horizon: datetime, table: str) -> None:
    old_loads = load_parts_as_of(change.parts(table), horizon)
    parts = [MIXED_PART, *old_loads]
    df = change.table(table, parts)
    min_loaded_at, max_loaded_at = (
        df.filter(is_loaded_as_of(horizon))
        .agg(F.min("loaded_at"), F.max("loaded_at"))
        .first()
    )
    if min_loaded_at != max_loaded_at:
        change.notes[_compaction_watermark_key(table)] = max_loaded_at.isoformat()
    # An empty load still leaves a folder to compact.
    if min_loaded_at != max_loaded_at or len(old_loads) > 1:
        compacted_df = df.withColumn(
            "loaded_at",
            greatest("loaded_at", timestamp_literal(max_loaded_at or horizon)),
        )
        write_by_load(change, table, compacted_df, replacing=parts)


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders that no table references. They are safe to delete while no job or reader is running."""
    data_dir = f"{warehouse.root}/data/"
    table_folders = warehouse.latest().folders.values()
    referenced = {
        folder.removeprefix(data_dir).split("/")[0]
        for folders in table_folders
        for folder in folders
    }
    return [
        f"{data_dir}{name}"
        for name in warehouse.files.names(f"{data_dir}*")
        if name not in referenced
    ]


def export_flat(warehouse: Warehouse, star: Star) -> DataFrame:
    """Write and return the denormalized star schema, partitioned by year and month, overwriting the last export."""
    columns = (*EVENT_COLUMNS, *CALENDAR_COLUMNS, "loaded_at")
    flat_df = (
        star.flatten(star.facts, "left")
        .select(*columns)
        .hint("rebalance", "year", "month")
    )
    with warehouse.change("export") as change:
        return change.replace(
            FLAT_STAR, flat_df, partition_by=("year", "month")
        ).select(*columns)
