"""Retention policies for the star schema: archive old facts and erase the identifiers of inactive users."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import interval_literal, timestamp_literal
from cartwheel.operators.combine import run_concurrently, union_all
from cartwheel.operators.skew import skew_join
from cartwheel.plans import layout, maintenance, star_load
from cartwheel.plans.keyless import KEYLESS_MEMBERS, mark_keyless
from cartwheel.schemas import (
    EVENT,
    FACT_TABLE,
    GENERATED_DIMENSIONS,
    STAR_SCHEMAS,
    USER,
    Dimension,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.star import Star

FACT_RETENTION = timedelta(days=90)
IDENTITY_RETENTION = timedelta(days=90)

_ARCHIVED_DIMENSIONS = (EVENT, USER)
ARCHIVED_TABLES = (FACT_TABLE, *(dimension.table for dimension in _ARCHIVED_DIMENSIONS))
_ERASED = "erased"


def archive_name(table: str) -> str:
    """Return the name of the table that holds a star table's archived rows."""
    return f"{table}_archive"


def archive_facts(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move facts with an event time before `cutoff` to the archive, and copy the event and user rows they reference.

    Those dimension rows are deleted from the star unless a retained fact still references them. Facts with an unknown
    event time are retained. All six tables are updated in one transaction, so a failure cannot lose or duplicate rows.
    The operation is idempotent.
    """
    with warehouse.change("archive facts") as change:
        for table in ARCHIVED_TABLES:
            change.create(archive_name(table), STAR_SCHEMAS[table])
        facts = change.table(FACT_TABLE)
        join_keys = [EVENT.id_column]
        expired_events = (
            change.table(EVENT.table)
            .filter(col("event_time") < timestamp_literal(cutoff))
            .select(*join_keys)
        )
        expired_facts = skew_join(facts, expired_events, join_keys, "left_semi")
        if expired_facts.isEmpty():
            return
        # Record the high-water marks first so that archived ids are never reused.
        for dimension in GENERATED_DIMENSIONS:
            star_load.get_id_high_water_mark(change, dimension)
        archived = change.append(archive_name(FACT_TABLE), expired_facts)

        def archive_referenced_members(dimension: Dimension) -> DataFrame:
            ids = change.stage(archived.select(dimension.id_column).distinct())
            archive = archive_name(dimension.table)
            members = change.table(dimension.table).join(
                ids, dimension.id_column, "left_semi"
            )
            change.append(
                archive,
                members.join(change.table(archive), dimension.id_column, "left_anti"),
            )
            return ids

        archived_ids = run_concurrently(
            warehouse.spark, archive_referenced_members, _ARCHIVED_DIMENSIONS
        )
        live_facts = skew_join(facts, expired_events, join_keys, "left_anti")
        live_facts = change.replace(
            FACT_TABLE, layout.apply_write_layout(change, FACT_TABLE, live_facts, facts)
        )
        for dimension, ids in zip(_ARCHIVED_DIMENSIONS, archived_ids, strict=True):
            members, id_column = change.table(dimension.table), dimension.id_column
            unreferenced_ids = ids.join(
                live_facts.select(id_column).distinct(), id_column, "left_anti"
            )
            live_members = members.join(unreferenced_ids, id_column, "left_anti")
            change.replace(
                dimension.table,
                layout.apply_write_layout(
                    change, dimension.table, live_members, members
                ),
            )


def archive_report(star_before: Star, warehouse: Warehouse) -> DataFrame:
    """Return the pre-archive, live and archived row counts per table and load."""
    count_columns = ("rows_before", "rows_live", "rows_archived")
    counts = (
        df.groupBy(lit(table).alias("table_name"), "loaded_at").agg(
            count("*").alias(name)
        )
        for table in ARCHIVED_TABLES
        for name, df in zip(
            count_columns,
            (
                star_before.table(table),
                warehouse.table(table),
                warehouse.table(archive_name(table)),
            ),
            strict=True,
        )
    )
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    return union_all(counts).groupBy("table_name", "loaded_at").agg(*sums)


def erase_inactive(
    warehouse: Warehouse,
    pending_events: DataFrame,
    retention: timedelta = IDENTITY_RETENTION,
) -> list[str]:
    """Null out the id and tokens of users whose last event is more than `retention` before the latest event overall.

    Activity covers both the star and `pending_events`, which are not yet loaded. Rows keep their `user_sk` and load
    time, so facts and totals are unchanged and as-of queries cannot expose the erased values. Backups and the archive
    are also rewritten. Returns the now unreferenced folders that held the values; delete them to complete the erasure.
    """
    with warehouse.change("erase inactive users") as change:
        active_users = change.stage(
            _active_users(Star(change.table), pending_events, retention)
        )
        copies = [
            archive_name(USER.table),
            *maintenance.list_backups(change, USER.table),
        ]
        tables = [USER.table, *filter(change.parts, copies)]
        stale_folders = {
            folder for table in tables for folder in change.contents.folders_of(table)
        }
        for table in tables:
            stored = change.table(table)
            is_erased = all_not_null("user_id") & isnull("is_active")
            masked_keys = {name: when(~is_erased, col(name)) for name in USER.key}
            members = skew_join(stored, active_users, ["user_id"], "left").withColumns(
                {_ERASED: is_erased, **masked_keys}
            )
            written = change.replace(
                table,
                layout.apply_write_layout(
                    change, table, members.drop("is_active"), stored
                ),
            )
            mark_keyless(change, USER, written.filter(_ERASED), _ERASED)
    return sorted(stale_folders)


def users_with_erasure(warehouse: Warehouse) -> DataFrame:
    """Return the user dimension after an erasure, with an `erased` flag marking the affected rows."""
    markers = warehouse.table(KEYLESS_MEMBERS).filter(
        (col("dimension") == USER.name) & (col("reason") == _ERASED)
    )
    erased = markers.select(
        col("member_id").alias(USER.id_column), lit(True).alias(_ERASED)
    ).distinct()
    return (
        warehouse.table(USER.table)
        .join(erased, USER.id_column, "left")
        .fillna({_ERASED: False})
    )


def _active_users(
    star: Star, pending_events: DataFrame, retention: timedelta
) -> DataFrame:
    last_seen = F.max("event_time").alias("event_time")
    stored = (
        star.timed_facts()
        .groupBy(USER.id_column)
        .agg(last_seen)
        .join(star.user_ids(), USER.id_column)
    )
    activity = union_all(
        [stored, pending_events.select("user_id", "event_time")]
    ).filter(all_not_null("user_id", "event_time"))
    users = activity.groupBy("user_id").agg(last_seen)
    cutoff = users.agg(last_seen).scalar() - interval_literal(retention)
    return users.filter(col("event_time") >= cutoff).select(
        "user_id", lit(True).alias("is_active")
    )
