"""Build and refresh the star schema with insert-only merges: five dimensions first, then the facts.

By default, keys are compared with SQL's `=`. A key containing a null never matches, so every load reinserts it, and a
landed row with a null join key produces no fact. With `null_safe`, nulls compare equal: no rows are dropped and loads
are idempotent.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartwheel.functions.events import brand_or_default, all_not_null
from cartwheel.functions.times import calendar_fields, date_of, timestamp_literal
from cartwheel.operators.combine import run_concurrently, union_all
from cartwheel.operators.merge import (
    assign_missing_ids,
    get_max_id,
    find_new_keys,
    find_unmatched_rows,
    prune_by_range,
)
from cartwheel.operators.sizing import is_broadcastable, is_small
from cartwheel.operators.skew import coerce_join_keys, find_hot_keys, skew_join
from cartwheel.plans import layout
from cartwheel.plans.drops import apply_drops, get_finished_drops
from cartwheel.plans.keyless import exclude_keyless
from cartwheel.plans.landing import LANDING
from cartwheel.schemas import (
    BRAND,
    DIMENSIONS,
    EVENT,
    FACT_COLUMNS,
    FACT_TABLE,
    STAR_SCHEMAS,
    STAR_TABLES,
    USER,
    Dimension,
)
from cartwheel.sources.warehouse import SECTION, STAGING, Transaction, Warehouse

# Job name under which the warehouse records star loads.
REFRESH = "refresh"

# Note key prefix, followed by a landing part name. The value is the time of the load that consumed only that part.
REFRESHED_PART_PREFIX = "refreshed from "

# Resolve string keys to ids first, so that each shuffle moves narrower rows than the previous one.
_LOOKUP_ORDER = (BRAND, USER, EVENT)


def create_star(change: Transaction, tables: Sequence[str] = STAR_TABLES) -> None:
    """Create empty star tables if they do not exist."""
    for table in tables:
        change.create(table, STAR_SCHEMAS[table])


def merge_dimension(
    change: Transaction,
    dimension: Dimension,
    events: DataFrame,
    null_safe: bool = False,
) -> None:
    """Insert the distinct natural keys in `events` that are missing from the dimension."""
    create_star(change, [dimension.table])
    stored = layout.read_pruned_dimension(change, dimension, events, null_safe)
    _insert(
        change,
        dimension,
        find_new_keys(events, stored, dimension.key, null_safe),
        events,
    )


def merge_and_resolve(
    change: Transaction,
    dimension: Dimension,
    events: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Like `merge_dimension`, but for a dimension with surrogate keys; also return the members `events` references.

    Each member, existing or new, has its id, natural key and `is_new` flag. Facts are resolved against this result, so
    a load reads the stored dimension only once. A duplicated key yields all its ids, or the lowest with `null_safe`.
    """
    key_columns = dimension.key
    id_column = dimension.id_column
    create_star(change, [dimension.table])
    keys = events.select(*key_columns).distinct()
    members = []
    if change.parts(dimension.table):
        keys = keys if is_small(events) else change.stage(keys)
        with layout.stored_matches(change, dimension, keys, null_safe) as stored:
            if null_safe:
                stored = (
                    exclude_keyless(change, dimension, stored)
                    .groupBy(*key_columns)
                    .agg(F.min(id_column).alias(id_column))
                )
            existing = change.stage(stored.select(id_column, *key_columns))
        members.append(existing.withColumn("is_new", lit(False)))
        keys = find_new_keys(keys, existing, key_columns, null_safe, is_distinct=True)
    members.append(
        _insert(change, dimension, keys, events).select(
            id_column, *key_columns, lit(True).alias("is_new")
        )
    )
    return union_all(members)


def _insert(
    change: Transaction, dimension: Dimension, keys: DataFrame, events: DataFrame
) -> DataFrame:
    """Append new natural keys from `events` to a dimension and return the inserted rows as written."""
    table = dimension.table
    id_column = dimension.id_column
    calendar_columns = calendar_fields("event_time") if dimension is EVENT else {}
    # Rebalance by date while rows hold only their keys. Ids are assigned after the shuffle, so rows are written once.
    is_balanced = dimension is EVENT and not is_small(events)
    if is_balanced:
        keys = (
            keys.withColumn("date", date_of("event_time"))
            .hint("rebalance", "date")
            .drop("date")
        )
    rows = keys.withColumns(
        {**calendar_columns, "loaded_at": timestamp_literal(change.loaded_at)}
    )
    if not dimension.has_generated_id:
        return change.append(table, rows)

    max_id = get_id_high_water_mark(change, dimension)
    rows = assign_missing_ids(
        rows.withColumn(id_column, lit(None).cast("bigint")), id_column, above=max_id
    )
    if change.bucketing(table) or not (is_balanced or is_small(events)):
        # Stage before the write layout shuffles the rows, because a retried task would assign different ids.
        rows = change.stage(rows)
    inserted = change.append(
        table,
        layout.apply_write_layout(change, table, rows, events),
        is_balanced=is_balanced,
    )
    change.notes[_high_water_mark_key(dimension)] = get_max_id(
        inserted, id_column, at_least=max_id
    )
    return inserted


def get_id_high_water_mark(change: Transaction, dimension: Dimension) -> int:
    """Return the highest id ever used for a dimension.

    The fact table is included, since it may hold orphaned foreign keys. Only the first call scans the tables; the
    result is cached in the warehouse's notes.
    """
    id_column = dimension.id_column
    note_key = _high_water_mark_key(dimension)
    if note_key not in change.notes:
        id_dfs = [
            change.table(table).select(id_column)
            for table in (dimension.table, FACT_TABLE)
            if change.parts(table)
        ]
        change.notes[note_key] = (
            get_max_id(union_all(id_dfs), id_column) if id_dfs else 0
        )
    return change.notes[note_key]


def _high_water_mark_key(dimension: Dimension) -> str:
    return f"highest {dimension.id_column}"


def merge_dimensions(
    change: Transaction, events: DataFrame, null_safe: bool = False
) -> dict[Dimension, DataFrame]:
    """Merge events into all five dimensions concurrently and return the members of those with surrogate keys."""
    members = {}

    def merge(dimension: Dimension) -> None:
        if dimension.has_generated_id:
            members[dimension] = merge_and_resolve(change, dimension, events, null_safe)
        else:
            merge_dimension(change, dimension, events, null_safe)

    run_concurrently(change.spark, merge, DIMENSIONS)
    return members


def merge_facts(
    change: Transaction,
    events: DataFrame,
    members: Mapping[Dimension, DataFrame],
    null_safe: bool = False,
) -> None:
    """Resolve events to surrogate keys and insert the facts not already stored, keeping duplicates within the load.

    A fact that references a new id cannot already exist, so it is appended directly; this covers most of a load. The
    remaining facts are compared only against stored facts with the same dates and event id range.
    """
    create_star(change, [FACT_TABLE])
    stored = layout.read_matching_dates(
        change, FACT_TABLE, members[EVENT].filter("NOT is_new")
    )
    if not null_safe:
        events = events.filter(
            all_not_null(
                *(column for dimension in _LOOKUP_ORDER for column in dimension.key)
            )
        )

    facts = events
    hot_keys = {}
    columns = [*FACT_COLUMNS, timestamp_literal(change.loaded_at).alias("loaded_at")]
    if not is_small(events):
        if shuffled := [
            dimension
            for dimension in _LOOKUP_ORDER
            if not is_broadcastable(members[dimension])
        ]:
            hot_keys = find_hot_keys(
                events,
                *(
                    coerce_join_keys(dimension.key, events, members[dimension])
                    for dimension in shuffled
                ),
            )
        columns += [layout.event_date(), layout.event_date().alias("event_date")]
    for dimension in _LOOKUP_ORDER:
        lookup = members[dimension].withColumnRenamed("is_new", f"new_{dimension.name}")
        facts = skew_join(
            facts, lookup, dimension.key, null_safe=null_safe, hot=hot_keys
        )
    has_new_id = reduce(
        operator.or_, (col(f"new_{dimension.name}") for dimension in _LOOKUP_ORDER)
    )

    staged_facts = change.route(
        facts.select(*columns, has_new_id.alias("is_new")), {FACT_TABLE: col("is_new")}
    )[STAGING]
    if staged_facts.inputFiles():
        stored_in_range = prune_by_range(stored, staged_facts, EVENT.id_column)
        unmatched = find_unmatched_rows(
            staged_facts, stored_in_range, FACT_COLUMNS, null_safe
        ).drop("is_new")
        change.append(FACT_TABLE, unmatched.withColumnRenamed("event_date", SECTION))


def refresh(change: Transaction, events: DataFrame, null_safe: bool = False) -> None:
    """Merge one batch of events into the star. Missing brands are filled only when `null_safe` is set."""
    if null_safe:
        events = events.withColumn("brand", brand_or_default())
    merge_facts(change, events, merge_dimensions(change, events, null_safe), null_safe)


def bootstrap(change: Transaction, events: DataFrame) -> None:
    """Drop the star tables and rebuild them from `events`, filling missing brands."""
    for table in STAR_TABLES:
        change.drop(table)
    refresh(change, events.withColumn("brand", brand_or_default()))


def build_dimension(
    warehouse: Warehouse, dimension: Dimension, events: DataFrame
) -> None:
    """Drop one dimension and rebuild it from the distinct keys in `events`, filling missing brands."""
    with warehouse.change(f"build {dimension.table}") as change:
        change.drop(dimension.table)
        merge_dimension(
            change, dimension, events.withColumn("brand", brand_or_default())
        )


def bootstrap_from_landing(warehouse: Warehouse) -> None:
    """Build a new star from all landed rows and clear them in the same commit."""
    with warehouse.change("bootstrap") as change:
        bootstrap(change, change.consume(LANDING))


def refresh_from_landing(
    warehouse: Warehouse, null_safe: bool = False, drop_no: int | None = None
) -> None:
    """Refresh the star from all landed rows and clear them in the same commit. Concurrent appends are preserved."""
    with warehouse.change(REFRESH, drop_no) as change:
        if change.parts(LANDING):
            refresh(change, change.consume(LANDING), null_safe)


def refresh_per_load(warehouse: Warehouse, null_safe: bool = False) -> None:
    """Run one refresh per load in the landing table, oldest first, until the table is empty."""
    while pending_parts := warehouse.latest().parts_of(LANDING):
        with warehouse.change(REFRESH) as change:
            refresh(change, change.consume(LANDING, pending_parts[:1]), null_safe)
            change.notes[REFRESHED_PART_PREFIX + pending_parts[0]] = (
                change.loaded_at.isoformat()
            )


def refresh_per_drop(warehouse: Warehouse) -> None:
    """Run one refresh per unfinished drop, then clear the landed rows. The landing table must have `drop_no`."""
    with warehouse.change("clear landing") as change:
        apply_drops(warehouse, change.consume(LANDING), REFRESH, refresh)


def rebuild(warehouse: Warehouse, landed: DataFrame) -> None:
    """Replay a delivery history: bootstrap from its first drop, then refresh with each later one."""

    def load_drop(change: Transaction, events: DataFrame) -> None:
        load_fn = refresh if get_finished_drops(change, REFRESH) else bootstrap
        load_fn(change, events)

    with warehouse.change("create star") as change:
        create_star(change)
    apply_drops(warehouse, landed, REFRESH, load_drop)
