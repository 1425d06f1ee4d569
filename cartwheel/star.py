"""Read access to the star schema: its six tables, point-in-time views, and the joins shared by reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwheel.functions.events import is_event_type, all_not_null
from cartwheel.functions.times import EPOCH, timestamp_literal
from cartwheel.operators.combine import union_all
from cartwheel.operators.sizing import is_broadcastable
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import (
    BRAND,
    EVENT,
    EVENT_COLUMNS,
    FACT_TABLE,
    GENERATED_DIMENSIONS,
    PURCHASE,
    STAR_TABLES,
    USER,
    Dimension,
)
from cartwheel.sources.warehouse import Snapshot, Warehouse

# Default lookback period for restores and comparisons.
LOOK_BACK = timedelta(minutes=120)


def is_loaded_as_of(timestamp: datetime) -> Column:
    """Return a predicate matching star table rows loaded at or before `timestamp`."""
    return col("loaded_at") <= timestamp_literal(timestamp)


class Star:
    """Storage-agnostic star schema. `read_table` returns a table by name, and `snapshot` provides the load history."""

    def __init__(
        self, read_table: Callable[[str], DataFrame], snapshot: Snapshot | None = None
    ) -> None:
        self.table = cache(read_table)
        self._contents = snapshot or Snapshot()

    @classmethod
    def of(cls, warehouse: Warehouse) -> Star:
        """Return the star schema at the warehouse's latest snapshot. Loads committed later are not visible."""
        snapshot = warehouse.latest()
        return cls(partial(warehouse.table_at, snapshot), snapshot)

    @property
    def facts(self) -> DataFrame:
        """The fact table, including `loaded_at`."""
        return self.table(FACT_TABLE)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table without `loaded_at`."""
        return self.table(dimension.table).drop("loaded_at")

    def as_of(self, timestamp: datetime) -> Star:
        """Return a point-in-time view containing only rows from loads completed by `timestamp`."""
        is_visible = is_loaded_as_of(
            self._contents.loaded_through(STAR_TABLES, timestamp)
        )
        return Star(lambda name: self.table(name).filter(is_visible), self._contents)

    def last_loaded_at(self, tables: Iterable[str] = STAR_TABLES) -> datetime:
        """Return the latest load timestamp across the tables, or the epoch if all are empty."""
        load_times = union_all(self.table(name).select("loaded_at") for name in tables)
        return load_times.agg(F.max("loaded_at")).first()[0] or EPOCH

    def event_facts(
        self, *, events: Column | str = "true", facts: Column | str = "true"
    ) -> DataFrame:
        """Join the fact table, filtered by `facts`, to the event dimension, filtered by `events`."""
        filtered_facts = self.facts.filter(facts)
        return skew_join(
            filtered_facts, self.members(EVENT).filter(events), [EVENT.id_column]
        )

    def timed_facts(self, facts: Column | str = "true") -> DataFrame:
        """Return facts with a non-null event time, joined to their event columns."""
        return self.event_facts(events=all_not_null("event_time"), facts=facts)

    def purchases(self, facts: Column | str = "true") -> DataFrame:
        """Return purchase facts with a non-null event time, joined to their event columns."""
        return self.event_facts(
            events=all_not_null("event_time") & is_event_type(PURCHASE), facts=facts
        )

    def user_ids(self) -> DataFrame:
        """Return the mapping from user_sk to non-null user_id. Join it after aggregating by user_sk."""
        return (
            self.members(USER)
            .select("user_sk", "user_id")
            .filter(all_not_null("user_id"))
        )

    def brands(self) -> DataFrame:
        """Return brand_id and brand where the brand is not null."""
        return self.members(BRAND).filter(all_not_null("brand"))

    def flatten(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Denormalize facts by joining the event, brand and user dimensions."""
        joined = facts
        dim_tables = {
            dimension.id_column: self.members(dimension)
            for dimension in GENERATED_DIMENSIONS
        }
        # Run broadcast joins last so their string columns are not carried through the shuffle joins.
        for id_column in sorted(
            dim_tables, key=lambda name: is_broadcastable(dim_tables[name])
        ):
            joined = skew_join(
                joined, dim_tables[id_column], [id_column], how, skew_of=facts
            )
        dim_columns = (
            name
            for id_column, table in dim_tables.items()
            for name in table.columns
            if name != id_column
        )
        return joined.select(*facts.columns, *dim_columns)

    def events(self) -> DataFrame:
        """Reconstruct events from the facts for event-level analyses. Orphaned facts are excluded."""
        return self.flatten(self.facts).select(*EVENT_COLUMNS)
