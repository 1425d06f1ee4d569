"""Reports on the rows that loads added to a warehouse's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, explode, isnotnull, lit

from cartwheel.operators.combine import create_literal_df, union_all
from cartwheel.operators.merge import prune_by_bloom_filter
from cartwheel.operators.skew import skew_join
from cartwheel.plans.drops import loaded_drops, with_drop_no
from cartwheel.plans.landing import get_loaded_runs
from cartwheel.plans.star_load import REFRESHED_PART_PREFIX
from cartwheel.schemas import (
    EVENT_COLUMNS,
    FACT_TABLE,
    GENERATED_DIMENSIONS,
    STAR_TABLES,
)
from cartwheel.sources.warehouse import MIXED_PART, Warehouse
from cartwheel.star import Star

_COLUMNS = (
    *(dimension.id_column for dimension in GENERATED_DIMENSIONS),
    *EVENT_COLUMNS,
)


def _loaded_facts(warehouse: Warehouse) -> DataFrame:
    """Join the loaded facts to their dimensions.

    A few loads reference only a few dimension rows, so the rest are pruned before the shuffle.
    """
    snapshot = warehouse.latest()
    facts = warehouse.table_at(
        snapshot, FACT_TABLE, set(snapshot.parts_of(FACT_TABLE)) - {MIXED_PART}
    )
    pruned_dimensions = {
        dimension.table: prune_by_bloom_filter(
            warehouse.table_at(snapshot, dimension.table), facts, [dimension.id_column]
        )
        for dimension in GENERATED_DIMENSIONS
    }
    return Star(pruned_dimensions.get).flatten(facts)


def inserted_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded since the table was attached or last rewritten, with their dimension attributes."""
    return _loaded_facts(warehouse).select(*_COLUMNS)


def inserted_facts_by_drop(warehouse: Warehouse) -> DataFrame:
    """Return `inserted_facts` with the number of the drop that inserted each row."""
    return with_drop_no(_loaded_facts(warehouse), warehouse).select(
        "drop_no", *_COLUMNS
    )


def inserted_facts_by_run(warehouse: Warehouse) -> DataFrame:
    """Return `inserted_facts` with each row's source `run_folder`, for runs landed and refreshed one at a time."""
    notes = warehouse.latest().notes
    runs = [
        {"run_folder": run, "at": notes.get(REFRESHED_PART_PREFIX + part)}
        for run, part in get_loaded_runs(warehouse).items()
    ]
    loads = create_literal_df(warehouse.spark, runs, "run_folder string, at string")
    loads = loads.selectExpr("run_folder", "cast(at AS timestamp_ntz) AS loaded_at")
    return skew_join(_loaded_facts(warehouse), loads, ["loaded_at"], "left").select(
        "run_folder", *_COLUMNS
    )


def growth_by_drop(warehouse: Warehouse) -> DataFrame:
    """Return the added and cumulative row counts for each applied drop and star table."""
    load_counts = union_all(
        warehouse.table(table)
        .groupBy("loaded_at", lit(table).alias("table_name"))
        .count()
        for table in STAR_TABLES
    )
    zero_counts = loaded_drops(warehouse).select(
        "drop_no",
        explode(lit(list(STAR_TABLES))).alias("table_name"),
        lit(0).alias("count"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(
        asc_nulls_first("drop_no")
    )
    return (
        union_all([with_drop_no(load_counts, warehouse), zero_counts])
        .groupBy("drop_no", "table_name")
        .agg(F.sum("count").alias("rows_added"))
        .withColumn("rows_after", F.sum("rows_added").over(cumulative_window))
        .filter(isnotnull("drop_no"))
    )
