"""Queries that run the load plans on a folder of input tables. Each uses a scratch warehouse and returns its output."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwheel.functions.times import timestamp_literal
from cartwheel.operators.combine import run_concurrently, union_all
from cartwheel.plans import (
    landing,
    maintenance,
    repairs,
    retention,
    star_load,
    summaries,
)
from cartwheel.plans.drops import apply_drops, with_drop_no
from cartwheel.plans.landing import LANDING
from cartwheel.plans.load_report import (
    growth_by_drop,
    inserted_facts,
    inserted_facts_by_drop,
)
from cartwheel.quality import star_checks
from cartwheel.schemas import (
    BRAND,
    CATEGORY,
    EVENT,
    FACT_TABLE,
    LANDED_SCHEMA,
    NATURAL_DIMENSIONS,
    PRODUCT,
    STAR_TABLES,
    USER,
    Dimension,
)
from cartwheel.sources.csv_files import read_events, write_events
from cartwheel.sources.scratch import scratch_folder
from cartwheel.sources.tables import (
    LANDED_EVENTS,
    has_table,
    landed_events,
    read_table,
    input_table_name,
    read_stored_star,
    table_path,
    create_working_copy,
)
from cartwheel.sources.warehouse import Transaction, Warehouse
from cartwheel.star import LOOK_BACK, Star


def _warehouse_with_landing(
    spark: SparkSession, sf_dir: str, star_tables: Sequence[str] = STAR_TABLES
) -> Warehouse:
    warehouse = create_working_copy(spark, sf_dir, star_tables)
    with warehouse.change("attach") as change:
        change.attach(LANDING, table_path(sf_dir, LANDED_EVENTS), LANDED_SCHEMA)
    return warehouse


def staged_line_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the cleaned lines that fail landing validation and return them with their rejection reasons."""
    return landing.quarantine_bad_lines(
        Warehouse.scratch(spark), read_table(spark, sf_dir, "staged_lines")
    )


def recover_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover and return the lines that were rejected only because their file has a different column order."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.change("land") as change:
        landing.land_lines(change, read_table(spark, sf_dir, "staged_lines"))
    return landing.recover_quarantined_lines(warehouse)


def backfill_landing_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landing table after backfilling null brands with 'other'."""
    warehouse = _warehouse_with_landing(spark, sf_dir, star_tables=())
    landing.backfill_brands(warehouse)
    return warehouse.table(LANDING)


def landing_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the landed events as cleaned CSV files and read them back with the loader's null normalization."""
    folder = scratch_folder(spark, "csv")
    write_events(landed_events(spark, sf_dir), folder)
    return landing.normalise_nulls(read_events(spark, folder))


def _built_dimension(
    spark: SparkSession, sf_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    star_load.build_dimension(warehouse, dimension, landed_events(spark, sf_dir))
    return Star.of(warehouse).members(dimension)


def build_dim_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the event dimension: one row per (event_type, event_time), with a surrogate key and calendar fields."""
    return _built_dimension(spark, sf_dir, EVENT)


def build_dim_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A new user dimension: each (user_id, user_session) once, with a generated id."""
    return _built_dimension(spark, sf_dir, USER)


def build_dim_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the brand dimension: one row per brand, with a surrogate key. Null brands default to 'other'."""
    return _built_dimension(spark, sf_dir, BRAND)


def build_dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the product dimension: one row per product id, including null."""
    return _built_dimension(spark, sf_dir, PRODUCT)


def build_dim_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the category dimension: one row per category id, including null."""
    return _built_dimension(spark, sf_dir, CATEGORY)


def _warehouse_with_dimensions(
    spark: SparkSession, sf_dir: str, *dimensions: Dimension
) -> Warehouse:
    """Return a working copy of the given dimensions, plus any stored facts so new ids do not collide with theirs."""
    fact_tables = (
        [FACT_TABLE] if has_table(spark, sf_dir, input_table_name(FACT_TABLE)) else []
    )
    return create_working_copy(
        spark, sf_dir, [*(dimension.table for dimension in dimensions), *fact_tables]
    )


def merge_dim_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event dimension after merging all landed events in one batch; `is_new` flags the inserted rows."""
    warehouse = _warehouse_with_dimensions(spark, sf_dir, EVENT)
    with warehouse.change("merge dimensions") as change:
        star_load.merge_dimension(change, EVENT, landed_events(spark, sf_dir))
    is_new = col("loaded_at") == timestamp_literal(change.loaded_at)
    return warehouse.table(EVENT.table).withColumn("is_new", is_new).drop("loaded_at")


def _merge_dimensions_by_drop(
    spark: SparkSession, sf_dir: str, *dimensions: Dimension
) -> list[DataFrame]:
    def merge_drop(change: Transaction, events: DataFrame) -> None:
        run_concurrently(
            spark, partial(star_load.merge_dimension, change, events=events), dimensions
        )

    warehouse = _warehouse_with_dimensions(spark, sf_dir, *dimensions)
    apply_drops(warehouse, landed_events(spark, sf_dir), "merge dimensions", merge_drop)
    dimension_dfs = (warehouse.table(dimension.table) for dimension in dimensions)
    return [
        with_drop_no(df, warehouse, "added_in_drop").drop("loaded_at")
        for df in dimension_dfs
    ]


def merge_dim_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user dimension after merging each drop in order, with the drop that added each row."""
    return _merge_dimensions_by_drop(spark, sf_dir, USER)[0]


def merge_dim_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the brand dimension after merging each drop in order, with the drop that added each row."""
    return _merge_dimensions_by_drop(spark, sf_dir, BRAND)[0]


def _union_dimensions(
    dimension_dfs: Sequence[DataFrame], extra_column: str
) -> DataFrame:
    """Union the product and category dimensions into the columns `dimension`, `member_id` and `extra_column`."""
    return union_all(
        df.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.id_column} AS member_id",
            extra_column,
        )
        for dimension, df in zip(NATURAL_DIMENSIONS, dimension_dfs, strict=True)
    )


def merge_product_category_dims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of the product and category dimensions after merging each drop in order."""
    return _union_dimensions(
        _merge_dimensions_by_drop(spark, sf_dir, *NATURAL_DIMENSIONS), "added_in_drop"
    )


def bootstrap_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a star schema from all landed events and return its facts with their dimension attributes."""
    warehouse = _warehouse_with_landing(spark, sf_dir, star_tables=())
    star_load.bootstrap_from_landing(warehouse)
    return inserted_facts(warehouse)


def refresh_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored star schema from all landed events in one batch and return the inserted facts."""
    warehouse = _warehouse_with_landing(spark, sf_dir)
    star_load.refresh_from_landing(warehouse)
    return inserted_facts(warehouse)


def refresh_star_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the facts inserted by a refresh with null-safe joins, which retain rows with null keys."""
    warehouse = _warehouse_with_landing(spark, sf_dir)
    star_load.refresh_from_landing(warehouse, null_safe=True)
    return inserted_facts(warehouse)


def rebuild_star_by_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a star schema from the first drop, refresh it with each later drop, and return its facts."""
    warehouse = Warehouse.scratch(spark)
    star_load.rebuild(warehouse, landed_events(spark, sf_dir))
    return inserted_facts_by_drop(warehouse)


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a refresh."""


def refresh_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure between the last drop's dimension and fact merges, restart, and return the row counts."""
    warehouse = _warehouse_with_landing(spark, sf_dir)
    last_drop = warehouse.table(LANDING).agg(F.max("drop_no")).first()[0]

    def refresh_with_failure(change: Transaction, events: DataFrame) -> None:
        members = star_load.merge_dimensions(change, events)
        if change.drop_no == last_drop:
            raise _SimulatedFailure
        star_load.merge_facts(change, events, members)

    with suppress(_SimulatedFailure):
        apply_drops(
            warehouse, warehouse.table(LANDING), star_load.REFRESH, refresh_with_failure
        )

    restarted_warehouse = Warehouse(spark, warehouse.root)
    star_load.refresh_per_drop(restarted_warehouse)
    return growth_by_drop(restarted_warehouse)


def restore_dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product dimension restored to two hours before its last load, with each id's duplicates numbered."""
    tables = [PRODUCT.table]
    warehouse = create_working_copy(spark, sf_dir, tables)
    maintenance.restore(
        warehouse, Star.of(warehouse).last_loaded_at(tables) - LOOK_BACK, tables
    )
    return star_checks.number_duplicates(warehouse.table(PRODUCT.table), PRODUCT.key)


def rollback_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore all six tables to two hours before the last load and return their row and duplicate counts."""
    warehouse = create_working_copy(spark, sf_dir)
    original_star = read_stored_star(spark, sf_dir)
    maintenance.restore(warehouse, original_star.last_loaded_at() - LOOK_BACK)
    return star_checks.restore_report(original_star, Star.of(warehouse))


def repair_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after deduplicating the dimensions by natural key."""
    return repairs.repair_keys(create_working_copy(spark, sf_dir))


def collapse_repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the product and category dimensions, keeping the earliest row per id, and return their union."""
    tables = [dimension.table for dimension in NATURAL_DIMENSIONS]
    warehouse = create_working_copy(spark, sf_dir, tables)
    repairs.collapse_ids(warehouse)
    return _union_dimensions([warehouse.table(table) for table in tables], "loaded_at")


def adopt_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert and return placeholder dimension rows for the fact table's orphaned foreign keys."""
    return repairs.adopt_orphans(create_working_copy(spark, sf_dir))


def remove_reinserted_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after removing duplicates inserted by later loads."""
    warehouse = create_working_copy(spark, sf_dir, [FACT_TABLE])
    repairs.remove_reinserted(warehouse)
    return warehouse.table(FACT_TABLE)


def compact_fact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table, partitioned by load, after compacting loads older than 28 days into one."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.change("import") as change:
        maintenance.write_by_load(
            change, FACT_TABLE, read_stored_star(spark, sf_dir).facts
        )
    maintenance.compact(warehouse)
    return warehouse.table(FACT_TABLE)


def archive_old_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive facts from over 90 days before the last load; return live and archived row counts per table and load."""
    warehouse = create_working_copy(spark, sf_dir, retention.ARCHIVED_TABLES)
    original_star = read_stored_star(spark, sf_dir)
    retention.archive_facts(
        warehouse, original_star.last_loaded_at([FACT_TABLE]) - retention.FACT_RETENTION
    )
    report = retention.archive_report(original_star, warehouse)
    return report.replace(
        {table: input_table_name(table) for table in retention.ARCHIVED_TABLES},
        subset=["table_name"],
    )


def erase_inactive_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user dimension after erasing the ids and tokens of users with no events in the last 90 days."""
    warehouse = create_working_copy(
        spark, sf_dir, [FACT_TABLE, EVENT.table, USER.table]
    )
    retention.erase_inactive(warehouse, landed_events(spark, sf_dir))
    return retention.users_with_erasure(warehouse)


def export_flat_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by year and month, and read it back."""
    return maintenance.export_flat(
        Warehouse.scratch(spark), read_stored_star(spark, sf_dir)
    )


def upsert_product_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's latest category, brand and price after upserting the drops in order."""
    warehouse = Warehouse.scratch(spark)
    summaries.update_current_products(warehouse, landed_events(spark, sf_dir))
    products = warehouse.table(summaries.PRODUCT_CURRENT)
    return products.select(
        "product_id", "first_seen", "last_seen", "category_id", "brand", "price"
    )


def maintain_daily_brand_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily brand totals as of two hours before the last load, then apply each later load incrementally."""
    warehouse = Warehouse.scratch(spark)
    star = read_stored_star(spark, sf_dir)
    summaries.update_brand_totals(
        warehouse, star, through=star.last_loaded_at([FACT_TABLE]) - LOOK_BACK
    )
    summaries.catch_up_brand_totals(warehouse, star)
    return warehouse.table(summaries.BRAND_TOTALS)
