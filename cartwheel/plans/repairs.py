"""Repair issues found by the star schema's quality checks: duplicate keys, orphaned foreign keys and reinserted facts.

Each repair is idempotent and runs in a single transaction. Repairs can run in any order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import timestamp_literal
from cartwheel.operators.combine import run_concurrently, union_all
from cartwheel.operators.merge import find_new_keys
from cartwheel.operators.skew import skew_join
from cartwheel.plans import layout
from cartwheel.plans.keyless import mark_keyless, exclude_keyless
from cartwheel.schemas import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    GENERATED_DIMENSIONS,
    NATURAL_DIMENSIONS,
    Dimension,
)
from cartwheel.sources.warehouse import Transaction, Warehouse


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Keep the smallest surrogate key per natural key and remap the facts to it, preventing join fan-out on refresh.

    Returns the new fact table with a `repointed` column that flags rows where a foreign key changed.
    """
    with warehouse.change("repair keys") as change:
        stored_df = change.table(FACT_TABLE)
        id_mappings = run_concurrently(
            warehouse.spark,
            partial(_deduplicate_dimension, change),
            GENERATED_DIMENSIONS,
        )
        facts = stored_df.withColumn("repointed", lit(False))
        for dimension, id_mapping in zip(
            GENERATED_DIMENSIONS, id_mappings, strict=True
        ):
            id_column = dimension.id_column
            updates = {
                id_column: coalesce("survivor", id_column),
                "repointed": col("repointed") | isnotnull("survivor"),
            }
            facts = (
                skew_join(facts, id_mapping, [id_column], "left", skew_of=stored_df)
                .withColumns(updates)
                .drop("survivor")
            )
        facts = facts.select(*FACT_COLUMNS, "loaded_at", "repointed")
        return change.replace(
            FACT_TABLE, layout.apply_write_layout(change, FACT_TABLE, facts, stored_df)
        )


def _deduplicate_dimension(change: Transaction, dimension: Dimension) -> DataFrame:
    """Rewrite a dimension with one row per natural key and return the mapping from removed ids to surviving ids."""
    stored_df = change.table(dimension.table)
    id_column = dimension.id_column
    members = exclude_keyless(change, dimension, stored_df)
    duplicate_keys = change.stage(
        members.groupBy(*dimension.key)
        .agg(F.min(id_column).alias("survivor"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates_df = skew_join(
        members, duplicate_keys, dimension.key, null_safe=True, skew_of=stored_df
    )
    id_mapping = change.stage(
        duplicates_df.filter(col(id_column) != col("survivor")).select(
            id_column, "survivor"
        )
    )
    deduplicated_df = stored_df.join(id_mapping, id_column, "left_anti")
    change.replace(
        dimension.table,
        layout.apply_write_layout(change, dimension.table, deduplicated_df, stored_df),
    )
    return id_mapping


def collapse_ids(warehouse: Warehouse) -> None:
    """Deduplicate product and category ids, keeping the earliest row. Unlike a restore, this retains newer ids."""
    with warehouse.change("collapse ids") as change:

        def deduplicate_ids(dimension: Dimension) -> None:
            grouped_by_id = change.table(dimension.table).groupBy(dimension.id_column)
            change.replace(
                dimension.table,
                grouped_by_id.agg(F.min("loaded_at").alias("loaded_at")),
            )

        run_concurrently(warehouse.spark, deduplicate_ids, NATURAL_DIMENSIONS)


def adopt_orphans(warehouse: Warehouse) -> DataFrame:
    """Insert a placeholder dimension row for each orphaned foreign key, so that inner joins do not drop facts.

    A placeholder has an id and null attributes, and is marked as keyless. Returns the `dimension` and `member_id` of
    each inserted row.
    """
    with warehouse.change("adopt orphans") as change:
        facts = change.table(FACT_TABLE)

        def insert_placeholders(dimension: Dimension) -> DataFrame:
            id_column = dimension.id_column
            stored_df = change.table(dimension.table)
            placeholders = union_all(
                [
                    stored_df.limit(0),
                    find_new_keys(
                        facts.filter(all_not_null(id_column)), stored_df, [id_column]
                    ),
                ]
            )
            inserted_df = change.append(
                dimension.table,
                placeholders.withColumn(
                    "loaded_at", timestamp_literal(change.loaded_at)
                ),
            )
            if dimension.has_generated_id:
                mark_keyless(change, dimension, inserted_df, "placeholder")
            return inserted_df.select(
                lit(dimension.name).alias("dimension"),
                col(id_column).alias("member_id"),
            )

        return union_all(
            run_concurrently(warehouse.spark, insert_placeholders, DIMENSIONS)
        )


def remove_reinserted(warehouse: Warehouse) -> None:
    """Remove duplicate facts that later loads reinserted because of a faulty merge or a null column.

    Duplicates within the load that first inserted a fact are retained, as a refresh does not deduplicate within a load.
    """
    with warehouse.change("remove reinserted facts") as change:
        facts = change.table(FACT_TABLE)
        reinserted_df = change.stage(
            facts.groupBy(*FACT_COLUMNS)
            .agg(
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .filter("first_loaded_at < last_loaded_at")
        )
        if not reinserted_df.isEmpty():
            joined_df = skew_join(
                facts, reinserted_df, FACT_COLUMNS, "left", null_safe=True
            )
            deduplicated_df = joined_df.filter(
                "first_loaded_at IS NULL OR loaded_at = first_loaded_at"
            )
            change.replace(
                FACT_TABLE,
                layout.apply_write_layout(
                    change, FACT_TABLE, deduplicated_df.select(*facts.columns), facts
                ),
            )
