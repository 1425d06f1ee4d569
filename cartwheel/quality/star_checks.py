"""Data quality checks for the star schema, whose unique and foreign key constraints are not enforced."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartwheel.functions.events import all_not_null, total
from cartwheel.functions.times import date_of, seconds_between
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import explode_count
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import (
    DIMENSIONS,
    EVENT,
    FACT_COLUMNS,
    GRAIN,
    STAR_TABLES,
    Dimension,
)
from cartwheel.sources.tables import LANDED_EVENTS, input_table_name
from cartwheel.star import Star, is_loaded_as_of


def row_counts(landed_df: DataFrame, star: Star) -> DataFrame:
    """Count the landed rows, the distinct event keys that a refresh would stage, and the rows of each star table."""
    tables = {
        LANDED_EVENTS: landed_df,
        f"staging_{EVENT.table}": landed_df.select(*EVENT.key).distinct(),
        **{input_table_name(table): star.table(table) for table in STAR_TABLES},
    }
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def number_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each row's key and `rn`, its 1-based row number within that key. Rows with `rn` > 1 are duplicates.

    Row numbers are generated from per-key counts, which avoids shuffling all duplicates of a key to one task.
    """
    return explode_count(df.groupBy(*key_columns).count(), "count", "rn")


def duplicate_keys(star: Star) -> DataFrame:
    """Find duplicate natural keys in each dimension, treating nulls as equal."""

    def find_duplicates(dimension: Dimension) -> DataFrame:
        return (
            star.table(dimension.table)
            .groupBy(*dimension.key)
            .agg(
                count("*").alias("copies"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .filter("copies > 1")
            .withColumns(
                {
                    "dimension": lit(dimension.name),
                    "has_null": ~all_not_null(*dimension.key),
                }
            )
        )

    key_columns = [column for dimension in DIMENSIONS for column in dimension.key]
    duplicates_df = union_all(map(find_duplicates, DIMENSIONS))
    return duplicates_df.select(
        "dimension",
        *key_columns,
        "copies",
        "has_null",
        "first_loaded_at",
        "last_loaded_at",
    )


def orphan_keys(star: Star) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""

    def find_orphans(dimension: Dimension) -> DataFrame:
        id_column = dimension.id_column
        return (
            star.facts.filter(all_not_null(id_column))
            .groupBy(id_column)
            .agg(count("*").alias("facts"), F.min("loaded_at").alias("first_loaded_at"))
            .join(
                star.members(dimension).select(id_column).distinct(),
                id_column,
                "left_anti",
            )
            .selectExpr(
                f"'{id_column}' AS column_name",
                f"{id_column} AS missing_id",
                "facts",
                "first_loaded_at",
            )
        )

    return union_all(map(find_orphans, DIMENSIONS))


def unused_members(star: Star) -> DataFrame:
    """Count the dimension rows that no fact references, per dimension and load.

    A refresh inserts dimension keys for every landed row but creates no fact for a row with a null key, so many
    unreferenced rows indicate that a load dropped many events.
    """

    def flag_used_members(dimension: Dimension) -> DataFrame:
        id_column = dimension.id_column
        used_df = (
            star.facts.select(id_column).distinct().withColumn("is_used", lit(True))
        )
        dim_df = star.table(dimension.table).select(id_column, "loaded_at")
        return (
            skew_join(dim_df, used_df, [id_column], "left")
            .withColumn("dimension", lit(dimension.name))
            .drop(id_column)
        )

    return (
        union_all(map(flag_used_members, DIMENSIONS))
        .groupBy("dimension", "loaded_at")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("is_used")).alias("unused_rows"),
        )
    )


def repeated_facts(star: Star) -> DataFrame:
    """Find duplicate facts and their cause: duplicates within a load, a null merge key, or a faulty merge."""
    cause = (
        when(col("loads") == 1, "within_load")
        .when(~all_not_null("product_id", "category_id", "price"), "null_key")
        .otherwise("reinserted")
    )
    return (
        star.facts.groupBy(*FACT_COLUMNS)
        .agg(count("*").alias("copies"), count_distinct("loaded_at").alias("loads"))
        .filter("copies > 1")
        .withColumn("cause", cause)
    )


def compare_totals_as_of(star: Star, as_of: datetime) -> DataFrame:
    """Compare fact counts and amounts at `as_of` with current totals, per day and event type, in a single pass."""
    is_loaded = is_loaded_as_of(as_of)
    events_df = (
        star.table(EVENT.table)
        .filter(all_not_null("event_time"))
        .withColumn("event_in_time", is_loaded)
        .drop("loaded_at")
    )
    in_snapshot = is_loaded & col("event_in_time")
    return (
        skew_join(star.facts, events_df, [EVENT.id_column])
        .groupBy(date_of("event_time").alias("event_date"), "event_type")
        .agg(
            count_if(in_snapshot).alias("facts_then"),
            count("*").alias("facts_now"),
            total(when(in_snapshot, col("price"))).alias("amount_then"),
            total("price").alias("amount_now"),
        )
    )


def freshness(star: Star) -> DataFrame:
    """Report each load's ingestion latency, from event time to load time, in whole hours.

    Percentiles are exact. They are computed from an hourly latency histogram, so windows only process aggregated rows.
    """
    histogram_df = (
        star.timed_facts()
        .groupBy(
            "loaded_at",
            (seconds_between("event_time", "loaded_at") / 3600)
            .cast("bigint")
            .alias("hours"),
        )
        .agg(
            count("*").alias("facts"),
            F.min("event_time").alias("oldest"),
            F.max("event_time").alias("newest"),
        )
    )
    window = Window.partitionBy("loaded_at")
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum("facts").over(window.orderBy("hours")),
            "all": F.sum("facts").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("all") * percent, col("hours")))

    return cumulative_df.groupBy("loaded_at").agg(
        F.sum("facts").alias("facts"),
        F.min("oldest").alias("oldest_event"),
        F.max("newest").alias("newest_event"),
        percentile(50).alias("median_wait_hours"),
        percentile(99).alias("p99_wait_hours"),
    )


def growth_history(star: Star) -> DataFrame:
    """List the rows added and the cumulative row count per commit and table, to help choose a restore point."""
    loads_df = union_all(
        star.table(table).groupBy("loaded_at").agg(count("*").alias(table))
        for table in STAR_TABLES
    ).fillna(0)
    commits_df = loads_df.groupBy("loaded_at").agg(
        *(F.sum(table).alias(table) for table in STAR_TABLES)
    )

    # This unpartitioned window only processes one row per commit.
    commit_window = Window.orderBy("loaded_at")
    table_sizes = (
        struct(
            lit(input_table_name(table)).alias("table_name"),
            count("*").over(commit_window).alias("commit_no"),
            col(table).alias("rows_added"),
            F.sum(table).over(commit_window).alias("rows_as_of"),
        )
        for table in STAR_TABLES
    )
    return commits_df.select("loaded_at", array(*table_sizes).alias("sizes")).select(
        "loaded_at", inline("sizes")
    )


def restore_report(before: Star, after: Star) -> DataFrame:
    """Compare each table's row count before and after a restore, and count the remaining duplicates at its grain."""

    def summarize_table(table: str) -> DataFrame:
        grouped = after.table(table).groupBy(*GRAIN[table])
        stats_df = grouped.agg(
            count("*").alias("copies"), F.max("loaded_at").alias("at")
        ).agg(
            coalesce(F.sum("copies"), lit(0)).alias("rows_after"),
            F.max("at").alias("last_loaded_at"),
            coalesce(F.sum(col("copies") - 1), lit(0)).alias("surplus_rows"),
        )
        rows_before = before.table(table).agg(count("*")).scalar()
        return stats_df.select(
            lit(input_table_name(table)).alias("table_name"),
            rows_before.alias("rows_before"),
            "*",
        )

    return union_all(map(summarize_table, STAR_TABLES))
