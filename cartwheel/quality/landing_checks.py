"""Landing table checks: column profiles, rows that a refresh discards, and overlap with earlier data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import date_of, seconds_between
from cartwheel.operators.combine import union_all
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import EVENT_COLUMNS, EVENT_FIELDS, GENERATED_DIMENSIONS
from cartwheel.sources.scratch import materialize
from cartwheel.sources.warehouse import Warehouse
from cartwheel.star import Star

ROWS_WITHOUT_FACT = "rows_without_fact"

_JOIN_KEYS = tuple(
    name
    for name in EVENT_COLUMNS
    if any(name in dimension.key for dimension in GENERATED_DIMENSIONS)
)


def latest_rows(landed: DataFrame, limit: int) -> DataFrame:
    """Preview the rows with the latest event times. The other columns break ties, so the result is deterministic."""
    return landed.orderBy(*(desc(name) for name in landed.columns)).limit(limit)


def column_profile(landed: DataFrame) -> DataFrame:
    """Profile each event column per drop: null count, distinct count, top value frequency and max string length."""

    def count_values(name: str) -> DataFrame:
        length = (
            F.length(name) if EVENT_FIELDS[name] == "string" else lit(None).cast("int")
        )
        profile_columns = {
            "column_name": lit(name),
            "filled": isnotnull(name),
            "length": length,
        }
        return (
            landed.groupBy("drop_no", name)
            .count()
            .withColumns(profile_columns)
            .drop(name)
        )

    non_null_count = when(col("filled"), col("count")).otherwise(0)
    return (
        union_all(map(count_values, EVENT_COLUMNS))
        .groupBy("drop_no", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - non_null_count).alias("null_count"),
            count_if("filled").alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
            F.max("length").alias("max_length"),
        )
    )


def rows_without_fact(landed: DataFrame) -> DataFrame:
    """Return the landed rows that a refresh discards due to a null join key, with the names of the missing keys."""
    missing_keys = concat_ws(",", *(when(isnull(name), name) for name in _JOIN_KEYS))
    null_key_rows = landed.filter(~all_not_null(*_JOIN_KEYS)).withColumn(
        "missing_keys", missing_keys
    )
    return null_key_rows.withColumn("kept_by_bootstrap", col("missing_keys") == "brand")


def quarantine_rows_without_fact(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Append the result of `rows_without_fact` to the quarantine table and return the appended rows."""
    with warehouse.change("quarantine") as change:
        return change.append(ROWS_WITHOUT_FACT, rows_without_fact(landed))


def overlap_and_lateness(landed: DataFrame) -> DataFrame:
    """Count rows and distinct, redelivered and late events per drop.

    An event is late if it is new and older than the latest event time in earlier drops.
    """
    # The unpartitioned window and each event's collect_set stay small: at most one entry per drop.
    earlier_drops = Window.orderBy("drop_no").rowsBetween(Window.unboundedPreceding, -1)
    drops = materialize(
        landed.groupBy("drop_no").agg(
            count("*").alias("row_count"),
            F.max(F.max("event_time")).over(earlier_drops).alias("mark"),
        )
    )
    deliveries = (
        landed.groupBy(*EVENT_COLUMNS)
        .agg(
            F.min("drop_no").alias("first_drop"), collect_set("drop_no").alias("drops")
        )
        .select("event_time", "first_drop", explode("drops").alias("drop_no"))
    )
    is_redelivered = col("drop_no") > col("first_drop")
    is_late = ~is_redelivered & (col("event_time") < col("mark"))
    return (
        skew_join(deliveries, drops, ["drop_no"], skew_of=landed)
        .groupBy("drop_no", "row_count")
        .agg(
            count("*").alias("events"),
            count_if(is_redelivered).alias("redelivered"),
            count_if(is_late).alias("late"),
            F.max(when(is_late, seconds_between("event_time", "mark"))).alias(
                "max_late_seconds"
            ),
        )
    )


def reconcile(landed: DataFrame, star: Star) -> DataFrame:
    """Compare landed rows and stored facts as multisets; count matched, landed-only and stored-only rows per day."""
    combined = union_all(
        df.select(*EVENT_COLUMNS, lit(is_landed).alias("is_landed"))
        for df, is_landed in ((landed, True), (star.events(), False))
    )
    matched_count = least("landed", "stored")
    return (
        combined.groupBy(*EVENT_COLUMNS)
        .agg(
            count_if("is_landed").alias("landed"),
            count_if(~col("is_landed")).alias("stored"),
        )
        .groupBy(date_of("event_time").alias("event_date"))
        .agg(
            F.sum(matched_count).alias("matched"),
            F.sum(col("landed") - matched_count).alias("only_landed"),
            F.sum(col("stored") - matched_count).alias("only_stored"),
        )
    )
