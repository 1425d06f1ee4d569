"""Partitioning and bucketing for a large star schema, so load cost scales with the input and not the stored history.

Events and facts are partitioned by load and event date, and a load reads only the partitions for its own dates.
Users have no time ordering, so they are bucketed by key and read without a shuffle. Small writes are not worth
partitioning and go to a single folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when, year

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import date_of
from cartwheel.operators.combine import union_all
from cartwheel.operators.merge import prune_by_bloom_filter, prune_by_range
from cartwheel.operators.sizing import is_small, get_shuffle_partitions
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import EVENT, FACT_TABLE, STAR_SCHEMAS, USER, Dimension
from cartwheel.sources.buckets import BucketSpec
from cartwheel.sources.warehouse import SECTION, Transaction, read_folders, section_of

# Null and implausible timestamps share one partition, which bounds the partition count.
_PLAUSIBLE_YEARS = (2000, 2099)
_OTHER_DATES_PARTITION = "other"


def event_date() -> Column:
    """Return the date partition value for a row's `event_time`."""
    date = date_of("event_time")
    return (
        when(year(date).between(*_PLAUSIBLE_YEARS), date.cast("string"))
        .otherwise(_OTHER_DATES_PARTITION)
        .alias(SECTION)
    )


def apply_write_layout(
    change: Transaction, table: str, df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Set up partitioning or bucketing for writing `df` to a star table, unless its source, `source_df`, is small."""
    if is_small(source_df):
        return df
    if table == EVENT.table:
        return df.select("*", event_date())
    if table == FACT_TABLE and change.parts(EVENT.table):
        events = prune_by_bloom_filter(change.table(EVENT.table), df, [EVENT.id_column])
        dated_df = skew_join(
            df,
            events.select(EVENT.id_column, event_date()),
            [EVENT.id_column],
            "left",
            skew_of=source_df,
        )
        return dated_df.fillna({SECTION: _OTHER_DATES_PARTITION})
    if table == USER.table:
        change.bucket_from_now_on(
            table, BucketSpec(get_shuffle_partitions(change.spark), USER.key)
        )
    return df


def read_matching_dates(
    change: Transaction, table: str, events: DataFrame
) -> DataFrame:
    """Read the stored events or facts, pruning date partitions that match no `event_time` in `events`."""
    folders = change.contents.folders_of(table)
    if any(map(section_of, folders)):
        partition_values = {
            None,
            *(row[0] for row in events.select(event_date()).distinct().collect()),
        }
        folders = [
            folder for folder in folders if section_of(folder) in partition_values
        ]
    return read_folders(change.spark, STAR_SCHEMAS[table], folders)


def read_pruned_dimension(
    change: Transaction, dimension: Dimension, keys: DataFrame, null_safe: bool
) -> DataFrame:
    """Read a stored dimension, pruning the event dimension to the time range in which `keys` can match."""
    if dimension is not EVENT:
        return change.table(dimension.table)
    keys = keys if null_safe else keys.filter(all_not_null(*EVENT.key))
    return prune_by_range(
        read_matching_dates(change, EVENT.table, keys), keys, "event_time"
    )


@contextmanager
def stored_matches(
    change: Transaction, dimension: Dimension, keys: DataFrame, null_safe: bool
) -> Iterator[DataFrame]:
    """Yield the stored dimension rows that match the distinct `keys`. The result is valid only inside the context.

    The stored rows are the streamed side of the join, so a heavily duplicated key is spread like any other hot key.
    """
    table = dimension.table
    join_key = dimension.key
    bucket_spec = change.bucketing(dimension.table)

    def find_matches(stored_df: DataFrame) -> DataFrame:
        # Most incoming events are newer than all stored ones, so prune them by range to avoid shuffling them.
        candidate_keys = (
            prune_by_range(keys, stored_df, "event_time")
            if dimension is EVENT
            else keys
        )
        return skew_join(
            prune_by_bloom_filter(stored_df, candidate_keys, join_key),
            candidate_keys,
            join_key,
            "left_semi",
            null_safe=null_safe,
            skew_of=stored_df,
        )

    folders = change.contents.folders_of(table)
    bucketed_folders = [
        folder
        for folder in folders
        if bucket_spec and bucket_spec.mark(table) in folder
    ]
    if not bucketed_folders:
        yield find_matches(read_pruned_dimension(change, dimension, keys, null_safe))
        return
    unbucketed_df = read_folders(
        change.spark,
        STAR_SCHEMAS[table],
        sorted(set(folders).difference(bucketed_folders)),
    )
    with bucket_spec.read(
        change.spark, STAR_SCHEMAS[table], bucketed_folders
    ) as bucketed_df:
        yield union_all(
            [
                find_matches(unbucketed_df),
                bucketed_df.join(
                    keys.hint("shuffle_hash"), list(join_key), "left_semi"
                ),
            ]
        )
