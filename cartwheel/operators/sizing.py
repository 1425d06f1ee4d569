"""Size checks that let operators skip optimisations that only large inputs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Inputs up to this many bytes cannot overload a task, regardless of skew.
SMALL_INPUT_SETTING = "spark.cartwheel.smallInputBytes"
_SMALL_INPUT_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, as printed by `explain("cost")`, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is within `spark.cartwheel.smallInputBytes`."""
    return estimate_size_bytes(df) <= _small_input_bytes(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Tell whether the table is within `spark.sql.autoBroadcastJoinThreshold`, so a join to it needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced if partitions would be under 1/8 of the small-input threshold."""
    spark = df.sparkSession
    return min(
        get_shuffle_partitions(spark),
        1 + 8 * estimate_size_bytes(df) // max(_small_input_bytes(spark), 1),
    )


def _small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES)))
