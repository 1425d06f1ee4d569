"""Dimension members with an unknown natural key: placeholders for missing rows, and users whose identity was erased.

Their natural keys are all null, but each represents a distinct entity. They are tracked in an auxiliary table so that
loads never match them and repairs never treat them as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartwheel.schemas import Dimension
from cartwheel.sources.warehouse import Transaction

KEYLESS_MEMBERS = "keyless_members"


def mark_keyless(
    txn: Transaction, dimension: Dimension, members: DataFrame, reason: str
) -> None:
    """Record the ids of `members` as keyless."""
    keyless_df = members.select(lit(dimension.name), dimension.id_column, lit(reason))
    txn.append(KEYLESS_MEMBERS, keyless_df.toDF("dimension", "member_id", "reason"))


def exclude_keyless(
    txn: Transaction, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Filter out the dimension members that are recorded as keyless."""
    if not txn.parts(KEYLESS_MEMBERS):
        return members
    keyless_df = txn.table(KEYLESS_MEMBERS).filter(col("dimension") == dimension.name)
    return members.join(
        keyless_df, col(dimension.id_column) == col("member_id"), "left_anti"
    )
