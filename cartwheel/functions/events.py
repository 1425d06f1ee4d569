"""Predicates and aggregate expressions for e-commerce event columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnotnull, lit

from cartwheel.schemas import UNKNOWN_BRAND


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, map(isnotnull, columns))


def is_event_type(*event_types: str) -> Column:
    """Return whether event_type exactly matches one of `event_types`, or null if event_type is null."""
    return col("event_type").isin(*event_types)


def brand_or_default() -> Column:
    """Return the brand, or 'other' where it is null."""
    return coalesce("brand", lit(UNKNOWN_BRAND))


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def price_cents() -> Column:
    """Convert the price to integer cents, rounding half up."""
    return floor(col("price") * 100 + 0.5)
