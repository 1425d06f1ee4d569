"""Detect issues that row-level validation misses: distribution drift, event gaps and inconsistent brand spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    hour,
    inline,
    lag,
    lead,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import time_bucket, seconds_between
from cartwheel.operators.combine import union_all
from cartwheel.operators.ordered import top_n_per_group, with_next
from cartwheel.operators.skew import skew_join
from cartwheel.sources.scratch import materialize

# Inclusive upper bounds of the bands used to compare price distributions.
_PRICE_BANDS = (0, 1, 2, 5, 10, 20, 50, 100, 200, 500)


def distribution_drift(landed: DataFrame) -> DataFrame:
    """Measure distribution drift between consecutive drops for event type, brand, category, price band and hour.

    `distance` is the total variation distance: the share of rows that would have to change value for the distributions
    to match. `moved_value` is the value whose share changed most, by `share_change`. Null is treated as its own value.
    """
    features = {
        "event_type": col("event_type"),
        "brand": col("brand"),
        "category_id": col("category_id"),
        "price_band": _price_band(),
        "hour_of_day": hour("event_time"),
    }
    counts = union_all(
        landed.groupBy("drop_no", value.alias("value"))
        .count()
        .withColumns({"feature": lit(name), "value": col("value").cast("string")})
        for name, value in features.items()
    )
    # An unpartitioned window is safe here: there is only one row per drop.
    window = Window.orderBy("drop_no")
    drops = landed.groupBy("drop_no").agg(count("*").alias("row_count"))
    drops = drops.withColumns(
        {"previous": lag("drop_no").over(window), "next": lead("drop_no").over(window)}
    )

    # Emit each share as positive for its own drop and negative for the next, so that summing gives the change.
    share = col("count") / col("row_count")
    signed_shares = array(
        struct(
            col("drop_no"), col("previous").alias("previous_drop"), share.alias("share")
        ),
        struct(
            col("next").alias("drop_no"),
            col("drop_no").alias("previous_drop"),
            (-share).alias("share"),
        ),
    )
    abs_change = F.abs("share_change")
    return (
        skew_join(counts, materialize(drops), ["drop_no"], skew_of=landed)
        .select("feature", "value", inline(signed_shares))
        .filter(all_not_null("drop_no", "previous_drop"))
        .groupBy(
            "drop_no", "previous_drop", "feature", col("value").alias("moved_value")
        )
        .agg(F.sum("share").alias("share_change"))
        .groupBy("drop_no", "previous_drop", "feature")
        .agg(
            (F.sum(abs_change) / 2).alias("distance"),
            F.max(struct(abs_change, "moved_value", "share_change")).alias("most"),
        )
        .select(
            "drop_no",
            "previous_drop",
            "feature",
            "distance",
            "most.moved_value",
            "most.share_change",
        )
    )


def _price_band() -> Column:
    price = col("price")
    max_bound = _PRICE_BANDS[-1]
    bands = (when(price <= bound, f"up to {bound}") for bound in _PRICE_BANDS)
    return coalesce(*bands, when(price > max_bound, f"over {max_bound}"))


def longest_silences(landed: DataFrame, places: int = 10) -> DataFrame:
    """Find the longest gaps between consecutive events of each type, which can indicate outages or missing files."""
    timestamps = (
        landed.filter(all_not_null("event_type", "event_time"))
        .select("event_type", col("event_time").alias("silent_from"))
        .distinct()
    )
    hour_bucket = time_bucket("silent_from")
    gaps = with_next(
        timestamps,
        ["event_type"],
        ["silent_from"],
        hour_bucket,
        "silent_from",
        "silent_until",
    )
    longest_first = [(col("silent_until") - col("silent_from")).desc(), "silent_from"]
    longest_gaps = top_n_per_group(
        gaps.filter(all_not_null("silent_until")), ["event_type"], longest_first, places
    )
    seconds = seconds_between("silent_from", "silent_until")
    return longest_gaps.select(
        "event_type", "place", "silent_from", "silent_until", seconds.alias("seconds")
    )


def spelling_variants(landed: DataFrame) -> DataFrame:
    """List the brands that differ from a more frequent one only in case, surrounding spaces or Unicode normalization.

    Loads compare strings exactly, so each variant `brand` gets its own dimension row and is reported separately.
    `usual_brand` is the most frequent spelling; ties go to the one that sorts first.
    """
    spellings = materialize(
        landed.filter(all_not_null("brand"))
        .groupBy("brand")
        .agg(count("*").alias("row_count"))
    )
    normalized = spellings.withColumn("folded", collate(trim("brand"), "UNICODE_CI"))
    canonical = normalized.groupBy("folded").agg(
        min_by("brand", struct(-col("row_count"), "brand")).alias("usual_brand"),
        F.max("row_count").alias("usual_row_count"),
    )
    variants = normalized.join(canonical, "folded").filter("brand <> usual_brand")
    return variants.select("brand", "row_count", "usual_brand", "usual_row_count")
