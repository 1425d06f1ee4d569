"""Find all pairs of 64-bit values within a Hamming distance, using anchor points (Afrati et al., 2014).

The anchors are the 2^26 codewords of the perfect Hamming code of length 31, whose covering radius is 1. Each value is
XOR-folded to 31 bits, which never increases a distance. Its home anchor is the unique anchor within 1 bit of the
result. If two values differ in at most d bits, each is within 1 + d bits of the other's home anchor. Every value is
therefore replicated to the anchors within that radius (the probe side) and compared with the values that have that
home anchor (the build side).

The number of anchors is fixed, so the number of values per anchor grows with the corpus. Each anchor's values are
therefore matched with a hash join. The flips to reach an anchor account for most of a probe value's d differing bits,
so it agrees with any match on a whole band of unflipped positions, and is compared only with the build values that
share those bits.

Implemented entirely with Spark expressions and joins.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from cartwheel.operators.sizing import get_shuffle_partitions
from cartwheel.operators.skew import skew_join

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
# At this distance the broadcast table of bit flips has 211,392 rows.
MAX_DISTANCE = 4


def find_hamming_pairs(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Return the unique pairs a < b that differ in at most `max_distance` bits. Input values must be distinct.

    At distance 2, a value probes up to 156 anchors and has at most 2,080 matches, however dense its neighbourhood is.
    The probe rows of a skewed anchor are distributed across several tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = df.sparkSession
    radius = _COVERING_RADIUS + max_distance
    anchored_values = (
        df.select(col(column).alias("value"), _xor_fold(col(column)).alias("word"))
        .withColumn("syndrome", _syndrome(col("word")))
        .withColumn(
            "home", expr("IF(syndrome = 0, word, word ^ shiftleft(1, syndrome - 1))")
        )
    )
    bucket_keys = array(
        *(_bucket_key(col("home"), lit(band)) for band in _build_band_masks(radius))
    )
    build_side = anchored_values.select(
        explode(array_distinct(bucket_keys)).alias("cell"), col("value").alias("b")
    )
    # A pair matches at the home anchors of both values, so only the greater anchor needs to be probed.
    probe_side = (
        anchored_values.repartition(get_shuffle_partitions(spark), "value")
        .join(broadcast(_build_flip_patterns(spark, radius)), "syndrome")
        .withColumn("anchor", expr("word ^ flip"))
        .filter("anchor >= home")
        .select(
            _bucket_key(col("anchor"), col("band")).alias("cell"),
            col("value").alias("a"),
        )
    )
    candidate_pairs = skew_join(
        probe_side, build_side.hint("shuffle_hash"), ["cell"], skew_of=build_side
    )
    matches = candidate_pairs.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
    return matches.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _build_band_masks(radius: int) -> list[int]:
    """Partition the bit positions into `radius` + 1 masks, so that `radius` flips leave at least one band unchanged."""
    return [
        sum(1 << bit for bit in range(first_bit, _CODE_BITS, radius + 1))
        for first_bit in range(radius + 1)
    ]


def _bucket_key(anchor: Column, band: Column) -> Column:
    """Pack an anchor and a band's upper bits of `value` into a join key. The anchor implies the band's lower bits."""
    upper_bits = shiftrightunsigned("value", _CODE_BITS).bitwiseAND(band)
    return shiftleft(anchor.cast("bigint"), 32).bitwiseOR(upper_bits)


def _xor_fold(value: Column) -> Column:
    parts = (shiftrightunsigned(value, shift) for shift in range(0, 64, _CODE_BITS))
    return (
        reduce(lambda left, right: left.bitwiseXOR(right), parts)
        .bitwiseAND(2**_CODE_BITS - 1)
        .cast("int")
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits. It is 0 if and only if the word is an anchor."""
    positions = range(1, _CODE_BITS + 1)
    masks = [
        sum(1 << position - 1 for position in positions if position >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    return sum(
        shiftleft(bit_count(word.bitwiseAND(mask)) % 2, check_bit)
        for check_bit, mask in enumerate(masks)
    )


def _build_flip_patterns(spark: SparkSession, radius: int) -> DataFrame:
    """Return every pattern of up to `radius` bit flips, with the syndrome it corrects and the bands to probe.

    After n flips, a value differs from a match at that anchor in at most (radius - n) / 2 other positions. Probing one
    more unflipped band than that guarantees that the two agree on at least one.
    """
    patterns, bands = [], _build_band_masks(radius)
    for num_flips in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            syndrome, flip_mask = reduce(operator.xor, positions, 0), sum(
                1 << position - 1 for position in positions
            )
            unflipped_bands = [band for band in bands if not band & flip_mask]
            patterns += [
                (syndrome, flip_mask, band)
                for band in unflipped_bands[: (radius - num_flips) // 2 + 1]
            ]
    columns = [pa.array(column, pa.int32()) for column in zip(*patterns, strict=True)]
    return spark.createDataFrame(pa.table(columns, ["syndrome", "flip", "band"]))
