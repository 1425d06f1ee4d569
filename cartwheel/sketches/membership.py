"""Pre-filter keys with a persisted Bloom filter of a table, so only candidate matches need an exact comparison.

The filter grows with the table and is joined rather than broadcast, so it never has to fit on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartwheel.functions.events import all_not_null
from cartwheel.operators.bloom import BloomFilter
from cartwheel.sources.warehouse import Warehouse

# Four keys per word, each setting five bits, give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def write_bloom_filter(
    warehouse: Warehouse,
    table_name: str,
    members_df: DataFrame,
    key_cols: Sequence[str],
) -> None:
    """Write a Bloom filter of the fully non-null keys in `members_df` to `table_name`, sized at 16 bits per key."""
    num_words = members_df.count() // _KEYS_PER_WORD + 1
    with warehouse.change("write filter") as txn:
        txn.replace(
            table_name,
            BloomFilter(key_cols, num_words, _BITS_PER_KEY).build(
                members_df.filter(all_not_null(*key_cols))
            ),
        )
        txn.notes[_filter_size_key(table_name)] = num_words


def screen(
    warehouse: Warehouse, table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct, fully non-null keys of `df` with a `maybe_stored` flag. False means definitely new."""
    snapshot = warehouse.latest()
    bloom_filter = BloomFilter(
        key_cols, snapshot.notes[_filter_size_key(table_name)], _BITS_PER_KEY
    )
    keys_df = df.filter(all_not_null(*key_cols)).select(*key_cols).distinct()
    return bloom_filter.test(
        keys_df, warehouse.table_at(snapshot, table_name), "maybe_stored"
    )


def _filter_size_key(table_name: str) -> str:
    return f"words in {table_name}"
