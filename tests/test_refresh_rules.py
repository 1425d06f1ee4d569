"""After any sequence of loads, the star schema matches a row-by-row reference implementation of the merge rules."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cartwheel.plans import star_load
from cartwheel.schemas import (
    DIMENSIONS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    GENERATED_DIMENSIONS,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.star import Star
from tests.support.fixtures import collect_multiset

# Synthetic events differ from the base event in at most two columns, so that loads overlap heavily.
BASE_EVENT = dict(
    zip(
        EVENT_COLUMNS,
        (datetime(2024, 1, 7), "view", 1, 2, "acme", 2.5, 7, "token"),
        strict=True,
    )
)
ALTERNATE_VALUES = dict(
    zip(
        EVENT_COLUMNS,
        (datetime(2023, 1, 1), "View", -1, 2**62, "other", 0.0, 2**53 + 1, ""),
        strict=True,
    )
)
FIELD_OVERRIDES = st.sampled_from(
    [*ALTERNATE_VALUES.items(), *dict.fromkeys(EVENT_COLUMNS).items()]
)
EVENTS = st.lists(FIELD_OVERRIDES, max_size=2).map(
    lambda overrides: BASE_EVENT | dict(overrides)
)
LOADS = st.lists(st.lists(EVENTS, min_size=25, max_size=40), min_size=2, max_size=3)

JOIN_KEYS = [column for dimension in GENERATED_DIMENSIONS for column in dimension.key]


def merge(target_rows: Counter, source_rows, null_safe: bool) -> None:
    target_rows.update(
        [
            row
            for row in source_rows
            if row not in target_rows or (None in row and not null_safe)
        ]
    )


def build_expected_star(loads, null_safe):
    dimension_rows = {dimension: Counter() for dimension in DIMENSIONS}
    fact_rows = Counter()
    for batch in loads:
        events = [
            (
                event | {"brand": "other"}
                if null_safe and event["brand"] is None
                else event
            )
            for event in batch
        ]
        for dimension, target_rows in dimension_rows.items():
            merge(
                target_rows,
                {tuple(map(event.get, dimension.key)) for event in events},
                null_safe,
            )
        resolved_events = [
            event
            for event in events
            if null_safe or None not in map(event.get, JOIN_KEYS)
        ]
        merge(
            fact_rows, [tuple(event.values()) for event in resolved_events], null_safe
        )
    return dimension_rows, fact_rows


@pytest.mark.parametrize("null_safe", [False, True])
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(loads=LOADS)
def test_refresh_matches_reference_merge(spark, null_safe, loads):
    warehouse = Warehouse.scratch(spark)
    for batch in loads:
        with warehouse.change("refresh") as txn:
            star_load.refresh(
                txn, txn.stage(spark.createDataFrame(batch, EVENT_SCHEMA)), null_safe
            )

    star = Star.of(warehouse)
    expected_dimensions, expected_facts = build_expected_star(loads, null_safe)
    for dimension in DIMENSIONS:
        assert (
            collect_multiset(star.members(dimension).select(*dimension.key))
            == expected_dimensions[dimension]
        )
    assert collect_multiset(star.events()) == expected_facts
