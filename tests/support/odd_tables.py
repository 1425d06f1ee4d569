"""Generate small edge-case input tables. All users, session tokens, brands and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartwheel.schemas import EVENT_COLUMNS, RAW_COLUMNS
from cartwheel.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# This local time does not exist in New York because it falls in the daylight saving gap.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
ONE_MICROSECOND = timedelta(microseconds=1)
GUEST_USER = (7, "guest")

_TIME_THRESHOLDS = [
    timedelta(minutes=minutes) for minutes in (1, 2, 30, 60, 24 * 60, 168 * 60)
]
_BOUNDARY_OFFSETS = [timedelta(0)] * 6 + [
    threshold + delta
    for threshold in _TIME_THRESHOLDS
    for delta in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
]
_EVENT_TYPES = (
    ["view"] * 8
    + ["cart"] * 5
    + ["purchase"] * 5
    + ["remove_from_cart"] * 2
    + ["VIEW", " view", "", "x" * 50]
)
_PRODUCTS = [1, 1, 1, 2, 2, 3, 4, 5, 10, -5, 2**63 - 1, -(2**63)]
_CATEGORIES = [1906277106438231985, 1906277106438231986, 3]
_BRANDS = [
    "other",
    "other",
    "acme",
    "ACME",
    "acme ",
    "",
    "Null",
    'a,"b"',
    "c\\",
    "é",
    "é",
    "￮",
    "🌿" * 20,
]
_PRICES = [9.99, 9.99, 9.99, 10.0, 12.5, 39.96, 39.97, 2.49, 0.01, 0.0, -0.0, -3.5, 1e7]
_USERS = [
    (user_id, token)
    for user_id in (1, 2, 3, 2**53 + 1, -4)
    for token in (f"s{user_id}", f"S{user_id}", "")
]
_LOAD_TIMES = [
    datetime(2024, 4, 1) - timedelta(minutes=minutes_ago)
    for minutes_ago in (90_000, 50_000, 40_320, 40_319, 120, 119, 0)
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table to a Parquet file. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in (field.split() for field in schema.split(","))
        ]
        rows = [
            dict(zip((column for column, _ in fields), row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return tables with nulls, ties, boundary times, guest-user skew, duplicates, large orders and malformed files."""
    rng = random.Random(seed)
    stored_events = _generate_events(rng, 500) + _generate_large_orders(
        DST_GAP_TIME - timedelta(days=20)
    )
    landed_events = (
        _generate_events(rng, 700)
        + _generate_large_orders(DST_GAP_TIME)
        + _generate_user_chain(40)
        + rng.sample(stored_events, 150)
    )
    landed_events += rng.sample(landed_events, 200) + [stored_events[-1]] * 500
    return {
        "landed_events": [(*event, rng.choice((2, 3, 10))) for event in landed_events],
        **_generate_star_tables(rng, stored_events),
        "raw_lines": _generate_raw_lines(
            rng, _generate_events(rng, 60) + rng.sample(stored_events, 40)
        ),
        "staged_lines": _generate_staged_lines(rng, _generate_events(rng, 100)),
    }


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    base_times = [
        DST_GAP_TIME + timedelta(days=days)
        for days in (-101, -70, -69, -30, -8, -1, 0, 0, 0, 1, 22)
    ]
    base_times += [datetime(2023, 12, 31, 23, 59), datetime(1969, 12, 31, 23, 30)]
    events = []
    for _ in range(count):
        user = GUEST_USER if rng.random() < 1 / 3 else rng.choice(_USERS)
        attributes = (
            rng.choice(values)
            for values in (_EVENT_TYPES, _PRODUCTS, _CATEGORIES, _BRANDS, _PRICES)
        )
        event = (
            rng.choice(base_times) + rng.choice(_BOUNDARY_OFFSETS),
            *attributes,
            *user,
        )
        events.append(tuple(None if rng.random() < 0.05 else value for value in event))
    return [*events, (None,) * len(EVENT_COLUMNS)]


def _generate_large_orders(event_time: datetime) -> list[tuple]:
    baskets = [
        range(100, 180),
        range(175, 250),
        [*range(176, 180), *range(300, 370)],
        (176, 177, 178, 300),
        (100, 101),
    ]
    return [
        (
            event_time,
            "purchase",
            product_id,
            3,
            "bulk",
            1.0,
            500 + buyer_index,
            "t" * 3000 + str(buyer_index),
        )
        for buyer_index, basket in enumerate(baskets)
        for product_id in basket
    ]


def _generate_user_chain(length: int) -> list[tuple]:
    return [
        (
            DST_GAP_TIME,
            "view",
            20 + offset,
            3,
            "acme",
            1.0,
            1000 + user_index,
            f"link{user_index + offset}",
        )
        for user_index in range(length)
        for offset in (0, 1)
    ]


def _generate_star_tables(
    rng: random.Random, events: list[tuple]
) -> dict[str, list[tuple]]:
    def build_dimension(
        natural_keys: list[tuple],
    ) -> tuple[dict[tuple, list[int]], list[tuple]]:
        """Return the surrogate keys for each natural key, and the dimension rows.

        Some natural keys get two IDs, and some rows are dropped, including the one with the highest ID.
        """
        distinct_keys = list(dict.fromkeys(natural_keys))
        members = [
            (3 * index + 2**33, key)
            for index, key in enumerate(distinct_keys[::5] + distinct_keys)
        ]
        ids_by_key: dict[tuple, list[int]] = {}
        for member_id, key in members:
            ids_by_key.setdefault(key, []).append(member_id)
        return ids_by_key, [
            (member_id, *key) for member_id, key in members[:-1] if rng.random() > 0.03
        ]

    def generate_date_parts(event_time: datetime | None) -> tuple:
        is_populated = event_time and rng.random() > 0.03
        return (
            (
                event_time.year,
                event_time.month,
                event_time.day,
                event_time.isoweekday() % 7,
            )
            if is_populated
            else (None,) * 4
        )

    event_ids, event_rows = build_dimension(
        [(event_type, event_time) for event_time, event_type, *_ in events]
    )
    brand_ids, brand_rows = build_dimension([event[4:5] for event in events])
    user_ids, user_rows = build_dimension([event[6:] for event in events])
    choice = rng.choice
    facts = [
        (
            choice(event_ids[event_type, event_time]),
            product_id,
            category_id,
            choice(brand_ids[brand,]),
            choice(user_ids[user_id, token]),
            price,
        )
        for event_time, event_type, product_id, category_id, brand, price, user_id, token in events
    ]
    tables = {
        "stored_dim_event": [
            (*row, *generate_date_parts(row[2])) for row in event_rows
        ],
        "stored_dim_brand": brand_rows,
        "stored_dim_user": user_rows,
        "stored_dim_product": [(product_id,) for product_id in (*_PRODUCTS[:7], None)]
        * 3,
        "stored_dim_category": [(_CATEGORIES[0],), (None,)] * 2,
        "stored_fact_price": facts + rng.sample(facts, 150),
    }
    return {
        name: [(*row, choice(_LOAD_TIMES)) for row in rows]
        for name, rows in tables.items()
    }


_VALID_RAW_RECORD = dict(
    zip(
        RAW_COLUMNS,
        ("2024-04-20 10:00:00", "view", "1", "3", "a.b", "acme", "1.5", "1", "s1"),
        strict=True,
    )
)
_EDGE_CASE_FIELDS = {
    "event_time": [
        "2024-03-10T02:30:00.123456Z",
        "2024-02-29 23:59:59.5 UTC",
        "2023-02-29 00:00:00",
        "2024-04-20 24:00:00",
        "2024-04-20 10:00:60",
        "2024-04-20 10:00:00.1234567",
        "2024-04-20 10:00:00+01:00",
        "2024-4-20 10:00:00",
        "2024-04-20",
        "null",
    ],
    "event_type": ["y" * 51, "NULL", "Null", " "],
    "product_id": [
        "007",
        "-0",
        "+1",
        " 1",
        "1.0",
        "2147483648",
        "9223372036854775808",
        "١",
        "1 ",
    ],
    "category_id": ["1.9E+18", "NULL"],
    "brand": ["", "null", "NULL", "z" * 21, "🌿" * 21, '"', ","],
    "price": ["1e3", "-2.5E-2", ".5", "5.", "1,5", "1.5d", "NULL", "9" * 30],
    "user_id": ["n/a", "-9223372036854775808"],
    "user_session": ["null", "", '"' * 4000, " padded "],
}


def _format_csv_line(fields: list[str], quote_all: bool) -> str:
    needs_quotes = [quote_all or "," in field or '"' in field for field in fields]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if quoted else field
        for field, quoted in zip(fields, needs_quotes, strict=True)
    )


def _build_csv_lines(
    header: tuple[str, ...],
    events: list[tuple],
    quote_all: bool = False,
    dirty: bool = False,
) -> list[str]:
    records = [
        {
            name: str(value)
            for name, value in zip(EVENT_COLUMNS, event, strict=True)
            if value is not None
        }
        for event in events
    ]
    if dirty:
        records += [
            _VALID_RAW_RECORD | {name: raw_value}
            for name, raw_values in _EDGE_CASE_FIELDS.items()
            for raw_value in raw_values
        ]
        records.append(_VALID_RAW_RECORD | {"product_id": "x", "brand": "z" * 21})
    lines = [
        _format_csv_line([record.get(name, "") for name in header], quote_all)
        for record in records
    ]
    header_line = _format_csv_line(list(header), quote_all)
    return [
        header_line,
        *lines,
        *(
            ["", "  ", header_line, f"{lines[0]},surplus", "2024-04-20 10:00:00,view"]
            if dirty
            else []
        ),
    ]


def _generate_raw_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    def sample_events() -> list[tuple]:
        return rng.choices(events, k=30)

    base_lines = _build_csv_lines(RAW_COLUMNS, sample_events(), dirty=True)
    files = {
        ("raw_data/b.csv", 1): base_lines,
        ("raw_data/quoted.csv", 1): _build_csv_lines(
            RAW_COLUMNS[::-1], sample_events(), quote_all=True, dirty=True
        ),
        ("raw_data/b.csv.tmp", 1): base_lines,
        ("raw_data/header only.csv", 1): base_lines[:1],
        ("raw_data/header again.csv", 1): base_lines[:1],
        ("raw_data/a (copy) [1]+50%.csv", 2): [base_lines[0], "", *base_lines[1:]],
        ("raw_data/reversed.csv", 2): [base_lines[0], *base_lines[:0:-1]],
        ("raw_data/shop/nested.csv", 2): _build_csv_lines(
            (*RAW_COLUMNS, "channel"), sample_events()
        ),
        ("raw_data/_b.csv", 2): base_lines[:3],
        ("raw_data/_shop/.{c}*.csv", 2): base_lines[:4],
        ("raw_data/upper.CSV", 3): _build_csv_lines(RAW_COLUMNS, sample_events()),
        ("raw_data_old/c.csv", 3): _build_csv_lines(RAW_COLUMNS, sample_events()),
        ("raw_data/no brand.csv", 4): _build_csv_lines(
            tuple(name for name in RAW_COLUMNS if name != "brand"), sample_events()
        ),
        ("raw_data/blank first.csv", 4): ["", *base_lines[:4]],
    }
    rows = [
        (path, line_no, line, drop_no)
        for (path, drop_no), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *rows,
        ("raw_data/headless.csv", 5, base_lines[1], 4),
        ("raw_data/no brand.csv", 25_000_000, base_lines[2], 4),
    ]


def _generate_staged_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    swapped_columns = (*EVENT_COLUMNS[:4], "price", "brand", *EVENT_COLUMNS[6:])
    quoted_lines = _build_csv_lines(
        EVENT_COLUMNS, rng.sample(events, 30), quote_all=True, dirty=True
    )
    files = {
        "run_2024-04-11_01-00-00/a.csv": _build_csv_lines(
            EVENT_COLUMNS, events, dirty=True
        ),
        "run_2024-04-11_01-00-00/b c+d.csv": quoted_lines,
        "run_2024-04-12_01-00-00/swapped.csv": _build_csv_lines(
            swapped_columns, rng.sample(events, 10)
        ),
        "run_2024-04-12_01-00-00/blank first.csv": [
            "",
            *_build_csv_lines(EVENT_COLUMNS, rng.sample(events, 5))[1:],
        ],
        "run_2024-04-13_01-00-00/header only.csv": _build_csv_lines(EVENT_COLUMNS, []),
    }
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
