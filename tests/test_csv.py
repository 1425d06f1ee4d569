"""Test CSV field splitting, type parsing, line numbering and lossless writes. All data is synthetic."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartwheel.functions.csv_fields import parse_value, split_fields
from cartwheel.schemas import EVENT_SCHEMA
from cartwheel.sources.csv_files import CsvFiles, read_events, write_events
from cartwheel.sources.scratch import scratch_folder
from tests.support.fixtures import settings

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [",", '"', '""', "\\", " ", "\t", "#", "$1", "\0", "\x85", " ", "﻿", "é", "🌿", "a"]
)
FIELDS = st.lists(EDGE_CASE_FRAGMENTS, max_size=6).map("".join)
TEXTS = st.none() | st.lists(
    EDGE_CASE_FRAGMENTS | st.sampled_from(["\n", "\r"]), min_size=1, max_size=6
).map("".join)
IDS = st.none() | st.integers(-(2**63), 2**63 - 1)
PRICES = st.none() | st.floats(allow_nan=False, allow_infinity=False)
EVENTS = st.tuples(
    st.none() | st.datetimes(), TEXTS, IDS, IDS, TEXTS, PRICES, IDS, TEXTS
)

few_examples = example_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@few_examples
@given(
    records=st.lists(
        st.lists(FIELDS, min_size=2, max_size=6), min_size=30, max_size=60
    ),
    quote_all=st.booleans(),
)
def test_split_fields_handles_standard_quoting(spark, records, quote_all):
    def to_csv_row(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        ).writerow(fields)
        return (buffer.getvalue(),)

    lines_df = spark.createDataFrame(map(to_csv_row, records), "line string")
    assert [
        row[0] for row in lines_df.select(split_fields("line")).collect()
    ] == records


@few_examples
@given(events=st.lists(EVENTS, min_size=20, max_size=40))
def test_events_round_trip_through_csv(spark, events):
    events = [*events, (None,) * 8, (None,) * 7 + ('long,"' * 50_000,)]
    output_dir = scratch_folder(spark, "csv")
    write_events(spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1), output_dir)
    assert [tuple(row) for row in read_events(spark, output_dir).collect()] == events


@pytest.mark.parametrize(
    ("kind", "readings"),
    [
        (
            "bigint",
            {
                "1487580009286598681": 1487580009286598681,
                "-07": -7,
                "+1": None,
                "1\x85": None,
                "9" * 19: None,
            },
        ),
        (
            "double",
            {
                "5": 5.0,
                "-2.5e-1": -0.25,
                "1.": None,
                "NaN": None,
                "1f": None,
                " 1": None,
                "": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2019-11-01 00:00:02 UTC": datetime(2019, 11, 1, 0, 0, 2),
                "2024-03-10T02:30:00.05Z": datetime(2024, 3, 10, 2, 30, 0, 50_000),
                "2024-04-31 00:00:00": None,
                "0000-01-01 00:00:00": None,
                "2024-04-01 00:00": None,
            },
        ),
    ],
)
def test_parse_value_accepts_only_documented_formats(spark, kind, readings):
    input_df = spark.createDataFrame([(text,) for text in readings], "text string")
    assert (
        dict(input_df.withColumn("value", parse_value(col("text"), kind)).collect())
        == readings
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    large_file_lines = [
        "" if index % 7 == 0 else f"row {index}" for index in range(3000)
    ]
    files = {
        "big one+1%.csv": large_file_lines,
        "ü/b.csv": ["é", " "],
        "ü/[a]{b,c}*?\\.csv": ["x"],
    }
    root = tmp_path / "in box"
    (root / "ü").mkdir(parents=True)
    for name, lines in files.items():
        (root / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        csv_files = CsvFiles.below(spark, str(root))
    assert csv_files.lines().select("split_start").distinct().count() > 10
    assert dict(csv_files.headers().collect()) == {
        name: lines[0] for name, lines in files.items()
    }
    actual = sorted(map(tuple, csv_files.renumber(csv_files.lines()).collect()))
    assert actual == sorted(
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    )
