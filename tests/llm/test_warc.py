"""Test exact round trips through seekable WARC bundles and payload deduplication. All pages are synthetic."""

import io
import struct
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard

from cartwheel.llm import queries, warc
from cartwheel.llm.warc_records import Page, format_record, parse_records
from cartwheel.statements import statement
from tests.llm.corpus import frame, generate_text, sample
from tests.support.fixtures import collect_multiset, get_sample_dir, settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_FRAME_LAYOUT = warc.BundleLayout(frame_bytes=2000, records_per_bundle=6)
EDGE_CASE_PAGES = [
    (5, "http://example.com/copy", "<p>é</p>"),
    (4, "http://example.com/a b\r\nWARC-Type: x", "<p>é</p>"),
    (4, "http://example.com/a b\r\nWARC-Type: x", "<p>é</p>"),
    (None, "http://example.com/ü", "<p>é</p>"),
    (None, None, "nameless"),
    (7, "", None),
    (-1, "http://example.com/empty", ""),
    (8, "http://example.com/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (9, "http://example.com/long", generate_text(150_000)),
]


def archive(spark, rows, archive_dir, **options):
    warc.write_archive(frame(spark, rows, PAGE_SCHEMA), str(archive_dir), **options)
    return warc.read_archive(spark, str(archive_dir))


def test_edge_case_pages_resolve_to_response_payloads(spark, tmp_path):
    records = archive(
        spark, EDGE_CASE_PAGES, tmp_path, layout=SMALL_FRAME_LAYOUT
    ).collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = Counter(
        (r.page_id, payloads[r.refers_to_record or r.record_id].decode())
        for r in records
    )
    assert actual == Counter(
        (page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES
    )
    revisits = {
        (r.page_id, r.refers_to, r.payload_bytes, r.payload)
        for r in records
        if r.record_type == "revisit"
    }
    assert revisits == {(5, 4, 9, None), (None, 4, 9, None), (7, -1, 0, None)}
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20x"} < {
        record.url for record in records
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_through_archive(spark, as_if_large, tmp_path, rows):
    warc.write_archive(
        frame(spark, rows, PAGE_SCHEMA), str(tmp_path), layout=SMALL_FRAME_LAYOUT
    )
    pages_df = warc.read_pages(spark, str(tmp_path))
    assert collect_multiset(pages_df.select("page_id", "html")) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    record_types = (
        archive(spark, rows, tmp_path, min_revisit_bytes=3)
        .orderBy("page_id")
        .select("record_type")
        .collect()
    )
    assert [record_type for (record_type,) in record_types] == [
        "response",
        "response",
        "response",
        "revisit",
    ]


def test_bundle_is_valid_zstandard_with_standard_seek_table(spark, tmp_path):
    pages_df = frame(
        spark,
        [(page_id, "u", generate_text(60, page_id)) for page_id in range(6)],
        PAGE_SCHEMA,
    ).coalesce(1)
    warc.write_archive(
        pages_df,
        str(tmp_path),
        captured_at=datetime(2024, 5, 1, tzinfo=UTC),
        layout=SMALL_FRAME_LAYOUT,
    )
    (compressed,) = (path.read_bytes() for path in (tmp_path / "bundles").iterdir())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    assert [record.date for record in parse_records(decompressed)] == [
        "2024-05-01T00:00:00Z"
    ] * 6

    num_frames, flags, magic = struct.unpack("<IBI", compressed[-9:])
    sizes = list(struct.iter_unpack("<II", compressed[-17 - 8 * num_frames : -9]))
    assert (num_frames, flags, magic, sizes[0]) == (
        3,
        0,
        0x8F92EAB1,
        (0x184D2A5E, 8 * num_frames + 9),
    )
    assert [sum(column) for column in zip(*sizes[1:], strict=True)] == [
        len(compressed) - 17 - 8 * num_frames,
        len(decompressed),
    ]


def test_fetch_records_reads_only_required_frames(spark, tmp_path):
    records = archive(
        spark,
        [(page_id, "u", generate_text(60, page_id)) for page_id in range(30)],
        tmp_path,
        layout=SMALL_FRAME_LAYOUT,
    ).collect()
    requested_df = (
        warc.read_index(spark, str(tmp_path))
        .filter("frame = 1 AND offset > 0")
        .select("record_id")
    )
    for bundle in (tmp_path / "bundles").iterdir():
        # Deliberately corrupt the first frame of each bundle.
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    expected = Counter(
        record
        for record in records
        if (record.record_id,) in collect_multiset(requested_df)
    )
    assert (
        collect_multiset(
            warc.fetch_records(requested_df.union(requested_df), str(tmp_path))
        )
        == expected
        != Counter()
    )


@pytest.mark.parametrize(
    "damage", [lambda data: data.replace(b"text!", b"taxt!"), lambda data: data[:-6]]
)
def test_parse_records_rejects_corrupt_record(damage):
    _, record = format_record(Page(1, "u"), b"text!", "2024-05-01T00:00:00Z", None)
    with pytest.raises(ValueError, match="digest|whole"):
        list(parse_records(damage(record)))


def test_duplicates_of_skewed_payload_are_written_by_multiple_tasks(
    spark, as_if_large, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pages_df = spark.range(0, 600, numPartitions=12).selectExpr(
            "id AS page_id", "'u' AS url", "'same' AS html"
        )
        warc.write_archive(pages_df, str(tmp_path))
    assert (
        max(
            collect_multiset(
                warc.read_index(spark, str(tmp_path)).select("bundle")
            ).values()
        )
        <= 300
    )
    assert collect_multiset(
        warc.read_archive(spark, str(tmp_path)).select("refers_to")
    ) == {(None,): 1, (0,): 599}


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert archive(spark, [], tmp_path).collect() == []


@pytest.mark.parametrize("odd", [False, True])
def test_archived_pages_matches_reference_sql(spark, tmp_path, odd):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    input_dir = str(tmp_path) if odd else get_sample_dir("sf0.01")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow() if odd else sample("pages"))
    expected = connection.sql(statement(queries.archived_pages)).fetchall()
    assert collect_multiset(queries.archived_pages(spark, input_dir)) == Counter(
        expected
    )
