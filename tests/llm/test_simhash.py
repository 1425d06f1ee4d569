"""Tests that anchor-point matching misses no pairs and SimHash groups match a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cartwheel.llm import queries
from cartwheel.llm.anchors import find_hamming_pairs
from cartwheel.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, frame, generate_text, load_sample_rows
from tests.support.fixtures import collect_multiset, get_sample_dir


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )


def collect_unsigned_groups(groups_df):
    return Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_pairs_match_brute_force(spark, as_if_large, distance):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        values |= {centre ^ 1 << bit for bit in range(64)}
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
            for n in (0, *[2, 3, 4] * 15)
        }
    signed = [value - 2**64 * (value >> 63) for value in values]
    expected = [
        (a, b)
        for a, b in combinations(sorted(signed), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_hamming_pairs(
        frame(spark, [(value,) for value in signed], "print bigint"), "print", distance
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


@pytest.mark.parametrize("distance", [2, 3, 4])
def test_banding_finds_all_pairs_regardless_of_differing_bit_positions(spark, distance):
    # Bits 31 positions apart collide when the fingerprint is folded, which can mask a difference in anchor matching.
    colliding_bits = [bit for bit in range(64) if bit % 31 < 6]
    bit_flips = [
        *combinations(range(64), 1),
        *combinations(range(64), 2),
        *combinations(colliding_bits, distance),
    ]
    rng, expected = random.Random(distance), []
    for bits in bit_flips * 12:
        value = rng.getrandbits(64)
        expected.append(
            tuple(
                sorted([value - 2**63, (value ^ sum(1 << bit for bit in bits)) - 2**63])
            )
        )
    fingerprints_df = spark.createDataFrame(
        pa.table({"print": [value for pair in expected for value in pair]})
    )
    assert collect_multiset(
        find_hamming_pairs(fingerprints_df, "print", distance)
    ) == Counter(expected)


def test_groups_match_brute_force_for_edge_case_rows(spark):
    assert collect_unsigned_groups(
        near_duplicate_groups(frame(spark, EDGE_CASE_ROWS))
    ) == compute_reference_groups(EDGE_CASE_ROWS)


def test_groups_transitive_near_duplicates_and_exact_duplicates(spark, as_if_large):
    words = generate_text(1300).split()
    overlapping_rows = [
        (1000 - offset, " ".join(words[offset : offset + 1200]))
        for offset in range(100)
    ]
    rows = [
        *overlapping_rows,
        *((doc_id, "the same words again") for doc_id in range(100)),
    ]
    expected = compute_reference_groups(rows)
    assert len({group_id for *_, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert (
        collect_unsigned_groups(near_duplicate_groups(frame(spark, rows))) == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    documents_df = frame(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.schema == documents_df.schema
    expected = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id not in (3, 4, 8)
    } - {(None, None)}
    assert collect_multiset(deduplicated_df.select("doc_id", "text", "key")) == Counter(
        (*row, "extra") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(frame(spark, [])).collect()
        == drop_near_duplicates(frame(spark, [])).collect()
        == []
    )


def test_sample_table_groups_match_brute_force(spark):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_reference_groups(
            load_sample_rows()
        )
    )
    assert (
        collect_multiset(queries.simhash_groups(spark, get_sample_dir("sf0.01")))
        == expected
    )
