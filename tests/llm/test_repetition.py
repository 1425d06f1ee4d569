"""Tests that rolling-hash repetition metrics match a reference that counts n-grams and lines directly."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries
from cartwheel.llm.repetition import apply_quality_rules, measure
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    frame,
    many_examples,
    load_sample_rows,
)
from tests.support.fixtures import get_sample_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NGRAM_SIZES = range(5, 11)


def compute_reference_metrics(text, sizes=NGRAM_SIZES):
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    word_chars = sum(map(len, words))

    def find_repeated_positions(size, include_first):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts = Counter(ngrams)
        first_seen = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or first_seen[ngram] < i)
        ]
        return {start + offset for start in starts for offset in range(size)}

    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(count - 1 for count in line_counts.values()),
        "n_repeat_words": len(find_repeated_positions(3, include_first=True)),
        "line_coverage": sum(
            (n - 1) * len("".join(WORD_PATTERN.findall(line)))
            for line, n in line_counts.items()
        )
        / max(word_chars, 1),
        **{
            f"ngram_coverage_{n}": sum(
                len(words[i]) for i in find_repeated_positions(n, False)
            )
            / max(word_chars, 1)
            for n in sizes
        },
    }


REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "bb ", "é\n", "#\t", " \n", "\r\n"]), max_size=60
).map("".join)


@many_examples
@given(texts=st.lists(REPETITIVE_TEXTS | EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_metrics_match_reference(texts):
    actual = pa.table(measure(pa.array(texts * 2), (2, 3, 6))).to_pylist()
    assert actual == [compute_reference_metrics(text, (2, 3, 6)) for text in texts * 2]


def test_edge_case_rows_match_reference_and_preserve_input_columns(spark):
    rows = apply_quality_rules(frame(spark, EDGE_CASE_ROWS)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert compute_reference_metrics(row.text or "").items() <= row.asDict().items()
        assert (row.kept, row.base_failed, row.score) == (
            row.n_words >= 50,
            row.n_words < 50,
            "extra",
        )


def make_numbered_words(start, stop):
    return "".join(f"w{i:03} " for i in range(start, stop))


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (make_numbered_words(0, 49), True, False),
        (make_numbered_words(0, 50), False, True),
        (make_numbered_words(0, 80) + make_numbered_words(0, 20), False, True),
        (make_numbered_words(0, 79) + make_numbered_words(0, 21), False, False),
        (make_numbered_words(0, 75) + make_numbered_words(0, 25), False, False),
        (make_numbered_words(0, 74) + make_numbered_words(0, 25), True, False),
        (
            "".join(
                f"{'x' * 30}\n{make_numbered_words(10 * n, 10 * n + 10)}\n"
                for n in range(6)
            ),
            False,
            False,
        ),
    ],
    ids=[
        "short",
        "just long enough",
        "at a limit",
        "past a limit",
        "half repeats",
        "over half",
        "one line again",
    ],
)
def test_quality_rules_at_thresholds(spark, text, base_failed, kept):
    assert apply_quality_rules(frame(spark, [(1, text)])).select(
        "base_failed", "kept"
    ).first() == (base_failed, kept)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    invalid_utf8_df = spark.sql("SELECT cast(X'61FF2062' AS string) AS text")
    assert apply_quality_rules(invalid_utf8_df).select(
        "n_words", "word_chars"
    ).first() == (2, 3)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(frame(spark, [])).collect() == []


def test_sample_table_metrics_match_reference(spark):
    actual = {
        row.doc_id: row.asDict()
        for row in queries.repetition_verdicts(
            spark, get_sample_dir("sf0.001")
        ).collect()
    }
    assert all(
        compute_reference_metrics(text).items() <= actual[doc_id].items()
        for doc_id, text in load_sample_rows("sf0.001")
    )
