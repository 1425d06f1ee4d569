"""Shared data and helpers for the corpus tests. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cartwheel.llm.tokenizing import get_tokenizer_path
from cartwheel.sources.tables import table_path
from tests.support.fixtures import get_sample_dir

_SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vé", "or", "un", "zü", "the"]

# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "anchor ballot block component component_id content copies fingerprint fold ids key kept label lane least length "
    "n_words offset original piece place row score sequence_id shard source start terms text_hash title toxic value"
).split()

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0"]
        + [" ", "\u3000", "\0", "\u0301", "\u0338"]
        + [
            "a",
            "The",
            "the",
            "ing",
            "é",
            "ß",
            "İ",
            "ΟΔΟΣ",
            "Жук",
            "漢字",
            "🌿",
            "12",
            "'s",
            "'",
            ".",
            ",",
            "=",
            "!!",
            "▁",
        ]
        + ["<|endoftext|>", "<s>", "extraordinarilylongwordthatgoeson"]
    )
    | st.text(max_size=3),
    max_size=14,
).map("".join)

many_examples = settings(
    max_examples=150,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if index % 12 == 11 else " ") for index, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(80, 1)),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "one"),
    (-(2**63), "Two Words"),
    (2**63 - 1, "漢字 🌿\0\xa0É <|endoftext|>"),
    (6, generate_text(150_000, 2)),
    (7, "x" * 20_000),
    (8, generate_text(80, 1)),
    (9, generate_text(70, 3)),
    (9, generate_text(70, 3)),
    (9, generate_text(90, 4)),
    (None, generate_text(60, 5)),
    (None, None),
]


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sample(table: str, scale_factor: str = "sf0.01") -> pa.Table:
    return pq.read_table(table_path(get_sample_dir(scale_factor), table))


def load_sample_rows(scale_factor: str = "sf0.01") -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in sample("documents", scale_factor).to_pylist()
    ]


def encode_with_reference_tokenizer(
    tokenizer_name: str, rows: list[tuple], eos_token_id: int
) -> list[tuple[int | None, bytes]]:
    """Encode each full text directly with the `tokenizers` library and append the EOS token."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [
        (doc_id, np.array([*token_ids, eos_token_id], "<u4").tobytes())
        for doc_id, token_ids in encoded
    ]


def compute_confusion_matrix(
    scores: DataFrame, label_column: str, scale_factor: str
) -> Counter:
    """Count the held-out documents by (label, prediction)."""
    labels = {
        row["doc_id"]: row[label_column]
        for row in sample("labels", scale_factor).to_pylist()
    }
    held_out = scores.filter("held_out").collect()
    return Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
