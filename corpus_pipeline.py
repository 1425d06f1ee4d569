"""Build packed training sequences from raw documents: quality rules, quality classifier, near-dedup and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables. The cheap filters
run first to minimize the input to the only stage that shuffles text. The first three stages only filter rows and
preserve all input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cartwheel.llm import queries
from cartwheel.llm.repetition import apply_quality_rules
from cartwheel.llm.simhash import drop_near_duplicates
from cartwheel.sources.scratch import materialize


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short or repetitive. Duplicate rows get the same result."""
    return apply_quality_rules(_nest_input_columns(docs)).filter("kept").select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated low quality by the compression-based classifier trained on `sf_dir`.

    The threshold is inclusive. Null and empty texts score the base rate, and duplicate rows get the same result.
    """
    scored = queries.quality_classifier(spark, sf_dir).score(_nest_input_columns(docs))
    return scored.filter(col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Identical rows form a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their IDs. Every row is packed, with null text treated as empty."""
    return queries.training_pieces(docs)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared checkpoint directory."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select("text", struct("*").alias("row"))
