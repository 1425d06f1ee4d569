"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from cartwheel.llm import packing, search, token_shards, warc
from cartwheel.llm.compression_quality import (
    CompressionClassifier,
    train_compression_classifier,
)
from cartwheel.llm.html_text import extract_text
from cartwheel.llm.repetition import apply_quality_rules
from cartwheel.llm.sentence_pieces import encode_pieces
from cartwheel.llm.simhash import near_duplicate_groups
from cartwheel.llm.tasks import sanitize_text
from cartwheel.llm.tokenizing import get_tokenizer_path
from cartwheel.llm.toxicity import train_toxicity_classifier
from cartwheel.sources.scratch import scratch_folder
from cartwheel.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, decode them, and flag whether the text round-trips."""
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    return encode_pieces(
        read(spark, data_dir, "documents"), model_path, decoded="decoded"
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_pieces"),
        "decoded",
        (col("decoded") == sanitize_text("text")).alias("round_trips"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from each page."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a compression-based classifier trained on 80% of the labels."""
    return _select_predictions(
        quality_classifier(spark, data_dir).score(read(spark, data_dir, "documents")),
        QUALITY_THRESHOLD,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back the record metadata."""
    archive_dir = scratch_folder(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_archive(spark, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using weak supervision, supplemented by 80% of the labels."""
    documents = read(spark, data_dir, "documents")
    classifier = train_toxicity_classifier(
        documents, _read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(classifier.score(documents), TOXICITY_THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to grammar-compressed token shards, then read back each one's position and checksum."""
    shards_dir = scratch_folder(spark, "tokens")
    documents = read(spark, data_dir, "documents")
    token_shards.write_token_shards(
        documents, shards_dir, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    stored_df = token_shards.read_token_shards(spark, shards_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality rules."""
    return apply_quality_rules(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector, after quantizing to steps of 1/64."""
    vectors_df = search.quantize(
        read(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=64
    )
    neighbors_df = search.top_k(
        vectors_df.filter("id % 20 = 0"), vectors_df, k=20, skip_own_id=True
    )
    return neighbors_df.withColumnRenamed("doc_id", "vec_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return training_pieces(read(spark, data_dir, "documents")).drop("ids")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the quality classifier on the documents and labels in the data directory."""
    labels_df = _read_training_labels(spark, data_dir, "quality")
    return train_compression_classifier(read(spark, data_dir, "documents"), labels_df)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    sequences_df = packing.pack_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048
    )
    position_columns = ["doc_tokens", "sequence_id", "offset"]
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_sequence_pieces(sequences_df).select(
        "doc_id", "start", "length", checksum, *position_columns, "ids"
    )


def _is_held_out() -> Column:
    """Return a predicate matching the 20% of ids held out from training for classifier evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
