"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. All stages accept an empty
DataFrame, and none truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from shelflink.llm.decontamination import (
    drop_contaminated_documents,
    split_question_answer,
)
from shelflink.llm.near_dedup import drop_near_duplicates
from shelflink.llm.pieces import PieceModel, encode_and_check
from shelflink.llm.quality_rules import drop_low_quality
from shelflink.llm.suffix_dedup import find_repeated_bytes
from shelflink.llm.tables import read_table
from shelflink.storage.scratch import IterationCheckpointer, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including null and empty ones. Document IDs are ignored."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with a null ID or no words are retained."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a lower ID, and recompute ``n_chars``.

    Documents that become empty are dropped. Rows with a null ID, null text or short text are unchanged.
    """
    return (
        find_repeated_bytes(docs, min_bytes=50)
        .apply()
        .withColumn("n_chars", length("text").cast("long"))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are retained, and document IDs are ignored."""
    return drop_contaminated_documents(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Each sequence ends with the EOS token; null or empty text yields only that token. All rows are preserved, as are
    all columns other than these four.
    """
    return (
        encode_and_check(docs, PieceModel.load())
        .withColumn("n_tokens", size("ids").cast("long"))
        .drop("text")
    )


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_text),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's Parquet checkpoint replaces the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = checkpointer.write(stage(spark, docs, sf_dir))
    return docs
