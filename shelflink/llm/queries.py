"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, equal_null, sha2, size

from shelflink.llm.chats import format_chats
from shelflink.llm.decontamination import find_leaks, split_question_answer
from shelflink.llm.lm_scoring import score_documents
from shelflink.llm.manifest import build_manifest, leaf_digest
from shelflink.llm.near_dedup import cluster_near_duplicates
from shelflink.llm.pieces import PieceModel, encode_documents
from shelflink.llm.quality_classifier import (
    fit_quality_classifier,
    with_votes_and_features,
)
from shelflink.llm.quality_rules import fit_quality_rules, with_rule_statistics
from shelflink.llm.sentence_spans import find_duplicate_sentences
from shelflink.llm.spelling import group_spellings, extract_word_occurrences
from shelflink.llm.suffix_dedup import find_repeated_bytes
from shelflink.llm.tables import read_table
from shelflink.llm.toxicity import fit_toxicity
from shelflink.llm.warc_reader import list_captures, read_warc
from shelflink.llm.warc_writer import write_warc
from shelflink.storage.scratch import materialize, scratch_path

_SPAN_REMOVAL_COLUMNS = [
    "doc_id",
    "n_bytes",
    "n_removed",
    "bigint(size(removed_spans)) AS n_spans",
]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    statistics = materialize(
        with_rule_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    rules = fit_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rules.judge(statistics).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document and report removals per document."""
    report = find_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=50
    ).report()
    return report.selectExpr(
        *_SPAN_REMOVAL_COLUMNS, "sha2(kept_bytes, 256) AS kept_sha256"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each one leaks."""
    leaks = find_leaks(
        _read_documents(spark, data_dir),
        split_question_answer(read_table(spark, data_dir, "benchmark")),
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_read_documents(spark, data_dir), held_out).drop("text")


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and return each document's remaining text."""
    report = find_duplicate_sentences(_read_documents(spark, data_dir)).report()
    return report.selectExpr(*_SPAN_REMOVAL_COLUMNS, "string(kept_bytes) AS text")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose three-word shingle sets have a similarity of at least 0.85."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), n_words=3, threshold=0.85
    )
    is_representative = equal_null("doc_id", "component_id").alias("kept")
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative, "component_size"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        _read_documents(spark, data_dir), PieceModel.load(), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage, then read them back and list the captures."""
    warc_dir = scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return list_captures(read_warc(spark, warc_dir))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another conversation."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier supervised only by labeling function votes."""
    features_df = materialize(
        with_votes_and_features(_read_documents(spark, data_dir)).select(
            "doc_id", "votes", "features"
        )
    )
    return (
        fit_quality_classifier(features_df)
        .score(features_df)
        .select("doc_id", "quality_score", "kept", "weak_label")
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest with document, source and dataset digests, and an inclusion proof per document."""
    docs = read_table(spark, data_dir, "documents")
    return build_manifest(docs.select("doc_id", "source", leaf_digest().alias("leaf")))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the longer words in the corpus to much more frequent spellings at edit distance 1."""
    return group_spellings(extract_word_occurrences(_read_documents(spark, data_dir)))


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score and explain each document's toxicity, using a model trained on the labels of 3/4 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbors"
    )
