import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelflink.llm import queries
from shelflink.llm.lm_scoring import score_documents
from shelflink.llm.spread_tables import LookupConfig
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    lower,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


class ReferenceContextTree:
    """Reference implementation of context-tree weighting that updates the sequence probability one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def decisions(self, text):
        data = b"\xff" * self.depth + lower(text).encode() + b"\xff"
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            for bit_pos in range(8):
                yield [
                    (data[i - size : i], bits[:bit_pos])
                    for size in range(self.depth, -1, -1)
                ], int(bits[bit_pos])

    def step(self, path, bit, learn):
        """Return the change in the root's weighted log probability after observing the bit."""
        delta = None
        for node in path:
            counts, log_estimate, log_children, log_weighted = self.nodes[node]
            log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children += delta or 0
            new_log_weighted = (
                log_estimate
                if delta is None
                else np.logaddexp(log_estimate, log_children) - math.log(2)
            )
            delta = new_log_weighted - log_weighted
            if learn:
                self.nodes[node] = (
                    (counts[0] + 1 - bit, counts[1] + bit),
                    log_estimate,
                    log_children,
                    new_log_weighted,
                )
        return delta

    def log10_probability(self, text, learn=False):
        return sum(
            self.step(path, bit, learn) for path, bit in self.decisions(text)
        ) / math.log(10)


def expected_word_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            base_score
        )


@pytest.mark.parametrize(
    "depth, shard_bytes, spread",
    [
        (2, 1 << 20, LookupConfig()),
        (4, 1500, LookupConfig(common=0)),
        (4, 1500, LookupConfig(common=40, bucket_entries=90, bucket_questions=30)),
    ],
)
def test_scores_match_sequential_coding(spark, depth, shard_bytes, spread):
    generator = TextGenerator(5)
    rows = (
        [(doc_id, generator.prose(3)) for doc_id in range(30)]
        + [(30, "Unseen QZJ ß")]
        + EDGE_CASE_ROWS
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), ["Score", "held_out", "gram"]
    )
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    tree = ReferenceContextTree(depth)
    for text in train_texts:
        tree.log10_probability(text, learn=True)

    scored = score_documents(docs, col("doc_id") % 3 == 0, depth, shard_bytes, spread)

    result = scored.collect()
    texts = [row.text for row in result]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert [row.score for row in result] == pytest.approx(
        [tree.log10_probability(text) for text in texts], rel=1e-7
    )
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in result] == [
        *expected_word_scores(texts, train_texts)
    ]
    assert_extra_columns_preserved(scored)


def test_long_text_is_not_truncated_and_untrained_model_scores_eight_bits_per_byte(
    spark,
):
    docs = spark.createDataFrame(
        [(1, "ab " * 800_000), (2, "é"), (3, None)], DOCS_SCHEMA
    ).coalesce(1)
    result = sorted(score_documents(docs, lit(True)).drop("text").collect())
    assert [row.n_tokens for row in result] == [800_001, 2, 1]
    assert {(row.n_known, row.train_tokens, row.base_score) for row in result} == {
        (0, 0, 0)
    }
    assert [row.bits_per_byte for row in result] == pytest.approx([8] * 3)


def test_empty_table(spark):
    assert (
        score_documents(spark.createDataFrame([], DOCS_SCHEMA), lit(False)).collect()
        == []
    )


def test_report_holds_out_by_checksum_and_compresses_held_out_text(
    spark, sample_corpus
):
    texts = dict(sorted(read_table_rows(sample_corpus, "documents", "doc_id", "text")))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    expected = expected_word_scores(
        texts.values(),
        [
            text
            for text, is_held_out in zip(texts.values(), held_out)
            if not is_held_out
        ],
    )
    result = sorted(queries.lm_scoring(spark, sample_corpus).collect())
    assert [tuple(row[:6]) for row in result] == [
        (*key, *scores) for *key, scores in zip(texts, held_out, expected)
    ]
    assert np.median([row.bits_per_byte for row in result if row.held_out]) < 2.6
