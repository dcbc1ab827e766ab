"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelflink.llm import queries
from shelflink.llm.arrays import lengths_to_offsets
from shelflink.llm.cosine_index import ROUNDING_DIGITS, CosineIndex, Vectors
from shelflink.llm.toxicity import ToxicityConfig, calibrate, fit_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.dataset import sample_folder

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Zork", "blarg!", "FÜNKLER", "fünklers", "(grox)"]


def to_sparse_vectors(matrix):
    return Vectors(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        lengths_to_offsets((matrix > 0).sum(axis=1)),
    )


@pytest.mark.parametrize("k, block", [(1, 4), (5, 16), (10, 64), (400, 1)])
def test_block_max_pruning_returns_exact_nearest_neighbors(k, block):
    rng = np.random.default_rng(k)
    counts = rng.poisson(0.08, (500, 30))
    idf = rng.uniform(1, 4, 30)
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
    )

    neighbors, cosines = CosineIndex(
        to_sparse_vectors(counts[:300]).tf_idf(idf), 30, block
    ).nearest(to_sparse_vectors(unit_vectors[300:]), k)

    for row, scores in enumerate(
        (unit_vectors[300:] @ unit_vectors[:300].T).round(ROUNDING_DIGITS)
    ):
        expected = sorted(
            np.flatnonzero(scores), key=lambda example: (-scores[example], example)
        )[:k]
        assert neighbors[row].tolist() == expected + [-1] * (k - len(expected))
        assert cosines[row, : len(expected)] == pytest.approx(scores[expected])


def test_calibration_recovers_coefficients_and_keeps_slope_non_negative():
    rng = np.random.default_rng(0)
    vote_shares = rng.random(20_000)
    is_toxic = rng.random(len(vote_shares)) < 1 / (1 + np.exp(3 - 6 * vote_shares))
    assert calibrate(vote_shares, is_toxic) == pytest.approx((6, -3), abs=0.2)
    assert calibrate(vote_shares, ~is_toxic) == pytest.approx((0, 0), abs=0.05)
    assert calibrate(np.zeros(8), np.ones(8, bool)) == pytest.approx((0, math.log(9)))


def count_terms(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return Counter([*words, *(f"{word[:5]}-" for word in words if len(word) >= 5)])


def test_scores_match_weighted_nearest_neighbor_votes(spark):
    generator = TextGenerator(13)

    def make_toxic_text(n_sentences):
        return " ".join(
            f"{generator.prose(n_sentences)} {insult}"
            for insult in generator.random.choices(INSULTS, k=3)
        )

    texts = {
        i: make_toxic_text(2) if i % 5 == 0 else generator.prose(6) for i in range(400)
    } | {400: make_toxic_text(3000)}
    texts[401] = texts[0]
    rows = [*texts.items(), (5, texts[5]), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        ["toxic", "fold", "lot", "Score", "terms"],
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (401, 0),
        (777, 1),
    ]

    model = fit_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ToxicityConfig(n_neighbors=7, max_examples=250),
    )
    scored_df = model.score(docs_df)

    selected_terms = {
        term for term, idf in zip(model.vocabulary.to_pylist(), model.idf) if idf
    }
    assert {"zork", "blarg", "fünkler", "fünkl-", "grox"} <= selected_terms and len(
        selected_terms
    ) < 12
    doc_frequencies = Counter(term for _, text in rows for term in count_terms(text))

    def vectorize(text):
        counts = {
            term: n for term, n in count_terms(text).items() if term in selected_terms
        }
        weights = {
            t: (1 + math.log(n))
            * (1 + math.log((1 + len(rows)) / (1 + doc_frequencies[t])))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    examples = {doc_id: vectorize(texts[doc_id]) for doc_id in model.doc_ids.tolist()}
    assert len(examples) == 250 and max(examples) < 300
    result = scored_df.collect()
    for row in result:
        query_vector = vectorize(row.text)
        cosines = {
            doc_id: sum(
                query_vector[term] * example.get(term, 0) for term in query_vector
            )
            for doc_id, example in examples.items()
        }
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[:7]
        assert [
            cosines[neighbor.doc_id] for neighbor in row.neighbors
        ] == pytest.approx(top_cosines)
        assert [neighbor.similarity for neighbor in row.neighbors] == pytest.approx(
            top_cosines
        )
        toxic_votes = sum(
            cosines[neighbor.doc_id] ** 2
            for neighbor in row.neighbors
            if neighbor.doc_id % 5 == 0
        )
        vote_share = toxic_votes / (1 + sum(cosine**2 for cosine in top_cosines))
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.slope * vote_share - model.intercept))
        )
        assert set(row.terms) == query_vector.keys()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert {row.doc_id for row in result if row.score >= 0.5} == {
        *range(0, 401, 5),
        401,
    }
    assert_extra_columns_preserved(scored_df)


def test_model_without_labels_scores_zero_and_handles_empty_table(spark):
    docs_df = spark.createDataFrame(EDGE_CASE_ROWS, DOCS_SCHEMA)
    model = fit_toxicity(docs_df.limit(0), spark.createDataFrame([], LABELS_SCHEMA))
    assert rows_of(model.score(docs_df), "score") == {(0.0,): len(EDGE_CASE_ROWS)}
    assert model.score(docs_df.limit(0)).collect() == []


def test_report_predicts_held_out_labels(spark):
    # The smaller samples have only about three toxic examples per non-English language.
    corpus_dir = str(sample_folder("sf0.1"))
    labels = dict(read_table_rows(corpus_dir, "labels", "doc_id", "toxic"))
    report = queries.toxicity(spark, corpus_dir).collect()
    held_out_ids = {row.doc_id for row in report if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in report if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    assert not held_out_ids & {
        neighbor.doc_id for row in report for neighbor in row.neighbors
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in report if row.held_out
    )
    assert (
        confusion[1, 1] >= 6 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )
