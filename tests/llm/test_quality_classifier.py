import math

import numpy as np
import pytest

from shelflink.llm import queries
from shelflink.llm.quality_classifier import (
    fit_quality_classifier,
    with_votes_and_features,
)
from shelflink.llm.weak_labels import ABSTAIN, LabelModel
from shelflink.storage.scratch import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.6, 0.55])
    y_true = rng.random(50_000) < 0.7
    votes = np.where(
        rng.random((len(y_true), 6)) < accuracies, y_true[:, None], ~y_true[:, None]
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior[1] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.04


def test_label_model_matches_reference_expectation_maximization():
    rows = np.random.default_rng(1).choice(3, (60, 4), p=[0.2, 0.5, 0.3]).tolist()
    posteriors = [
        (row.count(1) + 0.5) / (len(row) - row.count(ABSTAIN) + 1) for row in rows
    ]

    def joint_likelihood(row, weights):
        weighted_counts = (
            sum(w for w, other in zip(weights, rows) if other[i] == vote)
            for i, vote in enumerate(row)
        )
        return (sum(weights) + 1) * math.prod(
            (count + 0.5) / (sum(weights) + 1.5) for count in weighted_counts
        )

    for _ in range(3):
        posteriors = [
            1
            / (
                1
                + joint_likelihood(row, [1 - p for p in posteriors])
                / joint_likelihood(row, posteriors)
            )
            for row in rows
        ]
    model = LabelModel.fit(*np.unique(rows, axis=0, return_counts=True), max_steps=3)
    assert model.posterior(np.array(rows)) == pytest.approx(posteriors)


def test_classifier_predicts_unseen_labels(spark, sample_corpus):
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    confusion = rows_of(
        queries.quality_classifier(spark, sample_corpus).join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_classifier_scores_new_documents_and_edge_cases(spark):
    generator = TextGenerator(4)
    train_rows = [
        (i, generator.junk(i) if i < 50 else generator.prose(10)) for i in range(300)
    ] + EDGE_CASE_ROWS
    classifier = fit_quality_classifier(
        materialize(
            with_votes_and_features(spark.createDataFrame(train_rows, DOCS_SCHEMA))
        )
    )
    test_rows = [
        (i, generator.junk(i) if i < 10 else generator.prose(10)) for i in range(30)
    ] + [(30, generator.prose(3000))]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(test_rows + EDGE_CASE_ROWS, DOCS_SCHEMA),
        ["votes", "Features", "kept"],
    )

    scored_df = classifier.score(with_votes_and_features(docs_df))

    assert set(
        rows_of(scored_df.filter("doc_id BETWEEN 0 AND 30"), "doc_id", "kept")
    ) == {(n, n >= 10) for n in range(31)}
    assert rows_of(scored_df.filter("n_words = 0"), "quality_score", "kept") == {
        (0.0, False): 4
    }
    assert scored_df.count() == docs_df.count()
    assert_extra_columns_preserved(scored_df)


def test_scores_match_newton_method_optimum(spark):
    generator = TextGenerator(2)
    texts = [generator.junk(i) if i < 25 else generator.prose(5) for i in range(100)]
    features_df = materialize(
        with_votes_and_features(
            spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
        ).coalesce(2)
    )
    rows = sorted(
        fit_quality_classifier(features_df, tolerance=1e-10)
        .score(features_df)
        .collect()
    )

    matrix = np.zeros((len(rows), 1 << 16))
    for row in rows:
        features = np.frombuffer(row.features, [("index", "<u2"), ("value", "<f2")])
        matrix[row.doc_id, features["index"]] = features["value"]
    # Squared features are the relative frequencies of words and of word shapes, so each group sums to 1.
    assert (matrix**2).sum(axis=1) == pytest.approx(np.full(len(rows), 2), abs=0.01)
    # At the optimum, the weights equal the residual-weighted sum of the rows divided by the L2 penalty.
    kernel = (matrix @ matrix.T + 1) / (1e-4 * len(rows))
    labels = np.array([row.weak_label for row in rows])
    log_odds = np.zeros(len(rows))
    for _ in range(50):
        scores = 1 / (1 + np.exp(-log_odds))
        jacobian = np.eye(len(rows)) + kernel * scores * (1 - scores)
        log_odds -= np.linalg.solve(jacobian, log_odds + kernel @ (scores - labels))
    assert [row.quality_score for row in rows] == pytest.approx(scores, abs=1e-3)


def test_empty_table(spark):
    features_df = with_votes_and_features(spark.createDataFrame([], DOCS_SCHEMA))
    assert fit_quality_classifier(features_df).score(features_df).collect() == []
