import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflink.llm import queries
from shelflink.llm.isolation_forest import IsolationForest, expected_depth
from shelflink.llm.quality_rules import fit_quality_rules, with_rule_statistics
from shelflink.llm.text_statistics import text_statistics
from shelflink.llm.texts import Texts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"a é#\n\r\x0b\xa0😀", "a b " * 3, "\na\n"])).map(
            "".join
        )
    )
)
def test_text_statistics_match_reference(texts):
    stats = text_statistics(Texts.of(pa.array(texts, pa.string())))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == [
        expected_counts(text) for text in texts
    ]


def test_outliers_have_short_paths():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(250, 3)), [[9, 0, 0], [0, -9, 9]]]
    )
    lengths = IsolationForest(points).path_lengths(points)
    assert lengths[-2:].max() < lengths[:-2].min()


def test_path_lengths_match_recursive_tree_traversal():
    rng = np.random.default_rng(1)
    train_points = rng.integers(0, 4, (20, 3)) * [1.0, 0.1, 0]
    query_points = rng.normal(1, 2, (30, 3))
    forest = IsolationForest(train_points, n_trees=7, tree_rows=20)

    def path_length(tree, node, samples, point):
        width, expanded_width = (
            np.ptp(box, axis=0).sum() for box in (samples, np.vstack([samples, point]))
        )
        if node >= 32 or not width:
            subtree_length = expected_depth(len(samples) + 1)
        else:
            feature = forest.features[tree, node]
            threshold = forest.cuts[tree, node]
            is_right = point[feature] > threshold
            subtree_length = 1 + path_length(
                tree,
                2 * node + is_right,
                samples[(samples[:, feature] > threshold) == is_right],
                point,
            )
        return 1 + (subtree_length - 1) * (
            width / expanded_width if expanded_width else 1
        )

    points = np.vstack([train_points, query_points])
    lengths = np.array(
        [
            np.mean([path_length(tree, 1, train_points, point) for tree in range(7)])
            for point in points
        ]
    )
    assert forest.path_lengths(points) == pytest.approx(lengths)
    assert forest.scores(points) == pytest.approx(2 ** (-lengths / expected_depth(21)))


def test_threshold_rejects_unlabeled_junk_types_and_minimizes_cost(spark):
    generator = TextGenerator(5)
    texts = [generator.prose(12) for _ in range(600)] + [
        generator.junk(kind) for kind in (2, 1, 4) for _ in range(20)
    ]
    stats_df = with_rule_statistics(
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    )
    labels = {doc_id: int(doc_id < 600) for doc_id in range(620)} | {7: 0}

    rules = fit_quality_rules(
        stats_df, spark.createDataFrame(labels.items(), LABELS_SCHEMA)
    )

    scores = dict(rows_of(rules.judge(stats_df), "doc_id", "anomaly_score").keys())
    assert {
        doc_id for doc_id, score in scores.items() if score <= rules.threshold
    } == set(range(600))

    def misclassification_cost(threshold):
        return sum(
            2 * (scores[doc_id] > threshold) if label else scores[doc_id] <= threshold
            for doc_id, label in labels.items()
        )

    assert misclassification_cost(rules.threshold) == min(
        map(misclassification_cost, scores.values())
    )


def test_report_matches_reference_and_held_out_labels(spark, sample_corpus):
    counts = {
        doc_id: expected_counts(text)
        for doc_id, text in read_table_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    }
    report_df = queries.quality_rules(spark, sample_corpus)
    expected = [
        (doc_id, *n, n[0] < 20 or 100 * n[4] > 30 * n[0])
        for doc_id, n in counts.items()
    ]
    assert rows_of(report_df, "doc_id", *COUNT_COLUMNS, "base_failed") == Counter(
        expected
    )
    assert report_df.filter("base_failed AND kept").isEmpty()

    stats_df = with_rule_statistics(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
    )
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    scored_df = fit_quality_rules(stats_df, labels_df.filter("doc_id % 2 = 0")).judge(
        stats_df
    )
    confusion = rows_of(
        scored_df.join(labels_df, "doc_id").filter(
            "doc_id % 2 = 1 AND NOT base_failed"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion[1, False] <= 0.015 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_fits_threshold_from_labels_and_handles_edge_cases(spark):
    generator = TextGenerator(3)
    prose_rows = [(i, generator.prose(12)) for i in range(300)]
    junk_rows = [(i, generator.junk(i)) for i in range(300, 330)]
    prose_rows += [
        prose_rows[0],
        (None, generator.prose(12)),
        (400, generator.prose(6000)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(prose_rows + junk_rows + EDGE_CASE_ROWS, DOCS_SCHEMA),
        ["n_words", "KEPT", "good"],
    )
    stats_df = with_rule_statistics(docs_df)
    labels = [(i, int(i < 300)) for i in range(0, 330, 2)] + [
        (None, 0),
        (2, None),
        (4, 1),
        (300, 1),
    ]

    rules = fit_quality_rules(stats_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    assert rows_of(rules.filter(docs_df), "doc_id", "text") == Counter(prose_rows)
    assert rows_of(rules.judge(stats_df).filter("kept"), "doc_id", "text") == Counter(
        prose_rows
    )
    assert rules.filter(docs_df).columns == docs_df.columns
    assert_extra_columns_preserved(rules.judge(stats_df))
    assert (
        fit_quality_rules(
            stats_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).threshold
        == math.inf
    )


def test_empty_tables(spark):
    stats_df = with_rule_statistics(spark.createDataFrame([], DOCS_SCHEMA))
    assert (
        fit_quality_rules(stats_df, spark.createDataFrame([], LABELS_SCHEMA))
        .judge(stats_df)
        .collect()
        == []
    )
