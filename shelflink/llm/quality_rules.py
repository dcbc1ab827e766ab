"""Quality filtering with two fixed base rules and an isolation forest over the statistics of passing documents."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    greatest,
    least,
    lit,
    percentile,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.llm.frames import (
    Columns,
    to_record_batch,
    sample_by_hash,
    pack_row,
    apply_text_udf,
    unpack_rows,
    with_struct_fields,
)
from shelflink.llm.isolation_forest import IsolationForest
from shelflink.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Isolation forest features, as (numerator, denominator) column pairs.
RATIO_FEATURES = [
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_marks", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
]
# Round scores to this many digits to bound the size of the histogram used for threshold selection.
_SCORE_DIGITS = 4

_PREDICTIONS_SCHEMA = pa.schema(
    {"base_failed": pa.bool_(), "kept": pa.bool_(), "anomaly_score": pa.float64()}
)

Counts = Mapping[str, np.ndarray]


def _fails_base_rules(counts: Counts | DataFrame):
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _compute_deciles(statistics: DataFrame) -> np.ndarray:
    """Compute the 10th, 50th and 90th percentiles of each ratio over all rows.

    Ratios are capped at 100 and rounded to three decimal places.
    """
    ratios = (
        F.round(least(col(numerator) / greatest(denominator, lit(1)), lit(100)), 3)
        for numerator, denominator in RATIO_FEATURES
    )
    deciles_row = statistics.agg(
        *(percentile(ratio, [0.1, 0.5, 0.9]) for ratio in ratios)
    ).first()
    return np.array([deciles or [0, 0, 0] for deciles in deciles_row]).T


def _compute_scaled_features(counts: Counts, deciles: np.ndarray) -> np.ndarray:
    """Center each ratio on its median, scale it and clip it to [-1, 1].

    The scale starts at 1 (per word or character) and grows with the ratio's spread in the corpus. Scaling by the
    spread alone would make rare but harmless values, such as a few digits, look as anomalous as low-quality text.
    """
    p10, median, p90 = deciles
    ratios = np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )
    return np.clip((ratios - median) / (1 + 4 * (p90 - p10)), -1, 1)


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in ``text_statistics.DESCRIPTIONS`` for the full ``text``; all are 0 if it is null or empty."""
    return with_struct_fields(
        docs,
        apply_text_udf(text_statistics, STATISTICS_SCHEMA),
        STATISTICS_SCHEMA.names,
    )


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules: corpus deciles, an isolation forest and the maximum allowed anomaly score.

    Rows are evaluated independently, so null and duplicate ids have no effect. Null or empty text fails the base rules.
    """

    deciles: np.ndarray
    forest: IsolationForest
    threshold: float = math.inf

    def _verdicts(self, counts: Counts) -> Columns:
        failed = _fails_base_rules(counts)
        scores = self.forest.scores(
            _compute_scaled_features(counts, self.deciles)
        ).round(_SCORE_DIGITS)
        return {
            "base_failed": failed,
            "kept": ~failed & (scores <= self.threshold),
            "anomaly_score": scores,
        }

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``anomaly_score`` columns to a DataFrame of rule statistics."""

        def predict_batch(*columns: pa.Array) -> pa.Array:
            counts = {
                name: column.to_numpy()
                for name, column in zip(STATISTICS_SCHEMA.names, columns)
            }
            return to_record_batch(
                self._verdicts(counts), _PREDICTIONS_SCHEMA
            ).to_struct_array()

        predict_udf = arrow_udf(
            predict_batch, from_arrow_schema(_PREDICTIONS_SCHEMA)
        ).asNondeterministic()
        return with_struct_fields(
            statistics, predict_udf(*STATISTICS_SCHEMA.names), _PREDICTIONS_SCHEMA.names
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the rules, with the input schema. Scans the texts without a shuffle."""
        return docs.where(
            apply_text_udf(
                lambda texts: self._verdicts(text_statistics(texts)),
                _PREDICTIONS_SCHEMA,
            )["kept"]
        )


def _find_best_threshold(
    scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray, false_reject_cost: float
) -> float:
    """Return the highest midpoint between consecutive ascending scores that minimizes misclassification cost."""
    if not (n_good.any() and n_bad.any()):
        return math.inf
    costs = np.cumsum(n_bad) + false_reject_cost * (n_good.sum() - np.cumsum(n_good))
    best_index = np.flatnonzero(costs == costs.min())[-1]
    return float(np.append(scores, math.inf)[best_index : best_index + 2].mean())


def _sample_distinct(statistics: DataFrame, size: int) -> Counts:
    """Deduplicate the statistics and sample at most ``size`` rows."""
    sample = sample_by_hash(
        statistics.select(*STATISTICS_SCHEMA.names).distinct(),
        xxhash64(*STATISTICS_SCHEMA.names),
        size,
    ).toArrow()
    return {name: sample[name].to_numpy() for name in STATISTICS_SCHEMA.names}


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 16,
    false_reject_cost: float = 2.0,
) -> QualityRules:
    """Fit the rules on a materialized table of ``doc_id`` and rule statistics, using binary ``quality`` labels.

    Deciles are computed over all documents that pass the base rules. The forest is trained on a hash-based sample of
    at most ``n_trees * rows_per_tree`` distinct passing rows. Trees are small to prevent masking, where a cluster of
    similar low-quality documents looks normal. Labels are only used to select the threshold; rejecting a good
    document costs ``false_reject_cost`` times as much as keeping a bad one.

    Labels with nulls are ignored, and a document with conflicting labels counts as bad. Without both good and bad
    labels (for example, with an empty table), only the base rules reject documents.
    """
    passing = statistics.where(~_fails_base_rules(statistics)).select(
        "doc_id", *STATISTICS_SCHEMA.names
    )
    deciles = _compute_deciles(passing)
    forest = IsolationForest(
        _compute_scaled_features(
            _sample_distinct(passing, n_trees * rows_per_tree), deciles
        ),
        n_trees,
        rows_per_tree,
    )

    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(col("quality") != 0).alias("good"))
    )
    scored = QualityRules(deciles, forest).judge(
        lookup_join(passing, doc_labels, "doc_id")
    )
    histogram = scored.groupBy("anomaly_score").agg(
        count_if("good"), count_if(~col("good"))
    )
    columns = histogram.toArrow().sort_by("anomaly_score").columns
    return QualityRules(
        deciles,
        forest,
        _find_best_threshold(
            *(column.to_numpy() for column in columns), false_reject_cost
        ),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the rules and return the passing documents with the input schema. Statistics are computed only once."""
    counts = apply_text_udf(text_statistics, STATISTICS_SCHEMA).alias("counts")
    statistics = materialize(
        docs.select(pack_row(docs), "doc_id", counts).select(
            "row", "doc_id", "counts.*"
        )
    )
    return unpack_rows(
        fit_quality_rules(statistics, labels).judge(statistics).where("kept"),
        docs.columns,
        {},
    )
