"""Weakly supervised quality classifier: a linear model over hashed features, trained on label model posteriors.

The classifier uses only word features, not the votes or their underlying statistics, so it can also score documents
on which all labeling functions abstain. It is trained on all documents with L-BFGS, using one Spark aggregation per
gradient evaluation.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.llm.arrays import mix64, segment_sum, value_counts, window_hashes
from shelflink.llm.frames import (
    Batches,
    Columns,
    to_record_batch,
    freeing_shuffles,
    map_batches,
    apply_text_udf,
    chunk_rows_by_bytes,
    with_struct_fields,
)
from shelflink.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from shelflink.llm.texts import Texts, between
from shelflink.llm.weak_labels import LABELING_FUNCTIONS, LabelModel, sigmoid, votes

# A document's ``features`` value is a packed array of these records. The last model weight is the bias term.
_FEATURE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f2")])
_N_FEATURES = 1 << 16
_CHUNK_BYTES = 1 << 20

_FEATURES_SCHEMA = STATISTICS_SCHEMA.append(pa.field("features", pa.binary()))
_PARTIAL_SUMS_SCHEMA = pa.schema({"index": pa.int32(), "value": pa.float64()})
_SCORES_SCHEMA = pa.schema(
    {"weak_label": pa.float64(), "quality_score": pa.float64(), "kept": pa.bool_()}
)


def _character_classes(data: np.ndarray) -> np.ndarray:
    """Map letters to ``a`` or ``A`` and digits to ``0``, leaving punctuation unchanged."""
    class_masks = [
        between(data, "a", "z") | (data >= 0x80),
        between(data, "A", "Z"),
        between(data, "0", "9"),
    ]
    return np.select(class_masks, np.frombuffer(b"aA0", np.uint8), data).astype(
        np.uint64
    )


def _hashed_features(texts: Texts) -> pa.Array:
    """Compute hashed word and word shape features.

    Each value is the square root of the relative term frequency, which normalizes for text length. A shape encodes
    the classes of a word's first and last characters, and whether the word bigram starting there occurred earlier.
    """
    words = texts.lower().words()
    hashes, rows = words.hashes(), words.owners()
    is_repeated = pd.Series(
        window_hashes(hashes, 2) ^ mix64(rows)
    ).duplicated().to_numpy() & (words.remaining() > 1)
    first_class = _character_classes(texts.data[words.starts])
    last_class = _character_classes(texts.data[words.ends - 1])
    shapes = first_class << 9 | last_class << 1 | is_repeated
    indexes = np.concatenate([hashes, mix64(shapes)]) % np.uint64(_N_FEATURES)
    keys, counts = value_counts(
        np.tile(rows, 2) * _N_FEATURES + indexes.astype(np.int64)
    )
    features = np.empty(len(keys), _FEATURE_DTYPE)
    rows, features["index"] = np.divmod(keys, _N_FEATURES)
    features["value"] = np.sqrt(counts / words.counts[rows])
    return Texts(
        features.view(np.uint8),
        _FEATURE_DTYPE.itemsize * np.searchsorted(rows, np.arange(len(texts) + 1)),
    ).column()


def with_votes_and_features(
    docs: DataFrame, labeling_functions: Mapping[str, str] = LABELING_FUNCTIONS
) -> DataFrame:
    """Add text statistics, the labeling function ``votes`` derived from them, and hashed ``features``."""
    features_struct = apply_text_udf(
        lambda texts: text_statistics(texts) | {"features": _hashed_features(texts)},
        _FEATURES_SCHEMA,
    )
    return with_struct_fields(docs, features_struct, _FEATURES_SCHEMA.names).withColumn(
        "votes", votes(labeling_functions)
    )


@dataclass(frozen=True)
class _Examples:
    """A batch of examples, stored as a sparse feature matrix with their votes."""

    indexes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    votes: np.ndarray

    @classmethod
    def chunks(
        cls, features: pa.Array, vote_vectors: pa.Array
    ) -> Iterator["_Examples"]:
        for rows in chunk_rows_by_bytes(features, _CHUNK_BYTES):
            packed = Texts.of(features[rows])
            records = packed.data.view(_FEATURE_DTYPE)
            vote_matrix = (
                vote_vectors[rows].flatten().to_numpy().reshape(len(packed), -1)
            )
            indexes = records["index"].astype(np.int64)
            values = records["value"].astype(np.float64)
            yield cls(
                indexes, values, packed.offsets // _FEATURE_DTYPE.itemsize, vote_matrix
            )

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        return (
            segment_sum(weights[self.indexes] * self.values, self.offsets, np.float64)
            + weights[-1]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the weights of the linear classifier trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the label model's ``weak_label``, the classifier's ``quality_score`` and ``kept`` (score above 0.5).

        Texts that are null, empty or have no words score 0. Rows are scored independently, so null and duplicate ids
        have no effect. Empty input gives empty output. Existing columns with these names are overwritten.
        """

        def score_chunk(examples: _Examples) -> pa.Array:
            quality = sigmoid(examples.log_odds(self.weights)) * (
                np.diff(examples.offsets) > 0
            )
            columns = {
                "weak_label": self.label_model.posterior(examples.votes),
                "quality_score": quality,
            }
            return to_record_batch(
                columns | {"kept": quality > 0.5}, _SCORES_SCHEMA
            ).to_struct_array()

        def score_batch(features: pa.Array, vote_vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_chunk(examples)
                    for examples in _Examples.chunks(features, vote_vectors)
                ]
            )

        score_udf = arrow_udf(
            score_batch, from_arrow_schema(_SCORES_SCHEMA)
        ).asNondeterministic()
        return with_struct_fields(
            features_df, score_udf("features", "votes"), _SCORES_SCHEMA.names
        )


def _partition_gradient_and_loss(
    classifier: QualityClassifier, batches: Batches
) -> Iterator[Columns]:
    """Yield a sparse vector of one partition's cross-entropy gradient, followed by its total loss and row count."""
    sums = np.zeros(_N_FEATURES + 3)
    for batch in batches:
        for examples in _Examples.chunks(batch["features"], batch["votes"]):
            labels = classifier.label_model.posterior(examples.votes)
            log_odds = examples.log_odds(classifier.weights)
            errors = sigmoid(log_odds) - labels
            losses = np.logaddexp(0, log_odds) - labels * log_odds
            gradient_terms = (
                np.repeat(errors, np.diff(examples.offsets)) * examples.values
            )
            sums[:_N_FEATURES] += np.bincount(
                examples.indexes, gradient_terms, _N_FEATURES
            )
            sums[_N_FEATURES:] += errors.sum(), losses.sum(), len(errors)
    yield {"index": np.flatnonzero(sums), "value": sums[sums != 0]}


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a strongly convex objective using L-BFGS with backtracking line search.

    Converges when the squared gradient norm is at most ``tolerance``.
    """
    value, gradient = objective(point)
    history, step = deque(maxlen=10), -gradient
    while gradient @ gradient > tolerance and -step @ gradient > np.spacing(value):
        new_value, new_gradient = objective(point + step)
        if new_value > value + 1e-4 * step @ gradient:
            step = step / 4
            continue
        grad_diff = new_gradient - gradient
        history.append((step, grad_diff))
        point = point + step
        value = new_value
        gradient = new_gradient
        scale = step @ grad_diff / (grad_diff @ grad_diff)
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        step = scale * step
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s
    return point


def fit_quality_classifier(
    features_df: DataFrame,
    n_labeling_functions: int = len(LABELING_FUNCTIONS),
    l2_penalty: float = 1e-4,
    tolerance: float = 1e-6,
) -> QualityClassifier:
    """Fit the classifier on all rows of a materialized table of ``votes`` and ``features``, scanned once per pass.

    The objective is the mean loss plus L2 regularization with strength ``l2_penalty``. Training stops when the
    gradient guarantees that the objective is within ``tolerance`` of its minimum. Rows are not deduplicated, and an
    empty table produces a classifier that rejects every document.
    """
    label_model = LabelModel.learn(features_df, n_labeling_functions)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient_func = partial(
            _partition_gradient_and_loss, QualityClassifier(label_model, weights)
        )
        totals = (
            map_batches(
                features_df.select("features", "votes"),
                gradient_func,
                _PARTIAL_SUMS_SCHEMA,
            )
            .groupBy("index")
            .sum("value")
            .toArrow()
        )
        sums = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), _N_FEATURES + 3)
        means = sums / max(sums[-1], 1)
        return (
            means[-2] + l2_penalty / 2 * weights @ weights,
            means[:-2] + l2_penalty * weights,
        )

    with freeing_shuffles(features_df.sparkSession):
        return QualityClassifier(
            label_model,
            _minimize_lbfgs(
                objective, np.zeros(_N_FEATURES + 1), 2 * l2_penalty * tolerance
            ),
        )
