"""Toxicity scoring with k-nearest neighbors. The labeled neighbors also serve as the evidence for each score.

A few words can make a long text toxic, so comparing all of its words would mostly match texts on the same topic.
Vectors therefore use only *informative* terms, which are far more common in toxic examples (Yang and Pedersen, 1997).
Within that vocabulary, neighbor search by TF-IDF cosine similarity is exact. A term is a word or its prefix stem,
which lets an example match other inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from shelflink.llm.arrays import to_list_array, lengths_to_offsets, value_counts
from shelflink.llm.cosine_index import CosineIndex, Vectors
from shelflink.llm.frames import (
    Batches,
    Columns,
    sample_by_hash,
    map_batches,
    apply_text_udf,
    chunk_rows_by_bytes,
    with_struct_fields,
)
from shelflink.llm.terms import fold, tokenize_terms
from shelflink.llm.texts import Texts
from shelflink.llm.weak_labels import sigmoid
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import top_per_group
from shelflink.storage.scratch import materialize

STEM_LENGTH = 5

_N_FOLDS = 5
# Non-toxic weight added to every vote, so that a few distant neighbors cannot dominate the result.
_SMOOTHING = 1.0

_NEIGHBOR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "similarity": pa.float64()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbors": pa.list_(_NEIGHBOR_TYPE),
    }
)
_TERMS_SCHEMA = pa.schema({"terms": pa.list_(pa.string())})
_COUNTS_SCHEMA = pa.schema(
    {"terms": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"term": pa.int64(), "n": pa.int64()})


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters for the toxicity model.

    The model keeps at most ``max_examples`` labeled texts and ``max_terms`` terms, which bounds the data sent to tasks.
    A term is informative if it is at least ``min_lift`` times as common in toxic examples as in the rest, with a
    G statistic of at least ``min_evidence``; the default corresponds to p = 0.0001.
    """

    n_neighbors: int = 10
    max_examples: int = 16_384
    max_terms: int = 2048
    min_lift: float = 20.0
    min_evidence: float = 15.1


def count_terms(
    texts: Texts, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, Vectors]:
    """Return the vocabulary (default: all terms in the texts) and each text's term counts. Stems end in a hyphen."""
    words = tokenize_terms(texts)
    distinct_words, codes = words.coded()
    normalized = pa.array(map(fold, distinct_words.to_pylist()), pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH), "-", ""
    )
    has_stem = pc.greater_equal(pc.utf8_length(normalized), STEM_LENGTH)
    terms = pa.concat_arrays([normalized, pc.if_else(has_stem, stems, None)])
    vocabulary = terms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(2, len(normalized))[:, codes]
    )
    term_kinds, word_indices = np.nonzero(term_ids >= 0)
    keys, counts = value_counts(
        words.owners()[word_indices] << 32 | term_ids[term_kinds, word_indices]
    )
    return vocabulary, Vectors(
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
    )


def _weighted_toxic_share(
    toxic: np.ndarray, neighbors: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return each row's smoothed share of toxic neighbors, weighted by squared cosine similarity."""
    weights = similarities**2
    return (weights * np.append(toxic, False)[neighbors]).sum(axis=1) / (
        weights.sum(axis=1) + _SMOOTHING
    )


def calibrate(raw_scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) and return the log-odds slope and intercept. The slope is never negative."""
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    if not n_toxic:
        return 0.0, -np.inf
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    params = intercept_only = np.array([0, np.log(targets.sum() / (1 - targets).sum())])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    while True:
        probs = sigmoid(inputs @ params)
        step = np.linalg.lstsq(
            inputs.T * (probs * (1 - probs)) @ inputs, inputs.T @ (targets - probs)
        )[0]
        while loss(params + step) >= loss(params):
            if np.abs(step := step / 2).max() < 1e-9:
                return tuple(params if params[0] > 0 else intercept_only)
        params = params + step


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: informative terms with their ``idf``, indexed examples with ids and labels, and calibration."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: CosineIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    n_neighbors: int
    slope: float
    intercept: float

    def _judge(self, texts: Texts) -> Columns:
        vectors = count_terms(texts, self.vocabulary)[1].tf_idf(self.idf)
        neighbors, similarities = self.index.nearest(vectors, self.n_neighbors)
        is_valid = neighbors >= 0
        neighbor_fields = (
            self.doc_ids[neighbors[is_valid]],
            self.toxic[neighbors[is_valid]],
            similarities[is_valid],
        )
        return {
            "score": sigmoid(
                self.slope * _weighted_toxic_share(self.toxic, neighbors, similarities)
                + self.intercept
            ),
            "terms": to_list_array(
                self.vocabulary.take(vectors.terms), vectors.offsets
            ),
            "neighbors": to_list_array(
                pa.StructArray.from_arrays(neighbor_fields, type=_NEIGHBOR_TYPE),
                lengths_to_offsets(is_valid.sum(axis=1)),
            ),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being toxic, with the informative ``terms`` and ``neighbors`` as evidence.

        Scores depend only on the full text, so identical texts score the same regardless of id. A text without
        informative terms, such as a null or empty one, has no neighbors and the lowest score. Ties between examples go
        to the smaller text hash. Empty input gives empty output; existing columns with the names above are replaced.
        """
        return with_struct_fields(
            docs, apply_text_udf(self._judge, _SCORES_SCHEMA), _SCORES_SCHEMA.names
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labeled texts. Sampling by hash avoids shuffling the remaining texts."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("toxic"))
    )
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text").withColumn(
        "lot", xxhash64("text")
    )
    labeled = lookup_join(texts.drop("text"), doc_labels, "doc_id")
    deduplicated = labeled.groupBy("lot").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = sample_by_hash(materialize(deduplicated), col("lot"), max_examples)
    examples = texts.join(broadcast(sampled), ["doc_id", "lot"]).dropDuplicates(["lot"])
    return materialize(examples.withColumn("fold", pmod(xxhash64("lot"), _N_FOLDS)))


def _select_informative_terms(examples: DataFrame, config: ToxicityConfig) -> pa.Table:
    """Return each informative ``term`` with the ``fold`` held out when selecting it. The last fold holds nothing out."""
    folds = range(_N_FOLDS + 1)
    class_filters = [col("toxic"), ~col("toxic")]
    counts = [
        count_if(in_class & (col("fold") != fold))
        for fold in folds
        for in_class in class_filters
    ]
    class_sizes = lit([max(size, 1) for size in examples.agg(*counts).first()])
    terms = apply_text_udf(
        lambda texts: _decode_terms(*count_terms(texts)), _TERMS_SCHEMA
    )["terms"]
    exploded = examples.select("toxic", "fold", terms.alias("terms")).withColumn(
        "term", explode("terms")
    )
    term_counts = (
        exploded.groupBy("term")
        .agg(F.array(*counts).alias("counts"))
        .withColumn("fold", explode(lit(list(folds))))
    )

    def log_likelihood(*class_counts: Column) -> Column:
        total = sum(class_counts[1:], class_counts[0])
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in class_counts
        )

    toxic, clean, n_toxic, n_clean = (
        array[2 * col("fold") + i]
        for array in (col("counts"), class_sizes)
        for i in (0, 1)
    )
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    high_lift = term_counts.filter(
        toxic / n_toxic >= config.min_lift * clean / n_clean
    ).filter(toxic > 0)
    scored = high_lift.select(
        "term",
        "fold",
        F.round(2 * (split_log_likelihood - log_likelihood(n_toxic, n_clean)), 9).alias(
            "evidence"
        ),
    )
    informative_terms = scored.filter(col("evidence") >= config.min_evidence)
    return top_per_group(
        informative_terms, ["fold"], [desc("evidence"), "term"], config.max_terms
    ).toArrow()


def _decode_terms(vocabulary: pa.Array, counts: Vectors) -> Columns:
    return {"terms": to_list_array(vocabulary.take(counts.terms), counts.offsets)}


def _count_doc_frequencies(vocabulary: pa.Array, batches: Batches) -> Iterator[Columns]:
    """Count each term's document frequency in a partition. An extra last entry holds the total document count."""
    doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
    for column in (batch["text"] for batch in batches):
        for rows in chunk_rows_by_bytes(column, 1 << 20):
            doc_freqs += np.bincount(
                count_terms(Texts.of(column[rows]), vocabulary)[1].terms,
                minlength=len(doc_freqs),
            )
        doc_freqs[-1] += len(column)
    yield {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents: ``1 + ln((1 + n_docs) / (1 + doc_freq))``."""
    partition_counts = map_batches(
        docs.selectExpr("string(text) AS text"),
        partial(_count_doc_frequencies, vocabulary),
        _DOC_FREQUENCY_SCHEMA,
    )
    totals = partition_counts.groupBy("term").sum("n").toArrow()
    doc_freqs = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _collect_examples(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[pa.Table, Vectors]:
    def vectorize(texts: Texts) -> Columns:
        counts = count_terms(texts, vocabulary)[1]
        return {
            "terms": to_list_array(counts.terms, counts.offsets),
            "counts": to_list_array(counts.values, counts.offsets),
        }

    rows = (
        with_struct_fields(
            examples, apply_text_udf(vectorize, _COUNTS_SCHEMA), _COUNTS_SCHEMA.names
        )
        .drop("text")
        .toArrow()
        .sort_by("lot")
    )
    terms, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in _COUNTS_SCHEMA.names
    )
    return rows, Vectors(
        terms,
        counts,
        lengths_to_offsets(pc.list_value_length(rows["terms"]).to_numpy()),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1. IDF is computed over all documents.

    Calibration is cross-validated: each example is scored against the other folds, using terms selected without its
    own fold. Labels with nulls are ignored. Duplicate texts become one example with their smallest id, which is toxic
    if any of their labels is. If there are no toxic examples, as with empty input, every score is 0.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    informative_terms = _select_informative_terms(examples, config)
    vocabulary = informative_terms["term"].unique().cast(pa.string()).sort()
    idf = np.zeros((_N_FOLDS + 1, len(vocabulary)))
    idf[
        informative_terms["fold"].to_numpy(),
        pc.index_in(informative_terms["term"], vocabulary).to_numpy(),
    ] = 1
    idf *= _compute_idf(docs, vocabulary)

    rows, counts = _collect_examples(examples, vocabulary)
    doc_ids, toxic, folds = (
        rows[name].to_numpy() for name in ("doc_id", "toxic", "fold")
    )
    raw_scores = np.zeros(len(rows))
    for test_fold in range(_N_FOLDS):
        test_indices = np.flatnonzero(folds == test_fold)
        train_indices = np.flatnonzero(folds != test_fold)
        vectors = counts.tf_idf(idf[test_fold])
        nearest = CosineIndex(vectors.take(train_indices), len(vocabulary)).nearest(
            vectors.take(test_indices), config.n_neighbors
        )
        raw_scores[test_indices] = _weighted_toxic_share(toxic[train_indices], *nearest)
    index = CosineIndex(counts.tf_idf(idf[-1]), len(vocabulary))
    return ToxicityModel(
        vocabulary,
        idf[-1],
        index,
        doc_ids.astype(np.int64),
        toxic,
        config.n_neighbors,
        *calibrate(raw_scores, toxic),
    )
