"""Score document likelihood using language models trained on the corpus itself.

Both models stay distributed. Each shard pre-aggregates its n-gram and word counts, Spark sums them, and the shards then
look up the values they need via ``spread_tables``. This avoids hot-key skew: no task receives a record for the most
frequent word from every shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shelflink.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    segment_sum,
    value_counts,
)
from shelflink.llm.context_trees import compute_code_lengths, iter_ngrams
from shelflink.llm.frames import (
    Batches,
    Columns,
    freeing_shuffles,
    map_batches,
    release_memory,
)
from shelflink.llm.shards import Shard, Shards, shard_column_name
from shelflink.llm.spread_tables import (
    LookupConfig,
    DistributedLookupTable,
    distributed_lookup,
)
from shelflink.storage.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

_SCORES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("n_tokens", "n_known", "train_tokens")}
    | {name: pa.float64() for name in ("base_score", "score", "bits_per_byte")}
)


def _tokenize_shard(shard: Shard) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the shard's vocabulary, the vocabulary index of each token, and the token offsets of each text."""
    words = shard.texts.lower().words()
    release_memory()
    unique_words, token_ids = words.coded()
    release_memory()
    vocabulary = pa.concat_arrays(
        [unique_words.cast(pa.binary()), pa.array([_END_TOKEN], pa.binary())]
    )
    return (
        vocabulary,
        np.insert(token_ids, words.offsets[1:], len(unique_words)),
        lengths_to_offsets(words.counts + 1),
    )


@dataclass(frozen=True)
class _CountIndex:
    """A part of a shard's index that maps each distinct n-gram or token to its training count, which may be 0."""

    place: int
    schema: pa.Schema

    def pack(self, keys: np.ndarray | pa.Array, counts: np.ndarray) -> bytes:
        return zstandard.compress(
            pa.record_batch([keys, counts], schema=self.schema).serialize(), 1
        )

    def _unpack(self, part: bytes) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(zstandard.decompress(part), self.schema)

    def keys(self, part: bytes) -> pa.Array:
        return self._unpack(part).column(0)

    def rows(self, batches: Batches) -> Batches:
        return (
            self._unpack(part.as_py()) for batch in batches for part in batch["part"]
        )


_GRAM_COUNTS = _CountIndex(0, pa.schema({"gram": pa.int64(), "count": pa.int64()}))
_TOKEN_COUNTS = _CountIndex(1, pa.schema({"token": pa.binary(), "count": pa.int64()}))


def _count(depth: int, held_out: str, shard: Shard) -> list[bytes]:
    """Return the shard's serialized n-gram and token counts. ``held_out`` is the name of the holdout flag column."""

    def is_training(offsets: np.ndarray) -> np.ndarray:
        return np.repeat(~shard.rows[held_out].to_numpy(False), np.diff(offsets))

    # Store a training flag in the lowest bit, so that one sort counts both training and held-out n-grams.
    chunks = (
        value_counts(grams << 1 | is_training(offsets))
        for grams, offsets in iter_ngrams(shard.texts.lower(), depth)
    )
    flagged_grams, counts = map(np.concatenate, zip(*chunks))
    order = np.argsort(flagged_grams, kind="stable")
    grams = flagged_grams[order] >> 1
    counts = (counts * (flagged_grams & 1))[order]
    group_offsets = run_offsets(grams)
    vocabulary, token_ids, offsets = _tokenize_shard(shard)
    return [
        _GRAM_COUNTS.pack(
            grams[group_offsets[:-1]], segment_sum(counts, group_offsets)
        ),
        _TOKEN_COUNTS.pack(
            vocabulary,
            np.bincount(token_ids[is_training(offsets)], minlength=len(vocabulary)),
        ),
    ]


@dataclass(frozen=True)
class _Scorer:
    """Scores shards with both models. The training data has ``n_tokens`` tokens and a vocabulary of ``n_types``."""

    depth: int
    gram_bits: DistributedLookupTable
    token_counts: DistributedLookupTable
    n_tokens: int
    n_types: int

    def _bits(self, shard: Shard, lookup_results: pa.Table) -> np.ndarray:
        unique_grams = _GRAM_COUNTS.keys(shard.index[_GRAM_COUNTS.place])
        gram_bits = self.gram_bits.values_of(unique_grams, lookup_results, "bits")
        index = pd.Index(unique_grams.to_numpy())
        bits = np.zeros(len(shard.texts))
        for grams, offsets in iter_ngrams(shard.texts.lower(), self.depth):
            bits += segment_sum(
                gram_bits[index.get_indexer(grams)], offsets, np.float64
            )
        return bits

    def score(self, shard: Shard, lookup_results: pa.Table) -> Columns:
        bits, (vocabulary, token_ids, offsets) = self._bits(
            shard, lookup_results
        ), _tokenize_shard(shard)
        counts = self.token_counts.values_of(vocabulary, lookup_results, "counts")
        log_probabilities = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sum((counts > 0)[token_ids], offsets),
            "train_tokens": np.full(len(bits), self.n_tokens),
            "base_score": segment_sum(
                log_probabilities[token_ids], offsets, np.float64
            ),
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / (shard.texts.lengths + 1),
        }


def _aggregate_counts(shards: Shards, count_index: _CountIndex) -> DataFrame:
    """Materialize each key's total ``count`` and the number of shards containing it (``n_shards``)."""
    grouped_counts = map_batches(
        shards.index_part(count_index.place), count_index.rows, count_index.schema
    ).groupBy(count_index.schema.names[0])
    totals_df = grouped_counts.agg(
        F.sum("count").alias("count"), count("*").alias("n_shards")
    )
    with freeing_shuffles(totals_df.sparkSession):
        return materialize(totals_df)


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    depth: int = 4,
    shard_bytes: int = 6 << 20,
    lookup_config: LookupConfig = LookupConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document. ASCII letters are lowercased.

    ``score`` is the log10 probability of the text's bytes and end-of-text marker under context-tree weighting with
    contexts of up to ``depth`` bytes, and ``bits_per_byte`` is the corresponding code length per byte. ``base_score``
    is the log10 probability of its ``n_tokens`` tokens (words plus the end marker) under a unigram model with add-one
    smoothing. Of these, ``n_known`` occur in the training data, which has ``train_tokens`` tokens. Scoring does not
    update the models. To evaluate one corpus against another, union them and hold out the one being evaluated.

    A null or empty text is scored as just the end marker. Rows with a null ``held_out`` are used for training, and
    duplicate rows each count. Without training data, every byte costs 8 bits and ``base_score`` is 0. Empty input
    yields empty output, and existing columns with the names above are overwritten.
    """
    docs_df = docs_df.withColumn("held_out", coalesce(held_out, lit(False)))
    entry_columns = ("key", "value", "n_shards")
    shards = Shards(
        docs_df,
        shard_bytes,
        partial(_count, depth, shard_column_name(docs_df, "held_out")),
    )

    code_lengths_df = materialize(
        compute_code_lengths(_aggregate_counts(shards, _GRAM_COUNTS), depth)
    )
    gram_bits, gram_results_df = distributed_lookup(
        code_lengths_df.toDF(*entry_columns),
        shards.index_part(_GRAM_COUNTS.place),
        _GRAM_COUNTS.keys,
        lookup_config,
    )

    vocabulary_df = _aggregate_counts(shards, _TOKEN_COUNTS)
    entries_df = vocabulary_df.toDF(*entry_columns)
    token_counts, token_results_df = distributed_lookup(
        entries_df,
        shards.index_part(_TOKEN_COUNTS.place),
        _TOKEN_COUNTS.keys,
        lookup_config,
    )
    n_tokens, vocabulary_size = vocabulary_df.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()

    gram_results_df = gram_results_df.withColumnRenamed("values", "bits")
    token_results_df = token_results_df.withColumnRenamed("values", "counts")
    lookup_results_df = gram_results_df.unionByName(
        token_results_df, allowMissingColumns=True
    )
    scorer = _Scorer(depth, gram_bits, token_counts, n_tokens, vocabulary_size)
    return shards.with_index_parts(_GRAM_COUNTS.place + 1).annotate(
        lookup_results_df, scorer.score, _SCORES_SCHEMA
    )
