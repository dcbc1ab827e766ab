"""Find word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are two
non-overlapping bigrams from that prefix. A single edit affects at most one pivot. For two words one edit apart, the
word whose prefix ends on the rarer bigram therefore has a pivot in the other's prefix: either the first pivot, at the
same offset from the start and with the same preceding characters, or the second, at the same offset from the end and
with the same following characters.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelflink.llm.frames import freeing_shuffles
from shelflink.operators.joins import lookup_join, repartition_for_parallelism
from shelflink.storage.scratch import materialize

# Minimum word length needed for a full prefix.
MIN_LENGTH = 4

_N_PIVOTS, _PREFIX_GRAMS = 2, 3
# An edit creates at most two new bigrams, which can shift a tied bigram down by two positions in a word's ranking.
_TIED_PREFIX_GRAMS = _PREFIX_GRAMS + 2
# Number of slots for counting bigrams. Latin-1 bigrams each get their own slot; other scripts may collide.
_N_SLOTS = 1 << 16

_SIGNATURE_TYPE = pa.struct(
    {
        "last_rank": pa.int32(),
        "prefix": pa.list_(pa.int32()),
        "pivots": pa.list_(pa.int32()),
    }
)


def select_min_weight_disjoint_bigrams(
    bigrams: Sequence[tuple[int, int]], count: int
) -> tuple[int, ...]:
    """Return the positions of the ``count`` non-overlapping bigrams with the lowest total weight.

    ``bigrams`` holds (position, weight) pairs sorted by ascending position.
    """
    # best[i] is the minimum-weight selection from the first i bigrams; each iteration selects one more bigram.
    best = [(0, ())] * (len(bigrams) + 1)
    for _ in range(count):
        prev_best, best = best, [(math.inf, ())]
        for i, (position, weight) in enumerate(bigrams):
            overlaps = i > 0 and bigrams[i - 1][0] == position - 1
            total, selected = prev_best[i - overlaps]
            best.append(min(best[-1], (total + weight, (*selected, position))))
    return best[-1][1]


def _count_bigrams(words: DataFrame) -> np.ndarray:
    codes = words.select(
        transform(split("word", ""), lambda char: F.ascii(char)).alias("codes")
    )
    slots = f"transform(sequence(1, size(codes) - 1), at -> (codes[at - 1] * 256 + codes[at]) % {_N_SLOTS})"
    counts = (
        codes.selectExpr(f"explode({slots}) AS slot").groupBy("slot").count().toArrow()
    )
    return np.bincount(counts["slot"].to_numpy(), counts["count"].to_numpy(), _N_SLOTS)


def _compute_signatures(words: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``prefix`` and ``pivots`` positions and the prefix's ``last_rank``."""
    counts = _count_bigrams(words)
    order = np.argsort(counts, kind="stable")
    ranks = np.argsort(order).tolist()
    weights = counts[order].astype(np.int64).tolist()

    def compute_signature(word: str) -> tuple:
        slots = (
            (ord(first) * 256 + ord(second)) % _N_SLOTS
            for first, second in zip(word, word[1:])
        )
        bigrams = sorted((ranks[slot], position) for position, slot in enumerate(slots))
        last_rank = bigrams[_PREFIX_GRAMS - 1][0]
        prefix = [
            position
            for rank, position in bigrams[:_TIED_PREFIX_GRAMS]
            if rank <= last_rank
        ]
        weighted_bigrams = sorted(
            (position, weights[rank]) for rank, position in bigrams[:_PREFIX_GRAMS]
        )
        return (
            last_rank,
            prefix,
            select_min_weight_disjoint_bigrams(weighted_bigrams, _N_PIVOTS),
        )

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(compute_signature, batch.to_pylist()), _SIGNATURE_TYPE)

    signatures = repartition_for_parallelism(words, "word").withColumn(
        "signature", arrow_udf(process_batch, from_arrow_type(_SIGNATURE_TYPE))("word")
    )
    return signatures.select("word", "signature.*")


def _build_index_entry(
    key: Column, rest: Column, span: Column, size: Column, from_start: bool
) -> Column:
    """Remove ``size`` characters from one end of ``rest`` and hash them into the key.

    ``span`` is the remaining length of the probe word.
    """
    if from_start:
        affix = left(rest, size)
        remainder = substr(rest, size + 1)
    else:
        affix = right(rest, size)
        remainder = left(rest, F.length(rest) - size)
    key = xxhash64(key, lit(from_start), affix)
    return struct(
        key.alias("key"), remainder.alias("rest"), (span - size).alias("span")
    )


def _build_index(signatures: DataFrame) -> DataFrame:
    """Build index entries for pivots and prefixes.

    Entries with the same ``key`` share a bigram, its offset and the characters on one side of it.
    """
    word, length = col("word"), col("length")

    def build_head_entry(position: Column) -> Column:
        return _build_index_entry(length, word, length, position + 2, from_start=True)

    def build_tail_entry(position: Column) -> Column:
        return _build_index_entry(
            length, word, length, F.length(word) - position, from_start=False
        )

    def build_entries(
        df: DataFrame, is_pivot: bool, head_position: Column, tail_position: Column
    ) -> DataFrame:
        entries = inline(
            array(build_head_entry(head_position), build_tail_entry(tail_position))
        )
        return df.select("word", "last_rank", lit(is_pivot).alias("is_pivot"), entries)

    pivots = signatures.withColumn(
        "length", explode(sequence(F.length(word) - 1, F.length(word) + 1))
    )
    probes = signatures.select(
        "*", F.length(word).alias("length"), explode("prefix").alias("at")
    )
    pivot_entries = build_entries(pivots, True, col("pivots")[0], col("pivots")[1])
    return pivot_entries.unionByName(build_entries(probes, False, col("at"), col("at")))


def _split_skewed_keys(entries: DataFrame, skew_threshold: int) -> DataFrame:
    """Split join keys that have more than ``skew_threshold`` entries.

    A single edit leaves one half of ``rest`` unchanged, so no pairs are lost. Splitting stops when one character
    remains, at which point the alphabet size bounds the number of entries per key.
    """
    key = col("key")
    rest = col("rest")
    span = col("span")
    half = shiftright("span", 1)
    halves = array(
        _build_index_entry(key, rest, span, half, True),
        _build_index_entry(key, rest, span, span - half, False),
    )
    completed_dfs = []
    while True:
        key_counts = entries.where("span > 1").groupBy("key").count()
        skewed_keys = materialize(key_counts.where(col("count") > skew_threshold))
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries)
        joined = lookup_join(entries, skewed_keys, "key", "left")
        completed_dfs.append(joined.where("count IS NULL OR span <= 1").drop("count"))
        split_entries = joined.where("count IS NOT NULL AND span > 1").select(
            "word", "last_rank", "is_pivot", inline(halves)
        )
        entries = materialize(split_entries)


def find_single_edit_pairs(words: DataFrame, skew_threshold: int = 128) -> DataFrame:
    """Return the word pairs that differ by a single code point insertion, deletion or substitution.

    ``words`` must be a materialized table of distinct words with at least ``MIN_LENGTH`` code points. The result is
    materialized, with ``word`` < ``other`` in each pair. ``skew_threshold`` limits the number of candidates per index
    entry and does not affect the result.
    """
    with freeing_shuffles(words.sparkSession):
        entries = _split_skewed_keys(
            _build_index(materialize(_compute_signatures(words.select("word")))),
            skew_threshold,
        )
        pivots = entries.where("is_pivot").select("key", "word", "last_rank")
        probes = entries.where("NOT is_pivot").selectExpr(
            "key", "word AS other", "last_rank AS other_rank"
        )
        candidates = pivots.join(probes.hint("merge"), "key")
        is_ordered = expr(
            "last_rank < other_rank OR last_rank = other_rank AND word < other"
        )
        matches = candidates.where(is_ordered & (levenshtein("word", "other", 1) == 1))
        return materialize(
            matches.selectExpr(
                "least(word, other) AS word", "greatest(word, other) AS other"
            ).distinct()
        )
