"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), learned from counts.

A byte is coded as eight binary decisions. A *node* is one decision, given the bits before it, in the context of some
preceding bytes. It predicts by the Krichevsky-Trofimov estimate of its counts, and is mixed with its children, whose
contexts are a byte longer, by the weight that the counts give to "the tree ends here". As all this depends on counts
and not on their order, the tree can be learned in parallel, and is the one that reading in sequence would leave.

A *gram* is a byte with its context, as an integer: from high to low, the latest byte of the context, the earlier
ones, and the byte itself. A node's key has the bits decided so far, after a leading 1, in place of that byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from shelflink.llm.arrays import ranges_to_mask, lengths_to_offsets
from shelflink.llm.frames import Batches, Columns, bucket_count, map_groups
from shelflink.llm.texts import Texts

# UTF-8 never uses this byte. It ends each text, and is the context in which a text begins.
END_OF_TEXT = 0xFF

# Tasks weigh the subtrees below the contexts of this length. Above them, the tree has at most 257 * 255 nodes.
_SUBTREE_DEPTH = 2
# At this depth, a subtree has at most 256 ** 3 grams, whatever the corpus.
_MAX_DEPTH = 4
_GRAMS_PER_BUCKET = 1 << 18
_CHUNK_BYTES = 1 << 20

_ROOTS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "zeros": pa.float64(),
        "ones": pa.float64(),
        "below": pa.float64(),
    }
)
_CODE_LENGTHS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "bits": pa.float64(), "n_shards": pa.int64()}
)


def iter_ngrams(texts: Texts, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The gram of every byte and of each text's end, in chunks. Each comes with the offsets of all texts within it."""
    stream = np.insert(texts.data, np.repeat(texts.offsets, depth), END_OF_TEXT)
    starts = texts.offsets[:-1] + depth * np.arange(1, len(texts) + 1)
    coded = ranges_to_mask(starts, starts + texts.lengths + 1, len(stream))
    offsets = lengths_to_offsets(texts.lengths + 1)
    for start in range(depth, len(stream), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(stream))
        grams = np.zeros(stop - start, np.int64)
        for back in (*range(1, depth + 1), 0):
            grams <<= 8
            grams |= stream[start - back : stop - back]
        grams = grams[coded[start:stop]]
        yield grams, np.clip(offsets, 0, len(grams))
        offsets = offsets - len(grams)


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes of one depth. ``share`` is the weight of a node's own estimate; ``weighted`` is a natural logarithm."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    share: np.ndarray
    weighted: np.ndarray


def _parent_keys(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 0xFF


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, places = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), np.float64, len(distinct))[places]


def _compute_weighted_levels(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    below: np.ndarray | None,
    n_levels: int,
) -> list[_TreeLevel]:
    """Levels from the given nodes upward. ``below`` is the log probability that children add, or None for leaves."""
    levels = []
    for _ in range(n_levels):
        keys, places = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(places, zeros)
        ones = np.bincount(places, ones)
        own = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if below is None:
            share, below = np.ones(len(keys)), own
        else:
            both = np.logaddexp(own, np.bincount(places, below))
            share = np.exp(own - both)
            below = both - math.log(2)
        levels.append(_TreeLevel(keys, zeros, ones, share, below))
        nodes = _parent_keys(keys)
    return levels


def _iter_bit_decisions(
    counts: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each of the eight bits of the grams of whole subtrees: their leaves, the bits, and the weighed levels."""
    grams = counts["gram"].to_numpy()
    occurrences = counts["count"].to_numpy()
    for shift in range(7, -1, -1):
        leaves = grams & ~0xFF | (grams & 0xFF | 0x100) >> (shift + 1)
        bits = grams >> shift & 1
        ones = occurrences * bits
        yield leaves, bits, _compute_weighted_levels(
            leaves, occurrences - ones, ones, None, depth - _SUBTREE_DEPTH + 1
        )


def _compute_subtree_roots(depth: int, batches: Batches) -> Iterator[Columns]:
    for *_, levels in _iter_bit_decisions(pa.Table.from_batches(batches), depth):
        roots = levels[-1]
        yield {
            "node": _parent_keys(roots.keys),
            "zeros": roots.zeros,
            "ones": roots.ones,
            "below": roots.weighted,
        }


def _compute_gram_code_lengths(
    depth: int, crown: list[_TreeLevel], batches: Batches
) -> Iterator[Columns]:
    counts = pa.Table.from_batches(batches)
    length = np.zeros(counts.num_rows)
    for nodes, bits, levels in _iter_bit_decisions(counts, depth):
        mixed = np.zeros(len(nodes))
        for level in levels + crown:
            at = np.searchsorted(level.keys, nodes)
            zeros = level.zeros[at]
            ones = level.ones[at]
            share = level.share[at]
            mixed = (
                share * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
                + (1 - share) * mixed
            )
            nodes = _parent_keys(nodes)
        length -= np.log2(mixed)
    yield {
        "gram": counts["gram"].to_numpy(),
        "bits": length,
        "n_shards": counts["n_shards"].to_numpy(),
    }


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """The ``bits`` that the tree learned from ``counts`` needs for the byte of each ``gram`` in its context.

    ``counts`` has each ``gram`` once, with its ``count`` in the training texts, which may be 0, and the number
    ``n_shards`` of shards that have it, which is passed on. It is read three times.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"the depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes"
        )
    n_buckets = bucket_count(counts.sparkSession, counts.count(), _GRAMS_PER_BUCKET)
    subtree = shiftright("gram", 8 * (depth - _SUBTREE_DEPTH + 1))
    subtrees = counts.withColumn("bucket", pmod(xxhash64(subtree), n_buckets))
    roots = map_groups(
        subtrees, "bucket", partial(_compute_subtree_roots, depth), _ROOTS_SCHEMA
    )
    totals = roots.groupBy("node").sum("zeros", "ones", "below").toArrow()
    crown = _compute_weighted_levels(
        *(column.to_numpy() for column in totals.columns), n_levels=_SUBTREE_DEPTH
    )
    return map_groups(
        subtrees,
        "bucket",
        partial(_compute_gram_code_lengths, depth, crown),
        _CODE_LENGTHS_SCHEMA,
    )
