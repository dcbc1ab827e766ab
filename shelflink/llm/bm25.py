"""A BM25 inverted index that evaluates batches of queries with block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np

from shelflink.llm.arrays import expand_ranges, run_offsets, segment_sum, value_counts

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-7


def inverse_document_frequency(doc_freqs: np.ndarray, n_units: int) -> np.ndarray:
    """Compute the BM25 IDF of terms that occur in ``doc_freqs`` out of ``n_units`` units."""
    return np.log1p((n_units - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """An index of text *units*, built from parallel arrays of zero-based ids, ``terms`` and ``units``, one per word.

    Scores are normalized by the unit's maximum score, reached by a query containing all its terms, so one threshold
    works for both short and long units. All posting lists are split into blocks at the same unit ids, and an *entry*
    is the part of one posting list in one block.
    """

    def __init__(
        self,
        terms: np.ndarray,
        units: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        block: int = 16,
    ):
        lengths = np.bincount(units)
        postings, term_freqs = value_counts(terms * len(lengths) + units)
        terms, units = np.divmod(postings, len(lengths))
        weights = (
            idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * lengths[units] / mean_length))
        )
        self._block = block
        self._n_blocks = -(-len(lengths) // block)

        # Terminate each posting list with a zero-weight sentinel, one block past the last.
        list_ends = run_offsets(terms)[1:]
        self._weights = np.insert(
            weights / np.bincount(units, weights)[units], list_ends, 0
        )
        terms = np.insert(terms, list_ends, terms[list_ends - 1])
        units = np.insert(units, list_ends, self._n_blocks * block)
        self._slots = units % block
        keys = terms * (self._n_blocks + 1) + units // block
        self._offsets = run_offsets(keys)
        self._keys = keys[self._offsets[:-1]]
        entry_terms, self._blocks = np.divmod(self._keys, self._n_blocks + 1)
        self._block_max = np.maximum.reduceat(self._weights, self._offsets[:-1])
        self._first_entry = run_offsets(entry_terms)[:-1]
        self._list_max = np.maximum.reduceat(self._block_max, self._first_entry)[
            entry_terms
        ]
        # A cursor encodes its entry's rank in block order, so sorting a query's cursors orders them by block.
        self._by_block = np.argsort(self._blocks, kind="stable")
        self._ranks = np.argsort(self._by_block)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the queries, units and scores of all matches that reach ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays. Each distinct pair has a cursor on its term's posting list, and
        all queries advance in lockstep. With its cursors in block order, a query's pivot is the first block at which
        the cumulative list maxima reach the threshold. No earlier block can match, so the cursors skip to the pivot.
        That block is scored only if the sum of its block maxima also reaches the threshold.
        """
        cursors = value_counts(queries << 32 | self._ranks[self._first_entry[terms]])[0]
        while len(cursors):
            queries = cursors >> 32
            entries = self._by_block[cursors & 0xFFFFFFFF]
            offsets = run_offsets(queries)
            list_maxima = self._list_max[entries]
            cum_bounds = np.cumsum(list_maxima)
            query_starts = offsets[:-1]
            sizes = np.diff(offsets)
            pivots = np.searchsorted(
                cum_bounds,
                cum_bounds[query_starts]
                - list_maxima[query_starts]
                + threshold
                - _SCORE_TOLERANCE,
            )
            is_active = np.repeat(pivots < offsets[1:], sizes)
            blocks = self._blocks[entries]
            pivot_blocks = np.repeat(blocks[np.minimum(pivots, offsets[1:] - 1)], sizes)

            before_pivot = np.flatnonzero(is_active & (blocks < pivot_blocks))
            seek_keys = (
                self._keys[entries[before_pivot]]
                + pivot_blocks[before_pivot]
                - blocks[before_pivot]
            )
            entries[before_pivot] = np.searchsorted(self._keys, seek_keys)
            at_pivot = is_active & (self._blocks[entries] == pivot_blocks)
            upper_bounds = segment_sum(
                self._block_max[entries] * at_pivot, offsets, np.float64
            )
            should_score = at_pivot & np.repeat(
                upper_bounds >= threshold - _SCORE_TOLERANCE, sizes
            )
            yield self._score(queries[should_score], entries[should_score], threshold)

            entries += at_pivot
            is_active &= self._blocks[entries] < self._n_blocks
            cursors = np.sort(
                queries[is_active] << 32 | self._ranks[entries[is_active]]
            )

    def _score(
        self, queries: np.ndarray, entries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score one block per query by summing posting weights, and return the matches that reach ``threshold``."""
        offsets = run_offsets(queries)
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        postings = expand_ranges(self._offsets[entries], sizes)
        score_offsets = np.repeat(
            np.arange(len(offsets) - 1) * self._block, segment_sum(sizes, offsets)
        )
        scores = np.bincount(
            score_offsets + self._slots[postings], self._weights[postings]
        )
        hits = np.flatnonzero(scores >= threshold)
        query_starts = offsets[hits // self._block]
        return (
            queries[query_starts],
            self._blocks[entries[query_starts]] * self._block + hits % self._block,
            scores[hits],
        )
