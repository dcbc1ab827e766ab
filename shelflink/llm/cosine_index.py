"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from shelflink.llm.arrays import (
    lengths_to_offsets,
    owners,
    expand_ranges,
    run_offsets,
    chunk_slices,
    segment_sum,
)

# Round similarities to this many digits so that ties do not depend on floating-point summation order.
ROUNDING_DIGITS = 9

_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Vectors:
    """Non-negative sparse vectors in CSR format. Row ``i`` has the ascending ``terms[offsets[i]:offsets[i + 1]]``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = expand_ranges(self.offsets[rows], sizes)
        return Vectors(
            self.terms[indices], self.values[indices], lengths_to_offsets(sizes)
        )

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized ``(1 + ln count) * idf`` weights, dropping terms whose ``idf`` is 0."""
        has_weight = idf[self.terms] > 0
        terms = self.terms[has_weight]
        offsets = lengths_to_offsets(has_weight)[self.offsets]
        weights = (1 + np.log(self.values[has_weight])) * idf[terms]
        return Vectors(
            terms,
            weights
            / np.sqrt(segment_sum(weights**2, offsets, np.float64))[owners(offsets)],
            offsets,
        )


class CosineIndex:
    """An inverted index of unit vectors (*examples*) over a vocabulary of ``n_terms`` terms.

    Examples are sorted by their highest-weighted term and split into blocks, which groups similar examples together.
    An *entry* is the part of a term's posting list within one block, stored with its maximum weight. These maxima give
    an upper bound on a query's score in each block. The search visits blocks in descending order of that bound and
    stops once no remaining block can improve the top k.
    """

    def __init__(self, examples: Vectors, n_terms: int, block: int = 64):
        nonempty_rows = np.flatnonzero(examples.sizes)
        max_weight_indices = np.lexsort((-examples.values, owners(examples.offsets)))[
            examples.offsets[nonempty_rows]
        ]
        order = nonempty_rows[
            np.lexsort(
                (
                    examples.values[max_weight_indices],
                    examples.terms[max_weight_indices],
                )
            )
        ]
        self._block = block
        self._n_blocks = -(-len(order) // block)
        self._members = np.pad(
            order, (0, -len(order) % block), constant_values=-1
        ).reshape(-1, block)

        sorted_examples = examples.take(order)
        term_order = np.argsort(sorted_examples.terms, kind="stable")
        block_ids, self._slots = np.divmod(
            owners(sorted_examples.offsets)[term_order], block
        )
        self._weights, keys = (
            sorted_examples.values[term_order],
            sorted_examples.terms[term_order] * self._n_blocks + block_ids,
        )
        self._offsets = np.searchsorted(
            keys, np.arange(n_terms * self._n_blocks + 1)
        ).astype(np.int32)
        self._block_max = np.zeros((n_terms, self._n_blocks))
        entry_starts = run_offsets(keys)[:-1]
        self._block_max.flat[keys[entry_starts]] = np.maximum.reduceat(
            self._weights, entry_starts
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the ``k`` nearest examples for each query.

        Results are sorted by descending similarity, with ties broken by index. Examples that share no terms with the
        query are excluded. Missing neighbors are padded with index -1 and similarity 0.
        """
        neighbors = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        nonempty_rows = np.flatnonzero(queries.sizes)
        for chunk in chunk_slices(
            lengths_to_offsets(
                queries.sizes[nonempty_rows] * (self._n_blocks + self._block)
            ),
            _CELLS_PER_BATCH,
        ):
            rows = nonempty_rows[chunk]
            neighbors[rows], similarities[rows] = self._search(queries.take(rows), k)
        return neighbors, similarities

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        neighbors = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        upper_bounds = np.add.reduceat(
            queries.values[:, None] * self._block_max[queries.terms],
            queries.offsets[:-1],
        )
        active = np.arange(len(queries))
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, block_ids[active]]
            active = active[
                (bound > 0)
                & (bound + 10.0**-ROUNDING_DIGITS >= similarities[active, -1])
            ]
            if not len(active):
                break
            candidates = np.hstack(
                [neighbors[active], self._members[block_ids[active]]]
            )
            scores = np.hstack(
                [
                    similarities[active],
                    self._score(queries.take(active), block_ids[active]),
                ]
            )
            top_k = np.lexsort((candidates, -scores))[:, :k]
            neighbors[active], similarities[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
        return neighbors, similarities

    def _score(self, queries: Vectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every example in its corresponding block."""
        rows = owners(queries.offsets)
        entries = queries.terms * self._n_blocks + block_ids[rows]
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        postings = expand_ranges(self._offsets[entries], sizes)
        score_indices = np.repeat(rows * self._block, sizes) + self._slots[postings]
        products = np.repeat(queries.values, sizes) * self._weights[postings]
        return (
            np.bincount(score_indices, products, len(queries) * self._block)
            .reshape(-1, self._block)
            .round(ROUNDING_DIGITS)
        )
