"""Word shingling, MinHash signatures (Broder, 1997), and approximate and exact Jaccard comparison of documents."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd

from shelflink.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    expand_ranges,
    run_start_mask,
    chunk_slices,
    window_hashes,
)
from shelflink.llm.texts import Texts

# Takes a query index and candidate indices into the same list, and returns a mask of the matching candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_SHINGLE_CACHE_SIZE = 1 << 16


def shingle_sets(texts: Texts, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. A text under ``n_words`` words has one."""
    words = texts.lower().words()
    hashes = words.hashes()
    shingles = mix64(window_hashes(hashes, n_words))

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < n_words:
            return mix64(window_hashes(hashes[start:end], n_words)[:1])
        sorted_shingles = np.sort(shingles[start : end - n_words + 1])
        return sorted_shingles[run_start_mask(sorted_shingles)]

    return list(
        map(build_shingle_set, words.offsets[:-1].tolist(), words.offsets[1:].tolist())
    )


def _diff_from_majority(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices and shingle codes where a set has a minority shingle or lacks a majority shingle."""
    rows = owners(lengths_to_offsets(sizes))
    codes = pd.factorize(np.concatenate(sets))[0]
    is_majority_code = 2 * np.bincount(codes) > len(sets)
    in_majority = is_majority_code[codes]
    # Each column's shingle occurs in most sets, so the matrix has fewer than two cells per input shingle.
    is_missing = np.ones((len(sets), is_majority_code.sum()), bool)
    is_missing[
        rows[in_majority], np.cumsum(is_majority_code)[codes[in_majority]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(rows[~in_majority], missing_rows), np.append(
        codes[~in_majority], np.flatnonzero(is_majority_code)[missing_cols]
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding pairs with a Jaccard similarity of at least ``threshold``.

    Banding and signature filtering each have a false negative rate of at most ``miss_chance`` at the threshold, and a
    much lower one for more similar pairs. Within that bound, they are as selective as ``n_hashes`` allows.
    """

    threshold: float
    n_hashes: int = 256
    miss_chance: float = 5e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.n_hashes > self.miss_chance
        ):
            raise ValueError(
                "the threshold must be at most 1, and high enough for the number of hashes"
            )

    @cached_property
    def band_width(self) -> int:
        widths = range(1, self.n_hashes + 1)
        return max(
            w
            for w in widths
            if (1 - self.threshold**w) ** (self.n_hashes // w) <= self.miss_chance
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions for a pair to qualify for exact comparison."""
        n, p = self.n_hashes, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each hash function ``a * x + b``. Sets must be non-empty."""
        multipliers, increments = np.split(
            mix64(np.arange(1, 2 * self.n_hashes + 1)).astype(np.uint32), 2
        )
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in sets], np.int64)
        )
        minima = np.empty((self.n_hashes, len(sets)), np.uint32)
        for chunk in chunk_slices(offsets, _SHINGLE_CACHE_SIZE):
            shingles, starts = (
                np.concatenate(sets[chunk]).astype(np.uint32),
                offsets[chunk] - offsets[chunk.start],
            )
            hashed = np.empty_like(shingles)
            for row, multiplier, increment in zip(minima, multipliers | 1, increments):
                np.multiply(shingles, multiplier, out=hashed)
                hashed += increment
                np.minimum.reduceat(hashed, starts, out=row[chunk])
        return minima.T

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures (one byte per min-hash) and the LSH band keys, as matrices with one row per set."""
        salted_hashes = mix64(
            np.ascontiguousarray(self.minima(sets)) | np.arange(self.n_hashes) << 32
        )
        n_bands = self.n_hashes // self.band_width
        bands = salted_hashes[:, : n_bands * self.band_width].reshape(
            len(sets), n_bands, self.band_width
        )
        return salted_hashes.astype(np.uint8), bands.sum(axis=2).view(np.int64)

    def compare_signatures(self, signatures: list[bytes]) -> Comparison:
        """Build an approximate comparator that matches pairs whose similarity may reach the threshold."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        return (
            lambda query, candidates: (matrix[candidates] == matrix[query]).sum(
                axis=1, dtype=np.uint16
            )
            >= self.min_agreement
        )

    def compare_sets(self, sets: list[np.ndarray]) -> Comparison:
        """Build a comparator that tests exact Jaccard similarity against the threshold using integer arithmetic.

        A shingle is in the symmetric difference of two sets if exactly one of them differs from the majority on it.
        Only those differences are indexed, so text shared by most of a group adds nothing to the cost of a comparison.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        rows, codes = _diff_from_majority(sets, sizes)
        diffs_per_row = np.bincount(rows, minlength=len(sets))
        diffs_per_code = np.bincount(codes)
        codes_by_row = codes[np.argsort(rows, kind="stable")]
        row_offsets = lengths_to_offsets(diffs_per_row)
        rows_by_code = rows[np.argsort(codes)]
        code_offsets = lengths_to_offsets(diffs_per_code)
        ratio = Fraction(str(self.threshold)).limit_denominator()

        def compare(query: int, candidates: np.ndarray) -> np.ndarray:
            query_codes = codes_by_row[row_offsets[query] : row_offsets[query + 1]]
            shared_diffs = np.bincount(
                rows_by_code[
                    expand_ranges(
                        code_offsets[query_codes], diffs_per_code[query_codes]
                    )
                ],
                minlength=len(sets),
            )
            sym_diff_size = (
                diffs_per_row[query]
                + diffs_per_row[candidates]
                - 2 * shared_diffs[candidates]
            )
            total_size = sizes[query] + sizes[candidates]
            return ratio.denominator * (
                total_size - sym_diff_size
            ) >= ratio.numerator * (total_size + sym_diff_size)

        return compare
