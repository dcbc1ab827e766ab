"""Score-based byte-pair encoding (BPE): repeatedly merge the adjacent pair of symbols that forms the highest-scoring
vocabulary piece, taking the leftmost on ties, until no merge candidates remain."""

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from shelflink.llm.arrays import lengths_to_offsets, expand_ranges

# Up to this many characters, scanning all of a segment's merge candidates at each step is faster than using a heap.
_SHORT_SEGMENT_LENGTH = 96
_NO_PIECE = -1
_BOUNDARY_SYMBOL = (1 << 31) - 1


class MergeTable:
    """BPE merge rules for a vocabulary. A symbol is a piece id, or ``len(scores)`` plus a character's code point."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        def to_symbol(text: str) -> int | None:
            return pieces.get(text, len(scores) + ord(text) if len(text) == 1 else None)

        splits = (
            (to_symbol(text[:i]), to_symbol(text[i:]), text)
            for text in pieces
            for i in range(1, len(text))
        )
        self._piece_of = {
            left << 32 | right: pieces[text]
            for left, right, text in splits
            if None not in (left, right)
        }
        self._pairs = pd.Index(np.fromiter(self._piece_of, np.int64))
        self._pair_pieces = np.array([*self._piece_of.values(), _NO_PIECE], np.int32)
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], len(scores)
        ).astype(np.int32)
        characters = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        self._characters = pd.Index(np.fromiter(characters, np.int64))
        self._character_pieces = np.array([*characters.values(), _NO_PIECE], np.int32)
        bigrams = {
            ord(left) << 32 | ord(right)
            for text in pieces
            for left, right in pairwise(text)
        }
        self._neighbors = pd.Index(np.fromiter(bigrams, np.int64))
        self.n_pieces = len(scores)

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each slice of code points independently, and return the symbols and their offsets.

        Slices are first split into segments at character bigrams that do not occur in any piece.
        """
        code_points = code_points.astype(np.int64)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbors.get_indexer(code_points[:-1] << 32 | code_points[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        symbols, segment_offsets = self._merge_segments(code_points, boundaries)
        return symbols, segment_offsets[np.searchsorted(boundaries, offsets)]

    def _merge_segments(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        char_pieces = self._character_pieces[self._characters.get_indexer(code_points)]
        symbols = np.where(
            char_pieces == _NO_PIECE, self.n_pieces + code_points, char_pieces
        ).astype(np.int32)
        merged = np.empty_like(symbols)
        counts = np.zeros_like(lengths)
        for segments, rows in self._merge_short(symbols, offsets):
            counts[segments] = rows.shape[1]
            merged[expand_ranges(offsets[segments], counts[segments])] = rows.ravel()
        for segment in np.flatnonzero(lengths > _SHORT_SEGMENT_LENGTH):
            result = self._merge_long(
                symbols[offsets[segment] : offsets[segment + 1]].tolist()
            )
            counts[segment] = len(result)
            merged[offsets[segment] :][: len(result)] = result
        return merged[expand_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pair_pieces[self._pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized merges on all short segments, stored as matrix rows with a sentinel at each end.

        Each step applies the best merge candidate in every row, so the matrix shrinks by one column, and segments of
        the new width are appended. Yields the indices and symbols of segments as they finish.
        """
        lengths = np.diff(offsets)
        segments = np.empty(0, np.int64)
        rows = np.empty(0, np.int32)
        candidates = np.empty(0, np.int32)
        for width in range(min(_SHORT_SEGMENT_LENGTH, lengths.max(initial=0)), 0, -1):
            new_segments = np.flatnonzero(lengths == width)
            new_rows = np.full(
                (len(new_segments), width + 2), _BOUNDARY_SYMBOL, np.int32
            )
            new_rows[:, 1:-1] = symbols[offsets[new_segments, None] + np.arange(width)]
            segments = np.concatenate([segments, new_segments])
            rows = np.vstack([rows.reshape(-1, width + 2), new_rows])
            candidates = np.vstack(
                [
                    candidates.reshape(-1, width + 1),
                    self._joined(new_rows[:, :-1], new_rows[:, 1:]),
                ]
            )

            best = self._ranks[candidates].argmin(axis=1)
            pieces = candidates[np.arange(len(best)), best]
            can_merge = pieces != _NO_PIECE
            yield segments[~can_merge], rows[~can_merge, 1:-1]

            segments = segments[can_merge]
            best = best[can_merge]
            pieces = pieces[can_merge]
            row_idx = np.flatnonzero(can_merge)
            rows[row_idx, best + 1] = pieces
            candidates[row_idx, best - 1] = self._joined(
                rows[row_idx, best - 1], pieces
            )
            candidates[row_idx, best + 1] = self._joined(
                pieces, rows[row_idx, best + 2]
            )
            keep_mask = np.repeat(can_merge[:, None], width + 2, axis=1)
            keep_mask[row_idx, best] = False
            rows = rows[keep_mask]
            candidates = candidates[keep_mask[:, :-1]]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment of any length using a doubly linked list and a heap of merge candidates."""
        symbols = [_BOUNDARY_SYMBOL, *symbols, _BOUNDARY_SYMBOL]
        prev_idx = list(range(-1, len(symbols) - 1))
        next_idx = list(range(1, len(symbols) + 1))
        candidates = []

        def push_candidate(left: int) -> None:
            piece = self._piece_of.get(symbols[left] << 32 | symbols[next_idx[left]])
            if piece is not None:
                heapq.heappush(candidates, (self._ranks.item(piece), left, piece))

        for index in range(len(symbols) - 1):
            push_candidate(index)
        while candidates:
            _, left, piece = heapq.heappop(candidates)
            right = next_idx[left]
            if self._piece_of.get(symbols[left] << 32 | symbols[right]) == piece:
                symbols[left], symbols[right] = piece, _BOUNDARY_SYMBOL
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _BOUNDARY_SYMBOL]
