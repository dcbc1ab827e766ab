"""Shard-local duplicate detection. A *window* is a fixed-length prefix of a suffix, contained in a single text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from shelflink.llm.arrays import (
    GOLDEN_RATIO_64,
    ranges_to_mask,
    expand_ranges,
    run_offsets,
)
from shelflink.llm.shards import Shard
from shelflink.llm.suffix_arrays import (
    MAX_BYTES,
    distances_to_first_occurrence,
    sliding_uint64,
)

# A segment's window count must fit in one byte.
_MAX_SEGMENT_WINDOWS = 255


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of every substring of ``length`` bytes."""
    words = sliding_uint64(data)
    n_substrings = len(data) - length + 1
    hashes = (
        words[:n_substrings] << np.uint64(8 * max(0, 8 - length))
    ) * GOLDEN_RATIO_64
    for start in range(8, length, 8):
        hashes ^= words[min(start, length - 8) :][:n_substrings]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class ShardSection:
    """A slice of a shard, starting at ``offset``, that fits in one suffix array. ``eligible`` marks window starts."""

    offset: int
    data: np.ndarray
    eligible: np.ndarray


@dataclass(frozen=True)
class ShardWindows:
    """Sliding windows of ``length`` bytes over a shard, processed in sections of ``section_bytes``.

    A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Identical windows share an
    anchor, and adjacent windows usually do too. A *segment* is a run of consecutive windows with the same anchor.
    """

    length: int
    section_bytes: int

    def __post_init__(self):
        if not 1 < self.length <= MAX_BYTES - self.section_bytes:
            raise ValueError(
                f"a window must have at least 2 bytes, and together with a section at most {MAX_BYTES}"
            )

    @property
    def per_segment(self) -> int:
        """Maximum number of windows per segment: all windows that contain a given occurrence of the anchor."""
        return min(self.length // 2 + 1, _MAX_SEGMENT_WINDOWS)

    @property
    def segment_bytes(self) -> int:
        return self.length + self.per_segment - 1

    def _sections(self, shard: Shard) -> Iterator[ShardSection]:
        """Yield the whole shard as one section, or overlapping sections for an oversized document."""
        texts = shard.texts
        rows = np.flatnonzero(shard.has_id & (texts.lengths >= self.length))
        eligible = ranges_to_mask(
            texts.offsets[rows],
            texts.offsets[rows + 1] - self.length + 1,
            len(texts.data),
        )
        for offset in range(0, len(texts.data) - self.length + 1, self.section_bytes):
            byte_range = slice(offset, offset + self.section_bytes + self.length - 1)
            section_eligible = eligible[byte_range].copy()
            section_eligible[self.section_bytes :] = False
            yield ShardSection(offset, texts.data[byte_range], section_eligible)

    def link(self, shard: Shard) -> list[bytes]:
        """Build the shard index: per section, the compressed distances from each window to its first occurrence."""
        distances = (
            distances_to_first_occurrence(section.data, section.eligible, self.length)
            for section in self._sections(shard)
        )
        return [zstandard.compress(values.tobytes(), 1) for values in distances]

    def linked_sections(
        self, shard: Shard
    ) -> Iterator[tuple[ShardSection, np.ndarray]]:
        """Yield each section of an indexed shard with its decompressed distances."""
        for section, compressed_distances in zip(self._sections(shard), shard.index):
            yield section, np.frombuffer(
                zstandard.decompress(compressed_distances), np.int32
            )

    def segments(
        self, section: ShardSection, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group first-occurrence windows into segments and return their start offsets, window counts and anchors."""
        anchors = _sliding_minima(
            substring_hashes(section.data, self.length - self.per_segment + 1),
            self.per_segment,
        )
        is_first = (section.eligible & (distances == 0))[: len(anchors)]
        boundaries = run_offsets((anchors | np.uint64(1)) * is_first)
        runs = np.flatnonzero(is_first[boundaries[:-1]])
        n_segments = -((boundaries[runs] - boundaries[runs + 1]) // self.per_segment)
        starts = np.repeat(
            boundaries[runs], n_segments
        ) + self.per_segment * expand_ranges(np.zeros_like(runs), n_segments)
        ends = np.minimum(
            np.repeat(boundaries[runs + 1], n_segments), starts + self.per_segment
        )
        return starts, ends - starts, anchors[starts] | np.uint64(1)

    def spell(
        self, section: ShardSection, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Return a matrix with one zero-padded row of bytes per segment."""
        padded = np.concatenate([section.data, np.zeros(self.segment_bytes, np.uint8)])
        segment_data = sliding_window_view(padded, self.segment_bytes)[starts]
        segment_data[:, self.length :] *= (
            np.arange(1, self.per_segment) < n_windows[:, None]
        )
        return segment_data
