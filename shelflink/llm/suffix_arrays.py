"""Suffix arrays and longest common prefix (LCP) arrays for byte strings that fit in the CPU cache."""

import numpy as np

from shelflink.llm.arrays import run_start_mask

# Two ranks and a position are packed into one signed 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_LANE_LENGTH = 64


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each position and at ``padding`` more past the end, zero-padding the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,)).copy()


def _pack_prefix_keys(data: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a key, omitting unused byte values. Return the keys and prefix length."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(1, int(codes[-1]).bit_length())
    prefix_length = min(depth, 2 * _POSITION_BITS // symbol_bits)
    symbols = codes.astype(np.int16)[data]
    keys = symbols.astype(np.int64)
    for step in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-step] |= symbols[step:]
    return keys, prefix_length


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by their first ``depth`` bytes with ties broken by position.

    Uses the prefix doubling of Larsson and Sadakane, "Faster suffix sorting" (2007). A suffix's rank is the position
    of its group. Each pass sorts only the groups that still contain ties, by the rank of the suffix that starts
    further on, which doubles the sorted prefix length.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a suffix array takes at most {MAX_BYTES} bytes")
    keys, sorted_length = _pack_prefix_keys(data, depth)
    suffix_array = np.empty(len(data), np.int64)
    ranks = np.zeros(len(data) + depth, np.int32)
    indices = suffixes = np.arange(len(data))
    while len(indices):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[indices] = suffixes = keys & MAX_BYTES
        if sorted_length == depth:
            break
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        groups = np.maximum.accumulate(indices * is_group_start) + 1
        ranks[suffixes] = groups.astype(np.int32)
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_length, depth - sorted_length)
        keys = groups[unsorted] << _POSITION_BITS | ranks[step:][suffixes]
        sorted_length += step
    return suffix_array


def _count_matching_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the consecutive low-order bytes that match in each pair of integers."""
    difference = left ^ right
    return np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix array entry and its predecessor, capped at ``depth``.

    As in Kasai et al. (2001), suffixes are visited in text order, and each comparison resumes at the previous match
    length minus one. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    n_lanes = -(-len(data) // _LANE_LENGTH)
    predecessors = np.full(n_lanes * _LANE_LENGTH, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    words = sliding_uint64(data, _LANE_LENGTH + depth)
    lcp = np.empty((_LANE_LENGTH, n_lanes), np.int32)
    length = np.zeros(n_lanes, np.int64)
    prev_other = np.zeros(n_lanes, np.int64)
    for step, other in enumerate(
        predecessors.reshape(n_lanes, _LANE_LENGTH).T.astype(np.int64, order="C")
    ):
        current = np.arange(step, len(predecessors), _LANE_LENGTH)
        limit = np.clip(size - np.maximum(current, other), 0, depth)
        # Suffixes tied at full depth are not in lexicographic order, so their LCP only carries to direct successors.
        length = np.maximum(length - 1, 0) * (
            (length < depth) | (other == prev_other + 1)
        )
        n_matched = _count_matching_low_bytes(
            words[current + length], words[other + length]
        )
        length += n_matched
        lanes = np.flatnonzero((n_matched == 8) & (length < limit))
        while len(lanes):
            n_matched = _count_matching_low_bytes(
                words[current[lanes] + length[lanes]],
                words[other[lanes] + length[lanes]],
            )
            length[lanes] += n_matched
            lanes = lanes[(n_matched == 8) & (length[lanes] < limit[lanes])]
        lcp[step] = length = np.minimum(length, limit)
        prev_other = other
    return lcp.T.ravel()[suffix_array]


def distances_to_first_occurrence(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the distance from each ``eligible`` window of ``length`` bytes to its first eligible occurrence, or 0."""
    suffix_array = build_suffix_array(data, length)
    is_repeat = build_lcp_array(data, suffix_array, length) == length
    indices = np.flatnonzero(is_repeat | np.roll(is_repeat, -1))
    positions = suffix_array[indices]
    substring_ids = np.cumsum(~is_repeat[indices])
    positions, substring_ids = (
        positions[eligible[positions]],
        substring_ids[eligible[positions]],
    )
    is_first = run_start_mask(substring_ids)
    distances = np.zeros(len(data), np.int32)
    distances[positions] = positions - positions[is_first][np.cumsum(is_first) - 1]
    return distances
