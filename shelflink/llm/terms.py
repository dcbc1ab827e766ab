"""Tokenization for retrieval. Terms are runs of letters and digits, or single characters in scripts without spaces."""

import unicodedata

import numpy as np

from shelflink.llm.texts import Texts, Words, between, is_continuation_byte

# The Unicode blocks of scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]
# General punctuation and spaces, followed by CJK punctuation and full-width forms.
_PUNCTUATION_RANGES = [
    (0x2000, 0x206F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]


def fold(word: bytes) -> bytes:
    """Apply NFKC normalization and case folding to a token from ``tokenize_terms``."""
    return (
        word
        if word.isascii()
        else unicodedata.normalize("NFKC", word.decode(errors="replace"))
        .casefold()
        .encode()
    )


def _decode_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and code point of each three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(data[:-2] >= 0xE0)
    starts = starts[
        is_continuation_byte(data[starts + 1]) & is_continuation_byte(data[starts + 2])
    ]
    first, second, third, fourth = (
        data.take(starts + k, mode="clip").astype(np.int64) for k in range(4)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_four_byte = first >= 0xF0
    return (
        starts,
        np.minimum(starts + 3 + is_four_byte, len(data)),
        np.where(is_four_byte, code_points << 6 | fourth & 0x3F, code_points),
    )


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return (
        np.searchsorted((np.array(ranges) + [0, 1]).ravel(), code_points, "right") % 2
        == 1
    )


def tokenize_terms(texts: Texts) -> Words:
    """Split texts into terms, dropping punctuation and lowercasing A to Z."""
    lowercased = texts.lower()
    data = lowercased.data
    is_term_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    starts, ends, code_points = _decode_wide_characters(data)
    # The characters from U+0080 to U+00BF are mostly punctuation too.
    latin1_starts = np.flatnonzero(data[:-1] == 0xC2)
    punct_starts = starts[_in_ranges(code_points, _PUNCTUATION_RANGES)]
    is_term_byte[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
    return lowercased.words(
        is_term_byte, breaks=np.concatenate([starts[is_unspaced], ends[is_unspaced]])
    )
