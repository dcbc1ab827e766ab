"""Text statistics used by quality rules and heuristic labeling functions."""

import numpy as np
import pandas as pd
import pyarrow as pa

from shelflink.llm.arrays import ranges_to_mask, mix64, segment_sum, window_hashes
from shelflink.llm.texts import Texts, is_any_of, between, is_continuation_byte

_SYMBOL_CHARS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 8

DESCRIPTIONS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of eight that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before",
    "n_new_pairs": "words that begin a pair of words for the first time, and the last word",
    "n_capitals": "characters from A to Z",
    "n_digits": "characters from 0 to 9",
    "n_marks": "ASCII characters in words that are neither letters nor digits",
}
STATISTICS_SCHEMA = pa.schema({name: pa.int64() for name in DESCRIPTIONS})


def _duplicate_mask(
    hashes: np.ndarray, salts: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag duplicate hashes that share a salt. With ``first_too``, also flag the first occurrence of each duplicate."""
    return (
        pd.Series(hashes ^ salts).duplicated(False if first_too else "first").to_numpy()
    )


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the counts in ``DESCRIPTIONS`` for each text. Words and lines are compared by 64-bit hashes."""
    words = texts.words()
    lines = texts.words(texts.data != ord("\n"))
    hashes = words.hashes()
    remaining = words.remaining()
    salts = mix64(np.arange(len(texts)))
    word_salts = np.repeat(salts, words.counts)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )

    starts = np.flatnonzero(remaining >= _REPEAT_NGRAM_SIZE)
    starts = starts[
        _duplicate_mask(
            window_hashes(hashes, _REPEAT_NGRAM_SIZE)[starts],
            word_salts[starts],
            first_too=True,
        )
    ]
    word_masks = {
        "n_repeat_words": ranges_to_mask(
            starts, starts + _REPEAT_NGRAM_SIZE, len(words)
        ),
        "n_echo_words": (hashes == np.roll(hashes, -1)) & (remaining > 1),
        "n_new_pairs": ~_duplicate_mask(window_hashes(hashes, 2), word_salts)
        | (remaining == 1),
    }

    data = words.spelled.data
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    byte_masks = {
        "word_chars": ~is_continuation_byte(data),
        "n_symbols": is_any_of(data, _SYMBOL_CHARS),
        "n_capitals": is_upper,
        "n_digits": is_digit,
        "n_marks": (data < 0x80) & ~(is_upper | is_digit | between(data, "a", "z")),
    }
    return {
        "n_words": words.counts,
        "n_lines": segment_sum(has_word, lines.offsets),
        "n_dup_lines": segment_sum(
            has_word & _duplicate_mask(lines.hashes(), np.repeat(salts, lines.counts)),
            lines.offsets,
        ),
        **{name: segment_sum(mask, words.offsets) for name, mask in word_masks.items()},
        **{
            name: segment_sum(mask, words.spelled.offsets[words.offsets])
            for name, mask in byte_masks.items()
        },
    }
