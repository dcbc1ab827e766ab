"""Batches of texts and their words, stored in contiguous UTF-8 byte arrays to avoid a Python object per value."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelflink.llm.arrays import lengths_to_offsets, owners


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | between(data, "\t", "\r")


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def hash_values(
    column: pa.Array, normalize: Callable[[bytes], bytes] = bytes
) -> np.ndarray:
    """Normalize each value of a binary column and return its 64-bit hash."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(normalize, column.to_numpy(False))),
        np.uint64,
        len(column),
    )


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(
            self.data | (between(self.data, "A", "Z") * np.uint8(0x20)), self.offsets
        )

    def words(
        self, word_mask: np.ndarray | None = None, breaks: np.ndarray | None = None
    ) -> "Words":
        """Tokenize into maximal byte runs in ``word_mask`` (default: non-whitespace), also splitting at ``breaks``."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        same_word = np.zeros(len(word_mask) + 1, bool)
        same_word[1:-1] = word_mask[1:] & word_mask[:-1]
        same_word[self.offsets] = False
        if breaks is not None:
            same_word[breaks] = False
        starts = np.flatnonzero(word_mask & ~same_word[:-1])
        ends = np.flatnonzero(word_mask & ~same_word[1:]) + 1
        word_texts = Texts(self.data[word_mask], lengths_to_offsets(ends - starts))
        return Words(word_texts, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, with their byte spans. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    spelled: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.offsets)

    def remaining(self) -> np.ndarray:
        """For each word, return the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words in order of appearance and each word's index."""
        encoded = self.spelled.column().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, normalize: Callable[[bytes], bytes] = bytes) -> np.ndarray:
        """Normalize each word and return its 64-bit hash."""
        distinct_words, codes = self.coded()
        return hash_values(distinct_words, normalize)[codes]
