"""Deduplicate passages across a corpus using sliding spans of sentences (Raffel et al., 2020)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from xxhash import xxh3_128_digest

from shelflink.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    owners,
    segment_sum,
)
from shelflink.llm.cuts import DuplicateSpans, Spans
from shelflink.llm.frames import Columns
from shelflink.llm.shards import Shard, Shards
from shelflink.llm.texts import Texts, is_any_of, is_space
from shelflink.operators.joins import lookup_join

# Sentence terminators for scripts written without spaces. Each is three bytes in UTF-8.
_FULLWIDTH_TERMINATORS = "。！？"

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SPANS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (*_HASH_COLUMNS, "doc_id", "sentence", "shard", "start", "end")
    }
)


def _split_sentences(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return the sentences with whitespace removed, and their starting byte offsets in the input."""
    data = texts.data
    is_whitespace = is_space(texts.data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_any_of(data[:-1], b".!?") & is_whitespace[1:] | (
        data[1:] == ord("\n")
    )
    is_boundary[texts.offsets] = True
    for first, second, third in map(str.encode, _FULLWIDTH_TERMINATORS):
        positions = np.flatnonzero(data[:-2] == first)
        is_boundary[
            positions[(data[positions + 1] == second) & (data[positions + 2] == third)]
            + 3
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    sizes = segment_sum(~is_whitespace, boundaries)
    token_starts = np.flatnonzero(
        ~is_whitespace & (is_boundary[:-1] | np.roll(is_whitespace, 1))
    )
    starts = token_starts[np.searchsorted(token_starts, boundaries[:-1][sizes > 0])]
    return Texts(data[~is_whitespace], lengths_to_offsets(sizes[sizes > 0])), starts


def _polynomial_hashes(
    hashes: np.ndarray, span_starts: np.ndarray, span_stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash for each span of ``hashes``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (
        (prefix_sums[span_stops] - prefix_sums[span_starts])
        * inverse_powers[span_starts]
    ).view(np.int64)


def _runs(
    boundaries: np.ndarray, n_sentences: int, long_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and exclusive stop sentence indexes, given sentence ``boundaries`` in bytes."""
    span_starts = np.arange(len(boundaries) - 1)
    stops_by_count = span_starts + n_sentences
    stops_by_size = np.searchsorted(boundaries, boundaries[:-1] + long_bytes)
    ends_early = stops_by_size < stops_by_count
    return np.concatenate([span_starts, span_starts[ends_early]]), np.concatenate(
        [stops_by_count, stops_by_size[ends_early]]
    )


def _hash_spans(n_sentences: int, long_bytes: int, shard: Shard) -> Iterator[Columns]:
    texts = shard.texts
    sentences, byte_starts = _split_sentences(texts.lower())
    doc_offsets = np.searchsorted(byte_starts, texts.offsets)
    rows = owners(doc_offsets)
    byte_ends = np.minimum(
        np.append(byte_starts[1:], len(texts.data)), texts.offsets[rows + 1]
    )
    span_starts, span_stops = _runs(sentences.offsets, n_sentences, long_bytes)
    rows = rows[span_starts]
    is_valid = (span_stops <= doc_offsets[rows + 1]) & shard.has_id[rows]
    span_starts, span_stops, rows = (
        span_starts[is_valid],
        span_stops[is_valid],
        rows[is_valid],
    )
    hash_halves = np.frombuffer(
        b"".join(map(xxh3_128_digest, sentences.column().to_numpy(False))), np.uint64
    )
    yield {
        name: _polynomial_hashes(hash_halves[half::2], span_starts, span_stops)
        for half, name in enumerate(_HASH_COLUMNS)
    } | {
        "doc_id": shard.doc_ids[rows],
        "sentence": span_starts - doc_offsets[rows],
        "shard": np.full(len(span_starts), shard.number),
        "start": byte_starts[span_starts],
        "end": byte_ends[span_stops - 1],
    }


def _spans_from_results(_: Shard, answers: pa.Table) -> Spans:
    return answers["start"].to_numpy(), answers["end"].to_numpy()


def find_duplicate_sentences(
    docs: DataFrame,
    n_sentences: int = 3,
    long_bytes: int = 160,
    shard_bytes: int = 4 << 20,
) -> DuplicateSpans:
    """Find sentence spans that also occur earlier in the same document or in one with a smaller ``doc_id``.

    A sentence ends at a newline, at ``.``, ``!`` or ``?`` followed by whitespace, or at their fullwidth forms, and
    includes its trailing whitespace. Any ``n_sentences`` consecutive sentences form a span regardless of length, as
    do fewer sentences once they reach ``long_bytes``. Spans are compared by 128-bit hash, ignoring whitespace and
    ASCII case. Duplicates are detected on the original input, before any removal.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate rows tie for first
    occurrence, so they get the same result. Rows with a null ``doc_id`` are excluded from matching and left
    unchanged. Empty input produces no spans, and other columns pass through.
    """
    if n_sentences < 1 or long_bytes < 1:
        raise ValueError("a span needs at least one sentence and one byte")
    shards = Shards(docs, shard_bytes)
    spans = shards.map(partial(_hash_spans, n_sentences, long_bytes), _SPANS_SCHEMA)
    position = struct("doc_id", "sentence")
    first_occurrences = (
        spans.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = lookup_join(spans, first_occurrences, _HASH_COLUMNS).filter(
        position > col("first")
    )
    return DuplicateSpans(
        shards, duplicates.select("shard", "start", "end"), _spans_from_results
    )
