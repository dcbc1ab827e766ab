"""Report or remove duplicate byte spans in documents."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflink.llm.arrays import (
    ranges_to_mask,
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    segment_sum,
)
from shelflink.llm.frames import Columns
from shelflink.llm.shards import KEEP_COLUMN, Shard, Shards
from shelflink.llm.texts import Texts, is_continuation_byte, is_space

# Start and end byte offsets into a shard's texts. Spans may overlap but never cross a text boundary.
Spans = tuple[np.ndarray, np.ndarray]
SpanFinder = Callable[[Shard, pa.Table], Spans]

_REPORT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
    }
)


def _without(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Texts:
    keep_mask = ~ranges_to_mask(starts, ends, len(texts.data))
    return Texts(
        texts.data[keep_mask], lengths_to_offsets(segment_sum(keep_mask, texts.offsets))
    )


def _report_removed_spans(find: SpanFinder, shard: Shard, answers: pa.Table) -> Columns:
    texts, (starts, ends) = shard.texts, find(shard, answers)
    cleaned = _without(texts, starts, ends)
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    starts, ends = merge_ranges(starts + rows, ends + rows)
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_starts = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - cleaned.lengths,
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(
                [starts - text_starts, ends - text_starts], ["start", "end"]
            ),
            span_offsets,
        ),
        "kept_bytes": cleaned.column(),
    }


def _remove_spans(find: SpanFinder, shard: Shard, answers: pa.Table) -> Columns:
    texts, (starts, ends) = shard.texts, find(shard, answers)
    continuation_mask = np.append(is_continuation_byte(texts.data), False)
    continuation_mask[texts.offsets] = False
    for _ in range(3):
        starts = starts - continuation_mask[starts]
        ends = ends + continuation_mask[ends]
    cleaned = _without(texts, starts, ends)
    is_unchanged = cleaned.lengths == texts.lengths
    original = shard.rows.column(1).cast(pa.large_string())
    return {
        "text": pc.if_else(
            is_unchanged, original, cleaned.column().view(pa.large_string())
        ),
        KEEP_COLUMN: is_unchanged
        | (segment_sum(~is_space(cleaned.data), cleaned.offsets) > 0),
    }


@dataclass(frozen=True)
class DuplicateSpans:
    """The result of a duplicate search. ``find`` converts each shard's lookup results (``answers``) to byte spans."""

    shards: Shards
    answers: DataFrame
    find: SpanFinder

    def report(self) -> DataFrame:
        """Return every document with ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` added.

        Each span is a maximal range of removed bytes, given as ``start`` and ``end``. Offsets are byte-exact, so they
        may fall inside a multi-byte character.
        """
        return self.shards.annotate(
            self.answers, partial(_report_removed_spans, self.find), _REPORT_SCHEMA
        )

    def apply(self) -> DataFrame:
        """Remove the spans from each document's ``text``, after expanding them to character boundaries.

        Documents left empty or whitespace-only are dropped. Unchanged documents are kept, even if their text is null.
        """
        return self.shards.annotate(
            self.answers,
            partial(_remove_spans, self.find),
            pa.schema({"text": pa.string()}),
        )
