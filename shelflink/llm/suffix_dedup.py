"""Exact substring deduplication with suffix arrays, based on Lee et al., "Deduplicating Training Data
Makes Language Models Better" (2022). See ``shard_windows`` for terminology.

1. Each shard builds its suffix and LCP arrays, which link every window to its first occurrence in the shard.
   Only first occurrences are shuffled, so a shard emits each string once however often it repeats.
2. Merging all pairs of shards would be quadratic, so the merge is partitioned into buckets by anchor. Anchors are
   counted first: a segment with a unique anchor cannot match and is not shuffled, and the windows of a hot anchor
   are partitioned by their own hashes to avoid skew.
3. Each bucket merges the shards' records into one sorted array, using binary search on the raw bytes. A window
   that equals one from a smaller ``doc_id`` is a duplicate.
4. The shards propagate these results to the linked windows and remove the duplicate spans from their texts.

Hashes only determine where bytes are compared, so a collision cannot change the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelflink.llm import arrays
from shelflink.llm.cuts import DuplicateSpans, Spans
from shelflink.llm.frames import (
    Batches,
    Columns,
    bucket_count,
    freeing_shuffles,
    map_task_groups,
)
from shelflink.llm.parcels import ShuffleBlocks, build_record_array
from shelflink.llm.shard_windows import ShardSection, ShardWindows, substring_hashes
from shelflink.llm.shards import Shard, Shards
from shelflink.storage.scratch import materialize

# Bytes of input text whose anchors and segments are handled by one bucket.
_BUCKET_BYTES = 8 << 20
_RUN_LENGTH = 1 << 15
_RECORDS_PER_BATCH = 1 << 20

# Each hash maps to a bucket and to a tag that distinguishes it from other hashes in that bucket.
_TAG_BYTES = 4
_ROUTING_FIELDS = [("bucket", "<u4"), ("shard", "<i8")]
_ANCHOR_DTYPE = np.dtype(
    [("tag", f"<u{_TAG_BYTES}"), ("crowded", "?"), *_ROUTING_FIELDS]
)
_DUPLICATE_WINDOWS_DTYPE = np.dtype(
    [("start", "<u4"), ("n_windows", "u1"), *_ROUTING_FIELDS]
)


def _merge_entry_dtype(key_bytes: int) -> np.dtype:
    """Return the dtype of a merge entry: consecutive windows, with their bytes as the sort key and their location."""
    return np.dtype(
        [("key", f"S{key_bytes}"), ("doc_id", "<i8"), *_DUPLICATE_WINDOWS_DTYPE.descr]
    )


def _to_sort_keys(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _doc_ids_at(shard: Shard, positions: np.ndarray) -> np.ndarray:
    return shard.doc_ids[np.searchsorted(shard.texts.offsets, positions, "right") - 1]


def _merge_keep_min_doc_id(
    existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge incoming entries into a sorted array, keeping those with the smallest ``doc_id`` for each key.

    Returns the merged array and the duplicates dropped from either input.
    """
    incoming = incoming.take(np.argsort(incoming["key"]))
    offsets = arrays.run_offsets(incoming["key"])
    keys = incoming["key"][offsets[:-1]]
    incoming_min = np.minimum.reduceat(incoming["doc_id"], offsets[:-1])
    existing_keys = np.ascontiguousarray(existing["key"])
    low = np.searchsorted(existing_keys, keys, "left")
    high = np.searchsorted(existing_keys, keys, "right")
    existing_min = incoming_min.copy()
    existing_min[low < high] = existing["doc_id"][low[low < high]]
    key_indices = arrays.owners(offsets)
    is_duplicate = (
        incoming["doc_id"] > np.minimum(incoming_min, existing_min)[key_indices]
    )
    superseded = arrays.expand_ranges(low, (high - low) * (incoming_min < existing_min))
    combined = np.concatenate([existing, incoming])
    merge_order = np.insert(
        np.arange(len(existing)),
        low[key_indices[~is_duplicate]],
        len(existing) + np.flatnonzero(~is_duplicate),
    )
    is_dropped = np.concatenate([np.zeros(len(existing), bool), is_duplicate])
    is_dropped[superseded] = True
    return combined.take(merge_order[~is_dropped[merge_order]]), combined.take(
        np.flatnonzero(is_dropped)
    )


class _CrossShardMerge:
    """The alternating per-shard and per-bucket stages of the merge, and the shuffle blocks they exchange."""

    def __init__(self, windows: ShardWindows, skew_threshold: int, n_buckets: int):
        self._windows = windows
        self._crowd = skew_threshold
        self._n_buckets = n_buckets
        # A segment's key consists of its anchor tag, its padded bytes, and its window count.
        segment_dtype = _merge_entry_dtype(_TAG_BYTES + windows.segment_bytes + 1)
        self.anchors = ShuffleBlocks(_ANCHOR_DTYPE, "bucket")
        self.segments = ShuffleBlocks(segment_dtype, "bucket")
        self.shared = ShuffleBlocks(_ANCHOR_DTYPE, "shard")
        self.beaten = ShuffleBlocks(_DUPLICATE_WINDOWS_DTYPE, "shard")

    def announce(self, shards: Iterator[Shard]) -> Iterator[Columns]:
        return self.anchors.pack(map(self._announce, shards))

    def count(self, buckets: Iterator[Batches]) -> Iterator[Columns]:
        return self.shared.pack(map(self._count, buckets))

    def offer(self, shard: Shard, responses: pa.Table) -> Iterator[Columns]:
        return self.segments.pack([self._offer(shard, responses)])

    def merge(self, buckets: Iterator[Batches]) -> Iterator[Columns]:
        return self.beaten.pack(map(self._verdicts, buckets))

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        """Return routing keys with the bucket in the high 32 bits and the tag in the low 32 bits."""
        return arrays.mix64(hashes) % np.uint64(self._n_buckets << 32)

    def _announce(self, shard: Shard) -> Iterator[np.ndarray]:
        """Emit each segment's anchor, routed to its bucket."""
        for section, distances in self._windows.linked_sections(shard):
            routes = np.sort(
                self._routes(self._windows.segments(section, distances)[2])
            )
            yield build_record_array(
                _ANCHOR_DTYPE,
                len(routes),
                tag=routes,
                bucket=routes >> 32,
                shard=shard.number,
            )

    def _count(self, batches: Batches) -> Iterator[np.ndarray]:
        """Emit the anchors that occur more than once. Hot anchors are emitted immediately instead of being buffered."""
        buffered = np.empty(0, _ANCHOR_DTYPE)
        hot_tags = np.empty(0, np.uint32)
        for incoming in self.anchors.stream(batches, _RECORDS_PER_BATCH):
            buffered = np.concatenate([buffered, incoming])
            buffered = buffered.take(np.argsort(buffered["tag"]))
            tags, counts = arrays.value_counts(buffered["tag"])
            hot_tags = np.union1d(hot_tags, tags[counts > self._crowd])
            buffered["crowded"] = np.repeat(
                arrays.search_sorted(hot_tags, tags)[1], counts
            )
            yield buffered.compress(buffered["crowded"])
            buffered = buffered.compress(~buffered["crowded"])
        counts = np.diff(arrays.run_offsets(buffered["tag"]))
        yield buffered.compress(np.repeat(counts > 1, counts))

    def _offer(self, shard: Shard, responses: pa.Table) -> Iterator[np.ndarray]:
        """Emit the segments with shared anchors for merging."""
        shared = self.shared.unpack(responses)
        shared_routes = shared["bucket"].astype(np.uint64) << 32 | shared["tag"]
        normal_routes = np.sort(shared_routes[~shared["crowded"]])
        hot_routes = np.sort(shared_routes[shared["crowded"]])
        for section, distances in self._windows.linked_sections(shard):
            starts, n_windows, anchors = self._windows.segments(section, distances)
            routes = self._routes(anchors)
            is_normal = arrays.search_sorted(normal_routes, routes)[1]
            is_hot = arrays.search_sorted(hot_routes, routes)[1]
            yield self._send(
                shard,
                section,
                starts[is_normal],
                n_windows[is_normal],
                routes[is_normal],
            )
            if is_hot.any():
                starts = arrays.expand_ranges(starts[is_hot], n_windows[is_hot])
                routes = self._routes(
                    substring_hashes(section.data, self._windows.length)[starts]
                )
                yield self._send(shard, section, starts, np.ones_like(starts), routes)

    def _send(
        self,
        shard: Shard,
        section: ShardSection,
        starts: np.ndarray,
        n_windows: np.ndarray,
        routes: np.ndarray,
    ) -> np.ndarray:
        tags = routes.astype(np.uint32).view(np.uint8).reshape(-1, _TAG_BYTES)
        keys = np.hstack(
            [
                tags,
                self._windows.spell(section, starts, n_windows),
                n_windows.astype(np.uint8)[:, None],
            ]
        )
        return build_record_array(
            self.segments.dtype,
            len(starts),
            key=_to_sort_keys(keys),
            doc_id=_doc_ids_at(shard, section.offset + starts),
            start=section.offset + starts,
            n_windows=n_windows,
            bucket=routes >> 32,
            shard=shard.number,
        )

    def _verdicts(self, batches: Batches) -> Iterator[np.ndarray]:
        """Emit the duplicate windows found in one bucket, routed back to their source shards."""
        return (
            entries[list(_DUPLICATE_WINDOWS_DTYPE.names)].astype(
                _DUPLICATE_WINDOWS_DTYPE
            )
            for entries in self._losers(batches)
        )

    def _losers(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield duplicate segments, which cover the interior of long repeats, then duplicate windows in the rest."""
        retained = np.empty(0, self.segments.dtype)
        for incoming in self.segments.stream(batches, _RUN_LENGTH):
            retained, duplicates = _merge_keep_min_doc_id(retained, incoming)
            yield duplicates
        sizes = np.diff(arrays.run_offsets(retained["key"].astype(f"S{_TAG_BYTES}")))
        candidates = retained.compress(np.repeat(sizes > 1, sizes))
        offsets = arrays.lengths_to_offsets(sizes[sizes > 1])
        for anchor_slice in arrays.chunk_slices(offsets, _RUN_LENGTH // 4):
            first_indices = offsets[anchor_slice]
            other_indices = np.setdiff1d(
                np.arange(offsets[anchor_slice.start], offsets[anchor_slice.stop]),
                first_indices,
                True,
            )
            windows = np.empty(0, _merge_entry_dtype(self._windows.length))
            for indices in (first_indices, other_indices):
                windows, duplicates = _merge_keep_min_doc_id(
                    windows, self._single_windows(candidates.take(indices))
                )
                yield duplicates

    def _single_windows(self, segments: np.ndarray) -> np.ndarray:
        counts = segments["n_windows"].astype(np.int64)
        length = self._windows.length
        segment_indices = np.repeat(np.arange(len(segments)), counts)
        shifts = arrays.expand_ranges(np.zeros_like(counts), counts)
        segment_bytes = segments.view(np.uint8).reshape(-1, segments.itemsize)[
            :, _TAG_BYTES:
        ]
        return build_record_array(
            _merge_entry_dtype(length),
            len(segment_indices),
            key=_to_sort_keys(
                sliding_window_view(segment_bytes, length, axis=1)[
                    segment_indices, shifts
                ]
            ),
            start=segments["start"][segment_indices] + shifts,
            n_windows=1,
            **{
                name: segments[name][segment_indices]
                for name in ("doc_id", "bucket", "shard")
            },
        )

    def spans(self, shard: Shard, responses: pa.Table) -> Spans:
        """Return byte spans of windows whose first occurrence in the shard is a duplicate or in an earlier document."""
        duplicates = self.beaten.unpack(responses)
        starts = duplicates["start"].astype(np.int64)
        is_duplicate = arrays.ranges_to_mask(
            starts, starts + duplicates["n_windows"], len(shard.texts.data)
        )
        for section, distances in self._windows.linked_sections(shard):
            repeat_pos = np.flatnonzero(distances)
            repeat_pos, first_pos = (
                repeat_pos + section.offset,
                repeat_pos - distances[repeat_pos] + section.offset,
            )
            is_duplicate[repeat_pos] = is_duplicate[first_pos] | (
                _doc_ids_at(shard, first_pos) < _doc_ids_at(shard, repeat_pos)
            )
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        return boundaries[0::2], boundaries[1::2] + self._windows.length - 1


def find_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 20,
    skew_threshold: int = 2048,
) -> DuplicateSpans:
    """Find all bytes covered by a ``min_bytes``-byte substring that occurs in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. The other arguments do not
    affect the result: ``skew_threshold`` is the segment count above which an anchor is spread across all buckets.

    Null, empty and short texts are unchanged; a text longer than a shard is searched in overlapping sections. Rows
    with the same ``doc_id`` are not deduplicated against each other, so duplicate rows get the same result. Rows with
    a null ``doc_id`` are excluded from matching. Empty input produces no spans, and other columns pass through.
    """
    spark = docs.sparkSession
    windows = ShardWindows(min_bytes, shard_bytes)
    shards = Shards(docs, shard_bytes, windows.link)
    n_buckets = bucket_count(spark, shards.n_bytes, _BUCKET_BYTES)
    stages = _CrossShardMerge(windows, skew_threshold, n_buckets)

    anchors = shards.map_tasks(stages.announce, stages.anchors.schema)
    with freeing_shuffles(spark):
        shared_anchors = materialize(
            map_task_groups(anchors, "bucket", stages.count, stages.shared.schema)
        )
    segments = shards.map_with(shared_anchors, stages.offer, stages.segments.schema)
    duplicates = map_task_groups(segments, "bucket", stages.merge, stages.beaten.schema)
    return DuplicateSpans(shards, duplicates, stages.spans)
