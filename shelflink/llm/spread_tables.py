"""Exact distributed lookups from all shards into a table that is too large for a single task.

Key access is heavily skewed, so a bounded number of the hottest keys is broadcast to the tasks. For the remaining keys,
each shard sends one batched request to each bucket of the table. The bucket count depends on the size of the table, not
the corpus, so batches stay large regardless of the number of shards. If a bucket would receive too many lookups, the
shards are salted into *lanes*, each with its own replica of the bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.llm.arrays import (
    to_list_array,
    search_sorted,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from shelflink.llm.frames import Batches, Columns, bucket_count, map_batches
from shelflink.llm.texts import hash_values

# Longer keys are never broadcast, which bounds the broadcast size in bytes.
_MAX_COMMON_KEY_BYTES = 64
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LookupConfig:
    """Tuning options: the number of broadcast entries, entries per bucket, and lookups per bucket replica.

    These do not affect the results.
    """

    common: int = 1 << 17
    bucket_entries: int = 1 << 18
    bucket_questions: int = 1 << 20


def _select_broadcast_entries(
    entries: DataFrame, max_entries: int
) -> tuple[pa.Table, int, int]:
    """Return up to ``max_entries`` entries needed by the most shards, plus the remaining entry and lookup counts.

    The cutoff comes from a histogram of a few hundred bins, so only about ``max_entries`` rows are ever sorted.
    """
    is_short = octet_length(col("key").cast("string")) <= _MAX_COMMON_KEY_BYTES
    level = when(is_short, floor(log2("n_shards") * _LEVELS_PER_DOUBLING)).otherwise(-1)
    histogram = sorted(
        entries.groupBy(level).agg(count("*"), F.sum("n_shards")).collect(),
        reverse=True,
    )
    is_candidate, capacity = is_short, max_entries
    for cutoff, n_entries, _ in histogram:
        if n_entries > capacity:
            is_candidate &= (level > cutoff) | (
                (level == cutoff) & (pmod(xxhash64("key"), n_entries) < capacity)
            )
            break
        capacity -= n_entries
    common = (
        entries.where(is_candidate)
        .orderBy(desc("n_shards"), "key")
        .limit(max_entries)
        .toArrow()
    )
    n_entries, n_lookups = (sum(row[i] for row in histogram) for i in (1, 2))
    n_lookups -= pc.sum(common["n_shards"], min_count=0).as_py()
    return common.select(["key", "value"]), n_entries - len(common), n_lookups


def _codes(keys: pa.Array) -> np.ndarray:
    """Return an integer code per key: the key itself if it is an integer, otherwise its hash."""
    return keys.to_numpy() if pa.types.is_integer(keys.type) else hash_values(keys)


def _look_up_bucket(
    schema: pa.Schema, bucket: pa.Table, questions: pa.Table
) -> pa.Table:
    keys = questions["keys"].combine_chunks()
    values = (
        bucket["value"]
        .take(pc.index_in(keys.flatten(), bucket["key"]))
        .combine_chunks()
    )
    offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
    return pa.table(
        [questions["shard"], questions["bucket"], to_list_array(values, offsets)],
        schema=schema,
    )


class DistributedLookupTable:
    """Task-side view of the table: the broadcast ``common_keys``, their values, and the other keys' bucket layout."""

    def __init__(self, common: pa.Table, n_buckets: int, n_lanes: int):
        keys = common["key"].combine_chunks()
        codes = _codes(keys)
        order = np.argsort(codes)
        self.common_keys = keys.take(order)
        self._codes = codes[order]
        self._values = common["value"].to_numpy()[order]
        self.n_buckets, self.n_lanes = n_buckets, n_lanes

    def _sort_out(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the locally resolved values, the indices of the remaining keys sorted by bucket, and their buckets."""
        codes = _codes(keys)
        values = np.zeros(len(keys), self._values.dtype)
        indices, is_common = search_sorted(self._codes, codes)
        is_common[is_common.copy()] = pc.equal(
            keys.filter(is_common), self.common_keys.take(indices[is_common])
        )
        values[is_common] = self._values[indices[is_common]]
        remote_indices = np.flatnonzero(~is_common)
        buckets = (mix64(codes[remote_indices]) % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        return values, remote_indices[order], buckets[order]

    def values_of(self, keys: pa.Array, responses: pa.Table, column: str) -> np.ndarray:
        """Resolve a shard's requested keys from the broadcast entries and the value lists in ``responses[column]``."""
        values, remote_indices, _ = self._sort_out(keys)
        values[remote_indices] = (
            responses.select(["bucket", column])
            .sort_by("bucket")[column]
            .combine_chunks()
            .flatten()
        )
        return values

    def deal(self, batches: Batches) -> Iterator[Columns]:
        """Assign each non-broadcast entry to its bucket."""
        for batch in batches:
            _, remote_indices, buckets = self._sort_out(batch["key"])
            yield {
                "bucket": buckets,
                "key": batch["key"].take(remote_indices),
                "value": batch["value"].take(remote_indices),
            }

    def ask(
        self, extract_keys: Callable[[bytes], pa.Array], batches: Batches
    ) -> Iterator[Columns]:
        """Yield one lookup request per shard and bucket, listing the keys the shard needs from that bucket."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            keys = extract_keys(row["part"].as_py())
            _, remote_indices, buckets = self._sort_out(keys)
            offsets = run_offsets(buckets)
            yield {
                "shard": np.full(len(offsets) - 1, row["shard"].as_py()),
                "bucket": buckets[offsets[:-1]],
                "keys": to_list_array(keys.take(remote_indices), offsets),
            }


def distributed_lookup(
    entries: DataFrame,
    shard_parts: DataFrame,
    extract_keys: Callable[[bytes], pa.Array],
    config: LookupConfig,
) -> tuple[DistributedLookupTable, DataFrame]:
    """Return the task-side table and the non-broadcast responses: lists of ``values`` by ``shard`` and ``bucket``.

    ``entries`` has one row per integer or binary ``key``, with its ``value`` and ``n_shards``, the number of shards
    that need it. It is read three times. ``shard_parts`` has each ``shard`` with a ``part`` of its index, from which
    ``extract_keys`` reads the shard's distinct keys. Every key must exist in ``entries``.
    """
    common, n_entries, n_lookups = _select_broadcast_entries(entries, config.common)
    n_buckets = bucket_count(entries.sparkSession, n_entries, config.bucket_entries)
    table = DistributedLookupTable(
        common,
        n_buckets,
        n_lanes=n_lookups // (n_buckets * config.bucket_questions) + 1,
    )
    (key_type, value_type), id_type = common.schema.types, pa.int64()

    bucketed = map_batches(
        entries,
        table.deal,
        pa.schema({"bucket": id_type, "key": key_type, "value": value_type}),
    )
    replicas = bucketed.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), lit(table.n_lanes - 1)))
    )
    routing_fields = {"shard": id_type, "bucket": id_type}
    requests = map_batches(
        shard_parts,
        partial(table.ask, extract_keys),
        pa.schema(routing_fields | {"keys": pa.list_(key_type)}),
    )
    requests = requests.withColumn("lane", pmod(xxhash64("shard"), table.n_lanes))
    schema = pa.schema(routing_fields | {"values": pa.list_(value_type)})
    cogrouped = replicas.groupBy("bucket", "lane").cogroup(
        requests.groupBy("bucket", "lane")
    )
    return table, cogrouped.applyInArrow(
        partial(_look_up_bucket, schema), from_arrow_schema(schema)
    )
