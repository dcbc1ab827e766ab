"""Near-duplicate document clustering with MinHash LSH.

1. Documents with identical shingle sets are collapsed into one node, however many there are.
2. Nodes that share an LSH bucket and have sufficiently similar signatures are merged into *candidate groups*.
3. The texts of each candidate group are fetched and their full shingle sets compared. The connected components of the
   verified edges are the clusters.

Both comparisons emit spanning edges instead of all pairs, and both can split a group of any size across tasks.
Boilerplate shared by many different documents produces a large group with few edges. Such a bucket becomes a candidate
group unfiltered, and such a candidate group is split by prefix filtering on its rarest shingles. Neither loses an edge.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    row_number,
    shiftright,
    struct,
)
from xxhash import xxh3_128_digest

from shelflink.llm.arrays import to_list_array
from shelflink.llm.components import connected_components
from shelflink.llm.frames import (
    ROW_BYTES,
    Batches,
    Columns,
    freeing_shuffles,
    map_batches,
    chunk_rows_by_bytes,
)
from shelflink.llm.minhash import Comparison, MinHash, shingle_sets
from shelflink.llm.shards import KEEP_COLUMN, Shard, Shards
from shelflink.llm.spanning import find_spanning_edges
from shelflink.llm.texts import Texts
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import materialize

_SHARD_BYTES = 2 << 20
# A row id is the shard number followed by this many bits for the row's index within the shard.
_ROW_INDEX_BITS = (_SHARD_BYTES // ROW_BYTES).bit_length()
# A document takes one extra slot in a block per this many shingles.
_SHINGLES_PER_SLOT = 256
# With at most this many blocks of unmatched nodes, a group is finished by comparing them against all its members.
_MAX_UNMATCHED_BLOCKS = 2

_SKETCHES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("row", "doc_id", "n_shingles")}
    | {"digest": pa.binary(), "signature": pa.binary(), "bands": pa.list_(pa.int64())}
)
_TEXTS_SCHEMA = pa.schema({"node": pa.int64(), "item": pa.binary()})
_SHINGLES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("node", "n_shingles", "shingle")}
)
_CLUSTERS_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "component_id": pa.int64(),
        "component_size": pa.int64(),
        "kept": pa.bool_(),
    }
)


def _compute_sketches(
    minhash: MinHash, n_words: int, shard: Shard
) -> Iterator[Columns]:
    sets = shingle_sets(shard.texts, n_words)
    sizes = np.array([len(shingles) for shingles in sets])
    is_eligible = shard.has_id & (sizes > 0)
    sets = [sets[index] for index in np.flatnonzero(is_eligible)]
    signatures, bands = minhash.sketch(sets)
    sketch_indices = pa.array(np.cumsum(is_eligible) - 1, mask=~is_eligible)
    yield {
        "row": shard.number << _ROW_INDEX_BITS | np.arange(len(sizes)),
        "doc_id": shard.rows.column(0),
        "n_shingles": sizes,
        "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()).take(
            sketch_indices
        ),
        "signature": pa.array(map(np.ndarray.tobytes, signatures), pa.binary()).take(
            sketch_indices
        ),
        "bands": to_list_array(
            bands.ravel(), np.arange(len(sets) + 1) * bands.shape[1]
        ).take(sketch_indices),
    }


def _fetch_texts(shard: Shard, wanted: pa.Table) -> Iterator[Columns]:
    """Fetch and compress the requested texts for the shuffle. Compressed text is a third the size of its hash set."""
    nodes = wanted["node"].to_numpy()
    texts = (
        shard.texts.column().take(nodes - (shard.number << _ROW_INDEX_BITS)).to_pylist()
    )
    yield {"node": nodes, "item": list(map(zstandard.ZstdCompressor().compress, texts))}


def _decompress_and_shingle(items: Sequence[bytes], n_words: int) -> list[np.ndarray]:
    return shingle_sets(
        Texts.of(pa.array(map(zstandard.decompress, items), pa.large_binary())), n_words
    )


def _explode_shingles(n_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for rows in chunk_rows_by_bytes(batch["item"], _SHARD_BYTES // 4):
            sets = _decompress_and_shingle(batch["item"][rows].to_pylist(), n_words)
            sizes = [len(shingles) for shingles in sets]
            yield {
                "node": np.repeat(batch["node"][rows].to_numpy(), sizes),
                "n_shingles": np.repeat(sizes, sizes),
                "shingle": np.concatenate(sets).view(np.int64),
            }


def _find_candidate_groups(
    nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return ``node``, ``group``, ``size`` and ``centrality`` for each node whose signature is similar to another's."""
    bands = nodes.select("node", explode("bands").alias("group"))
    collisions = materialize(
        lookup_join(bands, bands.groupBy("group").count().filter("count > 1"), "group")
    )
    # The larger a node's buckets, the closer it is to the center of a near-duplicate cluster.
    centrality = collisions.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = materialize(
        nodes.selectExpr("node", "n_shingles", "signature AS item").join(
            centrality, "node"
        )
    )
    members = collisions.join(candidates, "node").selectExpr(
        "group", "node", "centrality", "1 AS size"
    )
    signatures = candidates.select("node", "item")
    build_comparator = minhash.compare_signatures
    edges, unresolved = find_spanning_edges(
        members, signatures, build_comparator, 2 * block_size, _MAX_UNMATCHED_BLOCKS
    )
    weighted_nodes = candidates.withColumn(
        "size", 1 + col("n_shingles") / _SHINGLES_PER_SLOT
    )
    return _group_by_component(
        weighted_nodes, edges.union(unresolved.select("node", "leader"))
    )


def _group_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have an edge, with their connected component as ``group``."""
    labeled_nodes = connected_components(edges).join(nodes, "node")
    return materialize(
        labeled_nodes.selectExpr("node", "component AS group", "size", "centrality")
    )


def _prefix_filter_edges(texts: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Use prefix filtering (Xiao et al., 2008) to build star graphs that connect all similar pairs and few others.

    At threshold ``t``, two similar sets share at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller.
    With shingles sorted by descending frequency, their last shared shingle therefore has at least that relative rank
    in each set, which puts it past the boilerplate.
    """
    shingles = map_batches(texts, partial(_explode_shingles, n_words), _SHINGLES_SCHEMA)
    shared = lookup_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    # Add 0.5 to the rank so that rounding errors cannot drop a pair exactly at the threshold.
    rank = (
        row_number().over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        + 0.5
    )
    probe_prefix = materialize(
        shared.withColumn("depth", rank / col("n_shingles")).filter(
            col("depth") >= threshold
        )
    )
    index_prefix = probe_prefix.filter(col("depth") >= 2 * threshold / (1 + threshold))
    return lookup_join(
        probe_prefix,
        index_prefix.groupBy("shingle").agg(F.min("node").alias("other")),
        "shingle",
    )


def _verify_candidate_edges(
    members: DataFrame,
    texts: DataFrame,
    n_words: int,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    """Return edges, verified by exact Jaccard similarity, that connect all similar pairs in each candidate group."""

    def build_comparator(items: Sequence[bytes]) -> Comparison:
        return minhash.compare_sets(_decompress_and_shingle(items, n_words))

    edges, unresolved = find_spanning_edges(
        members, texts, build_comparator, block_size, _MAX_UNMATCHED_BLOCKS
    )
    if unresolved.isEmpty():
        return edges
    prefix_edges = _prefix_filter_edges(
        texts.join(unresolved, "node", "left_semi"), n_words, minhash.threshold
    )
    return edges.union(
        find_spanning_edges(
            _group_by_component(unresolved, prefix_edges),
            texts,
            build_comparator,
            block_size,
        )[0]
    )


def _assign_clusters(
    shards: Shards, n_words: int, minhash: MinHash, block_size: int
) -> DataFrame:
    """Assign every row of the shards to a near-duplicate cluster."""
    sketches = materialize(
        shards.map(partial(_compute_sketches, minhash, n_words), _SKETCHES_SCHEMA)
    )
    eligible = sketches.filter("digest IS NOT NULL")
    canonical = (
        eligible.groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = lookup_join(
        eligible.select("row", "digest"), canonical, "digest"
    ).filter("row > node")
    duplicates = materialize(duplicates.select("row", "node"))
    nodes = eligible.join(duplicates, "row", "left_anti").withColumnRenamed(
        "row", "node"
    )

    with freeing_shuffles(nodes.sparkSession):
        members = _find_candidate_groups(nodes, minhash, block_size)
        text_requests = members.select(
            shiftright("node", _ROW_INDEX_BITS).alias("shard"), "node"
        )
        texts = materialize(shards.map_with(text_requests, _fetch_texts, _TEXTS_SCHEMA))
        components = connected_components(
            _verify_candidate_edges(members, texts, n_words, minhash, block_size)
        )

    rows = sketches.join(duplicates, "row", "left").selectExpr(
        "row", "doc_id", "n_shingles", "coalesce(node, row) AS node"
    )
    rows = lookup_join(rows, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    representative = F.min(struct("doc_id", "row")).alias("first")
    clusters = rows.groupBy("component").agg(
        representative, count("*").alias("component_size")
    )
    return lookup_join(rows, clusters, "component").select(
        shiftright("row", _ROW_INDEX_BITS).alias("shard"),
        "row",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("row") == col("first.row")).alias("kept"),
    )


def _restore_row_order(_: Shard, answers: pa.Table) -> Columns:
    ordered = answers.sort_by("row")
    return {name: ordered[name].combine_chunks() for name in ordered.column_names}


def _build_keep_mask(shard: Shard, answers: pa.Table) -> Columns:
    return {KEEP_COLUMN: _restore_row_order(shard, answers)["kept"]}


def cluster_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, block_size: int = 1024
) -> DataFrame:
    """Cluster documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the cluster), ``component_size``, and ``kept``,
    which is true for one row with that id. Words are split on ASCII whitespace, and only A to Z are lowercased. Every
    edge is verified on the full shingle sets; see ``MinHash`` for the false negative rate. ``block_size`` is the
    number of short documents that a task compares at a time, and does not limit recall.

    A text with fewer than ``n_words`` words is one shingle. Rows with no words, null text or a null ``doc_id`` match
    nothing and are kept. Rows that share a ``doc_id`` are separate documents, so repeated rows count as duplicates.
    Empty input returns no rows. Existing columns with the names above are overwritten.
    """
    shards = Shards(docs, _SHARD_BYTES)
    return shards.annotate(
        _assign_clusters(shards, n_words, MinHash(threshold), block_size),
        _restore_row_order,
        _CLUSTERS_SCHEMA,
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, block_size: int = 1024
) -> DataFrame:
    """Return the one row per cluster that ``cluster_near_duplicates`` marks as ``kept``, with only the input columns."""
    shards = Shards(docs, _SHARD_BYTES)
    keep_flags = _assign_clusters(
        shards, n_words, MinHash(threshold), block_size
    ).select("shard", "row", "kept")
    return shards.annotate(keep_flags, _build_keep_mask, pa.schema([]))
