"""Find a sparse set of edges with the same connected components as an all-pairs comparison within each group.

Each group is hash-partitioned into blocks, and its most central node, the *leader*, is replicated to every block.
Nodes that match the leader in any block are already connected, so a large cluster of similar nodes takes linear work.
Only the unmatched nodes (*strays*) are then compared with the other blocks. A *tile* is the set of nodes that a task
compares at one time.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelflink.llm.frames import Batches, Columns, map_batches
from shelflink.llm.minhash import Comparison
from shelflink.operators.joins import lookup_join, repartition_for_parallelism
from shelflink.storage.scratch import materialize

ComparisonFactory = Callable[[list[bytes]], Comparison]

_EDGES_SCHEMA = pa.schema(
    {"group": pa.int64(), "node": pa.int64(), "other": pa.int64()}
)


def _flood_fill(size: int, compare: Comparison) -> Iterator[tuple[int, int]]:
    """Pair each member with the first member of its connected component. Visited members are never tested again."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = compare(frontier.pop(), unvisited)
            matched, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += matched
            yield from ((member, root) for member in matched)


def _flood_fill_tiles(
    comparer: ComparisonFactory, batches: Batches
) -> Iterator[Columns]:
    def iter_edges() -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for _, members in groupby(rows, itemgetter(0)):
            _, groups, nodes, items = zip(*members)
            yield from (
                (groups[i], nodes[i], nodes[root])
                for i, root in _flood_fill(len(nodes), comparer(items))
            )

    for rows in batched(iter_edges(), 1 << 14):
        yield dict(zip(_EDGES_SCHEMA.names, np.array(rows).T))


def _link_tiles(
    seats: DataFrame, items: DataFrame, comparer: ComparisonFactory
) -> DataFrame:
    """Find spanning edges within each (``group``, ``block``, ``stray_block``) tile, starting from its leader."""
    tile = xxhash64("group", "block", "stray_block").alias("tile")
    tile_items = lookup_join(
        seats.select(tile, "group", "node", expr("node <> leader AS follows")),
        items,
        "node",
    )
    tiles = repartition_for_parallelism(tile_items, "tile").sortWithinPartitions(
        "tile", "follows", "node"
    )
    return map_batches(
        tiles.select("tile", "group", "node", "item"),
        partial(_flood_fill_tiles, comparer),
        _EDGES_SCHEMA,
    )


def _node_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _assign_unmatched_tiles(
    group_members: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Assign nodes to tiles that pair each block of a group with each block of its unmatched nodes."""
    unmatched_members = group_members.join(unmatched, ["group", "node"], "left_semi")
    own_block_rows = group_members.withColumn(
        "block", _node_block_id("n_blocks")
    ).withColumn("stray_block", explode(_all_block_ids("n_stray_blocks")))
    replicas = unmatched_members.withColumn(
        "block", explode(_all_block_ids("n_blocks"))
    ).withColumn("stray_block", _node_block_id("n_stray_blocks"))
    return own_block_rows.unionByName(
        replicas.filter(col("block") != _node_block_id("n_blocks"))
    )


def find_spanning_edges(
    members: DataFrame,
    items: DataFrame,
    comparer: ComparisonFactory,
    block_size: int,
    max_stray_blocks: float = math.inf,
) -> tuple[DataFrame, DataFrame]:
    """Return the spanning edges (``node``, ``other``) and the members of any unresolved groups.

    ``members`` has the columns ``group``, ``node``, ``size`` and ``centrality``; node sizes in a block sum to about
    ``block_size``. ``items`` maps each ``node`` to the binary ``item`` passed to the comparer.
    The cost of a group grows with its unmatched nodes times its size, so a group with more than ``max_stray_blocks``
    blocks of unmatched nodes is returned unresolved, with its ``leader``, for the caller to partition another way.
    """
    n_blocks = least(ceil(F.sum("size") / block_size), count("*"))
    leader = F.max(struct("centrality", "node"))["node"]
    groups = members.groupBy("group").agg(
        leader.alias("leader"), n_blocks.alias("n_blocks")
    )
    group_members = materialize(lookup_join(members, groups, "group"))

    block_ids = when(expr("node = leader"), _all_block_ids("n_blocks")).otherwise(
        array(_node_block_id("n_blocks"))
    )
    assignments = group_members.withColumn("block", explode(block_ids)).withColumn(
        "stray_block", lit(0)
    )
    edges = materialize(_link_tiles(assignments, items, comparer))

    multi_block_members = group_members.filter("n_blocks > 1 AND node <> leader")
    if multi_block_members.isEmpty():
        return edges.drop("group"), group_members.limit(0)
    leader_edges = edges.withColumnRenamed("other", "leader")
    unmatched = materialize(
        multi_block_members.join(leader_edges, ["group", "node", "leader"], "left_anti")
    )
    block_counts = unmatched.groupBy("group").agg(n_blocks.alias("n_stray_blocks"))
    within_limit = col("n_stray_blocks") <= max_stray_blocks
    assignments = _assign_unmatched_tiles(
        lookup_join(multi_block_members, block_counts.filter(within_limit), "group"),
        unmatched,
    )
    unresolved = lookup_join(
        group_members, block_counts.filter(~within_limit), "group", "left_semi"
    )
    return (
        edges.union(materialize(_link_tiles(assignments, items, comparer))).drop(
            "group"
        ),
        unresolved,
    )
