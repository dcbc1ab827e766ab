"""Find the strongly connected components (SCCs) of a directed graph: maximal sets of mutually reachable nodes.

Follows Hong et al., "On Fast Parallel Detection of Strongly Connected Components in Small-World Graphs" (2013).
Trimming drops edges that cannot be on a cycle, and the rest is partitioned into weakly connected components (WCCs).
A WCC within the size limit is solved in a single task. A larger one is split using joins, and its parts reprocessed.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, xxhash64

from shelflink.operators.graphs import cluster_by_shared_keys
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import IterationCheckpointer, materialize


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("node", "target")).alias("node")).distinct()


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, repeating while each iteration removes at least 25% of edges."""
    checkpointer = IterationCheckpointer()
    n_edges = edges.count()
    while True:
        with_predecessor = lookup_join(
            edges, edges.selectExpr("target AS node").distinct(), "node", "left_semi"
        )
        edges = checkpointer.write(
            lookup_join(
                with_predecessor,
                edges.selectExpr("node AS target").distinct(),
                "target",
                "left_semi",
            )
        )
        n_edges, n_before = edges.count(), n_edges
        if not 0 < n_edges <= 0.75 * n_before:
            return edges


def _with_weak_components(edges: DataFrame) -> DataFrame:
    """Add each edge's weakly connected component as ``island``, and that component's edge count as ``count``."""
    endpoints = edges.select(
        explode(array("node", "target")).alias("node"), col("target").alias("key")
    )
    components = cluster_by_shared_keys(_distinct_nodes(edges), endpoints).selectExpr(
        "node", "cluster AS island"
    )
    labeled_edges = lookup_join(edges, components, "node")
    return materialize(
        lookup_join(labeled_edges, labeled_edges.groupBy("island").count(), "island")
    )


def _dfs_postorder(adjacency: dict, roots: Iterable[Hashable]) -> Iterator[tuple]:
    """Yield each node reachable from ``roots`` in depth-first postorder, with the first root that reaches it."""
    visited = set()
    for root in (root for root in roots if root not in visited):
        visited.add(root)
        stack = [(root, iter(adjacency.get(root, ())))]
        while stack:
            node = next((node for node in stack[-1][1] if node not in visited), None)
            if node is None:
                yield stack.pop()[0], root
            else:
                visited.add(node)
                stack.append((node, iter(adjacency.get(node, ()))))


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Label each node with a representative (``leader``) of its SCC, using the two-pass Kosaraju-Sharir algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for node, target in zip(edges["node"].to_pylist(), edges["target"].to_pylist()):
        successors[node].append(target)
        predecessors[target].append(node)
    postorder = [node for node, _ in _dfs_postorder(successors, successors)]
    columns = zip(*_dfs_postorder(predecessors, reversed(postorder)))
    return pa.table(
        [pa.array(column, edges["node"].type) for column in columns], ["node", "leader"]
    )


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Find each ``node``'s ``lowest`` reachable node by hash, using label propagation with pointer jumping."""
    checkpointer = IterationCheckpointer()
    initial_label = struct(xxhash64("node").alias("lot"), "node")
    state = checkpointer.write(
        _distinct_nodes(edges).withColumn("lowest", initial_label)
    )
    while True:
        with_shortcuts = edges.unionByName(
            state.selectExpr("node", "lowest.node AS target")
        )
        candidates = lookup_join(
            with_shortcuts, state.selectExpr("node AS target", "lowest"), "target"
        )
        min_labels = candidates.groupBy("node").agg(F.min("lowest").alias("best"))
        state = checkpointer.write(
            state.join(min_labels, "node").selectExpr(
                "node", "best AS lowest", "best < lowest AS fell"
            )
        )
        if state.filter("fell").isEmpty():
            return state.selectExpr("node", "lowest.node AS lowest")


def _split_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved in this step, and the edges that may still belong to other SCCs.

    All nodes of an SCC share the same lowest forward-reachable node and the same lowest backward-reachable node. If
    the two are equal, that node is a member of the SCC.
    """
    forward = _find_min_reachable(edges).toDF("node", "leader")
    backward = _find_min_reachable(
        edges.selectExpr("target AS node", "node AS target")
    ).toDF("node", "behind")
    labels = materialize(forward.join(backward, "node"))
    unresolved = labels.filter("leader <> behind")
    join_inputs = lookup_join(edges, unresolved, "node"), unresolved.withColumnRenamed(
        "node", "target"
    )
    remaining = lookup_join(*join_inputs, ["target", "leader", "behind"]).select(
        "node", "target"
    )
    return labels.filter("leader = behind").drop("behind"), materialize(remaining)


def find_strong_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Return each ``node`` that is on a cycle with other nodes, given ``node`` -> ``target`` edges.

    ``component`` is the smallest node in its SCC, and ``n_members`` is the SCC's size. ``task_edges`` limits the
    edges held by one task and does not affect the result. Splitting a larger WCC may take as many iterations as
    the length of its longest path.
    """
    edges = materialize(
        edges.select("node", "target").filter("node <> target").distinct()
    )
    results = []
    leader_schema = edges.selectExpr("node", "node AS leader").schema
    while True:
        labeled_edges = _with_weak_components(_trim_edges(edges))
        fits_task = col("count") <= task_edges
        results.append(
            labeled_edges.filter(fits_task)
            .groupBy("island")
            .applyInArrow(_run_kosaraju, leader_schema)
        )
        oversized = labeled_edges.filter(~fits_task).select("node", "target")
        if oversized.isEmpty():
            break
        resolved, edges = _split_components(oversized)
        results.append(resolved)
    members = materialize(reduce(DataFrame.unionByName, results))
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("n_members")
    )
    return lookup_join(members, components.filter("n_members > 1"), "leader").drop(
        "leader"
    )
