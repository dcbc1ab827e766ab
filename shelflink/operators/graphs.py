"""Graph algorithms implemented as iterative joins.

None of them collects a node's full adjacency list, and each converges in a number of iterations logarithmic in
the length of the longest path. Every iteration is checkpointed to shared storage, replacing the previous
checkpoint, so losing an executor requires recomputing at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from shelflink.operators.joins import lookup_join, salted_join, shuffled_join
from shelflink.storage.scratch import IterationCheckpointer, materialize


def _find_min_neighbors(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges rewired by either step are flagged as ``moved``."""
    large_star = lookup_join(
        edges, _find_min_neighbors(edges, "low"), "low", "left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )
    is_min_neighbor = col("low") == col("lowest")
    small_star = lookup_join(
        large_star, _find_min_neighbors(large_star, "high"), "high"
    ).select(
        when(is_min_neighbor, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_min_neighbor).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def cluster_by_shared_keys(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find the connected components of nodes that share a key, directly or transitively.

    ``nodes`` has one row per ``node``, and ``memberships`` pairs a ``node`` with a ``key``. Returns every node
    with its ``cluster`` (the minimum node in its component) and the ``cluster_size``. Nodes that share a key
    are connected to the smallest of them rather than pairwise, and these stars are then merged as in Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014).
    """
    memberships = materialize(memberships)
    star_centers = memberships.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("highest")
    )
    star_edges = lookup_join(
        memberships, star_centers.filter("low < highest").drop("highest"), "key"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.write(
        star_edges.filter("node > low").select(col("node").alias("high"), "low")
    )
    while True:
        edges = checkpointer.write(_contract(edges))
        if edges.filter("moved").isEmpty():
            break
    labels = edges.select(col("high").alias("node"), "low")
    sizes = edges.groupBy(col("low").alias("cluster")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    labeled = nodes.join(labels, "node", "left").select(
        "node", coalesce("low", "node").alias("cluster")
    )
    return lookup_join(labeled, sizes, "cluster", "left").select(
        "node", "cluster", coalesce("cluster_size", lit(1)).alias("cluster_size")
    )


def find_chain_ends(pointers: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``target`` pointers, one per node, to the terminal ID that has no outgoing pointer.

    Returns ``node``, its terminal ``end`` and ``n_hops``; the last two are null if the chain enters a cycle.
    """
    checkpointer = IterationCheckpointer()
    state = checkpointer.write(
        pointers.select(
            "node", "target", lit(1).alias("n_hops"), lit(False).alias("done")
        )
    )
    n_unresolved = None
    while True:
        successors = state.select(
            col("node").alias("target"),
            struct("target", "n_hops", "done").alias("ahead"),
        )
        advanced = shuffled_join(
            state.filter("NOT done"), successors, "target", "left"
        ).select(
            "node",
            coalesce("ahead.target", "target").alias("target"),
            (col("n_hops") + coalesce("ahead.n_hops", lit(0))).alias("n_hops"),
            coalesce("ahead.done", lit(True)).alias("done"),
        )
        state = checkpointer.write(advanced.unionByName(state.filter("done")))
        # Each iteration resolves the remaining node nearest to a chain end, so no progress means only cycles are left.
        n_unresolved, prev_n_unresolved = state.filter("NOT done").count(), n_unresolved
        if n_unresolved in (0, prev_n_unresolved):
            return state.selectExpr(
                "node",
                "if(done, target, null) AS end",
                "if(done, n_hops, null) AS n_hops",
            )


def number_chain_nodes(pointers: DataFrame) -> DataFrame:
    """Number the nodes along ``node`` -> ``target`` pointers from each node flagged ``is_start``.

    Returns ``node`` and ``step_no`` for the reachable nodes; a cycle is traversed once. Uses pointer jumping:
    each iteration doubles the pointers' stride and the numbered prefix of each chain.
    """
    checkpointer = IterationCheckpointer()
    state = checkpointer.write(
        pointers.select("node", "target", when(col("is_start"), 0).alias("step_no"))
    )
    stride = 1
    while not state.filter(col("step_no") == stride - 1).isEmpty():
        numbered = state.filter(isnotnull("step_no") & isnotnull("target"))
        target_steps = numbered.groupBy(col("target").alias("node")).agg(
            (F.min("step_no") + stride).alias("arrival")
        )
        successors = state.select(
            col("node").alias("target"), col("target").alias("ahead")
        )
        advanced = lookup_join(state, successors, "target", "left").join(
            target_steps, "node", "left"
        )
        state = checkpointer.write(
            advanced.selectExpr(
                "node", "ahead AS target", "coalesce(step_no, arrival) AS step_no"
            )
        )
        stride *= 2
    return state.filter(isnotnull("step_no")).select("node", "step_no")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs of a ``node`` and each ``ancestor`` reachable from it, excluding self-pairs.

    Once all pairs up to a distance are known, only the frontier at exactly that distance is joined to the
    known pairs. This doubles the distance without generating a duplicate pair for every way to split its path.
    """
    direct_edges = (
        edges.filter("node <> ancestor").select("node", "ancestor").distinct()
    )
    checkpointer = IterationCheckpointer()
    pairs = checkpointer.write(direct_edges.withColumn("distance", lit(1)))
    depth = 1
    while not (frontier := pairs.filter(col("distance") == depth)).isEmpty():
        path_suffixes = pairs.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + depth).alias("distance"),
        )
        extended = salted_join(
            frontier.select("node", col("ancestor").alias("via")), path_suffixes, "via"
        )
        all_pairs = pairs.unionByName(extended.filter("node <> ancestor").drop("via"))
        pairs = checkpointer.write(
            all_pairs.groupBy("node", "ancestor").agg(
                F.min("distance").alias("distance")
            )
        )
        depth *= 2
    return pairs.drop("distance")
