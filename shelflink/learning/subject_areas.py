"""Subject areas: clusters of subjects that co-occur in records, found by optimizing weighted modularity.

Two steps alternate while modularity improves. First every cluster merges with its highest-gain neighbor, as in
Bateni et al., "Affinity Clustering" (2017). Then individual subjects move to a better cluster, as in Blondel et al.,
"Fast unfolding of communities in large networks" (2008). Both steps work on the subject sets and need no pairwise
edge table: the weight between a node and a cluster is derived from the cluster's member count in each set.

``members`` has one row per set and ``node``; ``mass`` is the number of the set's subjects that the node represents.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelflink.operators.concepts import explode_authority_sets
from shelflink.operators.graphs import find_chain_ends
from shelflink.operators.joins import salted_join, shuffled_join
from shelflink.storage.scratch import materialize

# Convergence threshold: stop at the first level that improves modularity by less than this.
MIN_IMPROVEMENT = 0.01

# Updates are synchronous. If every subject could move at once, neighbors would just swap clusters.
_MOVING_PERCENT = 75


def _degree() -> Column:
    return expr("sum(n_records * mass * (width - 1)) AS degree")


def _candidate_clusters(labeled_members: DataFrame, can_move: Column) -> DataFrame:
    """Return one row per member and candidate cluster in its set (``option``), with the cluster's ``share`` of it."""
    shares = labeled_members.groupBy("set_id", "cluster", "volume").agg(
        F.sum("mass").alias("share")
    )
    set_clusters = materialize(
        shares.select("set_id", struct("cluster", "volume", "share").alias("option"))
    )
    is_current_cluster = col("cluster") == col("option.cluster")
    candidates = salted_join(
        labeled_members, set_clusters, "set_id", allow_broadcast=False
    )
    return candidates.filter(can_move | is_current_cluster).withColumn(
        "is_home", is_current_cluster.cast("int")
    )


def _select_best_clusters(
    members: DataFrame, nodes: DataFrame, total_degree: float, can_move: Column
) -> DataFrame:
    """Select the highest-gain ``cluster`` for each of the ``nodes`` (``node``, ``degree``, ``cluster``, ``volume``)."""
    # Modularity gains are computed as if the node had already been removed from its current cluster.
    weight = expr("sum(n_records * mass * (option.share - is_home * mass))")
    expected_weight = (
        expr("double(max(option.volume - is_home * degree)) * degree") / total_degree
    )
    return materialize(
        _candidate_clusters(shuffled_join(members, nodes, "node"), can_move)
        .groupBy("node", "degree", "option.cluster")
        .agg((weight - expected_weight).alias("gain"))
        .groupBy("node")
        .agg(F.max(struct("gain", "cluster"))["cluster"].alias("cluster"))
    )


def _merge_clusters(
    members: DataFrame, labels: DataFrame, total_degree: float
) -> DataFrame:
    """Merge each cluster with its best neighbor and return the updated ``labels`` (``node``, ``cluster``)."""
    labeled_members = shuffled_join(members, labels, "node")
    by_cluster = labeled_members.groupBy(
        "set_id", "n_records", "width", expr("cluster AS node")
    )
    coarse_members = materialize(by_cluster.agg(F.sum("mass").alias("mass")))
    singletons = (
        coarse_members.groupBy("node")
        .agg(_degree())
        .selectExpr("*", "node AS cluster", "degree AS volume")
    )
    best_neighbors = _select_best_clusters(
        coarse_members, singletons, total_degree, lit(True)
    ).toDF("node", "target")

    # Gains are symmetric, so every chain of best neighbors ends in a self-loop or in a pair of mutual best
    # neighbors. The smaller id of the pair labels the merged cluster.
    two_hop_paths = shuffled_join(
        best_neighbors, best_neighbors.toDF("target", "answer"), "target"
    )
    roots = find_chain_ends(
        two_hop_paths.filter("answer <> node OR target < node")
    ).selectExpr("node AS cluster", "end")
    merged_labels = shuffled_join(labels, roots, "cluster", "left")
    return materialize(
        merged_labels.select("node", coalesce("end", "cluster").alias("cluster"))
    )


def _move_subjects(
    members: DataFrame, nodes: DataFrame, total_degree: float, seed: int
) -> DataFrame:
    """Move a sample of ``nodes`` (``node``, ``degree``, ``cluster``) to their best clusters and return all labels."""
    volumes = nodes.groupBy("cluster").agg(F.sum("degree").alias("volume"))
    can_move = pmod(xxhash64(lit(seed), "node"), 100) < _MOVING_PERCENT
    return _select_best_clusters(
        members, shuffled_join(nodes, volumes, "cluster"), total_degree, can_move
    )


def _initial_cluster_labels(members: DataFrame) -> DataFrame:
    """Give subjects that occur in exactly the same sets the same initial label, so a wide set has few clusters."""
    signatures = members.groupBy("node").agg(
        bit_xor(xxhash64("set_id")).alias("signature")
    )
    representatives = signatures.groupBy("signature").agg(
        F.min("node").alias("cluster")
    )
    return materialize(
        shuffled_join(signatures, representatives, "signature").drop("signature")
    )


def quality(subject_sets: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the area count and modularity: the fraction of weight within areas minus that expected by chance."""
    labeled_members = shuffled_join(
        explode_authority_sets(subject_sets),
        areas.select("lc_id", "cluster_id"),
        "lc_id",
    )
    shares = labeled_members.groupBy("set_id", "n_records", "width", "cluster_id").agg(
        F.count("*").alias("share")
    )
    weights = shares.groupBy("cluster_id").agg(
        expr("sum(n_records * share * (share - 1)) AS inside"),
        expr("double(sum(n_records * share * (width - 1))) AS volume"),
    )
    return weights.agg(
        F.count("*").alias("n_areas"),
        expr(
            "try_divide(sum(inside) - try_divide(sum(volume * volume), sum(volume)), sum(volume)) AS modularity"
        ),
    )


def cluster_subjects(subject_sets: DataFrame) -> DataFrame:
    """Cluster the subjects in the output of ``build_authority_sets``.

    Returns ``n_records`` and ``cluster_id`` (the cluster's smallest member) for each ``lc_id``.
    """
    all_members = (
        explode_authority_sets(subject_sets)
        .withColumnRenamed("lc_id", "node")
        .withColumn("mass", lit(1))
    )
    subjects = materialize(
        all_members.groupBy("node").agg(
            F.sum("n_records").alias("n_records"), _degree()
        )
    )
    members = all_members.filter("width > 1")
    degrees = subjects.filter("degree > 0").select("node", "degree")
    total_degree = float(degrees.agg(F.sum("degree")).first()[0] or 1)

    labels = _initial_cluster_labels(members)
    modularity = -1.0
    for level in count():
        merged_labels = _merge_clusters(members, labels, total_degree)
        new_labels = _move_subjects(
            members,
            shuffled_join(degrees, merged_labels, "node"),
            total_degree,
            seed=level,
        )
        new_modularity = (
            quality(subject_sets, new_labels.toDF("lc_id", "cluster_id"))
            .first()
            .modularity
            or 0.0
        )
        if new_modularity > modularity:
            labels = new_labels
        if new_modularity < modularity + MIN_IMPROVEMENT:
            break
        modularity = new_modularity

    cluster_ids = labels.groupBy("cluster").agg(F.min("node").alias("name"))
    return shuffled_join(
        subjects, shuffled_join(labels, cluster_ids, "cluster"), "node", "left"
    ).selectExpr("node AS lc_id", "n_records", "coalesce(name, node) AS cluster_id")
