"""Distributed connected components for graphs too large to fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import IterationCheckpointer


def _smallest_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("other").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor, if that is smaller than the node itself."""
    joined = lookup_join(edges, _smallest_neighbors(edges, "other"), "other", "left")
    return joined.selectExpr("node", "coalesce(smallest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to the smallest of them, keeping only the node's edge to that one."""
    joined = lookup_join(edges, _smallest_neighbors(edges, "node"), "node")
    return joined.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_larger", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(expr("max(is_larger) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``other``) with its ``component``, the smallest node id in it.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Each step is a min aggregation and a join, so adjacency lists are never collected.
    ``input_edges`` is read several times, so it should be cheap to compute.
    """
    checkpointer = IterationCheckpointer()
    edges = input_edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges = checkpointer.write(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.union(edges.select("other", "other").distinct()).toDF(
                "node", "component"
            )
