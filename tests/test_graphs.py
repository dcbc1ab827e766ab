from itertools import pairwise
from random import Random

import pytest

from shelflink.operators import graphs
from shelflink.operators.loops import find_strong_components
from tests.support import by_hand
from tests.support.results import assert_rows_equal


@pytest.fixture
def passes(monkeypatch):
    """Capture the checkpoints an algorithm writes, one per iteration."""
    checkpoints = []
    original_write = graphs.IterationCheckpointer.write

    def write_and_record(self, df):
        checkpoints.append(original_write(self, df))
        return checkpoints[-1]

    monkeypatch.setattr(graphs.IterationCheckpointer, "write", write_and_record)
    return checkpoints


def make_shuffled_ids(count):
    return Random(0).sample(range(count), count)


def test_clustering_handles_long_chain_star_and_isolated_nodes(spark, passes):
    keys = {node: {i, i + 1} for i, node in enumerate(make_shuffled_ids(1000))}
    keys |= {node: {-1} for node in range(2000, 3000)} | {5000: set(), 5001: {-2}}
    nodes_df = spark.createDataFrame([(node,) for node in keys], "node int")
    node_keys_df = spark.createDataFrame(
        [(node, key) for node in keys for key in keys[node]] * 2, "node int, key int"
    )
    expected = [
        (node, min(cluster), len(cluster))
        for node, cluster in by_hand.connected_components(keys).items()
    ]
    assert_rows_equal(graphs.cluster_by_shared_keys(nodes_df, node_keys_df), expected)
    assert len(passes) <= 16


def test_find_chain_ends_handles_long_chain_and_cycles(spark, passes):
    chain = make_shuffled_ids(300)
    cycle_edges = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001)]
    result_df = graphs.find_chain_ends(
        spark.createDataFrame([*pairwise(chain), *cycle_edges], "node int, target int")
    )
    resolved_rows = [(node, chain[-1], 299 - i) for i, node in enumerate(chain[:-1])]
    assert_rows_equal(
        result_df, resolved_rows + [(node, None, None) for node, _ in cycle_edges]
    )
    assert len(passes) <= 12


def test_number_chain_nodes_traverses_cycle_once_and_skips_unreachable_nodes(
    spark, passes
):
    chain = make_shuffled_ids(257)
    edges = [*pairwise(chain), (chain[-1], chain[100]), (1000, chain[5]), (2000, None)]
    rows = [(node, target, node in (chain[0], 2000)) for node, target in edges]
    result_df = graphs.number_chain_nodes(
        spark.createDataFrame(rows, "node int, target int, is_start boolean")
    )
    assert_rows_equal(
        result_df, [(node, i) for i, node in enumerate(chain)] + [(2000, 0)]
    )
    assert len(passes) <= 11


def test_transitive_closure_handles_deep_chain_diamond_and_cycles(spark, passes):
    diamond_edges = [(100, 101), (100, 102), (101, 103), (102, 103), (100, 101)]
    cycle_edges = [(200, 201), (201, 200), (202, 202)]
    df = spark.createDataFrame(
        [*pairwise(range(70)), *diamond_edges, *cycle_edges], "node int, ancestor int"
    )
    chain_closure = [
        (node, ancestor) for ancestor in range(70) for node in range(ancestor)
    ]
    assert_rows_equal(
        graphs.transitive_closure(df),
        [*chain_closure, *set(diamond_edges), (100, 103), *cycle_edges[:2]],
    )
    assert len(passes) <= 9


def compute_expected_components(edges):
    out_edges = by_hand.group_by_key(edges, lambda edge: edge[0])

    def find_reachable(start):
        visited, stack = {start}, [start]
        while stack:
            stack += (
                unvisited := {target for _, target in out_edges.get(stack.pop(), [])}
                - visited
            )
            visited |= unvisited
        return visited

    reachable = {node: find_reachable(node) for node in out_edges}
    components = {
        node: {other for other in targets if node in reachable.get(other, ())}
        for node, targets in reachable.items()
    }
    return [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def test_strong_components_of_long_cycle_with_branches_and_random_graph(spark, passes):
    cycle, random = make_shuffled_ids(300), Random(1)
    edges = [
        *pairwise([*cycle, cycle[0]]),
        *((node, 1000 + node) for node in cycle),
        *pairwise(range(1000, 1300)),
    ]
    edges += [(500, 500), (-1, -2), (-2, cycle[7]), (-2, cycle[7])]
    edges += [
        (2000 + random.randrange(400), 2000 + random.randrange(400)) for _ in range(520)
    ]
    assert_rows_equal(
        find_strong_components(spark.createDataFrame(edges, "node int, target int")),
        compute_expected_components(edges),
    )
    assert len(passes) <= 16


def test_component_exceeding_task_edge_limit_is_split_with_joins(spark):
    cycle_edges = [
        (10 * cycle + step, 10 * cycle + (step + 1) % 3)
        for cycle in range(4)
        for step in range(3)
    ]
    # Two cycles share a node; the others are connected in one direction only.
    edges = [*cycle_edges, (0, 10), (0, 20), (30, 0), (0, 5), (5, 0)]
    result_df = find_strong_components(
        spark.createDataFrame(edges, "node int, target int"), task_edges=4
    )
    assert_rows_equal(result_df, compute_expected_components(edges))
