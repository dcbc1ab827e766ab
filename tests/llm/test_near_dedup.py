import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflink.llm import spanning
from shelflink.llm.arrays import mix64
from shelflink.llm.components import connected_components
from shelflink.llm.minhash import MinHash
from shelflink.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    lower,
    rows_of,
    with_conflicting_columns,
    split_words,
)


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def build_shingles(text, n_words):
    words = split_words(lower(text))
    return {
        tuple(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))
    } - {()}


def expected_clusters(rows, n_words, threshold):
    shingles = [build_shingles(text, n_words) for _, text in rows]
    pairs = combinations(
        [i for i, (doc_id, _) in enumerate(rows) if shingles[i] and doc_id is not None],
        2,
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    for i, group in components(range(len(rows)), edges).items():
        yield rows[i][0], len(shingles[i]), min(
            rows[member][0] for member in group
        ), len(group)


def corpus():
    generator = TextGenerator(8)
    original = generator.words(150)
    passage = generator.words(60)
    texts = [
        generator.edited(original, generator.random.randint(0, 6)) for _ in range(90)
    ]
    texts += [f"{passage} {generator.words(30)}" for _ in range(40)] + [
        generator.words(80)
    ] * 30
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 1))
    tokens = [f"w{i}" for i in range(30)]
    texts += [
        " ".join(tokens[:19]),
        " ".join(tokens[:22]),
        "Two Words",
        "two\nwords",
        "words two",
        "É a",
        "é a",
    ]
    return [
        *zip(generator.random.sample(range(900), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, original),
    ]


@pytest.mark.parametrize(
    "n_words, threshold, block_size", [(3, "0.85", 1024), (5, "0.8", 4)]
)
def test_clusters_match_all_pairs_comparison(spark, n_words, threshold, block_size):
    rows = corpus()
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        ["kept", "Component_ID", "node", "row"],
    )
    clusters = cluster_near_duplicates(
        docs, n_words, float(threshold), block_size
    ).cache()
    expected = Counter(expected_clusters(rows, n_words, Fraction(threshold)))
    assert (
        rows_of(clusters, "doc_id", "n_shingles", "component_id", "component_size")
        == expected
    )
    assert clusters.filter("kept").count() == sum(
        Fraction(count, row[3]) for row, count in expected.items()
    )
    assert clusters.filter("kept AND doc_id <> component_id").isEmpty()
    assert_extra_columns_preserved(clusters)


def test_keeps_one_row_per_cluster_for_long_and_duplicate_rows(spark):
    generator = TextGenerator(9)
    long_text = generator.words(400_000)
    rows = [
        (2, long_text),
        (1, generator.edited(long_text, 50)),
        (3, "a b"),
        (3, "a b"),
        (4, None),
        (5, None),
    ]
    deduped = drop_near_duplicates(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert rows_of(deduped, "doc_id") == Counter([(1,), (3,), (4,), (5,)])


def test_empty_table(spark):
    assert (
        cluster_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )


def test_minhash_agreement_has_binomial_mean_and_variance():
    shingles = mix64(np.arange(2000 * 100)).reshape(2000, 100)
    minhash = MinHash(0.85)
    agreement = (
        minhash.minima([*shingles[:, :92]]) == minhash.minima([*shingles[:, 7:]])
    ).sum(axis=1)
    assert agreement.mean() == pytest.approx(256 * 0.85, rel=0.005)
    assert agreement.var() == pytest.approx(256 * 0.85 * 0.15, rel=0.15)
    assert agreement.min() >= minhash.min_agreement


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=9),
    st.integers(0, 40),
    st.sampled_from(["0.5", "0.8", "0.85", "1"]),
)
def test_jaccard_comparison_is_exact_regardless_of_common_shingles(
    base_sets, n_common, threshold
):
    shingle_sets = [
        base | set(range(100, 100 + n_common * (i % 4 < 3)))
        for i, base in enumerate(base_sets)
    ]
    compare = MinHash(float(threshold)).compare_sets(
        [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    )
    for i, left in enumerate(shingle_sets):
        expected = [
            len(left & right) >= Fraction(threshold) * len(left | right)
            for right in shingle_sets
        ]
        assert compare(i, np.arange(len(shingle_sets))).tolist() == expected


def test_connected_components_on_long_path_star_and_cycles(spark):
    path = random.Random(0).sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7000, 7001),
        (7001, 7000),
    ]
    groups = components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        spark.createDataFrame([*edges, (9000, 9000)], "node long, other long")
    )
    assert rows_of(result) == Counter(
        (node, min(group)) for node, group in groups.items()
    )


def test_large_group_of_similar_nodes_emits_only_spanning_tree_edges(spark):
    members = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "1 AS size", "id AS centrality"
    )
    signatures = members.selectExpr("node", "binary(repeat('x', 256)) AS item")
    edges, unresolved = spanning.find_spanning_edges(
        members, signatures, MinHash(0.8).compare_signatures, 50, max_stray_blocks=0
    )
    assert edges.count() == 4999 and unresolved.isEmpty()


def test_finds_duplicates_in_templated_documents_without_all_pairs_comparison(
    spark, monkeypatch
):
    generator = TextGenerator(15)
    original_link_tiles = spanning._link_tiles
    assignment_counts = []
    template = generator.words(120)
    texts = [
        f"{template} {generator.words(generator.random.choice([16, 40]))}"
        for _ in range(1500)
    ]
    rows = list(enumerate(texts + [f"{text} again" for text in texts[:30]]))

    def spy_link_tiles(tile_assignments, *args):
        assignment_counts.append(tile_assignments.count())
        return original_link_tiles(tile_assignments, *args)

    monkeypatch.setattr(spanning, "_link_tiles", spy_link_tiles)
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA), 3, 0.85, block_size=8
    )

    assert rows_of(clusters, "doc_id", "component_id") == Counter(
        (doc_id, doc_id % 1500) for doc_id, _ in rows
    )
    n_bands = 256 // MinHash(0.85).band_width
    assert sum(assignment_counts) < n_bands * len(rows)
