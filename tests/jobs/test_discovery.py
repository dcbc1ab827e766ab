import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shelflink.plans import discovery
from tests.support import by_hand
from tests.support.by_hand import (
    get_nested,
    first,
    first_claim_value,
    group_by_key,
    lc_id,
    lc_ids,
)
from tests.support.results import assert_rows_equal, rows


def count_authority_usage(data, tags=None):
    return Counter(
        authority_id
        for record in data.records
        for authority_id in set(lc_ids(record, tags))
    )


def test_concept_pages(spark, data):
    entries_by_authority = defaultdict(list)
    for record in data.records:
        title = first(by_hand.record_values(record, ["245"], "a"))
        for authority_id, fields in group_by_key(record["datafields"], lc_id).items():
            relation = (
                "about"
                if any((field["tag"] or "").startswith("6") for field in fields)
                else "by"
            )
            if authority_id and not record["suppressed"]:
                entries_by_authority[authority_id].append(
                    (relation, title is None, title, record["bib_id"])
                )
    expected = [
        (authority_id, bib_id, relation, title, position, len(entries))
        for authority_id, entries in entries_by_authority.items()
        for position, (relation, _, title, bib_id) in enumerate(sorted(entries), 1)
    ]
    assert_rows_equal(discovery.concept_pages(spark, data.folder), expected)


def test_knowledge_cards(spark, data):
    def parse_year(item, prop):
        match = re.match("[+-]?[0-9]+", first_claim_value(item, prop, "time") or "")
        return int(match[0]) if match and -(2**31) <= int(match[0]) < 2**31 else None

    expected = []
    for authority_id, n_records in count_authority_usage(data).items():
        if lookup_row := data.chosen.get(authority_id):
            item = data.items.get(lookup_row["wd"])
            article_url = first(
                url
                for source, url in by_hand.source_links(lookup_row, data.registry)
                if source["prop"] == "wp"
            )
            label_and_description = (
                get_nested(item, key, "en", "value")
                for key in ("labels", "descriptions")
            )
            expected.append(
                (
                    authority_id,
                    lookup_row["wd"],
                    *label_and_description,
                    parse_year(item, "P569"),
                    parse_year(item, "P570"),
                    article_url,
                    n_records,
                )
            )
    assert_rows_equal(discovery.knowledge_cards(spark, data.folder), expected)


def test_related_concepts(spark, data):
    usage_counts = count_authority_usage(data)
    cooccurrences = Counter(
        pair for record in data.records for pair in permutations(set(lc_ids(record)), 2)
    )
    ranked_pairs = sorted(
        (pair for pair in cooccurrences if cooccurrences[pair] >= 2),
        key=lambda pair: (-cooccurrences[pair], pair),
    )
    expected = [
        (
            a,
            rank,
            b,
            cooccurrences[a, b],
            cooccurrences[a, b]
            / (usage_counts[a] + usage_counts[b] - cooccurrences[a, b]),
        )
        for pairs in group_by_key(ranked_pairs, lambda pair: pair[0]).values()
        for rank, (a, b) in enumerate(pairs[:5], 1)
    ]
    assert_rows_equal(discovery.related_concepts(spark, data.folder), expected)


def test_nearby_places(spark, data):
    usage_counts = count_authority_usage(data, ["651"])
    unit_vectors = {}
    for authority_id in usage_counts.keys() & data.chosen.keys():
        item = data.items.get(data.chosen[authority_id]["wd"])
        lat, lon = (
            first_claim_value(item, "P625", axis, kind=(int, float))
            for axis in ("latitude", "longitude")
        )
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            lat, lon = math.radians(lat), math.radians(lon)
            unit_vectors[authority_id] = (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
    distances_km = {
        (a, b, usage_counts[b]): 2
        * 6371
        * math.asin(min(1, math.dist(unit_vectors[a], unit_vectors[b]) / 2))
        for a, b in permutations(unit_vectors, 2)
    }
    expected = {
        pair: distance for pair, distance in distances_km.items() if distance <= 25
    }

    result_rows = rows(discovery.nearby_places(spark, data.folder))
    assert len(result_rows) == len(expected)
    assert {
        (a, b, n_records): distance for a, b, distance, n_records in result_rows
    } == pytest.approx(expected, abs=1e-8)


def test_subject_rollup(spark, data):
    parents_by_subject = {
        row["lc_id"]: row["broader_ids"] or []
        for row in data.authorities
        if row["tag"] == "150"
    }

    def get_self_and_ancestors(subject):
        visited, stack = set(), [subject]
        while stack:
            if (
                current := stack.pop()
            ) in parents_by_subject and current not in visited:
                visited.add(current)
                stack += parents_by_subject[current]
        return visited

    subtree_sizes = Counter(
        ancestor
        for subject in parents_by_subject
        for ancestor in get_self_and_ancestors(subject)
    )
    rollup_counts = Counter(
        ancestor
        for record in data.records
        for ancestor in set().union(*map(get_self_and_ancestors, lc_ids(record)))
    )
    direct_counts = count_authority_usage(data)
    assert_rows_equal(
        discovery.subject_rollup(spark, data.folder),
        [
            (s, subtree_sizes[s] - 1, direct_counts[s], rollup_counts[s])
            for s in parents_by_subject
        ],
    )


def test_concept_rank(spark, data):
    neighbors = defaultdict(set)
    for record in data.records:
        for authority_id in [] if record["suppressed"] else lc_ids(record):
            neighbors[authority_id].add(record["bib_id"])
            neighbors[record["bib_id"]].add(authority_id)
    scores = {node: 1 / len(neighbors) for node in neighbors}
    for _ in range(10):
        contributions = {
            node: score / len(neighbors[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(neighbors)
            + 0.85 * sum(map(contributions.get, neighbors[node]))
            for node in neighbors
        }
    expected = {
        (node, len(neighbors[node])): score
        for node, score in scores.items()
        if isinstance(node, str)
    }

    result_rows = rows(discovery.concept_rank(spark, data.folder))
    assert len(result_rows) == len(expected)
    assert {row[:2]: row[2] for row in result_rows} == pytest.approx(expected, rel=1e-9)
