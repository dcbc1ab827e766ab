from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pyarrow.parquet as pq
import pytest

from shelflink.learning import subject_areas
from shelflink.plans import suggestions
from tests.support import by_hand, made_up
from tests.support.by_hand import group_by_key, lc_id, lc_ids
from tests.support.made_up import make_claim, field, make_linked_field, record
from tests.support.results import (
    assert_rows_equal,
    read_published,
    recorded_plans,
    rows,
)


def read_quality_report(spark, out_dir):
    return pq.read_table(read_published(spark, out_dir) / "quality").to_pylist()[0]


def authority(authority_id, heading, dates=None, tag="100"):
    return dict(
        lc_id=authority_id,
        tag=tag,
        heading=heading,
        dates=dates,
        uri=made_up.build_authority_uri(authority_id),
    )


@pytest.mark.sample_tables
def test_suggest_subjects(spark, data, tmp_path):
    subjects = {row["bib_id"]: set(lc_ids(row, ["650"])) for row in data.records}
    training = {
        bib_id for bib_id, subject_ids in subjects.items() if subject_ids and bib_id % 5
    }
    subject_counts = Counter(
        subject for bib_id in training for subject in subjects[bib_id]
    )

    predictions = group_by_key(
        sorted(rows(suggestions.suggest_subjects(spark, data.folder, str(tmp_path)))),
        lambda row: row[0],
    )

    assert predictions.keys() == subjects.keys() - training
    for ranked_rows in predictions.values():
        _, ranks, suggested, scores = zip(*ranked_rows)
        assert ranks == (1, 2, 3) and len(subject_counts.keys() & suggested) == 3
        assert list(scores) == sorted(scores, reverse=True)
    held_out = [bib_id for bib_id in predictions if subjects[bib_id]]
    if len(held_out) >= 200:
        top_subjects = {subject for subject, _ in subject_counts.most_common(3)}
        hit_rate = sum(
            any(row[2] in subjects[bib_id] for row in predictions[bib_id])
            for bib_id in held_out
        ) / len(held_out)
        assert (
            hit_rate
            >= sum(bool(top_subjects & subjects[bib_id]) for bib_id in held_out)
            / len(held_out)
            + 0.5
        )
        assert read_quality_report(spark, tmp_path)["hit_rate"] == pytest.approx(
            hit_rate
        )


def test_suggestions_use_title_and_ignore_held_out_subjects(spark, tmp_path):
    train_records = [
        *(
            record(bib_id, field("245", "aOak trees"), make_linked_field("650", "sh1"))
            for bib_id in (1, 2, 3)
        ),
        *(
            record(
                bib_id, field("245", "aSailing ships"), make_linked_field("650", "sh2")
            )
            for bib_id in (6, 7)
        ),
    ]
    test_records = [
        record(
            10,
            field("245", "aTall SHIPS"),
            make_linked_field("650", "sh9", "aOak trees"),
        ),
        record(11),
    ]
    result = suggestions.suggest_subjects(
        spark, made_up.write_tables(tmp_path, bib_records=train_records + test_records)
    )
    assert_rows_equal(
        result.drop("score"),
        [(10, 1, "sh2"), (10, 2, "sh1"), (11, 1, "sh1"), (11, 2, "sh2")],
    )


def test_feature_shared_by_many_subjects_still_yields_suggestions(spark, tmp_path):
    train_records = [
        record(
            5 * i + 1, field("245", "aEssays"), make_linked_field("650", f"sh{100 + i}")
        )
        for i in range(80)
    ]
    top_subject_records = [
        record(5 * i + 2, make_linked_field("650", "sh1")) for i in range(9)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        bib_records=[
            *train_records,
            *top_subject_records,
            record(0, field("245", "aEssays")),
        ],
    )
    assert_rows_equal(
        suggestions.suggest_subjects(spark, data_dir).select("lc_id"),
        [("sh100",), ("sh101",), ("sh102",)],
    )


@pytest.mark.sample_tables
def test_disambiguate_names(spark, data, tmp_path):
    ambiguous_headings = {}
    for row, position, heading in data.headings:
        candidates = {
            candidate["lc_id"]
            for candidate in data.namesakes.get(by_hand.heading_key(heading), [])
        }
        if len(candidates) > 1:
            ambiguous_headings[row["bib_id"], position] = candidates, lc_id(heading)

    result = rows(suggestions.disambiguate_names(spark, data.folder, str(tmp_path)))

    assert sorted(row[:2] for row in result) == sorted(ambiguous_headings)
    outcomes = []
    for bib_id, position, n_candidates, predicted_id, score in result:
        candidates, true_id = ambiguous_headings[bib_id, position]
        assert (
            n_candidates == len(candidates)
            and predicted_id in candidates
            and 0 <= score <= 1
        )
        if bib_id % 5 == 0 and true_id in candidates:
            outcomes.append((predicted_id == true_id, min(candidates) == true_id))
    if len(outcomes) >= 50:
        accuracy, baseline = (
            sum(is_correct) / len(outcomes) for is_correct in zip(*outcomes)
        )
        assert accuracy >= baseline + 0.25
        assert read_quality_report(spark, tmp_path)["accuracy"] == pytest.approx(
            accuracy
        )


def test_disambiguation_uses_dates_and_context_and_ignores_existing_link(
    spark, tmp_path
):
    authorities = [
        authority("n1", "Ash, Ann", "1800-1850"),
        authority("n2", "Ash, Ann", "1901-"),
        authority("n3", "Ash, Ann", "1950-"),
    ]

    def make_book(bib_id, authority_id, title, *dates):
        return record(
            bib_id,
            make_linked_field("100", authority_id, "aAsh, Ann,", *dates),
            field("245", f"a{title}"),
        )

    train_records = [
        *(make_book(bib_id, "n1", "Oak trees") for bib_id in (1, 2, 3)),
        *(make_book(bib_id, "n2", "Sailing ships") for bib_id in (6, 7, 8)),
        *(
            make_book(4, "n1", "Letters", "d1800-1850."),
            make_book(9, "n2", "Poems", "d1901-"),
        ),
    ]
    mislabeled = [
        make_book(10, "n1", "Tall ships"),
        make_book(15, "n2", "Old trees"),
        make_book(20, "n1", "Essays", "d1950-"),
    ]
    data_dir = made_up.write_tables(
        tmp_path, bib_records=train_records + mislabeled, authority_headings=authorities
    )
    result = suggestions.disambiguate_names(spark, data_dir).filter("bib_id >= 10")
    assert_rows_equal(
        result.select("bib_id", "lc_id"), [(10, "n2"), (15, "n1"), (20, "n3")]
    )


def test_feature_shared_by_25_candidates_still_contributes_to_score(spark, tmp_path):
    authorities = [authority(f"n{number}", "Ash, Ann") for number in range(10, 36)]
    authors = [*range(11, 36)] * 6 + [30]
    books = [
        record(
            bib_id,
            make_linked_field("100", f"n{number}", "aAsh, Ann"),
            field("245", f"aEssays {title}"),
        )
        for bib_id, number, title in [
            *((5 * i + 1, n, "x" * n) for i, n in enumerate(authors)),
            (0, 10, ""),
        ]
    ]
    data_dir = made_up.write_tables(
        tmp_path, bib_records=books, authority_headings=authorities
    )
    assert_rows_equal(
        suggestions.disambiguate_names(spark, data_dir)
        .filter("bib_id = 0")
        .select("lc_id"),
        [("n30",)],
    )


@pytest.mark.sample_tables
def test_propose_entity_matches(spark, data, tmp_path):
    authority_ids = {row["lc_id"] for row in data.authorities}
    items_by_lc_id = group_by_key(
        data.items, lambda qid: by_hand.first_claim_value(data.items[qid], "P244")
    )
    held_out = {
        key: items
        for key, items in items_by_lc_id.items()
        if key in authority_ids and key[-1] in "05"
    }
    training = {
        key: items
        for key, items in items_by_lc_id.items()
        if key in authority_ids and key not in held_out
    }
    unmatched_qids = data.items.keys() - {
        qid for items in training.values() for qid in items
    }

    result = rows(suggestions.propose_entity_matches(spark, data.folder, str(tmp_path)))

    assert sorted(row[0] for row in result) == sorted(authority_ids - training.keys())
    assert all(
        score is None if qid is None else qid in unmatched_qids and 0 <= score <= 1
        for _, qid, score in result
    )
    if len(held_out) >= 100:
        outcomes = Counter(
            qid in held_out[authority_id]
            for authority_id, qid, _ in result
            if qid and authority_id in held_out
        )
        correct_rate = outcomes[True] / len(held_out)
        error_rate = outcomes[False] / len(held_out)
        assert correct_rate >= 0.8 and error_rate <= 0.06
        quality = read_quality_report(spark, tmp_path)
        assert (quality["right_share"], quality["wrong_share"]) == pytest.approx(
            (correct_rate, error_rate)
        )


def test_entity_matching_uses_name_and_years_and_ignores_held_out_ids(spark, tmp_path):
    def make_person(qid, label, birth_year, authority_id=None):
        claims = {
            "P569": [make_claim({"time": f"+{birth_year}-00-00"})],
            "P244": [make_claim(authority_id)],
        }
        return {"id": qid, "labels": {"en": {"value": label}}, "claims": claims}

    authorities = [
        authority("n10", "Ash, Ann", "1901-"),
        authority("n20", "Oak, Zoë", "1950-"),
        authority("n30", "Yew, Bo"),
    ]
    items = [
        *(
            make_person("Q1", "Ann Ash", 1800, authority_id="n10"),
            make_person("Q2", "Ann B. Ash", 1901),
            make_person("Q3", "Zoë Oka", 1950),
        ),
        *(
            make_person("Q4", "Bo Yew", 1700),
            make_person("Q5", "Bo Yew", 1750, authority_id="n30"),
        ),
    ]
    data_dir = made_up.write_tables(
        tmp_path, authority_headings=authorities, entity_dump=made_up.dump(items)
    )
    assert_rows_equal(
        suggestions.propose_entity_matches(spark, data_dir).drop("score"),
        [("n10", "Q2"), ("n20", "Q3"), ("n30", None)],
    )


def test_best_of_three_candidates_is_proposed_regardless_of_id_order(spark, tmp_path):
    authorities, items, expected = [], [], []
    for surname, id_suffixes in zip(
        ["Ash", "Elm", "Fir", "Oak", "Yew", "Box"], permutations(range(3))
    ):
        authorities.append(
            authority(f"n{len(authorities)}1", f"{surname}, Ann", "1900-1980")
        )
        for id_suffix, years in zip(
            id_suffixes, [(1900, 1950), (1850, 1980), (1900, 1980)]
        ):
            claims = {
                prop: [make_claim({"time": f"+{year}-00-00"})]
                for prop, year in zip(("P569", "P570"), years)
            }
            label = {"en": {"value": f"Ann {surname}"}}
            items.append(
                {
                    "id": f"Q{len(authorities)}{id_suffix}",
                    "labels": label,
                    "claims": claims,
                }
            )
        expected.append((authorities[-1]["lc_id"], items[-1]["id"]))
    data_dir = made_up.write_tables(
        tmp_path, authority_headings=authorities, entity_dump=made_up.dump(items)
    )
    assert_rows_equal(
        suggestions.propose_entity_matches(spark, data_dir).drop("score"), expected
    )


@pytest.mark.sample_tables
def test_cluster_concepts(spark, data, tmp_path):
    subject_sets = [set(lc_ids(row, ["650"])) for row in data.records]
    result = rows(suggestions.cluster_concepts(spark, data.folder, str(tmp_path)))

    assert sorted(row[:2] for row in result) == sorted(
        Counter(subject for subjects in subject_sets for subject in subjects).items()
    )
    cluster_ids = {row[0]: row[2] for row in result}
    members = group_by_key(cluster_ids, cluster_ids.get)
    assert all(cluster_id == min(subjects) for cluster_id, subjects in members.items())
    edges = [pair for subjects in subject_sets for pair in permutations(subjects, 2)]
    assert all(
        members[subject] == [subject]
        for subject in cluster_ids.keys() - {a for a, _ in edges}
    )
    if len(cluster_ids) >= 200:
        intra_cluster_share = sum(
            cluster_ids[a] == cluster_ids[b] for a, b in edges
        ) / len(edges)
        expected_share = sum(
            (volume / len(edges)) ** 2
            for volume in Counter(cluster_ids[a] for a, _ in edges).values()
        )
        assert intra_cluster_share - expected_share >= 0.33
        assert read_quality_report(spark, tmp_path)["modularity"] == pytest.approx(
            intra_cluster_share - expected_share
        )


def test_clustering_recovers_synthetic_subject_areas(spark, tmp_path):
    rng = Random(0)
    areas = [[f"sh{area}{i}" for i in range(8)] for area in range(4)]
    subject_sets = [rng.sample(area, 3) for area in areas for _ in range(40)] + [
        [area[0] for area in areas],
        ["sh99"],
    ]
    records = [
        record(i, *(make_linked_field("650", subject) for subject in subjects))
        for i, subjects in enumerate(subject_sets)
    ]
    result = suggestions.cluster_concepts(
        spark, made_up.write_tables(tmp_path, bib_records=records)
    )
    assert_rows_equal(
        result.drop("n_records"),
        [(subject, area[0]) for area in [*areas, ["sh99"]] for subject in area],
    )


def test_clustering_does_not_broadcast_small_tables(spark, tmp_path):
    records = [
        record(
            i,
            make_linked_field("650", f"sh{i}"),
            make_linked_field("650", f"sh{i // 2}0"),
        )
        for i in range(4)
    ]
    with recorded_plans(spark) as plans:
        suggestions.cluster_concepts(
            spark, made_up.write_tables(tmp_path, bib_records=records)
        )
    assert any("SortMergeJoin" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def run_one_merge(spark, subject_sets):
    """Return the clusters after one merge round from singletons, given (subjects, record count) pairs."""
    member_rows = [
        (i, n_records, len(nodes), node, 1)
        for i, (nodes, n_records) in enumerate(subject_sets)
        for node in nodes
    ]
    members = spark.createDataFrame(
        member_rows, "set_id long, n_records long, width int, node int, mass int"
    )
    labels = members.selectExpr("node", "node AS cluster").distinct()
    merged = rows(subject_areas._merge_clusters(members, labels, total_degree=1e9))
    return sorted(
        sorted(node for node, _ in cluster)
        for cluster in group_by_key(merged, lambda row: row[1]).values()
    )


def test_merge_collapses_long_best_neighbor_chain_into_one_cluster(spark):
    assert run_one_merge(
        spark, [(pair, 1 + pair[0]) for pair in pairwise(range(12))]
    ) == [list(range(12))]


def test_merge_considers_all_clusters_of_record_with_many_subjects(spark):
    # Each of the record's 40 subjects has a slightly weaker external edge, which wins if the record is ignored.
    internal_edges = [((i, i + 20), 2) for i in range(20)]
    external_edges = [((i, 100 + i), 3) for i in range(40)]
    expected = [[i, i + 20, i + 100, i + 120] for i in range(20)]
    assert (
        run_one_merge(spark, [(range(40), 2), *internal_edges, *external_edges])
        == expected
    )
