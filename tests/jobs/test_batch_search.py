"""Batch search tests on synthetic titles and queries. ``test_sql`` also compares the job with its SQL equivalent."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from shelflink.operators import batch_search
from shelflink.operators.batch_search import search_all
from shelflink.plans import discovery
from tests.support import made_up
from tests.support.results import assert_rows_equal

POSTINGS_SCHEMA = (
    "term string, bib_id bigint, n_own bigint, n_linked bigint, n_records bigint"
)
SEARCHES_SCHEMA = "search_id bigint, text string"


def build_postings(titles):
    doc_freq = Counter(term for term_counts in titles.values() for term in term_counts)
    return [
        (term, bib_id, *counts, doc_freq[term])
        for bib_id, term_counts in titles.items()
        for term, counts in term_counts.items()
    ]


def expected_search_results(titles, searches, k):
    term_scores = {
        (term, bib_id): round(
            1e6 * math.log1p(2 * n_own + n_linked) / math.log1p(n_records)
        )
        for term, bib_id, n_own, n_linked, n_records in build_postings(titles)
    }
    for search_id, text in searches:
        terms = set((text or "").lower().split())
        matching_ids = [
            bib_id
            for bib_id, term_counts in titles.items()
            if terms and terms <= term_counts.keys()
        ]
        hits = sorted(
            (-sum(term_scores[term, bib_id] for term in terms), bib_id)
            for bib_id in matching_ids
        )
        for rank_no, (negated_score, bib_id) in enumerate(hits[:k], 1):
            yield search_id, rank_no, bib_id, -negated_score / 1e6, len(hits)
        if not hits:
            yield search_id, None, None, None, 0


def test_results_match_brute_force_search(like_a_cluster):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]
    titles = {
        bib_id: {
            term: (rng.randint(0, 2), 1)
            for term in ["the", *rng.sample(vocabulary, rng.randint(0, 12))]
        }
        for bib_id in range(300)
    }
    # Use enough terms to set every signature bit, so only the exact check can reject false positives.
    saturating_terms = [f"x{i}" for i in range(5000)]
    titles[300] = dict.fromkeys(saturating_terms, (1, 0))
    searches = [
        (i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 4))) if i % 3 else "The")
        for i in range(150)
    ]
    searches += [
        (200, None),
        (201, ""),
        (202, "w1 unknown"),
        (203, " ".join(saturating_terms)),
        (204, "x1 w1"),
        (None, "w2 W2"),
    ]
    searches += searches[:2]

    index_df = like_a_cluster.createDataFrame(build_postings(titles), POSTINGS_SCHEMA)
    result_df = search_all(
        index_df,
        like_a_cluster.createDataFrame(searches, SEARCHES_SCHEMA),
        k=3,
        titles_per_block=16,
    )
    assert_rows_equal(result_df, expected_search_results(titles, searches, 3))


def test_counts_matches_without_materializing_them(spark, monkeypatch):
    vocabulary = "abcdefghij"
    materialized_dfs = []
    original_materialize = batch_search.materialize
    titles = {
        bib_id: dict.fromkeys(vocabulary, (bib_id % 7, 1)) for bib_id in range(1000)
    }
    searches = list(enumerate(map(" ".join, combinations(vocabulary, 3))))

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(batch_search, "materialize", materialize_spy)
    result_df = search_all(
        spark.createDataFrame(build_postings(titles), POSTINGS_SCHEMA),
        spark.createDataFrame(searches, SEARCHES_SCHEMA),
    )
    assert_rows_equal(result_df, expected_search_results(titles, searches, 10))
    assert max(df.count() for df in materialized_dfs) == 10 * len(searches)


def test_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="at least one"):
        search_all(
            spark.createDataFrame([], POSTINGS_SCHEMA),
            spark.createDataFrame([], SEARCHES_SCHEMA),
            k=0,
        )


def test_logged_searches_use_stored_index_without_source_tables(spark, tmp_path):
    tables = {
        "bib_records": [
            made_up.record(1, made_up.field("245", "aZOË's oak")),
            made_up.record(
                2,
                made_up.field("245", "aElms"),
                made_up.make_linked_field("700", "n1", "aAsh, Ann"),
            ),
        ],
        "holdings": [
            {"holding_id": bib_id, "bib_id": bib_id, "kind": "physical"}
            for bib_id in (1, 2)
        ],
        "authority_headings": [
            {"lc_id": "n1", "heading": "Ash, Ann", "variants": ["Oak, Zoë"]}
        ],
    }
    index_dir = str(tmp_path / "index")
    search_log_dir = str(tmp_path / "log")
    discovery.build_search_index(
        spark, made_up.write_tables(tmp_path / "tables", **tables), index_dir
    )
    spark.createDataFrame(
        [("a", "zoë, OAK"), ("b", "elms ash"), ("c", "?")], ["search_id", "text"]
    ).write.parquet(search_log_dir)

    result_df = discovery.search_titles(
        spark, str(tmp_path / "absent"), index_dir, search_log_dir
    ).drop("score")
    assert_rows_equal(
        result_df,
        [("a", 1, 1, 2), ("a", 2, 2, 2), ("b", 1, 2, 1), ("c", None, None, 0)],
    )
