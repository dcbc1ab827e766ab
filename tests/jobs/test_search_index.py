"""Tests for the search index. ``test_sql`` also checks the index rows against the equivalent SQL."""

import pyarrow.parquet as pq
from pyspark.sql.functions import desc

from shelflink.operators.search import search
from shelflink.plans import discovery
from shelflink.storage.sorted_table import SortedTable
from tests.support import made_up
from tests.support.results import assert_rows_equal, read_published, rows


def test_search_matches_linked_names_and_rerun_replaces_index(spark, tmp_path):
    # Synthetic records. The first title has a decomposed accent.
    records = [
        made_up.record(
            1, made_up.field("245", "aZOE\u0308's oak, oak!", "bTrees", "cignored")
        ),
        made_up.record(
            2,
            made_up.field("245", "aZoë"),
            *[made_up.make_linked_field("700", "n1", "aAsh, Ann")] * 2,
        ),
        made_up.record(3, made_up.field("520", "aOak"), suppressed=True),
    ]
    entity = {
        "id": "Q1",
        "labels": {"de": {"value": "Anna Esche"}},
        "aliases": {"en": [{"value": "Oak"}, {"value": 7}]},
    }
    tables = {
        "holdings": [
            {"holding_id": i, "bib_id": i % 4, "kind": "physical"} for i in range(8)
        ],
        "authority_headings": [
            {"lc_id": "n1", "heading": "Ash, Ann", "variants": ["Ash, A.", None]}
        ],
        "id_lookup": [{"wd": "Q1", "p244": "n1"}],
        "entity_dump": made_up.dump(
            [
                entity | {"lastrevid": 2},
                {"id": "Q1", "labels": {"en": {"value": "stale"}}},
            ]
        ),
    }

    def build_index(name, records):
        data_dir = made_up.write_tables(tmp_path / name, bib_records=records, **tables)
        discovery.build_search_index(spark, data_dir, str(tmp_path / "out"))
        return SortedTable(
            spark, str(read_published(spark, tmp_path / "out") / "index"), "term"
        )

    def search_bib_ids(index, query):
        return [
            bib_id
            for bib_id, _ in rows(search(index, query).orderBy(desc("score"), "bib_id"))
        ]

    index = build_index("first", records)
    assert_rows_equal(
        index.rows_of(["oak", "ash", "stale"]),
        [("oak", 1, 2, 0, 2), ("oak", 2, 0, 1, 2), ("ash", 2, 2, 2, 1)],
    )
    queries = ["ZOË", "esche, anna", "oak oak", "oak elm", "ignored", "?"]
    assert [search_bib_ids(index, query) for query in queries] == [
        [1, 2],
        [2],
        [1, 2],
        [],
        [],
        [],
    ]
    assert search_bib_ids(build_index("second", records[1:]), "oak") == [2]


def test_skewed_term_is_split_across_files_and_rare_term_reads_one_file(
    like_a_cluster, tmp_path
):
    postings_df = like_a_cluster.range(30_000).selectExpr(
        "if(id % 3 = 0, 'the', concat('w', id)) AS term", "id AS bib_id"
    )
    index = SortedTable(like_a_cluster, str(tmp_path), "term")
    index.write(postings_df, then_by="bib_id")

    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("rows/*.parquet"))
        < 2000
    )
    assert len(index.rows_of(["w7"]).inputFiles()) == 1
    assert_rows_equal(index.rows_of(["w7", "absent"]), [("w7", 7)])
    assert index.rows_of(["the"]).count() == 10_000
