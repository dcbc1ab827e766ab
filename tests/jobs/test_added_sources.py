import shutil

import pytest

from shelflink.plans import enhancement, lookup
from tests.support import by_hand, made_up
from tests.support.results import assert_rows_equal, read_published

ADDED_URL_TEMPLATES = {
    "p213": "http://isni.example/isni/$1.rdf",
    "p9001": "https://facts.example/taken/$1",
    "p9002": "https://new.example/?id=$1",
    "p90002": "https://opencat.example/entry/$1",
}
SOURCE_ARGS = [f"{prop}={template}" for prop, template in ADDED_URL_TEMPLATES.items()]


@pytest.mark.sample_tables
def test_added_sources_add_links_without_replacing_existing_links(spark, data):
    added_sources = [
        {
            "ord": 1000 + i,
            "prop": prop,
            "url_template": template,
            "space_as": "" if prop == "p213" else None,
        }
        for i, (prop, template) in enumerate(ADDED_URL_TEMPLATES.items())
    ]
    lookup_rows = (
        by_hand.lookup_row(item)
        | {
            prop: by_hand.first_claim_value(item, prop.upper())
            for prop in ADDED_URL_TEMPLATES
        }
        for item in data.item_lines
    )
    lookup_by_lc_id = by_hand.first_row_per_key(lookup_rows, "p244")
    expected = []
    for record in data.records:
        before, after = (
            by_hand.enhance(record, lookup_by_lc_id, data.registry + extra_sources)
            for extra_sources in ([], added_sources)
        )
        counts = (
            after["n_before"],
            after["n_after"],
            after["n_after"] - before["n_after"],
        )
        expected.append((record["bib_id"], *counts, by_hand.text(after)))
    assert_rows_equal(
        enhancement.add_link_sources(
            spark, data.folder, sources=SOURCE_ARGS, unspaced=["p213"]
        ),
        expected,
    )


def test_added_source_persists_across_lookup_updates(spark, tmp_path):
    def build_dump(*isnis):
        claims_per_entity = (
            {"P244": [made_up.make_claim(f"n{i}")], "P213": [made_up.make_claim(isni)]}
            for i, isni in enumerate(isnis)
        )
        return made_up.dump(
            [
                {"id": f"Q{i}", "claims": claims}
                for i, claims in enumerate(claims_per_entity)
            ]
        )

    records = [
        made_up.record(i, made_up.make_linked_field("100", f"n{i}")) for i in range(3)
    ]
    initial_dir = made_up.write_tables(
        tmp_path / "first",
        bib_records=records,
        entity_dump=build_dump("0 1", "0 2", "  "),
    )
    result_df = enhancement.add_link_sources(
        spark, initial_dir, str(tmp_path / "out"), SOURCE_ARGS[:1], ["p213"]
    )
    assert_rows_equal(result_df.select("bib_id", "n_new"), [(0, 1), (1, 1), (2, 0)])

    updated_dir = shutil.copytree(
        read_published(spark, tmp_path / "out"), tmp_path / "later"
    )
    made_up.write_rows(updated_dir / "bib_records.parquet", "bib_records", records)
    made_up.write_rows(
        updated_dir / "entity_dump.parquet",
        "entity_dump",
        build_dump("0 1", "0 3", "  "),
    )
    assert_rows_equal(
        lookup.lookup_diff(spark, str(updated_dir)),
        [("Q1", "p213", "changed", "0 2", "0 3")],
    )
    expected_outcomes = [("0 1", "unchanged"), ("0 3", "updated"), ("  ", "unchanged")]
    assert_rows_equal(
        lookup.lookup_upsert(spark, str(updated_dir)).select("p213", "outcome"),
        expected_outcomes,
    )
    (updated_row,) = enhancement.reenhance_affected_records(
        spark, str(updated_dir)
    ).collect()
    assert updated_row.bib_id == 1 and updated_row.marc_text.endswith(
        "$0http://isni.example/isni/03.rdf"
    )


@pytest.mark.parametrize(
    "source", ["P213=http://isni.example/$1", "p213=http://isni.example/", "p213"]
)
def test_rejects_malformed_source(spark, tmp_path, source):
    with pytest.raises(ValueError, match="needs to be a property"):
        enhancement.add_link_sources(
            spark, made_up.write_tables(tmp_path), sources=[source]
        )
