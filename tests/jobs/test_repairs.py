"""Tests for jobs that modify the catalog. ``test_sql`` also checks corrections and cycle detection against SQL."""

import pyarrow.parquet as pq
import pytest

from shelflink.plans import catalog, quality
from tests.support import by_hand, made_up
from tests.support.made_up import build_authority_uri, field, make_linked_field, record
from tests.support.results import assert_rows_equal, read_published, read_record_texts


def authority(lc_id, tag="100", **overrides):
    return {
        "lc_id": lc_id,
        "tag": tag,
        "heading": f"Name {lc_id}",
        "uri": build_authority_uri(lc_id),
    } | overrides


def stored(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_correct_headings_follows_replacement_chains_and_reports_unresolved(
    spark, tmp_path
):
    replacements = {
        "n1": "n2",
        "n2": "n3",
        "n4": "gone",
        "n5": "n6",
        "n6": "n5",
        "n7": "n8",
        "n9": "n10",
    }
    authorities = [
        authority(lc_id, replaced_by=target) for lc_id, target in replacements.items()
    ]
    authorities += [
        authority("n3", dates="1901-"),
        authority("n8", "151"),
        authority("n10", dates=""),
    ]
    cases = [
        (
            make_linked_field("700", "n1", "aOld, .", "d1900-", "0other", "aSecond"),
            make_linked_field("700", "n3", "aName n3, .", "d1901-", "aSecond"),
        ),
        (make_linked_field("100", "n9", "d1900-"), make_linked_field("100", "n10")),
        (
            make_linked_field("600", "n3", "a.", "d1900-"),
            make_linked_field("600", "n3", "aName n3.", "d1900-"),
        ),
        *(
            (make_linked_field("100", lc_id, "aOld"),) * 2
            for lc_id in ("n4", "n5", "n7")
        ),
        (make_linked_field("650", "n1", "aNot a name"),) * 2,
    ]
    records = [record(i, original) for i, (original, _) in enumerate(cases)]
    data_dir = made_up.write_tables(
        tmp_path / "data", bib_records=records, authority_headings=authorities
    )

    result = quality.correct_headings(spark, data_dir, str(tmp_path / "out"))

    expected_texts = [
        by_hand.text(record(i, corrected)) for i, (_, corrected) in enumerate(cases)
    ]
    expected_counts = [(1, 1, 0), (1, 0, 0), (0, 1, 0), *[(0, 0, 1)] * 3, (0, 0, 0)]
    assert_rows_equal(
        result, [(i, *expected_counts[i], expected_texts[i]) for i in range(len(cases))]
    )
    published_dir = read_published(spark, tmp_path / "out")
    assert read_record_texts(published_dir / "corrected") == expected_texts[:3]
    expected_unresolved = [
        (3, "n4", "dangling"),
        (4, "n5", "loop"),
        (5, "n7", "misfit"),
    ]
    assert (
        stored(published_dir / "unresolved", "bib_id", "lc_id", "problem")
        == expected_unresolved
    )


def test_merges_overlapping_cycles_and_keeps_disjoint_cycles_separate(spark, tmp_path):
    broader = {
        "a": "bb",
        "b": "ac",
        "c": "bd",
        "d": "e",
        "e": "d?",
        "f": "fa",
        "g": "a",
    }
    authorities = [
        authority(lc_id, broader_ids=[*targets, None])
        for lc_id, targets in broader.items()
    ]
    result = quality.trace_broader_loops(
        spark, made_up.write_tables(tmp_path, authority_headings=authorities)
    )
    cycles = {"ab ba bc cb": ("a", 3), "de ed": ("d", 2), "ff": ("f", 1)}
    expected = [
        (*edge, "loop", *component)
        for edges, component in cycles.items()
        for edge in edges.split()
    ]
    assert_rows_equal(
        result.drop("heading"), [*expected, ("e", "?", "unknown", None, None)]
    )


def expected_merged_records(data):
    """Yield (surviving record with merged fields, unsuppressed members) for each duplicate cluster."""

    def get_match_keys(row):
        isbns = by_hand.valid_numbers("020", by_hand.record_values(row, ["020"], "a"))
        return {("union", number) for number in by_hand.union_numbers(row)} | isbns

    def get_dedup_key(datafield):
        field_text = "".join(
            f"${subfield['code'] or ''}{subfield['value'] or ''}"
            for subfield in datafield["subfields"]
        )
        return (
            datafield["tag"],
            by_hand.lc_id(datafield),
            None if by_hand.lc_id(datafield) else field_text,
        )

    clusters = by_hand.connected_components(
        {row["bib_id"]: get_match_keys(row) for row in data.records}
    )
    unsuppressed = sorted(
        (row for row in data.records if not row["suppressed"]),
        key=lambda row: row["bib_id"],
    )
    for members in by_hand.group_by_key(
        unsuppressed, lambda row: min(clusters[row["bib_id"]])
    ).values():
        survivor = max(members, key=lambda row: by_hand.control(row, "005") or "")
        fields = list(survivor["datafields"])
        for datafield in (
            datafield
            for row in members
            if row is not survivor
            for datafield in row["datafields"]
        ):
            is_mergeable = datafield["tag"] in (
                *by_hand.HEADING_TAGS,
                "020",
                "022",
                "035",
                "856",
                "956",
            )
            if is_mergeable and get_dedup_key(datafield) not in map(
                get_dedup_key, fields
            ):
                fields.append(datafield)
        yield survivor | {
            "datafields": fields,
            "n_added": len(fields) - len(survivor["datafields"]),
        }, members


@pytest.mark.sample_tables
def test_merge_duplicate_records(spark, data, tmp_path):
    result = quality.merge_duplicate_records(spark, data.folder, str(tmp_path))

    expected, redirects, holdings = [], [], []
    for survivor, members in expected_merged_records(data):
        bib_id, copies = survivor["bib_id"], [
            copy for row in members for copy in data.copies.get(row["bib_id"], [])
        ]
        expected.append(
            (
                bib_id,
                len(members),
                survivor["n_added"],
                len(copies),
                by_hand.text(survivor),
            )
        )
        redirects += [
            (row["bib_id"], bib_id) for row in members if row["bib_id"] != bib_id
        ]
        holdings += [(copy["holding_id"], bib_id, copy["kind"]) for copy in copies]
    assert_rows_equal(result, expected)
    published_dir = read_published(spark, tmp_path)
    assert stored(published_dir / "redirects", "bib_id", "survivor_id") == sorted(
        redirects
    )
    assert stored(
        published_dir / "holdings.parquet", "holding_id", "bib_id", "kind"
    ) == sorted(holdings)
    publishable = {
        (kind, bib_id)
        for _, bib_id, kind in holdings
        if kind in ("physical", "electronic")
    }
    assert_rows_equal(
        catalog.select_publishable(spark, str(published_dir)).select(
            "set_name", "bib_id"
        ),
        publishable,
    )


def test_suppressed_record_links_duplicates_but_contributes_no_fields(spark, tmp_path):
    oclc_1 = field("035", "a(OCoLC)1")
    oclc_2 = field("035", "a(OCoLC)2")
    records = [
        record(1, oclc_1),
        record(2, oclc_1, oclc_2, field("856", "uhidden"), suppressed=True),
        record(3, oclc_2),
    ]
    result = quality.merge_duplicate_records(
        spark, made_up.write_tables(tmp_path, bib_records=records)
    )
    assert_rows_equal(result, [(1, 2, 1, 0, by_hand.text(record(1, oclc_1, oclc_2)))])
