import unicodedata
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from shelflink.operators.harvest import DUBLIN_CORE_TO_MARC
from shelflink.plans import harvests
from shelflink.sources.tables import Tables
from tests.support import by_hand, made_up
from tests.support.dataset import Dataset
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    read_published,
    texts,
)


def test_load_saved_pages_assigns_status_to_every_file(spark, tmp_path):
    # Synthetic responses, mostly corrupt or failed, with file names that Spark's file sources skip or reject.
    metadata = made_up.build_record_xml(made_up.record(1))
    entries = [
        made_up.build_oai_record_xml("oai:1", "2020", metadata),
        made_up.build_oai_record_xml("oai:2", "2020"),
    ]
    files = {
        "0;page_id=7;fetched_at=2024-05-01T12%3A00%3A00Z;request_token=a%2Fb+c.xml": made_up.build_oai_page_xml(
            entries, " t1"
        ),
        "1.xml": "",
        "2_retry_07:00.xml": made_up.build_oai_page_xml(entries)[:-3],
        "3 é%.xml": '<o xmlns="urn:oai"><responseDate> 2024</responseDate><error code="badVerb"/><error code="x"/></o>',
        "4.xml": "<o><error code='x'/><responseDate/><ListRecords><resumptionToken/></ListRecords></o>",
        "5.xml": "<o>é</o>".encode("latin-1"),
        "_hidden.xml": "<html><body><error code='503'/></body></html>",
    }
    partition_dir = (
        tmp_path
        / "pages"
        / "repository=a%2Fb"
        / "metadata_prefix=marc"
        / "harvest_id=3"
    )
    partition_dir.mkdir(parents=True)
    for name, content in files.items():
        (partition_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )

    result = harvests.load_saved_pages(
        spark, str(tmp_path / "pages"), str(tmp_path / "out")
    )

    expected = [
        (7, "readable", None, None, 2, " t1"),
        (10, "empty", None, None, None, None),
        (11, "malformed", None, None, None, None),
        (12, "oai_error", "badVerb", " 2024", None, None),
        (13, "readable", None, None, 0, None),
        (14, "malformed", None, None, None, None),
        (8, "other", None, None, None, None),
    ]
    sizes = [(partition_dir / name).stat().st_size for name in files]
    assert_rows_equal(
        result,
        [(page_id, 3, size, *rest) for size, (page_id, *rest) in zip(sizes, expected)],
    )
    published_dir = read_published(spark, tmp_path / "out")
    assert column(published_dir / "quarantine", "status") == [
        "empty",
        "malformed",
        "malformed",
        "oai_error",
        "other",
    ]
    page_metadata_df = (
        Tables(spark, str(published_dir))
        .oai_pages.filter("page_id = 7")
        .drop("xml_text")
    )
    assert_rows_equal(
        page_metadata_df,
        [(7, 3, "a/b", "marc", 0, "a/b+c", datetime(2024, 5, 1, 12, tzinfo=UTC))],
    )
    assert_rows_equal(
        harvests.harvest_repository(spark, str(published_dir)).select(
            "page_id", "oai_id"
        ),
        [(7, "oai:1")],
    )


def expected_current_items(data):
    """Yield each (repository, oai_id) key with its latest record, skipping deleted items."""
    harvested = {
        (record["page_id"], record["entry_pos"]): record for record in data.harvested
    }
    valid_entries = [
        entry for entry in data.entries if entry["oai_id"] and entry["datestamp"]
    ]
    valid_entries.sort(
        key=lambda entry: (entry["datestamp"], entry["page_id"], entry["entry_pos"])
    )
    for key, entry in sorted(
        {
            (entry["repository"], entry["oai_id"]): entry for entry in valid_entries
        }.items()
    ):
        record = harvested.get((entry["page_id"], entry["entry_pos"]))
        if entry["metadata_prefix"] == "oai_dc" and entry["dc"] is not None:
            terms = [
                (*DUBLIN_CORE_TO_MARC[name], value)
                for name, value in entry["dc"]
                if name in DUBLIN_CORE_TO_MARC
            ]
            fields = [
                by_hand.new_field(tag, " ", (code, value))
                for tag, code, value in terms
                if value
            ]
            record = by_hand.derive_links(
                {"leader": None, "controlfields": [], "datafields": fields}
            )
        if record and not entry["is_deleted"]:
            yield key, by_hand.plain(record)


def assert_linked(spark, data, out_dir):
    """Check the job against a brute-force match of every field to every authority, and return the expected rows."""

    def normalize_text(text):
        return unicodedata.normalize("NFC", text or "").lower()

    active_authorities = [row for row in data.authorities if row["replaced_by"] is None]
    heading_forms = [
        set(map(normalize_text, [row["heading"], *(row["variants"] or [])])) - {""}
        for row in active_authorities
    ]
    expected, archives, ambiguous = [], {}, []
    for key, record in expected_current_items(data):
        match_counts = []
        for field_pos, field in enumerate(record["datafields"]):
            tags = {"653": ("150", "151"), "720": ("100", "110")}.get(field["tag"], ())
            text = normalize_text(by_hand.heading_text(field))
            matches = [
                row
                for row, forms in zip(active_authorities, heading_forms)
                if row["tag"] in tags and text in forms
            ]
            match_counts.append(min(len(matches), 2))
            field["subfields"] += [
                {"code": "0", "value": row["uri"]}
                for row in matches
                if len(matches) == 1
            ]
            ambiguous += [
                (*key, field_pos, row["lc_id"]) for row in matches if len(matches) > 1
            ]
        enhanced = data.enhance(record)
        expected.append(
            (
                *key,
                match_counts.count(1),
                match_counts.count(2),
                enhanced["n_after"],
                by_hand.text(enhanced),
            )
        )
        archives.setdefault(key[0], []).extend(texts([enhanced]))

    assert_rows_equal(
        harvests.link_repository_items(spark, data.folder, str(out_dir)), expected
    )
    published_dir = read_published(spark, out_dir)
    assert sorted(
        read_archived_record_texts(published_dir / "archives").values()
    ) == sorted(archives.values())
    fields, candidates = (
        pq.read_table(published_dir / "ambiguous" / name)
        for name in ("fields", "candidates")
    )
    actual_ambiguous = fields.join(candidates, ["tag", "wording"]).select(
        ["repository", "oai_id", "field_pos", "lc_id"]
    )
    assert sorted(zip(*actual_ambiguous.to_pydict().values())) == sorted(ambiguous)
    unreadable_ids = [page["page_id"] for page in data.pages if not page["content"]]
    assert column(published_dir / "quarantine", "page_id") == sorted(unreadable_ids)
    return expected


@pytest.mark.sample_tables
def test_link_repository_items(spark, data, tmp_path):
    assert_linked(spark, data, tmp_path)


def test_links_only_when_exactly_one_active_authority_matches(spark, tmp_path):
    headings = [
        ("n1", "100", "Zoë"),
        ("n2", "100", "Ash"),
        ("n3", "110", "ASH"),
        ("sh1", "150", "Ash"),
    ]
    authorities = [
        dict(
            lc_id=lc_id,
            tag=tag,
            heading=name,
            variants=[name.upper(), "", None],
            uri=made_up.build_authority_uri(lc_id),
        )
        for lc_id, tag, name in headings
    ]
    authorities.append(authorities[0] | {"lc_id": "n0", "replaced_by": "n1"})
    field_specs = [("720", "aZOE\u0308."), ("720", "aash,"), ("653", "aash")]
    field_specs += [("653", "a ash"), ("653", "a."), ("650", "aAsh")]
    metadata = made_up.build_record_xml(
        made_up.record(1, *(made_up.field(*spec) for spec in field_specs))
    )
    page = dict(
        page_id=1, harvest_id=1, repository="r", metadata_prefix="marc", page_no=0
    )
    page["xml_text"] = made_up.build_oai_page_xml(
        [made_up.build_oai_record_xml("oai:1", "2020", metadata)]
    )
    tables = dict(
        oai_pages=[page],
        authority_headings=authorities,
        id_lookup=[{"wd": "Q1", "p244": "n1"}],
    )

    (row,) = assert_linked(
        spark,
        Dataset(made_up.write_tables(tmp_path / "data", **tables)),
        tmp_path / "out",
    )

    assert row[2:5] == (2, 1, 3)
