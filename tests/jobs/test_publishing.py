import hashlib
import json
import re
from pathlib import Path
from xml.etree import ElementTree

import pytest

from shelflink.operators.bibframe import BF, LABEL, TYPE, VALUE
from shelflink.plans import monthly, publishing
from tests.support import by_hand, made_up
from tests.support.by_hand import control, group_by_key, values
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    write_input_files,
    write_dump_files,
    read_text_lines,
    read_gzipped_lines,
    read_published,
    rows,
    texts,
    read_record_texts,
)

SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
IRI = r'<[a-z]+:[^\x00-\x20<>"{}|^`\\]*>'
STATEMENT = re.compile(rf'{IRI} <http[^ ]+> ({IRI}|"([^"\\\n\r]|\\["\\nr])*") \.')


def publishable_records(data):
    records = (record for record in data.records if data.set_names(record))
    return sorted(records, key=lambda record: (record["source_file"], record["bib_id"]))


def batch_groups_by_ten(groups):
    """Flatten every ten consecutive groups into one batch."""
    return [sum(groups[start : start + 10], []) for start in range(0, len(groups), 10)]


def expected_totals(records):
    return (
        len(records),
        sum(record["changed"] for record in records),
        sum(record["n_after"] for record in records),
    )


def web_links(field):
    return [
        url
        for url in values(field, "0")
        if url and url.startswith(("http://", "https://"))
    ]


def assert_audit_files(published_dir, records):
    changed = [record for record in records if record["changed"]]
    assert read_record_texts(published_dir / "changed") == sorted(texts(changed))
    assert read_text_lines(published_dir / "changed_ids") == sorted(
        filter(None, map(control, changed))
    )
    assert read_text_lines(published_dir / "unmatched_ids") == sorted(
        authority_id for record in records for authority_id in record["unmatched"]
    )


@pytest.fixture
def one_book(spark, tmp_path):
    book = made_up.record(
        7,
        made_up.field("020", "a0-306-40615-2"),
        made_up.make_linked_field("100", "n1", "aAsh, Ann,", "d1901-1950,", "eauthor."),
        made_up.field("245", "aTrees </script> :", 'ba "guide" /'),
        made_up.field("260", "aLeeds :", "bElm Press,", "c1999."),
        made_up.field("650", "aOak trees."),
    )
    holding = dict(
        holding_id=3, bib_id=7, kind="physical", location_code="MAIN", call_number="QK1"
    )
    return made_up.write_tables(
        tmp_path,
        bib_records=[book],
        holdings=[holding] * 2,
        id_lookup=[{"wd": "Q1", "p244": "n1"}],
    )


def test_plan_bundles(spark, data):
    records_by_file = group_by_key(
        publishable_records(data), lambda record: record["source_file"]
    )
    expected = [
        (name, len(records), index // 10)
        for index, (name, records) in enumerate(records_by_file.items())
    ]
    assert_rows_equal(publishing.plan_bundles(spark, data.folder), expected)


@pytest.mark.sample_tables
def test_publish_catalog(spark, data, tmp_path):
    records = [
        data.enhance(by_hand.normalize(record, data.rules))
        for record in publishable_records(data)
    ]
    bundles = batch_groups_by_ten(
        list(group_by_key(records, lambda record: record["source_file"]).values())
    )
    archive_names = [
        f"catalog_{bundle_no:06}.xml.tar.gz" for bundle_no in range(len(bundles))
    ]
    expected = [
        (
            bundle_no,
            len({r["source_file"] for r in bundle}),
            *expected_totals(bundle),
            sum(len(r["unmatched"]) for r in bundle),
            archive_names[bundle_no],
        )
        for bundle_no, bundle in enumerate(bundles)
    ]
    assert_rows_equal(
        publishing.publish_catalog(spark, data.folder, str(tmp_path)), expected
    )
    assert read_archived_record_texts(
        read_published(spark, tmp_path) / "archives"
    ) == dict(zip(archive_names, map(texts, bundles)))
    assert_audit_files(read_published(spark, tmp_path), records)

    candidate_link_sources = [
        item["source"]
        for r in records
        for field in r["datafields"]
        for item in field["trace"]
    ]
    expected_metrics = dict(
        zip(["n_records", "n_changed", "n_links"], expected_totals(records))
    ) | {
        "n_unmatched": sum(len(record["unmatched"]) for record in records),
        "n_links_before": sum(record["n_before"] for record in records),
        "n_unnumbered": sum(not control(record) for record in records),
        **{
            f"n_offered_{row['prop']}": candidate_link_sources.count(row)
            for row in data.registry
            if row["prop"] != "p214"
        },
    }
    assert_rows_equal(
        publishing.publication_totals(spark, "no tables are read again", str(tmp_path)),
        expected_metrics.items(),
    )


def test_republishing_fewer_records_leaves_no_stale_bundles(spark, tmp_path):
    records = [
        made_up.record(bib_id, source_file=f"{bib_id:02}.xml") for bib_id in range(11)
    ]
    holdings = [
        dict(holding_id=bib_id, bib_id=bib_id, kind="physical") for bib_id in range(11)
    ]
    for size, n_bundles in ((11, 2), (10, 1), (0, 0)):
        data_dir = made_up.write_tables(
            tmp_path / str(size), bib_records=records[:size], holdings=holdings
        )
        assert (
            publishing.publish_catalog(spark, data_dir, str(tmp_path / "out")).count()
            == n_bundles
        )
        assert (
            len(
                read_archived_record_texts(
                    read_published(spark, tmp_path / "out") / "archives"
                )
            )
            == n_bundles
        )


@pytest.mark.sample_tables
def test_monthly_refresh_resumes_after_interruption(spark, data, tmp_path, monkeypatch):
    out_dir = tmp_path / "out"
    input_dirs = (
        data.folder,
        write_dump_files(tmp_path / "dump", data.lines),
        write_input_files(tmp_path / "in", data.archives, "archive_bytes"),
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "write_archives", raise_interrupted)
        monthly.monthly_refresh(spark, *input_dirs, str(out_dir))
    assert not (out_dir / "upload").exists()
    result = monthly.monthly_refresh(spark, *input_dirs, str(out_dir))
    assert [version.parent.name for version in out_dir.glob("*/v000002")] == ["publish"]

    readable = sorted(
        (row for row in data.archives if row["records"] is not None),
        key=lambda row: row["file_name"],
    )
    bundles = batch_groups_by_ten(
        [
            [data.enhance(record, data.rebuilt_chosen) for record in row["records"]]
            for row in readable
        ]
    )
    latest_harvest_records = [
        dict(record, changed=record["n_added"] > 0, n_after=record["n_added"])
        for record in data.harvested
        if (record["repository"], record["harvest_id"]) in data.newest_harvests
    ]
    records_by_archive = {
        ("catalog", str(bundle_no)): bundle
        for bundle_no, bundle in enumerate(bundles)
        if bundle
    }
    records_by_archive |= group_by_key(
        latest_harvest_records, lambda record: ("harvest", record["repository"])
    )
    assert_rows_equal(
        result.drop("archive_name"),
        [
            (*key, *expected_totals(records))
            for key, records in records_by_archive.items()
        ],
    )

    archives = read_archived_record_texts(
        read_published(spark, out_dir / "publish") / "archives"
    )
    assert archives == {
        row[5]: texts(records_by_archive[row[:2]]) for row in rows(result)
    }
    assert_audit_files(read_published(spark, out_dir / "audit"), sum(bundles, []))
    assert len(
        column(read_published(spark, out_dir / "catalog") / "quarantine", "file_name")
    ) == len(data.archives) - len(readable)
    for part in read_published(spark, out_dir / "upload").rglob("*.json"):
        for upload in map(json.loads, part.read_text().splitlines()):
            assert (
                hashlib.sha256(Path(upload["path"]).read_bytes()).hexdigest()
                == upload["sha256"]
            )


def test_export_link_triples(spark, data, tmp_path):
    expected = set()
    for record in data.enhanced:
        for field in record["datafields"]:
            if field["lc_id"] and not record["suppressed"]:
                authority, is_subject = f"urn:lc:{field['lc_id']}", (
                    field["tag"] or ""
                ).startswith("6")
                expected.add(
                    (
                        f"urn:bib:{record['bib_id']}",
                        "about" if is_subject else "related",
                        authority,
                    )
                )
                expected |= {(authority, "sameAs", url) for url in web_links(field)}
    assert_rows_equal(
        publishing.export_link_triples(spark, data.folder, str(tmp_path)), expected
    )
    lines = read_gzipped_lines(read_published(spark, tmp_path))
    assert len(lines) == len(expected) and all(map(STATEMENT.fullmatch, lines))


def test_convert_to_bibframe(spark, data, tmp_path):
    triples = rows(publishing.convert_to_bibframe(spark, data.folder, str(tmp_path)))
    records = [data.enhance(record) for record in publishable_records(data)]

    def get_subjects_of_type(class_name):
        return {
            subject
            for subject, predicate, value, _ in triples
            if (predicate, value) == (TYPE, BF + class_name)
        }

    assert len(set(triples)) == len(triples)
    assert get_subjects_of_type("Work") == {
        f"urn:bib:{record['bib_id']}#work" for record in records
    }
    assert len(get_subjects_of_type("Instance")) == len(records)
    assert len(get_subjects_of_type("Item")) == sum(
        len(data.copies[record["bib_id"]]) for record in records
    )
    referenced_urns = {
        value
        for _, _, value, is_literal in triples
        if not is_literal and value.startswith("urn:")
    }
    assert referenced_urns <= {
        subject for subject, predicate, _, _ in triples if predicate == TYPE
    }
    assert {
        (subject, value)
        for subject, predicate, value, _ in triples
        if predicate == SAME_AS
    } == {
        (f"urn:lc:{field['lc_id']}", url)
        for record in records
        for field in record["datafields"]
        if field["lc_id"] and field["tag"] in by_hand.HEADING_TAGS
        for url in web_links(field)
    }
    lines = read_gzipped_lines(read_published(spark, tmp_path))
    assert len(lines) == len(triples) and all(map(STATEMENT.fullmatch, lines))


def test_gzip_compression_preserves_triples_and_reduces_size(spark, one_book, tmp_path):
    gzip_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    publishing.convert_to_bibframe(spark, one_book, str(gzip_dir))
    publishing.convert_to_bibframe(spark, one_book, str(plain_dir), compression="none")
    gzip_size, plain_size = (
        sum(file.stat().st_size for file in out_dir.rglob("triples/part-*"))
        for out_dir in (gzip_dir, plain_dir)
    )
    assert (
        read_gzipped_lines(gzip_dir) == read_text_lines(plain_dir)
        and 0 < 3 * gzip_size < plain_size
    )


def test_convert_to_bibframe_single_record(spark, one_book):
    triples = {row[:3] for row in rows(publishing.convert_to_bibframe(spark, one_book))}
    assert triples >= {
        ("urn:bib:7#work", TYPE, BF + "Text"),
        ("urn:bib:7#work", BF + "subject", "urn:heading:50:Oak+trees"),
        ("urn:heading:50:Oak+trees", TYPE, BF + "Topic"),
        ("urn:bib:7#contribution-1", TYPE, BF + "PrimaryContribution"),
        ("urn:bib:7#contribution-1", BF + "agent", "urn:lc:n1"),
        ("urn:bib:7#role-1", LABEL, "author"),
        ("urn:lc:n1", LABEL, "Ash, Ann, 1901-1950"),
        ("urn:lc:n1", SAME_AS, "https://facts.example/wiki/Q1"),
        ("urn:bib:7#instance", BF + "instanceOf", "urn:bib:7#work"),
        ("urn:bib:7#title", BF + "subtitle", 'a "guide"'),
        ("urn:bib:7#publication", BF + "simpleAgent", "Elm Press"),
        ("urn:bib:7#Isbn-9780306406157", VALUE, "9780306406157"),
        ("urn:bib:7#item-3", BF + "itemOf", "urn:bib:7#instance"),
        ("urn:bib:7#shelf-mark-3", LABEL, "QK1"),
    }


def test_export_web_markup(spark, data, tmp_path):
    pages = rows(publishing.export_web_markup(spark, data.folder, str(tmp_path)))
    records = {
        record["bib_id"]: data.enhance(record) for record in publishable_records(data)
    }
    assert sorted(row[0] for row in pages) == sorted(records)
    for bib_id, url, json_ld in pages:
        markup = json.loads(json_ld)
        entities = [
            entity
            for role in ("author", "contributor", "about", "isPartOf")
            for entity in markup.get(role, [])
        ]
        headings = [
            f
            for f in records[bib_id]["datafields"]
            if f["tag"] in by_hand.HEADING_TAGS and by_hand.heading_text(f)
        ]
        assert "<" not in json_ld and markup["@id"] == url
        assert {link for entity in entities for link in entity.get("sameAs", [])} == {
            link for f in headings for link in web_links(f)
        }
    sitemaps = map(ElementTree.parse, read_published(spark, tmp_path).rglob("*.xml"))
    assert sorted(
        loc.text for sitemap in sitemaps for loc in sitemap.iterfind("{*}url/{*}loc")
    ) == sorted(row[1] for row in pages)


def test_export_web_markup_single_record(spark, one_book):
    page = publishing.export_web_markup(
        spark, one_book, site_url="https://books.example"
    ).first()
    assert json.loads(page.json_ld) == {
        "@context": "https://schema.org",
        "@type": "Book",
        "@id": "https://books.example/title/7",
        "name": "Trees </script>",
        "alternativeHeadline": 'a "guide"',
        "author": [
            {
                "@type": "Person",
                "name": "Ash, Ann",
                "sameAs": [
                    f"{made_up.NAMES_URI_PREFIX}n1",
                    "https://facts.example/wiki/Q1",
                ],
            }
        ],
        "about": [{"@type": "Thing", "name": "Oak trees"}],
        "publisher": "Elm Press",
        "isbn": ["9780306406157"],
        "offers": [
            {
                "@type": "Offer",
                "category": "physical",
                "sku": "QK1",
                "availableAtOrFrom": {"@type": "Place", "name": "MAIN"},
            }
        ],
    }
