import re
from urllib.parse import quote

import pytest

from shelflink.plans import harvests
from tests.support import by_hand, made_up
from tests.support.by_hand import first, group_by_key, record_values, text
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    read_published,
    rows,
    texts,
    read_record_texts,
)


def dublin_core_values(entry, name):
    return [value for term, value in entry["dc"] or [] if term == name]


def marc_values(entry, tag, code):
    return record_values(entry["marc"], [tag], code) if entry["marc"] else []


def latest_readable_pages(pages, key):
    return {
        page[key]: page
        for page in sorted(pages, key=lambda page: page["page_id"])
        if page["content"]
    }


def current_items(data):
    valid_entries = [
        entry for entry in data.entries if entry["oai_id"] and entry["datestamp"]
    ]
    for key, entries in group_by_key(
        valid_entries, lambda entry: (entry["repository"], entry["oai_id"])
    ).items():
        latest = max(
            entries,
            key=lambda entry: (
                entry["datestamp"],
                entry["page_id"],
                entry["entry_pos"],
            ),
        )
        title = (
            first(marc_values(latest, "245", "a") + dublin_core_values(latest, "title"))
            or None
        )
        if not latest["is_deleted"]:
            yield *key, latest["datestamp"], latest["page_id"], title, len(
                {entry["datestamp"] for entry in entries}
            )


@pytest.mark.sample_tables
def test_harvest_repository(spark, data, tmp_path):
    expected = [
        (
            r["page_id"],
            r["entry_pos"],
            r["harvest_id"],
            r["oai_id"],
            r["n_added"],
            text(r),
        )
        for r in data.harvested
    ]
    assert_rows_equal(
        harvests.harvest_repository(spark, data.folder, str(tmp_path)), expected
    )

    published_dir = read_published(spark, tmp_path)
    records_by_archive = group_by_key(
        data.harvested, lambda record: f"harvest_{record['harvest_id']}.xml.tar.gz"
    )
    assert read_archived_record_texts(published_dir / "archives") == {
        name: texts(records) for name, records in records_by_archive.items()
    }
    unreadable = [
        page["page_id"]
        for page in data.pages
        if page["metadata_prefix"] == "marc" and not page["content"]
    ]
    assert column(published_dir / "quarantine", "page_id") == sorted(unreadable)


def test_crosswalk_dublin_core(spark, data, tmp_path):
    dc_to_marc = dict(
        title="245a",
        creator="720a",
        subject="653a",
        description="520a",
        date="260c",
        type="655a",
        identifier="024a",
    )
    records = []
    for entry in data.entries:
        if entry["metadata_prefix"] == "oai_dc" and entry["dc"] is not None:
            terms = [
                (dc_to_marc[name], value)
                for name, value in entry["dc"]
                if name in dc_to_marc and value
            ]
            fields = [
                made_up.field(target[:3], target[3] + value) for target, value in terms
            ]
            records.append(
                by_hand.derive_links(
                    dict(entry, leader=None, controlfields=[], datafields=fields)
                )
            )
    expected = [
        (r["page_id"], r["entry_pos"], r["oai_id"], len(r["datafields"]), text(r))
        for r in records
    ]
    assert_rows_equal(
        harvests.crosswalk_dublin_core(spark, data.folder, str(tmp_path)), expected
    )
    assert read_record_texts(read_published(spark, tmp_path) / "records") == sorted(
        texts(records)
    )


def test_clean_oai_pages(spark, data):
    cleaned = dict(rows(harvests.clean_oai_pages(spark, data.folder)))
    assert len(cleaned) == len(data.pages)
    for page in data.pages:
        if page["content"]:
            xml = cleaned[page["page_id"]]
            assert not re.search(r"</\w+>\s+<| xmlns=|schemaLocation", xml)
            assert by_hand.read_page(xml) == by_hand.read_page(page["xml_text"])


@pytest.mark.parametrize("squeeze", [False, True])
def test_clean_oai_pages_preserves_values_and_drops_unused_namespace_prefixes(
    spark, tmp_path, squeeze
):
    body = "<m:leader>00000nam  2200000   4500</m:leader><blank>  </blank><note><![CDATA[<b></b> <i>]]></note>"
    body += """<p x=" xmlns='y'>">&lt;p xmlns="http://www.w3.org/1999/xhtml">Abstract&lt;br/> </p>"""
    page = f"""<root xmlns="a" xmlns:doc="b" xmlns:xsi='c' xsi:schemaLocation="d" xmlns:m="e">\n  {body}\n</root>"""
    data_dir = made_up.write_tables(
        tmp_path, oai_pages=[{"page_id": 1, "xml_text": page}]
    )
    expected = (
        f'<root xmlns:m="e">{body.replace("  ", " ") if squeeze else body}</root>'
    )
    assert_rows_equal(
        harvests.clean_oai_pages(spark, data_dir, squeeze), [(1, expected)]
    )


def test_partitioned_page_files_yield_same_records_as_table(spark, data, tmp_path):
    (tmp_path / "oai_pages").mkdir()
    for page in data.pages:
        partition_cols = ("repository", "metadata_prefix", "harvest_id")
        partition_path = "/".join(
            f"{name}={quote(str(page[name]), '')}" for name in partition_cols
        )
        file = (
            tmp_path
            / "oai_pages"
            / partition_path
            / f"{page['page_no']}-{page['page_id']}.xml"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes((page["xml_text"] or "").encode())
    table_df, files_df = (
        harvests.harvest_repository(spark, data_dir)
        for data_dir in (data.folder, str(tmp_path))
    )
    assert_rows_equal(files_df.drop("page_id"), rows(table_df.drop("page_id")))


def test_read_oai_records(spark, data):
    entries = [
        entry
        for entry in data.entries
        if entry["metadata_prefix"] == "marc" and entry["marc"]
    ]
    expected = [
        (entry["page_id"], entry["entry_pos"], entry["oai_id"], text(entry["marc"]))
        for entry in entries
    ]
    assert_rows_equal(harvests.read_oai_records(spark, data.folder), expected)


def test_derive_link_fields(spark, data):
    expected = [
        (r["bib_id"], r["n_added"], text(r))
        for r in map(by_hand.derive_links, data.records)
    ]
    assert_rows_equal(harvests.derive_link_fields(spark, data.folder), expected)


def test_harvest_audit(spark, data):
    expected = []
    for harvest_id, pages in group_by_key(
        data.pages, lambda page: page["harvest_id"]
    ).items():
        latest_pages = latest_readable_pages(pages, "page_no")
        deleted_flags = [
            entry["is_deleted"]
            for page in latest_pages.values()
            for entry in page["content"]["entries"]
        ]
        size = by_hand.get_nested(latest_pages, 0, "content", "size") or ""
        size_check = (
            (int(size), int(size) == len(deleted_flags))
            if size.isdigit()
            else (None, None)
        )
        n_unreadable = sum(not page["content"] for page in pages)
        expected.append(
            (
                harvest_id,
                len(pages),
                n_unreadable,
                len(latest_pages),
                deleted_flags.count(False),
                deleted_flags.count(True),
                *size_check,
            )
        )
    assert_rows_equal(harvests.harvest_audit(spark, data.folder), expected)


def test_follow_resumption_tokens(spark, data):
    expected = []
    for harvest_id, pages in group_by_key(
        data.pages, lambda page: page["harvest_id"]
    ).items():
        pages_by_token = latest_readable_pages(pages, "request_token")
        seen_tokens, page, state = {None}, pages_by_token.get(None), None
        while page and not state:
            token = page["content"]["token"]
            state = (
                "complete"
                if not token
                else (
                    "loop"
                    if token in seen_tokens
                    else None if token in pages_by_token else "broken"
                )
            )
            expected.append(
                (
                    harvest_id,
                    len(seen_tokens) - 1,
                    page["page_id"],
                    len(page["content"]["entries"]),
                    state,
                )
            )
            seen_tokens.add(token)
            page = pages_by_token.get(token)
    assert_rows_equal(harvests.follow_resumption_tokens(spark, data.folder), expected)


def test_merge_harvests(spark, data):
    assert_rows_equal(harvests.merge_harvests(spark, data.folder), current_items(data))


def test_merge_harvests_is_order_independent_and_idempotent(spark, data, tmp_path):
    for batch_index, remainder in enumerate([1, 0, 1]):
        pages = [page for page in data.pages if page["harvest_id"] % 2 == remainder]
        result = harvests.merge_harvests(
            spark,
            made_up.write_tables(tmp_path / str(batch_index), oai_pages=pages),
            str(tmp_path / "out"),
        )
    assert_rows_equal(result, current_items(data))


def test_repository_catalog_overlap(spark, data):
    bib_ids_by_url = {}
    for record in data.records:
        for url in record_values(record, ["024"], "a") + record_values(
            record, ["856", "956"], "u"
        ):
            bib_ids_by_url.setdefault(url, set()).add(record["bib_id"])
    matches = [
        (entry["repository"], entry["oai_id"], bib_id, url)
        for entry in data.entries
        for url in marc_values(entry, "024", "a")
        + marc_values(entry, "856", "u")
        + dublin_core_values(entry, "identifier")
        if entry["oai_id"] and url.startswith("http")
        for bib_id in bib_ids_by_url.get(url, ())
    ]
    assert_rows_equal(
        harvests.repository_catalog_overlap(spark, data.folder),
        map(min, group_by_key(matches, lambda row: row[:3]).values()),
    )
