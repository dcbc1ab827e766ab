from collections import Counter

import pytest

from shelflink.functions.marc import record_text
from shelflink.operators import normalize
from shelflink.operators.authorities import link_headings
from shelflink.plans import catalog
from shelflink.sources.tables import Tables
from tests.support import by_hand, made_up
from tests.support.by_hand import control, first, group_by_key, text, values
from tests.support.results import assert_rows_equal, read_published, rows, texts


def with_holdings(record, data):
    holding_fields = [
        by_hand.new_field(
            "852",
            " ",
            *(
                pair
                for pair in (
                    ("b", holding["location_code"]),
                    ("h", holding["call_number"]),
                )
                if pair[1]
            )
        )
        for holding in data.copies.get(record["bib_id"], [])
    ]
    return dict(
        record,
        datafields=record["datafields"] + holding_fields,
        n_holdings=len(holding_fields),
    )


def with_heading_links(record, data):
    def add_authority_link(field):
        if field["tag"] not in by_hand.HEADING_TAGS or by_hand.lc_id(field):
            return field
        uri = min(
            (row["uri"] for row in data.namesakes.get(by_hand.heading_key(field), [])),
            default=None,
        )
        if uri is None or uri in by_hand.links(field):
            return field
        return dict(field, subfields=[*field["subfields"], {"code": "0", "value": uri}])

    linked_record = dict(
        record, datafields=[add_authority_link(field) for field in record["datafields"]]
    )
    return dict(
        linked_record,
        n_linked=by_hand.count_links(linked_record) - by_hand.count_links(record),
    )


def test_select_publishable(spark, data):
    expected = [
        (
            set_name,
            record["bib_id"],
            control(record),
            sum(
                holding["kind"] == set_name for holding in data.copies[record["bib_id"]]
            ),
        )
        for record in data.records
        for set_name in data.set_names(record)
    ]
    assert_rows_equal(catalog.select_publishable(spark, data.folder), expected)


def test_attach_holdings(spark, data):
    records = [with_holdings(record, data) for record in data.records]
    assert_rows_equal(
        catalog.attach_holdings(spark, data.folder),
        [(r["bib_id"], r["n_holdings"], text(r)) for r in records],
    )


def test_link_headings(spark, data):
    records = [with_heading_links(record, data) for record in data.records]
    assert_rows_equal(
        catalog.link_headings(spark, data.folder),
        [(r["bib_id"], r["n_linked"], text(r)) for r in records],
    )


def test_link_headings_is_idempotent(spark, data):
    tables = Tables(spark, data.folder)
    relinked_df = link_headings(
        link_headings(tables.records, tables.authorities), tables.authorities
    )
    assert relinked_df.filter("n_linked > 0").isEmpty()


def test_normalize_records(spark, data):
    records = [by_hand.normalize(record, data.rules) for record in data.records]
    assert_rows_equal(
        catalog.normalize_records(spark, data.folder),
        [(r["bib_id"], r["n_removed"], text(r)) for r in records],
    )


@pytest.mark.parametrize(
    ("job", "verb"),
    [
        (catalog.preview_retagging, "retag"),
        (catalog.preview_removals, "remove"),
        (catalog.preview_replacements, "replace"),
    ],
)
def test_previews_apply_only_matching_rule_type(spark, data, job, verb):
    rules = [rule for rule in data.rules if rule["verb"] == verb]
    expected = [
        (record["bib_id"], text(by_hand.normalize(record, rules)))
        for record in data.records
    ]
    assert_rows_equal(job(spark, data.folder).select("bib_id", "marc_text"), expected)


def test_field_edits_without_rule_table(spark, tmp_path):
    fields = [
        made_up.field("856", "uhttp://open.example/1"),
        made_up.field("856", "uhttp://proxy.example/1"),
        made_up.field("035", "a(CKB)1"),
        made_up.field("035", "a(OCoLC)1", "0(uri) x"),
    ]
    data_dir = made_up.write_tables(tmp_path, bib_records=[made_up.record(1, *fields)])
    edited_df = (
        Tables(spark, data_dir)
        .records.transform(normalize.retag_fields, "856", "956")
        .transform(
            normalize.retag_fields,
            "956",
            "856",
            "u",
            ["https://scans.", "http://open."],
        )
        .transform(normalize.remove_fields, ["956"])
        .transform(normalize.remove_fields, ["035"], "a", "(CKB)")
        .transform(normalize.replace_contents, ["035"], "0", "(uri) ", "")
    )
    lines = edited_df.select(record_text()).first().marc_text.splitlines()
    assert lines[2:] == ["856   $uhttp://open.example/1", "035   $a(OCoLC)1$0x"]


def test_rule_impact(spark, data):
    step_counts_per_record = [
        Counter(by_hand.normalize(record, data.rules)["touches"])
        for record in data.records
    ]
    expected = []
    for rule in data.rules:
        counts = [
            step_counts[rule["step_no"]]
            for step_counts in step_counts_per_record
            if rule["step_no"] in step_counts
        ]
        expected.append(
            (rule["step_no"], rule["rule_name"], rule["verb"], sum(counts), len(counts))
        )
    assert_rows_equal(catalog.rule_impact(spark, data.folder), expected)


def test_withheld_web_links(spark, data):
    link_outcomes = []
    for record in data.records:
        web_link_fields = {
            position: field
            for position, field in enumerate(record["datafields"])
            if field["tag"] in ("856", "956")
        }
        retained_positions = web_link_fields.keys() & {
            field["origin"]
            for field in by_hand.normalize(record, data.rules)["datafields"]
        }
        for position, field in web_link_fields.items():
            link_outcomes.append(
                (
                    by_hand.host(first(values(field, "u"))),
                    position in retained_positions,
                    None if retained_positions else record["bib_id"],
                )
            )
    expected = [
        (
            hostname,
            sum(row[1] for row in group),
            sum(not row[1] for row in group),
            len({row[2] for row in group} - {None}),
        )
        for hostname, group in group_by_key(link_outcomes, lambda row: row[0]).items()
    ]
    assert_rows_equal(catalog.withheld_web_links(spark, data.folder), expected)


@pytest.mark.sample_tables
def test_export_catalog(spark, data, tmp_path):
    expected = [
        (
            set_name,
            record["bib_id"],
            text(
                by_hand.normalize(
                    with_holdings(with_heading_links(record, data), data), data.rules
                )
            ),
        )
        for record in data.records
        for set_name in data.set_names(record)
    ]
    result_df = catalog.export_catalog(
        spark, data.folder, str(tmp_path), records_per_file=40
    )
    assert_rows_equal(result_df.drop("file_name"), expected)

    rows_by_file = group_by_key(rows(result_df), lambda row: row[3])
    export_dir = read_published(spark, tmp_path) / "files"
    assert {file.name for file in export_dir.glob("*")} == rows_by_file.keys()
    for file_name, file_rows in rows_by_file.items():
        content = (export_dir / file_name).read_bytes()
        assert content.startswith(b"<?xml ")
        assert len(file_rows) <= 40 and len({row[0] for row in file_rows}) == 1
        assert texts(by_hand.read_collection(content)) == [
            by_hand.legal(row[2]) for row in sorted(file_rows)
        ]


def test_write_marcxml_files(spark, data, tmp_path):
    catalog.write_marcxml_files(spark, data.folder, str(tmp_path), records_per_file=60)
    result_df = catalog.write_marcxml_files(
        spark, data.folder, str(tmp_path), records_per_file=100
    )
    assert_rows_equal(
        result_df.drop("file_name"),
        zip(map(control, data.records), texts(data.records)),
    )
    record_counts = [
        len(by_hand.read_collection(file.read_bytes()))
        for file in read_published(spark, tmp_path).rglob("*.xml")
    ]
    assert sum(record_counts) == len(data.records) and max(record_counts) <= 100
