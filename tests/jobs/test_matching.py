import re
from collections import Counter

from shelflink.plans import matching
from tests.support import by_hand
from tests.support.by_hand import control, first, group_by_key, lc_id, lc_ids, values
from tests.support.results import assert_rows_equal, read_text_lines, read_published


def test_extract_authority_ids(spark, data):
    expected = [
        (record["bib_id"], field_pos, field["tag"], lc_id(field))
        for record, field_pos, field in data.fields
        if lc_id(field)
    ]
    assert_rows_equal(matching.extract_authority_ids(spark, data.folder), expected)


def test_records_with_authority(spark, data):
    expected = [
        (r["bib_id"], control(r), len(ids), len(set(ids)))
        for r in data.records
        if (ids := lc_ids(r))
    ]
    assert_rows_equal(matching.records_with_authority(spark, data.folder), expected)


def test_match_authorities(spark, data):
    expected = []
    for record, field_pos, field in data.fields:
        if authority_id := lc_id(field):
            row = data.chosen.get(authority_id, {})
            expected.append(
                (
                    record["bib_id"],
                    field_pos,
                    field["tag"],
                    authority_id,
                    bool(row),
                    *map(row.get, ("wd", "wp", "p214")),
                )
            )
    assert_rows_equal(matching.match_authorities(spark, data.folder), expected)


def test_unmatched_authorities(spark, data, tmp_path):
    expected = [
        (
            record["bib_id"],
            field_pos,
            authority_id,
            control(record),
            first(values(field, "a")),
        )
        for record, field_pos, field in data.fields
        if (authority_id := lc_id(field)) and authority_id not in data.chosen
    ]
    assert_rows_equal(
        matching.unmatched_authorities(spark, data.folder, str(tmp_path)), expected
    )
    assert read_text_lines(read_published(spark, tmp_path)) == sorted(
        row[2] for row in expected
    )


def test_top_unmatched_authorities(spark, data):
    headings = {row["lc_id"]: row["heading"] for row in data.authorities}
    expected = []
    for code, records in group_by_key(
        data.enhanced, lambda record: record["collection_code"]
    ).items():
        n_fields = Counter(
            authority_id for record in records for authority_id in record["unmatched"]
        )
        n_records = Counter(
            authority_id
            for record in records
            for authority_id in set(record["unmatched"])
        )
        for rank, authority_id in enumerate(
            sorted(
                n_records,
                key=lambda authority_id: (-n_records[authority_id], authority_id),
            )[:10],
            1,
        ):
            expected.append(
                (
                    code,
                    rank,
                    authority_id,
                    headings.get(authority_id),
                    n_records[authority_id],
                    n_fields[authority_id],
                )
            )
    assert_rows_equal(matching.top_unmatched_authorities(spark, data.folder), expected)


def test_authority_coverage(spark, data):
    groups = {("total", None, None): []}
    for record, _, field in data.headings:
        code = record["collection_code"]
        tag = field["tag"]
        for key in (
            ("both", code, tag),
            ("collection", code, None),
            ("tag", None, tag),
            ("total", None, None),
        ):
            groups.setdefault(key, []).append(lc_id(field))
    expected = []
    for key, nullable_ids in groups.items():
        ids = list(filter(None, nullable_ids))
        n_matched = sum(authority_id in data.chosen for authority_id in ids)
        expected.append(
            (
                *key,
                len(nullable_ids),
                len(ids),
                n_matched,
                len(set(ids)),
                n_matched / len(ids) if ids else None,
            )
        )
    assert_rows_equal(matching.authority_coverage(spark, data.folder), expected)


def test_resolver_link_audit(spark, data):
    known_ids = {
        "lc": {row["p244"] for row in data.lookup},
        "oclc": {row["p243"] for row in data.lookup},
        "isbn": {(row["p212"] or "").replace("-", "") for row in data.lookup},
    }
    resolver_links = []
    for record, _, field in data.fields:
        for value in filter(None, values(field, "0")):
            if "resolver/wikidata/" in value:
                scheme, _, identifier = value.partition("resolver/wikidata/")[
                    2
                ].partition("/")
                resolver_links.append(
                    (
                        scheme,
                        identifier,
                        bool(identifier) and identifier in known_ids.get(scheme, ()),
                        record["bib_id"],
                    )
                )
    expected = [
        (
            scheme,
            len(group),
            len({row[1] for row in group}),
            sum(row[2] for row in group),
            len({row[3] for row in group if not row[2]}),
        )
        for scheme, group in group_by_key(resolver_links, lambda row: row[0]).items()
    ]
    assert_rows_equal(matching.resolver_link_audit(spark, data.folder), expected)


def test_match_by_viaf(spark, data):
    rows_by_viaf_id = group_by_key(data.lookup, lambda row: row["p214"])
    expected = []
    for record, field_pos, field in data.fields:
        viaf_ids = [
            viaf_id
            for link in by_hand.links(field)
            for viaf_id in re.findall(r"/viaf/([0-9]+)/?\Z", link)
        ]
        if viaf_ids and not lc_id(field):
            candidates = rows_by_viaf_id.get(viaf_ids[-1], [])
            row = min(candidates, key=by_hand.lookup_order, default={})
            n_entities = len({candidate["wd"] for candidate in candidates})
            expected.append(
                (
                    record["bib_id"],
                    field_pos,
                    viaf_ids[-1],
                    row.get("wd"),
                    row.get("p244") or None,
                    n_entities,
                )
            )
    assert_rows_equal(matching.match_by_viaf(spark, data.folder), expected)


def test_match_works_by_number(spark, data):
    def build_join_keys(union_catalog_ids, isbns, issns):
        ids_by_scheme = {
            "union": union_catalog_ids,
            "isbn": by_hand.valid_numbers("020", isbns),
            "issn": by_hand.valid_numbers("022", issns),
        }
        return [
            (scheme, identifier)
            for scheme, identifiers in ids_by_scheme.items()
            for identifier in identifiers
        ]

    entities_by_key = {}
    for row in data.lookup:
        for key in build_join_keys(
            [row["p243"]], [row["p212"], row["p957"]], [row["p236"]]
        ):
            entities_by_key.setdefault(key, set()).add(row["wd"])
    expected = set()
    for record in data.records:
        isbns, issns = (
            by_hand.record_values(record, [tag], "a") for tag in ("020", "022")
        )
        for key in build_join_keys(by_hand.union_numbers(record), isbns, issns):
            expected |= {
                (record["bib_id"], wd, key[0]) for wd in entities_by_key.get(key, ())
            }
    assert_rows_equal(matching.match_works_by_number(spark, data.folder), expected)
