import re
import unicodedata
from collections import Counter

from shelflink.plans import quality
from tests.support import by_hand
from tests.support.by_hand import (
    control,
    group_by_key,
    heading_text,
    lc_id,
    record_values,
)
from tests.support.results import assert_rows_equal, column, read_published


def subfields(data):
    """Return (record, field position, field, subfield position, subfield) for every subfield in the catalog."""
    return [
        (*field_row, pos, subfield)
        for field_row in data.fields
        for pos, subfield in enumerate(field_row[2]["subfields"])
    ]


def fold(text):
    return unicodedata.normalize("NFC", text).lower()


def test_flatten_subfields(spark, data):
    expected = [
        (
            record["bib_id"],
            field_pos,
            sub_pos,
            control(record),
            field["tag"],
            field["ind1"],
            field["ind2"],
            subfield["code"],
            subfield["value"],
        )
        for record, field_pos, field, sub_pos, subfield in subfields(data)
    ]
    assert_rows_equal(quality.flatten_subfields(spark, data.folder), expected)
    filtered_df = quality.flatten_subfields(
        spark, data.folder, tags=["650", "245"], codes=["a"]
    )
    assert_rows_equal(
        filtered_df,
        [row for row in expected if row[4] in ("650", "245") and row[7] == "a"],
    )


def test_control_numbers(spark, data):
    assert_rows_equal(
        quality.control_numbers(spark, data.folder),
        [(r["bib_id"], control(r)) for r in data.records],
    )


def test_field_usage_profile(spark, data):
    expected = []
    for key, group in group_by_key(
        subfields(data), lambda row: (row[2]["tag"], row[4]["code"])
    ).items():
        values = [row[4]["value"] for row in group]
        distinct = set(values) - {None}
        n_fields = len({(row[0]["bib_id"], row[1]) for row in group})
        n_records = len({row[0]["bib_id"] for row in group})
        n_blank = sum(not value for value in values)
        max_length = max(map(len, distinct), default=None)
        expected.append(
            (
                *key,
                len(group),
                n_fields,
                n_records,
                n_blank,
                len(distinct),
                max_length,
                n_records / len(data.records),
            )
        )
    assert_rows_equal(quality.field_usage_profile(spark, data.folder), expected)


def test_validate_marc_records(spark, data, tmp_path):
    control_number_counts = Counter(map(control, data.records))
    expected = []
    for record in data.records:
        fields = record["datafields"]
        violations = {
            "no_control_number": control(record) is None,
            "shared_control_number": control(record) is not None
            and control_number_counts[control(record)] > 1,
            "bad_leader": len(record["leader"] or "") != 24,
            "bad_008": len(control(record, "008") or "") != 40,
            "title_count": sum(field["tag"] == "245" for field in fields) != 1,
            "bad_tag": sum(
                not re.fullmatch("[0-9]{3}", field["tag"] or "") for field in fields
            ),
            "bad_indicator": sum(
                len(field["ind1"] or "") != 1 or len(field["ind2"] or "") != 1
                for field in fields
            ),
            "no_subfields": sum(not field["subfields"] for field in fields),
            "empty_subfield": sum(
                not all(
                    subfield["code"] and subfield["value"]
                    for subfield in field["subfields"]
                )
                for field in fields
            ),
        }
        expected += [
            (record["bib_id"], rule, int(count))
            for rule, count in violations.items()
            if count
        ]
    assert_rows_equal(
        quality.validate_marc_records(spark, data.folder, str(tmp_path)), expected
    )

    invalid_ids = {row[0] for row in expected}
    by_verdict = group_by_key(
        data.records,
        lambda record: "quarantine" if record["bib_id"] in invalid_ids else "sound",
    )
    for verdict, records in by_verdict.items():
        written_ids = column(
            read_published(spark, tmp_path) / "records" / f"verdict={verdict}", "bib_id"
        )
        assert written_ids == sorted(record["bib_id"] for record in records)


def test_validate_standard_numbers(spark, data):
    expected = [
        (
            record["bib_id"],
            field_pos,
            sub_pos,
            field["tag"],
            *by_hand.validate_standard_number(field["tag"], subfield["value"]),
        )
        for record, field_pos, field, sub_pos, subfield in subfields(data)
        if field["tag"] in ("020", "022") and subfield["code"] == "a"
    ]
    assert_rows_equal(quality.validate_standard_numbers(spark, data.folder), expected)


def test_resolve_linking_entries(spark, data):
    bib_ids_by_number = {}
    for record in data.records:
        for number in filter(None, record_values(record, ["035"], "a")):
            bib_ids_by_number.setdefault(number, set()).add(record["bib_id"])
    expected = []
    for record, field_pos, field, sub_pos, subfield in subfields(data):
        if subfield["code"] == "w" and re.fullmatch(
            "7[67][0-9]|78[0-7]", field["tag"] or ""
        ):
            target_ids = bib_ids_by_number.get(subfield["value"], set()) - {
                record["bib_id"]
            }
            expected.append(
                (
                    record["bib_id"],
                    field_pos,
                    sub_pos,
                    field["tag"],
                    subfield["value"],
                    len(target_ids),
                    min(target_ids, default=None),
                )
            )
    assert_rows_equal(quality.resolve_linking_entries(spark, data.folder), expected)


def test_duplicate_record_clusters(spark, data):
    match_keys = {
        record["bib_id"]: {
            ("union", number) for number in by_hand.union_numbers(record)
        }
        | by_hand.valid_numbers("020", record_values(record, ["020"], "a"))
        for record in data.records
    }
    expected = [
        (bib_id, min(cluster), len(cluster))
        for bib_id, cluster in by_hand.connected_components(match_keys).items()
    ]
    assert_rows_equal(quality.duplicate_record_clusters(spark, data.folder), expected)


def test_heading_conflicts(spark, data):
    authorities = {row["lc_id"]: row for row in data.authorities}
    expected = []
    for (authority_id, heading), group in group_by_key(
        data.headings, lambda row: (lc_id(row[2]), heading_text(row[2]))
    ).items():
        authority = authorities.get(authority_id)
        if authority and heading not in (None, authority["heading"]):
            is_normalized_match = re.sub(" +", " ", fold(heading)) == re.sub(
                " +", " ", fold(authority["heading"])
            )
            kind = (
                "variant"
                if heading in (authority["variants"] or [])
                else "form" if is_normalized_match else "other"
            )
            expected.append(
                (
                    authority_id,
                    heading,
                    authority["heading"],
                    kind,
                    len(group),
                    len({row[0]["bib_id"] for row in group}),
                )
            )
    assert_rows_equal(quality.heading_conflicts(spark, data.folder), expected)


def test_fuzzy_heading_candidates(spark, data):
    unlinked_keys = {
        by_hand.heading_key(field)
        for _, _, field in data.headings
        if heading_text(field) and not lc_id(field)
    }
    authorities_by_kind = group_by_key(
        (
            (row, fold(row["heading"]), set(fold(row["heading"])))
            for row in data.authorities
        ),
        lambda row: row[0]["tag"][-2:],
    )
    expected = []
    for kind, heading in unlinked_keys - data.namesakes.keys():
        chars = set(fold(heading))
        for authority, candidate, candidate_chars in authorities_by_kind.get(kind, []):
            # Prefilter on character sets: each edit adds at most one character and removes at most one.
            if (
                len(chars ^ candidate_chars) <= 4
                and (distance := by_hand.edit_distance(fold(heading), candidate)) <= 2
            ):
                expected.append(
                    (heading, authority["lc_id"], authority["heading"], distance)
                )
    assert_rows_equal(quality.fuzzy_heading_candidates(spark, data.folder), expected)


def test_resolve_replaced_authorities(spark, data):
    successors = {row["lc_id"]: row["replaced_by"] for row in data.authorities}
    usage_counts = Counter(lc_id(field) for _, _, field in data.fields)

    def resolve_chain(authority_id):
        visited = set()
        while successors.get(authority_id) is not None:
            if authority_id in visited:
                return "loop", None, None
            visited.add(authority_id)
            authority_id = successors[authority_id]
        return (
            ("resolved", authority_id, len(visited))
            if authority_id in successors
            else ("dangling", None, None)
        )

    expected = [
        (old_id, *resolve_chain(old_id), usage_counts[old_id])
        for old_id in successors
        if successors[old_id] is not None
    ]
    assert_rows_equal(
        quality.resolve_replaced_authorities(spark, data.folder), expected
    )
