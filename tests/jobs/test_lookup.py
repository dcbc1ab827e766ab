from collections import Counter
from itertools import combinations

import pytest

from shelflink.operators.lookup import build_authority_links
from shelflink.plans import lookup
from shelflink.schemas import LOOKUP_COLUMNS
from shelflink.sources.tables import Tables
from tests.support import by_hand, made_up
from tests.support.by_hand import get_nested, first, group_by_key, lc_ids, source_links
from tests.support.results import (
    assert_rows_equal,
    column,
    write_dump_files,
    read_published,
)


def old_and_new_lookups(data):
    def empty_to_null(row):
        return {name: row[name] or None for name in LOOKUP_COLUMNS}

    old = {
        wd: empty_to_null(row)
        for wd, row in by_hand.first_row_per_key(data.lookup, "wd").items()
    }
    return old, {
        wd: empty_to_null(by_hand.lookup_row(item)) for wd, item in data.items.items()
    }


@pytest.mark.sample_tables
def test_build_lookup(spark, data, tmp_path):
    positions = {line["line_no"]: index for index, line in enumerate(data.lines)}
    expected = [
        (positions[item["line_no"]], *by_hand.lookup_row(item).values())
        for item in data.item_lines
    ]
    out_dir = str(tmp_path / "out")

    lookup.build_lookup(
        spark, write_dump_files(tmp_path / "earlier", data.lines[:9]), out_dir
    )
    assert_rows_equal(
        lookup.build_lookup(
            spark, write_dump_files(tmp_path / "dump", data.lines), out_dir
        ),
        expected,
    )

    stored_df = spark.read.parquet(
        str(read_published(spark, out_dir) / "id_lookup.parquet")
    )
    assert tuple(stored_df.columns) == LOOKUP_COLUMNS
    assert_rows_equal(stored_df, [row[1:] for row in expected])


def test_rejects_malformed_lines_and_tolerates_duplicate_json_keys(spark, tmp_path):
    def claim_json(prop, value):
        return f'"{prop}":[{{"mainsnak":{{"datavalue":{{"value":{value}}}}}}}]'

    # Synthetic lines with deliberately malformed JSON or an unexpected structure.
    lc_claim = claim_json("P244", '"n1"')
    duplicate_keys = '{"a":1,"a":2}'
    valid_lines = [
        f'{{"id":"Q1","sitelinks":[],"claims":{{{lc_claim},{claim_json("P9", duplicate_keys)}}}}},',
        f'{{"id":"Q2","claims":{{{lc_claim},{claim_json("P214", duplicate_keys)}}}}}',
        f'{{"id":"Q0","id":"Q3","_seal":"x","claims":{{{lc_claim}}}}}',
        f'{{"id":"Q3","claims":{{{lc_claim}}}}} ',
    ]
    invalid_suffixes = [
        ',"type":"item"',
        ',"entity":{"id":"Q99"}',
        ',{"id":"Q98"}',
        ',{"_seal":1}]}',
        "]",
        ",,",
        ", ",
        " x",
    ]
    lines = made_up.dump(
        [
            *valid_lines,
            *('{"id":"Q7"}' + suffix for suffix in invalid_suffixes),
            '[{"id":"Q8"}]',
            '{"id":"Q9","n":NaN}',
        ]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    lookup_df = lookup.build_lookup(spark, write_dump_files(tmp_path / "dump", lines))
    audit_df = lookup.audit_dump_lines(
        spark, made_up.write_tables(tmp_path / "data", entity_dump=lines)
    )

    assert_rows_equal(
        lookup_df.select("wd", "p244", "p214"),
        [(wd, "n1", None) for wd in ("Q1", "Q2", "Q3", "Q3")],
    )
    assert_rows_equal(
        audit_df.groupBy("kind").sum("n_lines"),
        [("item", 3), ("superseded", 1), ("broken", len(invalid_suffixes) + 2)],
    )


def test_new_registry_entry_adds_link_source(spark, tmp_path):
    isni = dict(
        ord=1,
        prop="p213",
        source_label="ISNI",
        url_template="https://isni.example/$1",
        space_as="",
    )
    item = {
        "id": "Q1",
        "claims": {
            "P244": [made_up.make_claim("n1")],
            "P213": [made_up.make_claim("0000 0001 2345 678X")],
        },
    }
    data_dir = made_up.write_tables(tmp_path / "data", link_sources=[isni])
    out_dir = str(tmp_path / "out")

    lookup.build_lookup(
        spark,
        write_dump_files(tmp_path / "dump", made_up.dump([item])),
        out_dir,
        data_dir,
    )

    links_df = build_authority_links(
        Tables(spark, str(read_published(spark, out_dir))).lookup,
        Tables(spark, data_dir).link_sources,
    )
    assert_rows_equal(
        links_df.selectExpr("lc_id", "explode(offers.url)"),
        [("n1", "https://isni.example/000000012345678X")],
    )


def test_list_entities(spark, data):
    expected = [
        (
            line["line_no"],
            entity["id"],
            entity.get("lastrevid"),
            "Q" in entity["id"],
            get_nested(entity, "sitelinks", "enwiki", "title"),
        )
        for line in data.lines
        if (entity := by_hand.read_entity(line["line_text"]))
    ]
    assert_rows_equal(lookup.list_entities(spark, data.folder), expected)


def test_audit_dump_lines(spark, data, tmp_path):
    def classify_line(line):
        entity = by_hand.read_entity(line["line_text"])
        if not line["line_text"].strip(" "):
            return "blank"
        if line["line_text"] in ("[", "]"):
            return "bracket"
        if entity and "Q" in entity["id"]:
            return (
                "item"
                if data.items[entity["id"]]["line_no"] == line["line_no"]
                else "superseded"
            )
        return "other_entity" if entity else "broken"

    groups = group_by_key(
        data.lines, lambda line: (line["dump_file"], classify_line(line))
    )
    result = lookup.audit_dump_lines(spark, data.folder, str(tmp_path))
    assert_rows_equal(
        result,
        [(*key, len(lines), lines[0]["line_no"]) for key, lines in groups.items()],
    )
    malformed_line_nos = [
        line["line_no"] for line in data.lines if classify_line(line) == "broken"
    ]
    assert (
        column(read_published(spark, tmp_path) / "quarantine", "line_no")
        == malformed_line_nos
    )


def test_choose_lookup_rows(spark, data):
    rows_by_lc_id = group_by_key(data.lookup, lambda row: row["p244"])
    expected = [
        (
            authority_id,
            row["wd"],
            row["wp"],
            row["p214"],
            sum(map(bool, row.values())),
            len(rows_by_lc_id[authority_id]),
            len({candidate["wd"] for candidate in rows_by_lc_id[authority_id]}),
        )
        for authority_id, row in data.chosen.items()
    ]
    assert_rows_equal(lookup.choose_lookup_rows(spark, data.folder), expected)


def test_expand_lookup_links(spark, data):
    expected = [
        (row["wd"], source["ord"], source["prop"], url, by_hand.host(url))
        for row in data.lookup
        for source, url in source_links(row, data.registry)
    ]
    assert_rows_equal(lookup.expand_lookup_links(spark, data.folder), expected)


def test_unsafe_lookup_values(spark, data):
    def get_unsafe_reason(value):
        if value.startswith(("http://", "https://")):
            return "is_url"
        if value != value.strip(" "):
            return "padded"
        return (
            "unsafe_character"
            if any(char < " " or char in '"\\<>#?%' for char in value)
            else None
        )

    expected = {
        (row["wd"], source["prop"], value, get_unsafe_reason(value), url)
        for row in data.lookup
        for source, url in source_links(row, data.registry)
        if get_unsafe_reason(value := row[source["prop"]])
    }
    assert_rows_equal(lookup.unsafe_lookup_values(spark, data.folder), expected)


def test_lookup_diff(spark, data):
    old, new = old_and_new_lookups(data)
    expected = []
    for wd in old | new:
        for name in LOOKUP_COLUMNS if wd in old and wd in new else ["wd"]:
            before = old.get(wd, {}).get(name)
            after = new.get(wd, {}).get(name)
            if before != after:
                change_type = (
                    "changed" if before and after else "added" if after else "removed"
                )
                expected.append((wd, name, change_type, before, after))
    assert_rows_equal(lookup.lookup_diff(spark, data.folder), expected)


def test_lookup_upsert(spark, data, tmp_path):
    stored, new = old_and_new_lookups(data)
    for _ in range(2):
        outcomes = {
            wd: (
                "inserted"
                if wd not in stored
                else "unchanged" if stored[wd] == new[wd] else "updated"
            )
            for wd in new
        }
        stored = stored | new
        expected = [
            (*row.values(), outcomes.get(wd, "kept")) for wd, row in stored.items()
        ]
        assert_rows_equal(
            lookup.lookup_upsert(spark, data.folder, str(tmp_path)), expected
        )


def test_first_claim_conflicts(spark, data):
    registered_props = {source["prop"].lower() for source in data.registry}
    expected = []
    for wd, item in data.items.items():
        for prop, claims in (item.get("claims") or {}).items():
            ranked = [
                (
                    get_nested(claim, "mainsnak", "datavalue", "value") or None,
                    claim.get("rank"),
                )
                for claim in claims
            ]
            preferred = [
                value for value, rank in ranked if value and rank == "preferred"
            ]
            best_value = first(
                preferred
                + [value for value, rank in ranked if value and rank != "deprecated"]
            )
            first_value = first(value for value, _ in ranked)
            if prop.lower() in registered_props and first_value != best_value:
                expected.append(
                    (wd, prop.lower(), first_value, best_value, len(claims))
                )
    assert_rows_equal(lookup.first_claim_conflicts(spark, data.folder), expected)


def test_candidate_sources(spark, data):
    registered_props = {source["prop"].lower() for source in data.registry}
    lc_ids_by_prop = {}
    for item in data.items.values():
        for prop in item.get("claims") or {}:
            is_identifier = (
                get_nested(item, "claims", prop, 0, "mainsnak", "datatype")
                == "external-id"
            )
            if (
                is_identifier
                and by_hand.first_claim_value(item, prop)
                and prop.lower() not in registered_props
            ):
                lc_ids_by_prop.setdefault(prop.lower(), []).append(
                    by_hand.first_claim_value(item, "P244")
                )
    refs_by_lc_id = group_by_key(
        (
            (authority_id, record["bib_id"])
            for record in data.records
            for authority_id in lc_ids(record)
        ),
        lambda ref: ref[0],
    )
    expected = []
    for prop, authority_ids in lc_ids_by_prop.items():
        bib_ids = [
            bib_id
            for authority_id in set(authority_ids)
            for _, bib_id in refs_by_lc_id.get(authority_id, [])
        ]
        expected.append((prop, len(authority_ids), len(bib_ids), len(set(bib_ids))))
    assert_rows_equal(lookup.candidate_sources(spark, data.folder), expected)


def test_source_overlap(spark, data):
    matched_ids = {
        authority_id for record in data.records for authority_id in lc_ids(record)
    } & data.chosen.keys()
    props_per_authority = [
        [
            source["prop"]
            for source, _ in source_links(data.chosen[authority_id], data.registry)
        ]
        for authority_id in matched_ids
    ]
    prop_counts = Counter(prop for props in props_per_authority for prop in props)
    pair_counts = Counter(
        pair for props in props_per_authority for pair in combinations(props, 2)
    )
    expected = [
        (
            a,
            b,
            prop_counts[a],
            prop_counts[b],
            n,
            n / (prop_counts[a] + prop_counts[b] - n),
        )
        for (a, b), n in pair_counts.items()
    ]
    assert_rows_equal(lookup.source_overlap(spark, data.folder), expected)


def test_entity_clusters(spark, data):
    match_keys = {
        wd: {
            (name, row[name])
            for row in entity_rows
            for name in ("p244", "p214", "p2163")
            if row[name]
        }
        for wd, entity_rows in group_by_key(data.lookup, lambda row: row["wd"]).items()
    }
    expected = [
        (
            wd,
            min(cluster, key=lambda entity_id: (len(entity_id), entity_id)),
            len(cluster),
        )
        for wd, cluster in by_hand.connected_components(match_keys).items()
    ]
    assert_rows_equal(lookup.entity_clusters(spark, data.folder), expected)
