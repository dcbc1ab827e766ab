import re
from collections import Counter

from shelflink.plans import enhancement
from shelflink.schemas import CONTROLFIELDS_TYPE, DATAFIELDS_TYPE
from shelflink.storage.keyed_table import KeyedTable
from tests.support import by_hand, made_up
from tests.support.by_hand import control, count_links, group_by_key, host, text
from tests.support.results import (
    assert_rows_equal,
    read_text_lines,
    read_published,
    recorded_plans,
    rows,
    texts,
    read_record_texts,
)


def trace_subfields(data):
    """Return (record, field position, field, subfield) for every original or appended subfield."""
    return [
        (record, position, field, subfield)
        for record in data.enhanced
        for position, field in enumerate(record["datafields"])
        for subfield in field["trace"]
    ]


def links_per_host(data):
    links = [
        (record, subfield)
        for record, _, _, subfield in trace_subfields(data)
        if subfield["code"] == "0" and by_hand.survives(subfield)
    ]
    links_by_host = group_by_key(links, lambda link: host(link[1]["value"]))
    links_by_host.pop(None, None)
    return links_by_host


def edited(record, edit_fn):
    return dict(
        record,
        datafields=[
            dict(field, subfields=edit_fn(field)) for field in record["datafields"]
        ],
    )


def without_prefixes(field):
    return [
        (
            dict(subfield, value=subfield["value"].replace("(uri) ", ""))
            if subfield["code"] == "0" and subfield["value"]
            else subfield
        )
        for subfield in field["subfields"]
    ]


def count_containing(record, substring):
    return sum(
        substring in (value or "")
        for field in record["datafields"]
        for value in by_hand.values(field, "0")
    )


def assert_edited(result_df, data, edit_fn):
    records = [edited(record, edit_fn) for record in data.records]
    assert_rows_equal(
        result_df,
        [(record["bib_id"], count_links(record), text(record)) for record in records],
    )


def test_adds_heading_links_in_precedence_order(spark, tmp_path):
    heading = made_up.field(
        "700",
        "aAsh, Ann,",
        f"0(uri) {made_up.NAMES_URI_PREFIX}n1",
        "0http://names.example/viaf/sourceID/LC|n1",
        "0https://sys.example/resolver/wikidata/lc/n1",
        "0https://fast.example/old",
    )
    lookup_rows = [
        {"wd": "Q10", "p244": "n1", "wp": "The later entity"},
        {
            "wd": "Q9",
            "p244": "n1",
            "wp": "Ann Ash",
            "p214": "77",
            "p245": "5",
            "p1014": "6",
            "p2163": "new",
        },
    ]
    data_dir = made_up.write_tables(
        tmp_path, bib_records=[made_up.record(1, heading)], id_lookup=lookup_rows
    )

    result_row = enhancement.enhance_records(spark, data_dir).first()

    assert (result_row.n_before, result_row.n_after, result_row.changed) == (4, 6, True)
    assert result_row.marc_text.splitlines()[-1].split("$0") == [
        "700   $aAsh, Ann,",
        "http://id.example/authorities/names/n1",
        "https://names.example/viaf/77",
        "https://fast.example/old",
        "https://facts.example/wiki/Q9",
        "https://pedia.example/wiki/Ann_Ash",
        "https://terms.example/term/6?again=6",
    ]


def test_enhance_records(spark, data):
    expected = [
        (r["bib_id"], r["n_before"], r["n_after"], r["changed"], text(r))
        for r in data.enhanced
    ]
    assert_rows_equal(enhancement.enhance_records(spark, data.folder), expected)


def test_changed_records(spark, data, tmp_path):
    changed_records = [record for record in data.enhanced if record["changed"]]
    result_df = enhancement.changed_records(spark, data.folder, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            (r["bib_id"], control(r), r["n_before"], r["n_after"], text(r))
            for r in changed_records
        ],
    )
    assert read_record_texts(read_published(spark, tmp_path) / "changed") == sorted(
        texts(changed_records)
    )
    assert read_text_lines(read_published(spark, tmp_path) / "changed_ids") == sorted(
        filter(None, map(control, changed_records))
    )


def test_strip_resolver_links(spark, data):
    def remove_resolver_links(field):
        return [
            subfield
            for subfield in field["subfields"]
            if subfield["code"] != "0"
            or "resolver/wikidata" not in (subfield["value"] or "")
        ]

    expected = []
    for record in data.records:
        stripped_record = edited(record, remove_resolver_links)
        counts = count_links(record) - count_links(stripped_record), count_containing(
            stripped_record, "(uri) "
        )
        expected.append(
            (record["bib_id"], *counts, text(edited(stripped_record, without_prefixes)))
        )
    assert_rows_equal(enhancement.strip_resolver_links(spark, data.folder), expected)


def test_strip_uri_prefix(spark, data):
    expected = [
        (r["bib_id"], count_containing(r, "(uri) "), text(edited(r, without_prefixes)))
        for r in data.records
    ]
    assert_rows_equal(enhancement.strip_uri_prefix(spark, data.folder), expected)


def test_rewrite_viaf_links(spark, data):
    def rewrite_links(field):
        subfields = [dict(subfield) for subfield in field["subfields"]]
        links = [
            subfield
            for subfield in subfields
            if subfield["code"] == "0" and subfield["value"]
        ]
        placeholders = [
            link
            for link in links
            if "/viaf/sourceID/LC" in link["value"] or "/viaf/LC|" in link["value"]
        ]
        for source, url in by_hand.source_links(
            data.chosen.get(by_hand.lc_id(field), {}), data.registry
        ):
            if source["prop"] == "p214" and placeholders:
                placeholders[-1]["value"] = url
        return subfields

    assert_edited(
        enhancement.rewrite_viaf_links(spark, data.folder), data, rewrite_links
    )


def test_append_links(spark, data):
    def append_links(field):
        return field["subfields"] + [
            subfield
            for subfield in by_hand.trace(field, data.chosen, data.registry)
            if subfield["source"]
        ]

    assert_edited(enhancement.append_links(spark, data.folder), data, append_links)


def test_dedupe_links_by_host(spark, data):
    def dedupe_links(field):
        subfields = without_prefixes(field)
        hosts = [
            host(subfield["value"]) if subfield["code"] == "0" else None
            for subfield in subfields
        ]
        return [
            subfield
            for i, subfield in enumerate(subfields)
            if hosts[i] is None or hosts[i] not in hosts[:i]
        ]

    assert_edited(
        enhancement.dedupe_links_by_host(spark, data.folder), data, dedupe_links
    )


def test_reenhance_affected_records(spark, data, tmp_path):
    reenhanced_records = [
        data.enhance(record, data.rebuilt_chosen) for record in data.records
    ]
    expected = [
        (new["bib_id"], old["n_after"], new["n_after"], text(new))
        for old, new in zip(data.enhanced, reenhanced_records)
        if text(old) != text(new)
    ]
    schema = f"bib_id bigint, leader string, controlfields {CONTROLFIELDS_TYPE}, datafields {DATAFIELDS_TYPE}"
    enhanced_table = KeyedTable(spark, f"{tmp_path}/enhanced", schema, ["bib_id"])
    for _ in range(2):
        assert_rows_equal(
            enhancement.reenhance_affected_records(spark, data.folder, str(tmp_path)),
            expected,
        )
        stored_records = map(by_hand.plain, enhanced_table.read().toArrow().to_pylist())
        assert sorted((r["bib_id"], text(r)) for r in stored_records) == sorted(
            (r["bib_id"], text(r)) for r in reenhanced_records
        )


def test_reenhance_shuffles_full_records_only_once(like_a_cluster, data):
    with recorded_plans(like_a_cluster) as plans:
        enhancement.reenhance_affected_records(like_a_cluster, data.folder)
    record_shuffle_pattern = re.compile(
        r"\) Exchange\nInput \[\d+\]: \[.*\b(datafields|first)#"
    )
    assert sum(bool(record_shuffle_pattern.search(plan)) for plan in plans) == 1


def test_review_sample(spark, data, tmp_path):
    changed_by_id = {
        record["bib_id"]: record for record in data.enhanced if record["changed"]
    }
    stratum_sizes = Counter(
        record["collection_code"] for record in changed_by_id.values()
    )

    sample_rows = rows(enhancement.review_sample(spark, data.folder, str(tmp_path)))

    sampled_records = [
        changed_by_id[bib_id] for bib_id in {row[0] for row in sample_rows}
    ]
    assert Counter(sample_rows) == Counter(
        (
            r["bib_id"],
            r["collection_code"],
            stratum_sizes[r["collection_code"]],
            r["n_before"],
            r["n_after"],
            text(r),
        )
        for r in sampled_records
    )
    assert Counter(r["collection_code"] for r in sampled_records) == {
        code: min(size, 20) for code, size in stratum_sizes.items()
    }
    assert read_record_texts(read_published(spark, tmp_path)) == sorted(
        texts(sampled_records)
    )


def test_review_sample_depends_on_seed_not_row_order(spark, tmp_path):
    records = [
        made_up.record(bib_id, made_up.make_linked_field("100", "n1"))
        for bib_id in range(200)
    ]

    def sample_bib_ids(dir_name, input_records, seed):
        data_dir = made_up.write_tables(
            tmp_path / dir_name,
            bib_records=input_records,
            id_lookup=[{"wd": "Q1", "p244": "n1"}],
        )
        return {
            row.bib_id
            for row in enhancement.review_sample(spark, data_dir, seed=seed).collect()
        }

    sampled_ids = sample_bib_ids("forward", records, 0)
    assert (
        sampled_ids
        == sample_bib_ids("backward", records[::-1], 0)
        != sample_bib_ids("reseeded", records, 1)
    )
    assert min(sampled_ids) < 50 and max(sampled_ids) > 150


def test_links_by_host(spark, data):
    expected = [
        (
            hostname,
            len(links),
            len({record["bib_id"] for record, _ in links}),
            sum(bool(subfield["source"]) for _, subfield in links),
        )
        for hostname, links in links_per_host(data).items()
    ]
    assert_rows_equal(enhancement.links_by_host(spark, data.folder), expected)


def test_link_counts_by_source(spark, data):
    candidates_by_source = group_by_key(
        (row for row in trace_subfields(data) if row[3]["source"]),
        lambda row: row[3]["source"]["ord"],
    )
    expected = []
    for source in data.registry:
        candidates = candidates_by_source.get(source["ord"], [])
        retained_bib_ids = [
            record["bib_id"]
            for record, _, _, subfield in candidates
            if by_hand.survives(subfield)
        ]
        if source["prop"] != "p214":
            expected.append(
                (
                    source["prop"],
                    source["source_label"],
                    len(candidates),
                    len(retained_bib_ids),
                    len(set(retained_bib_ids)),
                )
            )
    assert_rows_equal(enhancement.link_counts_by_source(spark, data.folder), expected)


def test_host_conflicts(spark, data):
    def get_conflict_key(dropped_link):
        retained_source = dropped_link[1]["winner"]["source"]
        return dropped_link[1]["source"]["prop"], (
            retained_source["prop"] if retained_source else "existing"
        )

    dropped_links = [
        (field, subfield)
        for _, _, field, subfield in trace_subfields(data)
        if subfield["source"] and not by_hand.survives(subfield)
    ]
    expected = [
        (
            *key,
            len(group),
            sum(
                subfield["value"] != subfield["winner"]["value"]
                for _, subfield in group
            ),
            len({field["lc_id"] for field, _ in group}),
        )
        for key, group in group_by_key(dropped_links, get_conflict_key).items()
    ]
    assert_rows_equal(enhancement.host_conflicts(spark, data.folder), expected)


def test_enhancement_change_log(spark, data):
    expected = [
        (
            record["bib_id"],
            position,
            subfield["sub_pos"],
            subfield["fate"],
            subfield["old"],
            subfield["value"] if by_hand.survives(subfield) else None,
        )
        for record, position, _, subfield in trace_subfields(data)
        if subfield["fate"] == "added" or (subfield["fate"] and not subfield["source"])
    ]
    assert_rows_equal(enhancement.enhancement_change_log(spark, data.folder), expected)


def test_approx_distinct_links(spark, data):
    urls_by_host = {
        hostname: [subfield["value"] for _, subfield in links]
        for hostname, links in links_per_host(data).items()
    }
    urls_by_host[None] = [url for urls in urls_by_host.values() for url in urls]
    result_rows = rows(enhancement.approx_distinct_links(spark, data.folder))
    assert Counter(row[:2] for row in result_rows) == Counter(
        (hostname, len(urls)) for hostname, urls in urls_by_host.items()
    )
    for hostname, _, approx_count in result_rows:
        exact_count = len(set(urls_by_host[hostname]))
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_link_gain_quantiles(spark, data):
    records_by_collection = group_by_key(
        data.enhanced, lambda record: record["collection_code"]
    )
    result_rows = rows(enhancement.approx_link_gain_quantiles(spark, data.folder))
    assert Counter(row[0] for row in result_rows) == Counter(
        records_by_collection.keys()
    )
    for code, n_records, max_gain, *quantiles in result_rows:
        gains = sorted(
            record["n_after"] - record["n_before"]
            for record in records_by_collection[code]
        )
        assert (n_records, max_gain) == (len(gains), gains[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            gains_within_tolerance = {
                gain
                for rank, gain in enumerate(gains, 1)
                if abs(rank - probability * n_records) <= 0.01 * n_records + 1
            }
            assert estimate in gains_within_tolerance
