"""Tests for file readers and writers. The malformed and malicious documents are synthetic test data."""

import json

import pytest
from pyspark import TaskContext

from shelflink.functions.marc import record_text
from shelflink.functions.text import safe_file_name
from shelflink.operators.lookup import extract_lookup_rows
from shelflink.sinks import files as file_sink
from shelflink.sinks.archives import write_archives
from shelflink.sinks.files import write_files
from shelflink.sinks.lists import write_id_list
from shelflink.sinks.marcxml import serialize_records
from shelflink.sinks.triples import write_ntriples
from shelflink.sources.dump import read_dump
from shelflink.sources.marcxml import parse_marcxml, read_marcxml
from shelflink.sources.tables import MAX_CONFIG_ROWS, Tables, collect_config_rows
from tests.support import by_hand, made_up
from tests.support.by_hand import group_by_key
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    get_executed_plan,
    read_text_lines,
    rows,
    texts,
)


def parse_documents(spark, *documents):
    return parse_marcxml(
        spark.createDataFrame(
            list(enumerate(documents)), "file_no int, xml_text string"
        )
    )


def test_values_are_decoded_but_not_trimmed(spark):
    xml = """\ufeff<?xml version="1.0" encoding="ISO-8859-1"?><!-- sent monthly -->
    <m:collection xmlns:m="urn:marc"><m:note><m:record/></m:note><m:record><m:datafield m:tag="245" ind2=" ">
      <m:subfield code="a">  </m:subfield>
      <m:subfield code="b">é &amp; <![CDATA[<b>]]><!-- remark --> &#x1F332;&#13;</m:subfield>
    </m:datafield></m:record></m:collection>"""
    assert_rows_equal(
        parse_documents(spark, xml).items.select(record_text()),
        [("\n245  $a  $bé & <b> \U0001f332\r",)],
    )


def test_rejects_xxe_and_entity_expansion_attacks(spark):
    xxe_xml = '<!DOCTYPE collection [<!ENTITY e SYSTEM "file:///no/such/file">]><collection>&e;</collection>'
    nested_entities = "".join(
        f'<!ENTITY e{level} "{f"&e{level - 1};" * 10}">' for level in range(1, 12)
    )
    billion_laughs_xml = f'<!DOCTYPE collection [<!ENTITY e0 "ha">{nested_entities}]><collection>&e11;</collection>'
    assert_rows_equal(
        parse_documents(spark, xxe_xml, billion_laughs_xml).unreadable.select(
            "file_no"
        ),
        [(0,), (1,)],
    )


def test_large_file_is_parsed_atomically_and_in_order(spark):
    records = [
        made_up.record(bib_id, made_up.field("245", "a" + "é\U0001f332" * 60))
        for bib_id in range(3000)
    ]
    xml = made_up.build_collection_xml(records)
    parsed_df = parse_documents(spark, xml, xml[:-1], xml).items.select(
        "file_no", "record_pos", record_text()
    )
    assert_rows_equal(
        parsed_df,
        [(file_no, *row) for file_no in (0, 2) for row in enumerate(texts(records))],
    )


def test_archive_merges_blocks_from_multiple_tasks(like_a_cluster, tmp_path):
    archive_names = ["large.xml.tar.gz"] * 9 + ["é" * 60 + ".xml.tar.gz"]
    records = [
        made_up.record(bib_id, source_file=archive_names[bib_id % 10])
        for bib_id in range(2000)
    ]
    records_df = Tables(
        like_a_cluster, made_up.write_tables(tmp_path / "in", bib_records=records[::-1])
    ).records
    serialized_df = serialize_records(records_df).withColumnRenamed(
        "source_file", "archive_name"
    )

    manifests = [
        rows(write_archives(serialized_df, str(tmp_path / "new folder"), ["bib_id"]))
        for _ in range(2)
    ]

    expected = {
        name: texts(group)
        for name, group in group_by_key(
            records, lambda record: record["source_file"]
        ).items()
    }
    assert read_archived_record_texts(tmp_path / "new folder") == expected
    assert all(
        (tmp_path / "new folder" / name).stat().st_size == size
        for name, size, _ in manifests[1]
    )


def test_task_failure_mid_write_leaves_no_partial_file(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_no, batch in enumerate(batches):
            if batch_no == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch

    chunks_df = spark.range(50_000, numPartitions=1).selectExpr(
        "concat(id DIV 25000, '.txt') path", "concat(id, ' ') content"
    )
    manifest_df = write_files(
        chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), str(tmp_path)
    )

    assert_rows_equal(manifest_df.select("path"), [("0.txt",), ("1.txt",)])
    actual = [
        int(value)
        for file in sorted(tmp_path.glob("[!.]*"))
        for value in file.read_text().split()
    ]
    assert actual == list(range(50_000))


def test_dump_line_numbers_are_contiguous_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for name, line_numbers in (("b.json", range(300, 900)), ("a.json", range(300))):
        (tmp_path / name).write_text(
            "".join(f"line {line_no}\n" for line_no in line_numbers)
        )
    lines_df = read_dump(session, str(tmp_path)).drop("dump_file")
    assert_rows_equal(
        lines_df, [(line_no, f"line {line_no}") for line_no in range(900)]
    )


def test_malformed_entity_handling_matches_strict_json_parser(spark):
    claims = {
        "P244": [made_up.make_claim("n1")],
        "P9": [made_up.make_claim({"a": [1.5, None, True]})],
        "P214": [made_up.make_claim("7")],
    }
    valid = (
        json.dumps(
            {"id": "Q1", "sitelinks": {"enwiki": {"title": "é"}}, "claims": claims},
            separators=",:",
        )
        + ","
    )
    lines = [
        valid[:pos] + suffix
        for pos in range(len(valid))
        for suffix in ("", ",", "}", valid[pos + 1 :])
    ]
    lines += [
        valid[:pos] + char + valid[pos:]
        for pos in range(len(valid))
        for char in '{}[],"0 \t'
    ]
    for value in ("", "text", 5, None, [], {}, [[]], [None]):
        variants = [
            value,
            [value],
            [{"mainsnak": value}],
            [{"mainsnak": {"datavalue": value}}],
        ]
        lines += [
            json.dumps(
                {"id": "Q2", "sitelinks": value, "claims": claims | {"P244": p244}}
            )
            for p244 in variants
        ]

    entities = {
        line_no: by_hand.read_entity(line) for line_no, line in enumerate(lines)
    }
    items = {
        line_no: entity
        for line_no, entity in entities.items()
        if entity and "Q" in entity["id"]
    }
    df = spark.createDataFrame(
        list(enumerate(lines)), "line_no bigint, line_text string"
    )
    assert_rows_equal(
        extract_lookup_rows(df),
        [
            (line_no, *by_hand.lookup_row(item).values())
            for line_no, item in items.items()
        ],
    )


def test_sanitized_file_names_are_unique_and_safe(spark):
    names = [
        "../up",
        "_hidden",
        ".hidden",
        "%2Ehidden",
        "a b",
        "a+b",
        "a/b",
        "*",
        "c:d",
        "é" * 99,
        "é" * 100,
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    safe_names = {row[0] for row in rows(df.select(safe_file_name("name")))}
    assert len(safe_names) == len(names)
    assert not any(
        name.startswith((".", "_")) or set(name) & set("/*:") or len(name) > 230
        for name in safe_names
    )


def test_files_are_read_and_parsed_in_single_map_in_arrow(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        made_up.build_collection_xml([made_up.record(1), made_up.record(2)])
    )
    records_df = read_marcxml(spark, str(tmp_path)).items.select(
        "file_name", "record_pos"
    )
    assert get_executed_plan(records_df).count("MapInArrow") == 1
    assert_rows_equal(records_df, [("a.xml", 0), ("a.xml", 1)])


def test_write_files_limits_batch_size(spark, tmp_path, monkeypatch):
    write_drafts = file_sink._write_drafts

    def check_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(batch.nbytes)
        return batch

    monkeypatch.setattr(
        file_sink,
        "_write_drafts",
        lambda *args: write_drafts(*args[:-1], map(check_size, args[-1])),
    )
    chunks_df = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS path", "repeat('x', 100000) AS content"
    )
    assert_rows_equal(
        write_files(chunks_df, str(tmp_path)).select("n_bytes"), [(100_000,)] * 100
    )


def test_id_list_has_one_line_per_id(spark, tmp_path):
    write_id_list(
        spark.createDataFrame([("a\nb",), (None,), ("c ",)], "id string"),
        "id",
        f"{tmp_path}/ids",
    )
    assert read_text_lines(tmp_path) == ["a\\nb", "c "]


def test_ntriples_are_escaped(spark, tmp_path):
    triples = [
        ("urn:a b", "http://p", "http://x/LC|é\t", False),
        ("urn:b", "http://p", 'say "\\"\n', True),
    ]
    schema = "triple_subject string, triple_predicate string, triple_object string, is_literal boolean"
    write_ntriples(spark.createDataFrame(triples, schema), f"{tmp_path}/triples")
    assert read_text_lines(tmp_path) == [
        "<urn:a%20b> <http://p> <http://x/LC%7Cé%09> .",
        r'<urn:b> <http://p> "say \"\\\"\n" .',
    ]


def test_rejects_oversized_config_table(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1))
