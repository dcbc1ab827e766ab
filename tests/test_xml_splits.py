"""Tests for reading large MARCXML files in splits. All inputs are synthetic, and many are deliberately malformed."""

import re
from random import Random

import pytest
from pyspark.sql.functions import isnull, length, spark_partition_id

from shelflink.plans.exports import split_marcxml_files
from shelflink.sources.inbox import Inbox
from shelflink.sources.marcxml import read_marcxml
from shelflink.sources.xml_splits import read_splits
from tests.support import made_up
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    write_input_files,
    read_published,
    recorded_plans,
    rows,
    texts,
)

FAKE_RECORD = "<record><leader>fake</leader></record>"
XML_FRAGMENTS = [
    "<m:record><leader>é &known; 😀</leader></m:record>",
    "<record/>",
    f"<record note='a/>' other=\">\"><leader><![CDATA[</leader></record>{FAKE_RECORD * 3}<!--]]></leader></record>",
    f"<!--{FAKE_RECORD * 4}<![CDATA[-->",
    f"<?skip {FAKE_RECORD * 2} <!-- ?>",
    f"<wrapper>{FAKE_RECORD * 3}<empty a='1'/></wrapper>",
    "\n text --> ?> /> ",
]
XML_HEADER = f"\ufeff<?xml version='1.0'?><!--{FAKE_RECORD}--><!DOCTYPE c [<!ENTITY known '<b>!</b>'>]><m:collection xmlns:m='a>b'>"
XML_FOOTER = f"</m:collection><!--{FAKE_RECORD}-->\n"


def files():
    rng = Random(0)
    bodies = ["".join(rng.choices(XML_FRAGMENTS, k=25)) for _ in range(6)]
    valid = [
        XML_HEADER + body + XML_FOOTER for body in (*bodies, XML_FRAGMENTS[3] * 9)
    ] + [f"<collection/>{XML_FRAGMENTS[3] * 3}"]
    body = bodies[0]
    faults = [
        "<record>",
        "</record>",
        "<!-- -- -->",
        "&unknown;",
        "<a><b></a></b>",
        "<x:y/>",
        "<",
    ]
    invalid = [
        XML_HEADER + body + fault + body + XML_FOOTER
        for fault in (*faults, f"{XML_FOOTER}<m:collection>")
    ] + [" " * 900, ""]
    invalid += [
        XML_HEADER + body,
        valid[0] + "junk",
        valid[0] + "<!--",
        valid[0].replace("m:collection", "list"),
    ]
    return [
        *(text.encode() for text in valid + invalid),
        b"\xe9".join([(XML_HEADER + body).encode(), XML_FOOTER.encode()]),
    ]


@pytest.mark.parametrize("split_bytes", [37, 700])
def test_split_reads_match_whole_file_records_and_validity(
    spark, tmp_path, split_bytes
):
    for index, content in enumerate(files()):
        (tmp_path / f"{index}:.xml").write_bytes(content)

    def select_parse_results(documents):
        return documents.rows.select(
            "file_name", isnull("problem"), "n_records", "record_pos", "leader"
        )

    expected = rows(select_parse_results(read_marcxml(spark, str(tmp_path))))
    assert_rows_equal(
        select_parse_results(read_marcxml(spark, str(tmp_path), split_bytes)), expected
    )
    assert len({row[0] for row in expected if row[1]}) == 8 and "fake" not in {
        row[-1] for row in expected
    }


def test_single_file_is_read_in_parallel_splits_of_requested_size(spark, tmp_path):
    (tmp_path / "all.xml").write_text(
        made_up.build_collection_xml(map(made_up.record, range(5000)), "m:", "\n")
    )
    splits_df = read_splits(
        str(tmp_path), Inbox(spark, str(tmp_path), ".xml", "xml_text").listing(), 10_000
    )
    partition_ids, sizes = zip(
        *rows(splits_df.select(spark_partition_id(), length("xml_text")))
    )
    assert len(set(partition_ids)) == 8 and max(sizes) < 10_500


def test_split_contents_are_not_sent_to_python_in_arrow_batches(spark, tmp_path):
    (tmp_path / "all.xml").write_text(
        made_up.build_collection_xml(map(made_up.record, range(200)))
    )
    with recorded_plans(spark) as plans:
        records_df = read_marcxml(spark, str(tmp_path), split_bytes=2000).items
    arrow_inputs = re.findall(r"\) MapInArrow\nInput (.*)", "".join(plans))
    assert arrow_inputs and not any("xml_text" in columns for columns in arrow_inputs)
    assert_rows_equal(records_df.select("record_pos"), zip(range(200)))


def test_large_files_are_split_into_archives_in_record_order(spark, tmp_path):
    records = [
        made_up.record(index, made_up.field("245", f"a<{index}>"))
        for index in range(250)
    ]
    xml = made_up.build_collection_xml(records)
    xml_by_file = {
        "large.xml": xml,
        "cut.xml": xml[:-3],
        "small.xml": made_up.build_collection_xml(records[:1]),
    }
    input_dir = write_input_files(
        tmp_path / "in",
        [{"file_name": name, "xml": text} for name, text in xml_by_file.items()],
        "xml",
    )

    result_df = split_marcxml_files(
        spark, input_dir, str(tmp_path / "out"), records_per_file=100, split_bytes=3000
    )

    expected_parts = {
        f"large_{offset // 100:06}.xml.tar.gz": (
            "large.xml",
            offset,
            records[offset : offset + 100],
        )
        for offset in (0, 100, 200)
    }
    expected_parts["small_000000.xml.tar.gz"] = "small.xml", 0, records[:1]
    assert_rows_equal(
        result_df,
        [
            (name, file, offset, f"{offset:04}", len(part))
            for name, (file, offset, part) in expected_parts.items()
        ],
    )
    output_dir = read_published(spark, tmp_path / "out")
    assert read_archived_record_texts(output_dir / "archives") == {
        name: texts(part) for name, (_, _, part) in expected_parts.items()
    }
    assert column(output_dir / "quarantine", "file_name") == ["cut.xml"]
