"""Tests for the bucketed links table. ``test_sql`` also checks the stored rows against the equivalent SQL."""

import pytest

from shelflink.operators.stored_links import load_bucketed_links
from shelflink.plans import archives, lookup, streams
from shelflink.sinks.deliveries import enhance_batch, read_completed_records
from shelflink.sources.archives import parse_archives
from shelflink.sources.tables import Tables
from shelflink.storage.bucketed import read_bucketed, write_bucketed
from tests.support import by_hand, made_up
from tests.support.results import (
    assert_rows_equal,
    write_input_files,
    get_executed_plan,
)


def test_another_session_prunes_buckets_and_preserves_files(
    spark, like_a_cluster, tmp_path
):
    table_dir = tmp_path / "it's 100% ours"
    write_bucketed(
        spark.range(1000).selectExpr("id", "named_struct('a b', -id) AS `order`"),
        "id",
        str(table_dir),
    )
    original_files = sorted(table_dir.iterdir())

    result = (
        read_bucketed(like_a_cluster, str(table_dir))
        .filter("id = 7")
        .groupBy("id")
        .sum("order.`a b`")
    )
    assert_rows_equal(result, [(7, -7)])
    assert "SelectedBucketsCount: 1 out of 8" in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(1), "id", str(table_dir))
    assert (
        sorted(table_dir.iterdir()) == original_files
        and not like_a_cluster.catalog.listTables()
    )


def test_stored_links_are_not_shuffled_under_different_session_config(
    spark, like_a_cluster, data, tmp_path
):
    lookup.store_links(spark, data.folder, str(tmp_path))
    records_df = (
        parse_archives(Tables(like_a_cluster, data.folder).export_archives)
        .stored()
        .items
    )
    plan = get_executed_plan(
        enhance_batch(
            records_df, load_bucketed_links(like_a_cluster, data.folder, str(tmp_path))
        )
    )
    join_to_scan_plan, is_bucketed, _ = plan.partition("LeftSemi")[2].partition(
        "Bucketed: true"
    )
    assert is_bucketed and not any(
        operator in join_to_scan_plan for operator in ("Exchange", "Sort")
    )


@pytest.mark.parametrize(
    "job", [archives.enhance_archives, streams.stream_enhance_archives]
)
def test_enhances_archives_from_stored_links_without_lookup_table(
    spark, data, tmp_path, job
):
    links_dir = str(tmp_path / "links")
    out_dir = str(tmp_path / "out")
    lookup.store_links(spark, data.folder, links_dir)
    input_dir = write_input_files(tmp_path / "inbox", data.archives, "archive_bytes")

    job(spark, str(tmp_path / "absent"), input_dir, out_dir, links_dir=links_dir)

    expected = [
        (archive["file_name"], position, by_hand.text(data.enhance(record)))
        for archive in data.archives
        for position, record in enumerate(archive["records"] or [])
    ]
    assert_rows_equal(
        read_completed_records(spark, out_dir).select(
            "file_name", "record_pos", "marc_text"
        ),
        expected,
    )


def test_replacing_stored_links_does_not_affect_existing_readers(spark, tmp_path):
    def store_and_load_links(name, lookup_rows):
        lookup.store_links(
            spark,
            made_up.write_tables(tmp_path / name, id_lookup=lookup_rows),
            str(tmp_path / "links"),
        )
        return load_bucketed_links(
            spark, str(tmp_path / name), str(tmp_path / "links")
        ).select("lc_id")

    with pytest.raises(FileNotFoundError, match="store_links"):
        load_bucketed_links(spark, str(tmp_path), str(tmp_path / "links"))
    first_df = store_and_load_links("first", [{"wd": "Q1", "p244": "n1"}])
    second_df = store_and_load_links("second", [])
    assert_rows_equal(first_df, [("n1",)])
    assert_rows_equal(second_df, [])
