from urllib.parse import quote_plus

import pytest

from shelflink.plans import archives, streams
from shelflink.sinks import deliveries
from tests.support import by_hand, made_up
from tests.support.by_hand import control, group_by_key, text
from tests.support.results import (
    assert_rows_equal,
    column,
    write_input_files,
    read_published,
    texts,
)


@pytest.mark.sample_tables
def test_enhance_archives(spark, data, tmp_path):
    out_dir = tmp_path / "out"
    result_df = archives.enhance_archives(
        spark,
        data.folder,
        write_input_files(tmp_path / "in", data.archives, "archive_bytes"),
        str(out_dir),
    )

    expected = []
    for archive in data.archives:
        encoded_name = quote_plus(archive["file_name"])
        assert (out_dir / "done" / f"{encoded_name}.json").exists()
        if archive["records"] is None:
            assert (out_dir / "quarantine" / encoded_name).read_bytes() == archive[
                "archive_bytes"
            ]
            assert not (out_dir / "processed" / f"{encoded_name}.xml").exists()
            continue
        records = [data.enhance(record) for record in archive["records"]]
        changed_records = [record for record in records if record["changed"]]
        assert texts(
            by_hand.read_collection(
                (out_dir / "processed" / f"{encoded_name}.xml").read_bytes()
            )
        ) == texts(records)
        assert texts(
            by_hand.read_collection(
                (out_dir / "changed" / f"{encoded_name}.xml").read_bytes()
            )
        ) == texts(changed_records)
        assert (
            out_dir / "changed_ids" / f"{encoded_name}.txt"
        ).read_text().splitlines() == list(filter(None, map(control, changed_records)))
        assert (
            out_dir / "unmatched_ids" / f"{encoded_name}.txt"
        ).read_text().splitlines() == [
            authority_id for r in records for authority_id in r["unmatched"]
        ]
        expected += [
            (
                archive["file_name"],
                position,
                control(r),
                r["n_before"],
                r["n_after"],
                r["changed"],
                len(r["unmatched"]),
                text(r),
            )
            for position, r in enumerate(records)
        ]
    assert_rows_equal(result_df, expected)


def deliver_one_record_each(input_dir, file_names):
    archive_bytes = made_up.build_archive(
        {"a.xml": made_up.build_collection_xml([made_up.record(1)])}
    )
    return write_input_files(
        input_dir,
        [{"file_name": name, "bytes": archive_bytes} for name in file_names],
        "bytes",
    )


def test_restart_reprocesses_only_archives_without_done_marker(spark, tmp_path):
    file_names = [f"{name}.tar.gz" for name in "abc"]
    input_dir = deliver_one_record_each(tmp_path / "in", file_names)
    data_dir = made_up.write_tables(tmp_path / "data")
    out_dir = tmp_path / "out"
    archives.enhance_archives(spark, data_dir, input_dir, str(out_dir))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in out_dir.rglob("[ac].tar.gz*")
    }
    # Simulate a run interrupted while processing the second archive.
    (out_dir / "done" / "b.tar.gz.json").unlink()
    (out_dir / "changed" / "b.tar.gz.xml").unlink()

    for _ in range(2):
        assert_rows_equal(
            archives.enhance_archives(spark, data_dir, input_dir, str(out_dir)).select(
                "file_name"
            ),
            zip(file_names),
        )
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert len(list(out_dir.rglob("b.tar.gz*"))) == 5


def test_large_delivery_increases_batch_size_not_batch_count(
    spark, tmp_path, monkeypatch
):
    file_names = [f"{i}.tar.gz" for i in range(40)]
    batches = []
    input_dir = deliver_one_record_each(tmp_path / "in", file_names)
    monkeypatch.setattr(
        deliveries,
        "write_delivery",
        lambda files_df, *_: batches.append(files_df.collect()),
    )
    archives.enhance_archives(
        spark, made_up.write_tables(tmp_path / "data"), input_dir, files_per_batch=2
    )
    assert len(batches) == 4
    assert sorted(row.file_name for batch in batches for row in batch) == sorted(
        file_names
    )


def test_archive_is_not_marked_done_when_record_write_fails(spark, tmp_path):
    input_dir = deliver_one_record_each(tmp_path / "in", ["a.tar.gz"])
    out_dir = tmp_path / "out"
    out_dir.mkdir()
    # Create a file at the records directory path to make the write fail.
    (out_dir / "records").touch()
    with pytest.raises(Exception, match="records"):
        archives.enhance_archives(
            spark, made_up.write_tables(tmp_path / "data"), input_dir, str(out_dir)
        )
    assert deliveries.finished_archives(spark, str(out_dir)).isEmpty() and not list(
        out_dir.rglob("a.tar.gz*")
    )


@pytest.mark.parametrize(
    "job", [archives.enhance_archives, streams.stream_enhance_archives]
)
def test_processes_hidden_and_special_character_file_names(spark, tmp_path, job):
    file_names = [
        "a.tar.gz",
        "_b.tar.gz",
        ".c.tar.gz",
        "exp_07:00.tar.gz",
        "d e%20é[1].tar.gz",
    ]
    input_dir = deliver_one_record_each(tmp_path / "in", file_names)
    assert_rows_equal(
        job(spark, made_up.write_tables(tmp_path / "data"), input_dir).select(
            "file_name"
        ),
        zip(file_names),
    )


def test_read_marc_archives(spark, data):
    expected = [
        (archive["file_name"], position, control(record), text(record))
        for archive in data.archives
        for position, record in enumerate(archive["records"] or [])
    ]
    assert_rows_equal(archives.read_marc_archives(spark, data.folder), expected)


def test_validate_export_archives(spark, data, tmp_path):
    expected = []
    for content, copies in group_by_key(
        data.archives, lambda archive: archive["archive_bytes"]
    ).items():
        members = by_hand.read_members(content)
        status = (
            "corrupt"
            if members is None
            else "no_xml" if not members else "bad_xml" if None in members else "ok"
        )
        counts = None if members is None else len(members), (
            sum(map(len, members)) if status == "ok" else None
        )
        original_name, *duplicate_names = sorted(
            archive["file_name"] for archive in copies
        )
        expected.append((original_name, status, len(content), *counts, None))
        expected += [
            (name, status, len(content), *counts, original_name)
            for name in duplicate_names
        ]
    assert_rows_equal(
        archives.validate_export_archives(spark, data.folder, str(tmp_path)), expected
    )
    assert column(read_published(spark, tmp_path) / "quarantine", "problem") == sorted(
        row[1] for row in expected if row[1] != "ok"
    )
