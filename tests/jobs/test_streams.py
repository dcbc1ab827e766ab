"""Test each stream with out-of-order input across several micro-batches and a restart that replays one batch."""

from datetime import UTC, datetime, time, timedelta
from itertools import product
from random import Random

from shelflink.plans import archives, streams
from shelflink.sinks import deliveries
from shelflink.streaming import exports, harvests
from tests.support import made_up
from tests.support.by_hand import control, group_by_key, lc_ids, text
from tests.support.results import (
    assert_rows_equal,
    column,
    write_input_files,
    texts,
    read_record_texts,
)


def delete_last_commit(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in out_dir.rglob("checkpoint/commits"):
        for name in sorted((file.name for file in commits_dir.glob("[0-9]*")), key=int)[
            -1:
        ]:
            (commits_dir / name).unlink()
            (commits_dir / f".{name}.crc").unlink()


def run_interrupted(job, spark, data, tmp_path, table):
    input_rows = list(data.files if table == "export_files" else data.pages)
    Random(0).shuffle(input_rows)
    made_up.write_rows(tmp_path / "id_lookup.parquet", "id_lookup", data.lookup)
    for part in (0, 1):
        made_up.write_rows(
            tmp_path / f"{table}.parquet" / f"{part}.parquet",
            table,
            input_rows[part::3],
        )
    job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    delete_last_commit(tmp_path / "out")
    made_up.write_rows(
        tmp_path / f"{table}.parquet" / "2.parquet", table, input_rows[2::3]
    )
    return job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)


def test_stream_enhance_archives(spark, data, tmp_path):
    out_dir = tmp_path / "out"
    input_dir = write_input_files(tmp_path / "in", data.archives[::2], "archive_bytes")
    streams.stream_enhance_archives(
        spark,
        data.folder,
        input_dir,
        str(out_dir),
        files_per_batch=len(data.archives) // 3 + 1,
    )
    delete_last_commit(out_dir)
    write_input_files(tmp_path / "in", data.archives[1::2], "archive_bytes")
    result = streams.stream_enhance_archives(
        spark, data.folder, input_dir, str(out_dir)
    )

    expected, expected_texts = [], []
    for archive in data.archives:
        records = [data.enhance(record) for record in archive["records"] or []]
        counts = (
            len(records),
            sum(record["changed"] for record in records),
            sum(record["n_after"] for record in records),
        )
        expected.append(
            (
                archive["file_name"],
                "quarantined" if archive["records"] is None else "done",
                *counts,
            )
        )
        expected_texts += texts(records)
    assert_rows_equal(result, expected)
    assert read_record_texts(out_dir / "processed") == sorted(expected_texts)


def test_processes_archive_backlog_in_few_batches_without_reading_done_markers(
    spark, tmp_path, monkeypatch
):
    file_names = [f"{i}.tar.gz" for i in range(20)]
    batches = []
    input_dir = write_input_files(
        tmp_path / "in",
        [{"file_name": name, "content": b"made up"} for name in file_names],
        "content",
    )
    done_dir = tmp_path / "out" / "done"
    done_dir.mkdir(parents=True)

    def fake_write_delivery(files_df, *_):
        batches.append([row.file_name for row in files_df.collect()])
        for name in batches[-1]:
            (done_dir / f"{name}.json").write_text(f'{{"file_name": "{name}"}}\n')

    monkeypatch.setattr(
        "shelflink.streaming.archives.write_delivery", fake_write_delivery
    )
    monkeypatch.delattr(deliveries, "finished_archives")
    data_dir = made_up.write_tables(tmp_path / "data")
    result = streams.stream_enhance_archives(
        spark, data_dir, input_dir, str(done_dir.parent), files_per_batch=2
    )
    assert list(map(len, batches)) == [5] * 4
    assert_rows_equal(result.select("file_name"), zip(file_names))


def test_stream_skips_archive_already_processed_by_batch_job(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data")
    out_dir = tmp_path / "out"
    content = made_up.build_archive(
        {"a.xml": made_up.build_collection_xml([made_up.record(1), made_up.record(2)])}
    )
    input_dir = write_input_files(
        tmp_path / "in", [{"file_name": "a.tar.gz", "content": content}], "content"
    )
    archives.enhance_archives(spark, data_dir, input_dir, str(out_dir))
    assert_rows_equal(
        streams.stream_enhance_archives(spark, data_dir, input_dir, str(out_dir)),
        [("a.tar.gz", "done", 2, 0, 0)],
    )
    assert column(out_dir / "records", "record_pos") == [0, 1]


def test_bytes_written_per_batch_do_not_grow_with_state(spark, tmp_path):
    for batch_id in range(20):
        records = [
            made_up.record(bib_id)
            for bib_id in (0, *range(50 * batch_id + 1, 50 * batch_id + 51))
        ]
        file = {
            "file_name": f"{batch_id:02}.xml",
            "xml_text": made_up.build_collection_xml(records),
        }
        made_up.write_rows(
            tmp_path / "export_files.parquet" / f"{batch_id}.parquet",
            "export_files",
            [file],
        )
    session = spark.newSession()
    out_dir = tmp_path / "out"
    session.conf.set("spark.sql.shuffle.partitions", "1")

    result = streams.stream_record_store(
        session, str(tmp_path), str(out_dir), files_per_batch=1
    )

    assert_rows_equal(result.groupBy("n_seen").count(), [(1, 1000), (20, 1)])
    assert column(out_dir / "titles", "batch_id") == sorted([*range(20)] * 51)
    for output_files in (
        out_dir.glob("titles/*.parquet"),
        out_dir.rglob("[0-9]*.changelog"),
    ):
        sizes = [file.stat().st_size for file in output_files]
        assert len(sizes) == 20 and max(sizes) < 1.2 * min(sizes)


def test_stream_record_store(spark, data, tmp_path):
    def get_recency_key(record):
        return (
            record["file"]["export_month"],
            control(record, "005") or "",
            record["file"]["file_name"],
            record["position"],
        )

    by_control_number = group_by_key(
        sorted(data.exported, key=get_recency_key, reverse=True), control
    )
    unnumbered = by_control_number.pop(None, [])
    expected = [
        (
            control_number,
            versions[0]["file"]["export_month"],
            versions[0]["file"]["file_name"],
            len(versions),
            text(versions[0]),
        )
        for control_number, versions in by_control_number.items()
    ]
    assert_rows_equal(
        run_interrupted(
            streams.stream_record_store, spark, data, tmp_path, "export_files"
        ),
        expected,
    )

    out_dir = str(tmp_path / "out")
    unreadable = [
        (file["file_name"], file["xml_text"])
        for file in data.files
        if file["records"] is None
    ]
    assert_rows_equal(
        exports.unreadable_files(spark, out_dir).drop("problem"), unreadable
    )
    assert_rows_equal(
        exports.unnumbered_records(spark, out_dir),
        [(r["file"]["file_name"], r["position"], text(r)) for r in unnumbered],
    )


def test_stream_unmatched_counts(spark, data, tmp_path):
    unmatched = [
        dict(r["file"], lc_id=lc_id)
        for r in data.exported
        for lc_id in lc_ids(r)
        if lc_id not in data.chosen
    ]
    expected = []
    for key, group in group_by_key(
        unmatched, lambda row: (row["export_month"], row["lc_id"])
    ).items():
        arrival_times = [row["arrived_at"] for row in group]
        expected.append(
            (
                *key,
                len(group),
                len({row["file_name"] for row in group}),
                min(arrival_times),
                max(arrival_times),
            )
        )
    assert_rows_equal(
        run_interrupted(
            streams.stream_unmatched_counts, spark, data, tmp_path, "export_files"
        ),
        expected,
    )


def test_stream_delivery_progress(spark, data, tmp_path):
    def is_late(file):
        return file["arrived_at"] >= datetime.combine(
            file["export_month"], time(), UTC
        ) + timedelta(hours=24)

    hourly_windows = group_by_key(
        data.files,
        lambda file: (
            file["set_name"],
            file["arrived_at"].replace(minute=0, second=0, microsecond=0),
        ),
    )
    expected = [
        (
            *key,
            len(files),
            sum(f["records"] is None for f in files),
            sum(len(f["records"] or []) for f in files),
            sum(map(is_late, files)),
        )
        for key, files in hourly_windows.items()
    ]
    assert_rows_equal(
        run_interrupted(
            streams.stream_delivery_progress, spark, data, tmp_path, "export_files"
        ),
        expected,
    )


def test_stream_cross_set_duplicates(spark, data, tmp_path):
    by_join_key = group_by_key(
        filter(control, data.exported),
        lambda record: (record["file"]["export_month"], control(record)),
    )
    expected = [
        (
            a["file"]["file_name"],
            a["position"],
            b["file"]["file_name"],
            b["position"],
            control(a),
            text(a) == text(b),
        )
        for records in by_join_key.values()
        for a, b in product(records, records)
        if (a["file"]["set_name"], b["file"]["set_name"]) == ("physical", "electronic")
        and abs(a["file"]["arrived_at"] - b["file"]["arrived_at"])
        <= timedelta(hours=12)
    ]
    assert_rows_equal(
        run_interrupted(
            streams.stream_cross_set_duplicates, spark, data, tmp_path, "export_files"
        ),
        expected,
    )


def test_stream_harvest_versions(spark, data, tmp_path):
    expected = {
        (e["repository"], e["oai_id"], e["datestamp"], e["is_deleted"])
        for e in data.entries
        if e["oai_id"] and e["datestamp"]
    }
    assert_rows_equal(
        run_interrupted(
            streams.stream_harvest_versions, spark, data, tmp_path, "oai_pages"
        ),
        expected,
    )
    unreadable_df = harvests.unreadable_pages(spark, str(tmp_path / "out")).select(
        "page_id"
    )
    assert_rows_equal(
        unreadable_df,
        [(page["page_id"],) for page in data.pages if not page["content"]],
    )


def test_stream_harvest_sessions(spark, data, tmp_path):
    sessions = []
    for pages in group_by_key(
        sorted(data.pages, key=lambda page: page["fetched_at"]),
        lambda page: page["repository"],
    ).values():
        for prev_page, page in zip([None, *pages], pages):
            if prev_page is None or page["fetched_at"] - prev_page[
                "fetched_at"
            ] > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(page)
    expected = []
    for pages in sessions:
        entry_counts = [
            len(page["content"]["entries"]) for page in pages if page["content"]
        ]
        time_range = pages[0]["fetched_at"], pages[-1]["fetched_at"]
        expected.append(
            (
                pages[0]["repository"],
                *time_range,
                len(pages),
                len(pages) - len(entry_counts),
                sum(entry_counts),
            )
        )
    assert_rows_equal(
        run_interrupted(
            streams.stream_harvest_sessions, spark, data, tmp_path, "oai_pages"
        ),
        expected,
    )
