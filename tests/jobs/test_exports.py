from collections import Counter
from itertools import groupby, pairwise

import pytest

from shelflink.plans import exports
from tests.support import by_hand, made_up
from tests.support.by_hand import control, group_by_key, text
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    write_input_files,
    read_text_lines,
    read_published,
    rows,
    texts,
    read_record_texts,
)


def latest_records_by_month(data):
    """Return the latest record per control number for each export month, in month order."""
    versions = {
        month: {} for month in sorted({file["export_month"] for file in data.files})
    }
    for record in sorted(
        data.exported,
        key=lambda r: (control(r, "005") or "", r["file"]["file_name"], r["position"]),
    ):
        if control(record):
            versions[record["file"]["export_month"]][control(record)] = record
    return versions


def expected_history(data):
    versions = latest_records_by_month(data)
    next_month = dict(pairwise(versions))
    for control_number in {key for records in versions.values() for key in records}:
        states = {
            month: text(records[control_number]) if control_number in records else None
            for month, records in versions.items()
        }
        runs = [
            (state, list(months))
            for state, months in groupby(states, states.get)
            if state
        ]
        for version, (state, months) in enumerate(runs, 1):
            yield control_number, version, months[0], next_month.get(months[-1]), state


def unreadable_names(data):
    return sorted(file["file_name"] for file in data.files if file["records"] is None)


@pytest.mark.sample_tables
def test_read_marcxml_files(spark, data, tmp_path):
    result = exports.read_marcxml_files(
        spark,
        write_input_files(tmp_path / "in", data.files, "xml_text"),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        result,
        [
            (
                r["file"]["file_name"],
                r["position"],
                control(r),
                len(r["datafields"]),
                text(r),
            )
            for r in data.exported
        ],
    )
    assert column(
        read_published(spark, tmp_path / "out") / "quarantine", "file_name"
    ) == unreadable_names(data)


def test_record_counts(spark, data):
    groups = {("total", None, None, None): []}
    for file in data.files:
        levels = file["export_month"], file["set_name"], file["file_name"]
        for depth, grain in enumerate(["total", "month", "set", "file"]):
            groups.setdefault(
                (grain, *levels[:depth], *[None] * (3 - depth)), []
            ).append(file["records"])
    expected = []
    for key, files in groups.items():
        control_numbers = [
            control(record) for records in files for record in records or []
        ]
        expected.append(
            (
                *key,
                len(files),
                files.count(None),
                len(control_numbers),
                len(set(control_numbers) - {None}),
            )
        )
    assert_rows_equal(exports.record_counts(spark, data.folder), expected)


def test_approx_frequent_authorities(spark, data):
    counts = Counter(
        authority_id
        for record in data.exported
        for authority_id in by_hand.lc_ids(record)
    )
    total = counts.total()
    result = rows(exports.approx_frequent_authorities(spark, data.folder))
    frequent_ids = {row[0] for row in result}
    assert len(frequent_ids) == len(result)
    assert frequent_ids >= {
        authority_id for authority_id, count in counts.items() if count >= 0.002 * total
    }
    for authority_id, n_total, estimate in result:
        assert n_total == total and counts[authority_id] >= 0.001 * total
        assert abs(estimate - counts[authority_id]) <= 0.001 * total


def test_bundle_export_files(spark, data, tmp_path):
    readable = sorted(
        (file for file in data.files if file["records"] is not None),
        key=lambda file: file["file_name"],
    )
    expected, archives = [], {}
    for month, files in group_by_key(
        readable, lambda file: file["export_month"]
    ).items():
        for index, file in enumerate(files):
            for record in file["records"]:
                bundle = archives.setdefault(
                    f"export_{month}_{index // 10:06}.xml.tar.gz", []
                )
                expected.append(
                    (
                        month,
                        index // 10,
                        len(bundle),
                        file["file_name"],
                        control(record),
                    )
                )
                bundle.append(text(record))
    assert_rows_equal(
        exports.bundle_export_files(spark, data.folder, str(tmp_path)), expected
    )
    assert (
        read_archived_record_texts(read_published(spark, tmp_path) / "archives")
        == archives
    )
    assert column(
        read_published(spark, tmp_path) / "quarantine", "file_name"
    ) == unreadable_names(data)


def test_concat_collections(spark, data):
    latest_month = max((file["export_month"] for file in data.files), default=None)
    combined_rows = [
        (
            r["file"]["set_name"],
            r["file"]["file_name"],
            r["position"],
            control(r),
            text(r),
        )
        for r in data.exported
        if r["file"]["export_month"] == latest_month
    ] + [
        (
            "repository",
            str(e["page_id"]),
            e["entry_pos"],
            control(e["marc"]) or e["oai_id"],
            text(e["marc"]),
        )
        for e in data.entries
        if e["marc"]
        and e["metadata_prefix"] == "marc"
        and (e["repository"], e["harvest_id"]) in data.newest_harvests
    ]
    id_counts = Counter(row[3] for row in combined_rows if row[3] is not None)
    assert_rows_equal(
        exports.concat_collections(spark, data.folder),
        [(*row[:4], id_counts.get(row[3], 1), row[4]) for row in combined_rows],
    )


def test_monthly_export_diff(spark, data, tmp_path):
    versions = latest_records_by_month(data)
    expected, updates = [], []
    for previous_month, month in pairwise(versions):
        for control_number in versions[previous_month] | versions[month]:
            old, new = versions[previous_month].get(control_number), versions[
                month
            ].get(control_number)
            if (
                not old
                or not new
                or by_hand.field_lines(old) != by_hand.field_lines(new)
            ):
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                expected.append(
                    (
                        month,
                        control_number,
                        change_type,
                        *(
                            record and len(record["datafields"])
                            for record in (old, new)
                        ),
                    )
                )
                updates += [new] if new else []
    assert_rows_equal(
        exports.monthly_export_diff(spark, data.folder, str(tmp_path)), expected
    )

    published_dir = read_published(spark, tmp_path)
    assert read_record_texts(published_dir / "updates") == sorted(texts(updates))
    assert read_text_lines(published_dir / "removed") == sorted(
        row[1] for row in expected if row[2] == "removed"
    )
    assert column(published_dir / "quarantine", "file_name") == unreadable_names(data)


def test_record_version_history(spark, data):
    assert_rows_equal(
        exports.record_version_history(spark, data.folder), expected_history(data)
    )


def test_record_version_history_is_order_independent_and_idempotent(
    spark, data, tmp_path
):
    months = list(latest_records_by_month(data))
    for batch_index, batch_months in enumerate(
        [months[::2], months[1:2], months[1::2]]
    ):
        files = [file for file in data.files if file["export_month"] in batch_months]
        data_dir = made_up.write_tables(tmp_path / str(batch_index), export_files=files)
        result = exports.record_version_history(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(result, expected_history(data))
