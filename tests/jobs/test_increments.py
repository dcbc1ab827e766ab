import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import concat

from shelflink.operators.stable_bundles import compute_bundle_digests, with_bundle_ids
from shelflink.plans.increments import publish_changed_bundles
from tests.support import made_up
from tests.support.by_hand import control, group_by_key, legal, text
from tests.support.results import (
    read_archived_record_texts,
    assert_rows_equal,
    column,
    read_text_lines,
    read_published,
    rows,
)


def expected_bundles(data, month, mean_size):
    """Return the month's serialized enhanced records, grouped by bundle ID."""
    records = [
        record
        for record in data.exported
        if record["file"]["export_month"] == month and control(record)
    ]
    records.sort(
        key=lambda record: (
            control(record, "005") or "",
            record["file"]["file_name"],
            record["position"],
        )
    )
    bundles, bundle_id = {}, ""
    for control_number, record in sorted(
        {control(record): record for record in records}.items()
    ):
        if (
            int.from_bytes(hashlib.sha256(control_number.encode()).digest()[:4])
            % mean_size
            == 0
        ):
            bundle_id = control_number
        bundles.setdefault(bundle_id, []).append(text(data.enhance(record)))
    return bundles


def archive_name(bundle_id):
    return f"bundle_{bundle_id}.xml.tar.gz"


@pytest.mark.sample_tables
def test_writes_only_added_or_changed_bundles(spark, data, tmp_path):
    result = publish_changed_bundles(spark, data.folder, str(tmp_path), mean_size=4)

    expected, contents, previous = [], {}, {}
    for month in sorted({file["export_month"] for file in data.files}):
        current, published_dir = expected_bundles(data, month, 4), read_published(
            spark, tmp_path / str(month)
        )
        for key, bundle in current.items():
            status = (
                "added"
                if key not in previous
                else "unchanged" if bundle == previous[key] else "changed"
            )
            expected.append((month, key, status, len(bundle)))
            contents[month, key] = tuple(bundle)
        expected += [
            (month, key, "removed", 0) for key in previous.keys() - current.keys()
        ]
        uploads = {
            archive_name(key): [*map(legal, new)]
            for key, new in current.items()
            if new != previous.get(key)
        }
        assert read_archived_record_texts(
            published_dir / "archives"
        ) == uploads and read_text_lines(published_dir / "upload") == sorted(uploads)
        assert read_text_lines(published_dir / "withdraw") == sorted(
            map(archive_name, previous.keys() - current.keys())
        )
        files = [file for file in data.files if file["export_month"] == month]
        unreadable = [file["file_name"] for file in files if file["records"] is None]
        missing_control_number = [
            file["file_name"]
            for file in files
            for record in file["records"] or []
            if not control(record)
        ]
        assert column(published_dir / "quarantine" / "files", "file_name") == sorted(
            unreadable
        )
        assert column(published_dir / "quarantine" / "records", "file_name") == sorted(
            missing_control_number
        )
        previous = current
    assert_rows_equal(result.drop("digest"), expected)
    digests = {(contents.get(row[:2]), row[-1]) for row in rows(result)}
    assert len(digests) == len(dict(digests)) == len(
        {digest for _, digest in digests}
    ) and not dict(digests).get(None)


def test_publishes_without_previous_export_and_republishes_only_for_late_files(
    spark, tmp_path
):
    out_dir = tmp_path / "out"

    def publish(month, bib_ids):
        contents = {
            f"{bib_id}.xml": made_up.build_collection_xml([made_up.record(bib_id)])
            for bib_id in bib_ids
        }
        files = [
            dict(
                file_name=name,
                export_month=date(2024, month, 1),
                xml_text=contents[name],
            )
            for name in contents
        ]
        data_dir = made_up.write_tables(
            tmp_path / f"data-{month}-{len(bib_ids)}", export_files=files
        )
        return sorted(
            row[1:3]
            for row in rows(
                publish_changed_bundles(spark, data_dir, str(out_dir), mean_size=1)
            )
        )

    assert publish(2, [1, 2]) == [("0001", "added"), ("0002", "added")]
    expected_march = [("0001", "removed"), ("0002", "unchanged"), ("0003", "added")]
    assert publish(3, [2, 3]) == expected_march
    written_paths = set(out_dir.rglob("*"))
    assert (
        publish(3, [2, 3]) == expected_march
        and set(out_dir.rglob("*")) == written_paths
    )

    # The late-arriving record is unchanged from February, but was withdrawn since and must be uploaded again.
    assert publish(3, [1, 2, 3]) == [("0001", "unchanged"), *expected_march[1:]]
    assert read_text_lines(
        read_published(spark, out_dir / "2024-03-01") / "upload"
    ) == [archive_name("0001"), archive_name("0003")]
    with pytest.raises(ValueError, match="cannot be published after"):
        publish(2, [1, 2, 3])


def test_inserting_a_record_changes_at_most_two_bundles(spark):
    # All simulated months share the same even control numbers; each month after the first adds one odd number.
    pairs_df = spark.range(40 * 400).selectExpr(
        "id DIV 400 AS export_month", "id % 400 AS number"
    )
    records_df = pairs_df.filter(
        "number % 2 = 0 OR number = 10 * export_month - 1"
    ).selectExpr(
        "export_month",
        "string(number) AS control_number",
        "sha2(string(number), 256) AS digest",
    )
    digest_rows = rows(
        compute_bundle_digests(with_bundle_ids(records_df, 8)).select(
            "export_month", concat("bundle_id", "digest")
        )
    )
    digests_by_month = {
        month: {digest for _, digest in group}
        for month, group in group_by_key(digest_rows, lambda row: row[0]).items()
    }
    assert {
        len(digests_by_month[month] - digests_by_month[0]) for month in range(1, 40)
    } == {1, 2}
