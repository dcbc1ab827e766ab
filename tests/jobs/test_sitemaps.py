import re
from datetime import date
from urllib.parse import quote
from xml.etree import ElementTree

import pytest

from shelflink.plans import publishing
from shelflink.sinks.sitemaps import SitemapLimits, write_sitemaps
from tests.support import by_hand, made_up
from tests.support.dataset import Dataset
from tests.support.results import assert_rows_equal, read_published, rows

SITE = "https://site.example/a&b"
NAMESPACES = {"": "http://www.sitemaps.org/schemas/sitemap/0.9"}


def expected_pages(data):
    def parse_modified_date(record):
        try:
            return date.fromisoformat(
                re.match("[0-9]{8}", by_hand.control(record, "005") or "")[0]
            )
        except (TypeError, ValueError):
            return None

    dates_by_url = {}
    for record in filter(data.set_names, data.records):
        authority_paths = (
            f"authority/{quote(lc_id, '')}"
            for lc_id in by_hand.lc_ids(record, by_hand.HEADING_TAGS)
        )
        for path in (f"title/{record['bib_id']}", *authority_paths):
            dates_by_url.setdefault(f"{SITE}/{path}", []).append(
                parse_modified_date(record)
            )
    return [
        (url, max(filter(None, dates), default=None))
        for url, dates in dates_by_url.items()
    ]


def entries(files, tag):
    """Return (URL, last modified date, file name) for each entry in the given sitemap or index files."""
    return [
        (
            entry.findtext("loc", None, NAMESPACES),
            lastmod and date.fromisoformat(lastmod),
            file.name,
        )
        for file in files
        for entry in ElementTree.parse(file).iterfind(tag, NAMESPACES)
        for lastmod in [entry.findtext("lastmod", None, NAMESPACES)]
    ]


def assert_sitemaps_written(result, sitemap_dir):
    sitemaps = list(sitemap_dir.glob("sitemap_[0-9]*.xml"))
    indexes = list(sitemap_dir.glob("sitemap_index_*.xml"))
    url_entries = entries(sitemaps, "url")
    assert_rows_equal(result, url_entries)
    by_file = by_hand.group_by_key(url_entries, lambda entry: f"{SITE}/{entry[2]}")
    latest_dates = {
        url: max((lastmod for _, lastmod, _ in group if lastmod), default=None)
        for url, group in by_file.items()
    }
    assert sorted(entry[:2] for entry in entries(indexes, "sitemap")) == sorted(
        latest_dates.items()
    )
    assert all(
        index.stat().st_mtime > sitemap.stat().st_mtime
        for index in indexes
        for sitemap in sitemaps
    )


@pytest.mark.sample_tables
def test_build_sitemaps(spark, data, tmp_path):
    result = publishing.build_sitemaps(spark, data.folder, str(tmp_path), SITE + "/")
    assert_rows_equal(result.drop("file_name"), expected_pages(data))
    assert_sitemaps_written(result, read_published(spark, tmp_path) / "sitemaps")


def test_handles_edge_case_dates_and_ids_and_empty_rerun(spark, tmp_path):
    timestamps = [
        "20240229120000.0",
        "20230229",
        "00000101",
        "00010101",
        "2024-01-01",
        "2024010\u0661",
        "19991231",
        None,
    ]
    lc_ids = ["n1", "n 1+*~/é%7E<"]
    records = [
        made_up.record(
            i,
            made_up.make_linked_field("600", lc_ids[i % 2]),
            controlfields=[{"tag": "005", "value": timestamp}],
        )
        for i, timestamp in enumerate(timestamps)
    ]
    holdings = [
        {"holding_id": i, "bib_id": i, "kind": "electronic"}
        for i in range(len(records))
    ]
    data = Dataset(
        made_up.write_tables(tmp_path / "data", bib_records=records, holdings=holdings)
    )
    out_dir = tmp_path / "out"
    assert_rows_equal(
        publishing.build_sitemaps(spark, data.folder, str(out_dir), SITE).drop(
            "file_name"
        ),
        expected_pages(data),
    )

    assert_rows_equal(
        publishing.build_sitemaps(
            spark, made_up.write_tables(tmp_path / "none"), str(out_dir)
        ),
        [],
    )
    assert not list(read_published(spark, out_dir).rglob("*.xml"))


def test_sitemaps_and_indexes_respect_entry_and_byte_limits(spark, tmp_path):
    url_expr = f"concat('{SITE}/', lpad(id, 4, '0'), repeat('é', int(if(id < 300, 0, id % 97)))) AS page_url"
    pages_df = spark.range(600).selectExpr(
        url_expr, "date_add(date'2020-01-01', int(nullif(id % 50, 0))) AS last_modified"
    )

    result = write_sitemaps(
        pages_df, str(tmp_path), SITE, SitemapLimits(entries=20, n_bytes=2500)
    )

    assert_sitemaps_written(result, tmp_path)
    assert_rows_equal(result.drop("file_name"), rows(pages_df))
    entry_counts = [
        len(ElementTree.parse(file).getroot()) for file in tmp_path.glob("*.xml")
    ]
    file_sizes = [file.stat().st_size for file in tmp_path.glob("*.xml")]
    assert (
        max(entry_counts) == 20
        and 2100 < max(file_sizes) <= 2500
        and len(list(tmp_path.glob("sitemap_index_*"))) > 1
    )
    with pytest.raises(ValueError, match="does not fit"):
        write_sitemaps(
            pages_df, str(tmp_path / "tiny"), SITE, SitemapLimits(n_bytes=300)
        )
