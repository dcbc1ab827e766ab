"""Incremental publishing of the changes since the previous month.

Each month has its own versioned folder, named after the month, containing:

==============  =====================================================================
``bundles``     each bundle's status and digest; the only state the next month needs
``archives``    a tar.gz for each added or changed bundle, with a stable file name
``quarantine``  the unreadable ``files``, and the ``records`` without a control number
``upload``      the names of the archives to upload, one per line, written last
``withdraw``    the names of the removed archives, one per line, also written last
==============  =====================================================================
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    isnull,
    lit,
    sha2,
    xxhash64,
)

from shelflink.concurrency import run_concurrently
from shelflink.functions.marc import control_number, record_text
from shelflink.functions.text import safe_file_name
from shelflink.operators import exports, stable_bundles
from shelflink.operators.enhance import enhance
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import build_authority_links
from shelflink.operators.stable_bundles import TITLE_KEY
from shelflink.schemas import RECORD_COLUMNS
from shelflink.sinks.archives import ARCHIVE_SUFFIX, write_archives
from shelflink.sinks.lists import write_id_list
from shelflink.sinks.marcxml import record_xml
from shelflink.sources.documents import Documents
from shelflink.sources.marcxml import parse_marcxml
from shelflink.sources.tables import Tables
from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import (
    empty_table,
    materialize,
    resolve_output_folder,
    write_table,
)
from shelflink.storage.versions import committed_versions, new_version

_BUNDLES_SCHEMA = "export_month date, bundle_id string, status string, n_records bigint, digest string"
_DELIVERY = "_DELIVERY"


def _publication_folders_by_month(
    spark: SparkSession, out_dir: str
) -> dict[date, list[str]]:
    """Return the committed publication folders for each month, newest first."""
    names = SharedPath(spark, out_dir).children("[0-9]*-[0-9][0-9]-[0-9][0-9]")
    folders_by_month = {
        date.fromisoformat(name): list(committed_versions(spark, f"{out_dir}/{name}"))
        for name in names
    }
    return {month: folders for month, folders in folders_by_month.items() if folders}


def _fingerprint_files_by_month(files: DataFrame) -> dict[date, bytes]:
    """Return a fingerprint of each month's file names. Only one row per month is collected to the driver."""
    rows = (
        files.groupBy("export_month")
        .agg(count("*"), bit_xor(xxhash64("file_name")))
        .collect()
    )
    return {
        month: b"%d %d" % (n_files, names_hash)
        for month, n_files, names_hash in sorted(rows)
    }


def _read_stored_bundles(spark: SparkSession, *folders: str) -> DataFrame:
    paths = [f"{folder}/bundles" for folder in folders]
    return (
        spark.read.schema(_BUNDLES_SCHEMA).parquet(*paths)
        if paths
        else empty_table(spark, _BUNDLES_SCHEMA)
    )


def _assign_titles_to_bundles(
    records: DataFrame, links: DataFrame, mean_size: int
) -> DataFrame:
    enhanced = enhance(
        materialize(exports.get_latest_monthly_versions(records, *RECORD_COLUMNS)),
        links,
        TITLE_KEY,
    )
    titles = materialize(
        enhanced.select(
            *TITLE_KEY, sha2(record_text(), 256).alias("digest"), record_xml()
        )
    )
    return stable_bundles.with_bundle_ids(titles, mean_size)


def _publish_month(
    month: date,
    files: Documents,
    titles: DataFrame,
    baselines: list[DataFrame],
    folder: str,
) -> None:
    """Write one month's bundle state, changed archives, quarantine, and upload and withdrawal lists.

    ``baselines`` holds the previous month's bundles, followed by those of any earlier publications of this month.
    The destination site may hold any of these versions, so the lists cover the differences from all of them.
    """
    spark = titles.sparkSession
    in_month = col("export_month") == lit(month)
    titles = titles.filter(in_month)
    monthly_diff, *republish_diffs = (
        stable_bundles.compare_bundles(
            baseline, stable_bundles.compute_bundle_digests(titles)
        )
        for baseline in baselines
    )
    stored = write_table(
        monthly_diff.select(lit(month).alias("export_month"), "*"), f"{folder}/bundles"
    )
    all_diffs = reduce(
        DataFrame.unionByName, republish_diffs, stored.drop("export_month")
    )
    archive_name = concat(
        lit("bundle_"), safe_file_name("bundle_id"), lit(ARCHIVE_SUFFIX)
    ).alias("archive_name")
    uploads = (
        all_diffs.filter("status IN ('added', 'changed')")
        .select("bundle_id", archive_name)
        .distinct()
    )
    records = lookup_join(titles, uploads, "bundle_id")
    records_without_id = files.items.filter(in_month & isnull(control_number()))
    run_concurrently(
        spark,
        lambda: write_archives(
            materialize(records), f"{folder}/archives", order=["control_number"]
        ),
        lambda: files.unreadable.filter(in_month).write.parquet(
            f"{folder}/quarantine/files"
        ),
        lambda: records_without_id.write.parquet(f"{folder}/quarantine/records"),
    )
    write_id_list(
        all_diffs.filter("status = 'removed'").select(archive_name).distinct(),
        "archive_name",
        f"{folder}/withdraw",
    )
    write_id_list(uploads, "archive_name", f"{folder}/upload")


def publish_changed_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mean_size: int = 16
) -> DataFrame:
    """Enhance each monthly export, and write only the bundles that changed since the previous month.

    ``data_dir`` needs only the new months, but must include all files for each. A published month whose file names are
    unchanged returns its stored result. Late-arriving files cause the latest month to be republished; for an older
    month they raise ``ValueError``, because a later export supersedes them. Check the quarantine before withdrawing
    anything: titles in an unreadable file appear to be removed. Changing ``mean_size`` shifts the bundle boundaries,
    which changes most bundles.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    fingerprints = _fingerprint_files_by_month(tables.export_files)
    published = _publication_folders_by_month(spark, out_dir)
    stored_fingerprints = {
        month: SharedPath(spark, f"{folders[0]}/{_DELIVERY}").read_bytes()
        for month, folders in published.items()
    }
    if pending := [
        month
        for month, fingerprint in fingerprints.items()
        if fingerprint != stored_fingerprints.get(month)
    ]:
        if published and pending[0] < max(published):
            raise ValueError(
                f"{pending[0]} cannot be published after {max(published)}; leave its files out"
            )
        files = parse_marcxml(
            tables.export_files.filter(col("export_month").isin(pending))
        ).stored()
        titles = _assign_titles_to_bundles(
            files.items,
            build_authority_links(tables.lookup, tables.link_sources),
            mean_size,
        )
        for month in pending:
            previous_month_folders = [
                published[other_month][0]
                for other_month in sorted(published)
                if other_month < month
            ][-1:]
            month_folders = published.setdefault(month, [])
            baselines = [
                _read_stored_bundles(spark, *previous_month_folders),
                *(_read_stored_bundles(spark, folder) for folder in month_folders),
            ]
            with new_version(spark, f"{out_dir}/{month}") as folder:
                SharedPath(spark, f"{folder}/{_DELIVERY}").write_bytes(
                    fingerprints[month]
                )
                _publish_month(month, files, titles, baselines, folder)
            month_folders.insert(0, folder)
    return _read_stored_bundles(spark, *(published[month][0] for month in fingerprints))
