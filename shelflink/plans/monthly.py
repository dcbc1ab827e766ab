"""Resumable end-to-end monthly pipeline.

Each stage writes to its own subfolder of the month's output folder. Completed stages are skipped on rerun:

=============  ==========================================================================
``lookup``     the lookup, rebuilt from the dump
``catalog``    the enhanced records of the delivered archives, and the unreadable archives
``harvests``   the records of each repository's latest harvest, and the unreadable pages
``audit``      the changed records and both audit lists
``publish``    all tar.gz archives
``upload``     the list of archives to upload, with their sizes and checksums
=============  ==========================================================================
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    format_string,
    isnull,
    lit,
)

from shelflink.concurrency import run_concurrently
from shelflink.functions.text import safe_file_name
from shelflink.operators import harvest
from shelflink.operators.enhance import enhance
from shelflink.operators.exports import assign_bundles
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import build_authority_links, extract_lookup_rows
from shelflink.schemas import RECORD_COLUMNS
from shelflink.sinks.archives import ARCHIVE_SUFFIX, write_archives
from shelflink.sinks.deliveries import RECORD_KEY
from shelflink.sinks.lists import write_audit_files
from shelflink.sinks.marcxml import record_xml, serialize_records
from shelflink.sources.archives import archive_inbox, parse_archives
from shelflink.sources.dump import read_dump_lines
from shelflink.sources.inbox import Inbox
from shelflink.sources.oai import parse_pages
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import resolve_output_folder
from shelflink.storage.versions import run_once

_UPLOAD_LIST_SCHEMA = "kind string, unit_name string, n_records bigint, n_changed bigint, n_links bigint, archive_name string"
# The first two columns apply to catalog records, and the rest to harvested records.
_ARCHIVE_SORT_COLUMNS = ("file_name", "record_pos", "page_no", "page_id", "entry_pos")


def _rebuild_lookup(dump_dir: str, registry: DataFrame, folder: str) -> None:
    lines = read_dump_lines(registry.sparkSession, dump_dir)
    extract_lookup_rows(lines, registry).write.parquet(f"{folder}/id_lookup.parquet")


def _enhance_catalog(
    inbox: Inbox, lookup: DataFrame, registry: DataFrame, folder: str
) -> None:
    archives = parse_archives(inbox.read()).quarantine(folder)
    readable_files = archives.documents.filter(isnull("problem")).select("file_name")
    bundles = assign_bundles(readable_files, "file_name").select(
        "file_name",
        lit("catalog").alias("kind"),
        col("bundle_no").cast("string").alias("unit_name"),
        format_string(f"catalog_%06d{ARCHIVE_SUFFIX}", "bundle_no").alias(
            "archive_name"
        ),
    )
    records = archives.items.select(*RECORD_KEY, *RECORD_COLUMNS)
    enhanced = serialize_records(
        enhance(records, build_authority_links(lookup, registry), RECORD_KEY)
    )
    bundled = lookup_join(
        enhanced.withColumnRenamed("n_after", "n_links"), bundles, "file_name"
    )
    bundled.write.parquet(f"{folder}/records")


def _convert_harvests(pages: DataFrame, folder: str) -> None:
    latest_pages = harvest.get_latest_harvests(harvest.filter_marc_pages(pages))
    entries = parse_pages(harvest.unwrap_lines(latest_pages)).quarantine(folder).items
    records = harvest.extract_harvested_records(entries).select(
        "page_no",
        "page_id",
        "entry_pos",
        record_xml(),
        lit("harvest").alias("kind"),
        col("repository").alias("unit_name"),
        format_string(
            f"harvest_%s{ARCHIVE_SUFFIX}", safe_file_name("repository")
        ).alias("archive_name"),
        (col("n_added") > 0).alias("changed"),
        col("n_added").alias("n_links"),
    )
    records.write.parquet(f"{folder}/records")


def _publish_archives(records: DataFrame, folder: str) -> None:
    write_archives(records, f"{folder}/archives", _ARCHIVE_SORT_COLUMNS).write.parquet(
        f"{folder}/checksums"
    )


def _write_upload_list(records: DataFrame, published: str, folder: str) -> None:
    totals = records.groupBy("kind", "unit_name", "archive_name").agg(
        count("*").alias("n_records"),
        count_if("changed").alias("n_changed"),
        F.sum("n_links").alias("n_links"),
    )
    checksums = records.sparkSession.read.parquet(f"{published}/checksums")
    path = concat(lit(f"{published}/archives/"), "archive_name")
    totals.join(checksums, "archive_name").withColumn("path", path).write.json(
        f"{folder}/list"
    )


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str,
    inbox_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the lookup, enhance and bundle the delivered archives, add the harvests, and return the upload list.

    ``data_dir`` contains the source registry and the harvested pages. Rerun with the same ``out_dir`` to resume an
    interrupted run. Use a new ``out_dir`` for each month: reusing one with different input folders is an error.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)

    def run_stage(name: str, write: Callable[..., None], *inputs: object) -> str:
        return run_once(
            spark,
            f"{out_dir}/{name}",
            partial(write, *inputs),
            [data_dir, dump_dir, inbox_dir],
        )

    def run_catalog_stages() -> str:
        lookup = Tables(
            spark, run_stage("lookup", _rebuild_lookup, dump_dir, tables.link_sources)
        ).lookup
        return run_stage(
            "catalog",
            _enhance_catalog,
            archive_inbox(spark, inbox_dir),
            lookup,
            tables.link_sources,
        )

    folders = run_concurrently(
        spark,
        run_catalog_stages,
        lambda: run_stage("harvests", _convert_harvests, tables.oai_pages),
    )
    catalog, harvests = (spark.read.parquet(f"{folder}/records") for folder in folders)
    records = catalog.unionByName(harvests, allowMissingColumns=True)
    publish_folder, _ = run_concurrently(
        spark,
        lambda: run_stage("publish", _publish_archives, records),
        lambda: run_stage("audit", write_audit_files, catalog),
    )
    upload_folder = run_stage("upload", _write_upload_list, records, publish_folder)
    return spark.read.schema(_UPLOAD_LIST_SCHEMA).json(f"{upload_folder}/list")
