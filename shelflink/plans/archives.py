"""Jobs that process delivered tar.gz archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from shelflink.functions.marc import control_number, record_text
from shelflink.operators.exports import mark_duplicate_files
from shelflink.operators.stored_links import load_bucketed_links
from shelflink.sinks.deliveries import (
    MAX_BATCHES,
    RECORD_KEY,
    deliver_pending,
    read_completed_records,
)
from shelflink.sources.archives import archive_inbox, inspect_archives, parse_archives
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import materialize, resolve_output_folder
from shelflink.storage.versions import new_version


def enhance_archives(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 1000,
    links_dir: str | None = None,
    max_batches: int = MAX_BATCHES,
) -> DataFrame:
    """Enhance each archive in ``inbox_dir`` and write all its records, the changed records and both lists.

    Progress is checkpointed per batch, so an interruption loses at most one batch and a rerun reads only pending
    archives. Batches grow beyond ``files_per_batch`` if needed to stay within ``max_batches``.
    Returns the records of all completed archives, including those from earlier runs. See ``sinks.deliveries`` for the
    output layout. If a ``links_dir`` written by ``store_links`` is given, the lookup table is not read.
    """
    links = load_bucketed_links(spark, data_dir, links_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    deliver_pending(
        archive_inbox(spark, inbox_dir), links, out_dir, files_per_batch, max_batches
    )
    return read_completed_records(spark, out_dir)


def read_marc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmodified records of each readable archive, numbered consecutively across its XML members."""
    records = parse_archives(Tables(spark, data_dir).export_archives).items
    return records.select(*RECORD_KEY, control_number(), record_text())


def validate_export_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check a delivery for corrupt archives, invalid members and duplicates, and quarantine the invalid archives."""
    inspected = materialize(inspect_archives(Tables(spark, data_dir).export_archives))
    with new_version(spark, out_dir) as version_dir:
        inspected.filter(isnotnull("problem")).write.parquet(
            f"{version_dir}/quarantine"
        )
    status = coalesce("problem", lit("ok")).alias("status")
    return mark_duplicate_files(inspected).select(
        "file_name", status, "n_bytes", "n_members", "n_records", "copy_of"
    )
