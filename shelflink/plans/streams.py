"""Streaming jobs that process all available input, stop, and return their output table.

Rerunning a job with the same ``out_dir`` processes only the input that has arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflink.operators.lookup import get_known_authorities
from shelflink.operators.stored_links import load_bucketed_links
from shelflink.sinks.deliveries import (
    MAX_BATCHES,
    deliver_pending,
    finished_archives,
    find_pending_archives,
)
from shelflink.sources.archives import archive_inbox
from shelflink.sources.tables import Tables
from shelflink.storage.bucketed import materialize_bucketed
from shelflink.storage.scratch import resolve_output_folder
from shelflink.streaming import exports, harvests
from shelflink.streaming.archives import enhance_new_archives
from shelflink.streaming.batches import run_available_now

# At most this many input files need reprocessing after an interruption.
FILES_PER_BATCH = 10_000


def stream_enhance_archives(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    links_dir: str | None = None,
    max_batches: int = MAX_BATCHES,
) -> DataFrame:
    """Enhance each archive in an inbox exactly once, and list all completed or quarantined archives.

    Batches grow beyond ``files_per_batch`` if the backlog would otherwise need more than ``max_batches``.
    Pass a ``links_dir`` written by ``store_links`` to avoid reading the lookup table on restart.
    """
    links = load_bucketed_links(spark, data_dir, links_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    inbox = archive_inbox(spark, inbox_dir)
    n_pending = find_pending_archives(inbox.names(), out_dir).count()
    run_available_now(
        enhance_new_archives(
            inbox, links, out_dir, max(files_per_batch, -(-n_pending // max_batches))
        )
    )
    # Process the remaining empty and hidden files, which the streaming source skips.
    deliver_pending(inbox, links, out_dir, files_per_batch, max_batches)
    return finished_archives(spark, out_dir).drop("problem", "batch")


def stream_record_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest version of each title, handling late and duplicate export files."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    run_available_now(
        exports.decode_files(tables.stream("export_files", files_per_batch), out_dir)
    )
    run_available_now(
        exports.track_latest_titles(
            exports.decoded_records(spark, out_dir).follow(files_per_batch), out_dir
        )
    )
    titles = exports.record_store(spark, out_dir)
    return titles.select(
        "control_number", "export_month", "file_name", "n_seen", "marc_text"
    )


def stream_unmatched_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running counts of authority IDs missing from the lookup table as export files arrive."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    known_authorities = materialize_bucketed(
        get_known_authorities(tables.lookup), "lc_id"
    )
    run_available_now(
        exports.count_unmatched(
            tables.stream("export_files", files_per_batch), known_authorities, out_dir
        )
    )
    return exports.unmatched_counts(spark, out_dir)


def stream_delivery_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count export files and records per set and UTC hour, and track files that arrive after the first day."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    run_available_now(
        exports.track_deliveries(
            tables.stream("export_files", files_per_batch), out_dir
        )
    )
    return exports.hourly_deliveries(spark, out_dir).read()


def stream_cross_set_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect titles in a monthly export that arrive in both the physical and electronic sets within 12 hours."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    run_available_now(
        exports.find_cross_set_duplicates(
            tables.stream("export_files", files_per_batch), out_dir
        )
    )
    return exports.cross_set_pairs(spark, out_dir).read()


def stream_harvest_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Convert repeated full harvests into a change feed that emits each new version or deletion of an item once."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    run_available_now(
        harvests.append_new_versions(
            tables.stream("oai_pages", files_per_batch), out_dir
        )
    )
    return harvests.version_feed(spark, out_dir)


def stream_harvest_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect stalled harvests by sessionizing each repository's fetches on gaps longer than 5 minutes."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    run_available_now(
        harvests.track_sessions(tables.stream("oai_pages", files_per_batch), out_dir)
    )
    return harvests.fetch_sessions_table(spark, out_dir).read()
