"""Enhance delivered archives and write a set of output files named after each archive.

=================  ==================================================================
``processed``      all records, as MARCXML
``changed``        the records that gained links, as MARCXML
``changed_ids``    their control numbers, one per line
``unmatched_ids``  authority IDs missing from the lookup table, one line per field
``quarantine``     the raw bytes of an unreadable archive, instead of the above
``done``           a JSON marker with the archive's status and counts, written last
=================  ==================================================================

The ``records`` folder has one row per record, partitioned by batch. Each done marker stores its batch ID, so rows
from an interrupted batch are valid only for the archives that the batch completed.
"""

import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    isnull,
    lit,
    pmod,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelflink.concurrency import run_concurrently
from shelflink.functions.marc import record_text
from shelflink.functions.text import escape_line_breaks, safe_file_name
from shelflink.operators.enhance import enhance
from shelflink.operators.fields import select_authority_fields
from shelflink.operators.joins import lookup_join
from shelflink.sinks.files import (
    Batches,
    stage_files,
    repartition_and_sort,
    commit_staged_files,
)
from shelflink.sinks.marcxml import (
    COLLECTION_HEADER,
    COLLECTION_FOOTER,
    serialize_records,
)
from shelflink.sources.archives import parse_archives
from shelflink.sources.documents import Documents
from shelflink.sources.inbox import Inbox
from shelflink.storage.bucketed import filter_by_keys
from shelflink.storage.paths import SharedPath, arrow_filesystem
from shelflink.storage.scratch import empty_table, materialize, scratch_scope

RECORD_KEY = ("file_name", "record_pos")

# Every batch scans the full links table, so the batch count must not grow with the delivery size.
MAX_BATCHES = 4

# File suffix for each output folder, in write order.
_OUTPUT_SUFFIXES = {
    "processed": ".xml",
    "changed": ".xml",
    "changed_ids": ".txt",
    "unmatched_ids": ".txt",
    "quarantine": "",
    "done": ".json",
}
_DONE_MARKER_SCHEMA = "file_name string, status string, problem string, n_records bigint, n_changed bigint, n_links bigint, batch string"
_RECORD_SUMMARY_SCHEMA = (
    "file_name string, record_pos int, control_number string, "
    "n_before int, n_after int, changed boolean, n_unmatched int, marc_text string, batch string"
)
_BEFORE_RECORDS, _AFTER_RECORDS = -1, 2**31 - 1


def finished_archives(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the markers in the ``done`` folder. ``status`` is "done" or "quarantined"."""
    folder = f"{out_dir}/done"
    if not SharedPath(spark, folder).exists():
        return empty_table(spark, _DONE_MARKER_SCHEMA)
    # Spark's JSON reader would list all these small files on the driver and launch a task for every few dozen.
    files = (
        Inbox(spark, folder, ".json", "mark")
        .read()
        .filter(~col("file_name").rlike("^[._]"))
    )
    return materialize(
        files.select(
            inline(array(from_json(col("mark").cast("string"), _DONE_MARKER_SCHEMA)))
        )
    )


def read_completed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per record for the archives that have a done marker."""
    folder = f"{out_dir}/records"
    if not SharedPath(spark, folder).exists():
        return empty_table(spark, _RECORD_SUMMARY_SCHEMA).drop("batch")
    records = spark.read.schema(_RECORD_SUMMARY_SCHEMA).parquet(folder)
    markers = finished_archives(spark, out_dir)
    return lookup_join(
        records,
        markers.select("file_name", "batch"),
        ["file_name", "batch"],
        "left_semi",
    ).drop("batch")


def _build_chunk(
    folder: str,
    position: Column | int,
    content: Column | bytes,
    condition: Column | bool = True,
) -> Column:
    return struct(
        lit(list(_OUTPUT_SUFFIXES).index(folder)).alias("output_no"),
        lit(position).alias("position"),
        when(lit(condition), lit(content).cast("binary")).alias("content"),
    )


def _explode_chunks(rows: DataFrame, chunks: Column) -> DataFrame:
    return rows.withColumn("stem", safe_file_name("file_name")).select(
        "stem", inline(chunks)
    )


def _join_lines(values: Column) -> Column:
    return array_join(
        transform(values, lambda value: concat(escape_line_breaks(value), lit("\n"))),
        "",
    )


def _build_record_chunks(enhanced: DataFrame) -> DataFrame:
    position = col("record_pos")
    xml = col("xml")
    changed = col("changed")
    chunks = array(
        _build_chunk("processed", position, xml),
        _build_chunk("changed", position, xml, changed),
        _build_chunk(
            "changed_ids", position, _join_lines(array("control_number")), changed
        ),
        _build_chunk(
            "unmatched_ids",
            position,
            _join_lines(col("unmatched_ids")),
            size("unmatched_ids") > 0,
        ),
    )
    return _explode_chunks(enhanced, chunks)


def _build_archive_chunks(
    archives: Documents, enhanced: DataFrame, batch_id: str
) -> DataFrame:
    totals = enhanced.groupBy("file_name").agg(
        count("*").alias("n_records"),
        count_if("changed").alias("n_changed"),
        F.sum("n_after").alias("n_links"),
    )
    is_readable = isnull("problem")
    status = when(is_readable, "done").otherwise("quarantined").alias("status")
    marker = struct(
        "file_name",
        status,
        "problem",
        "n_records",
        "n_changed",
        "n_links",
        lit(batch_id).alias("batch"),
    )
    chunks = array(
        *(
            _build_chunk(folder, _BEFORE_RECORDS, COLLECTION_HEADER, is_readable)
            for folder in ("processed", "changed")
        ),
        *(
            _build_chunk(folder, _AFTER_RECORDS, COLLECTION_FOOTER, is_readable)
            for folder in ("processed", "changed")
        ),
        *(
            _build_chunk(folder, _BEFORE_RECORDS, b"", is_readable)
            for folder in ("changed_ids", "unmatched_ids")
        ),
        _build_chunk("quarantine", 0, col("archive_bytes")),
        _build_chunk("done", 0, concat(to_json(marker), lit("\n"))),
    )
    archive_rows = archives.rows.filter(archives.opens_document).select(
        "file_name", "problem", "archive_bytes"
    )
    return _explode_chunks(
        archive_rows.join(totals, "file_name", "left").fillna(0), chunks
    )


def enhance_batch(records: DataFrame, links: DataFrame) -> DataFrame:
    """Enhance a materialized batch. If ``links`` is bucketed by ``lc_id``, only the referenced links are shuffled."""
    return enhance(
        records,
        filter_by_keys(links, select_authority_fields(records), "lc_id"),
        RECORD_KEY,
    )


def write_delivery(files: DataFrame, links: DataFrame, out_dir: str) -> None:
    """Enhance a batch of archives and write their outputs.

    Files are committed in order, so a done marker guarantees that all outputs of its archive are complete.
    """
    archives = parse_archives(files).stored()
    batch_id = f"b{uuid.uuid4().hex}"
    enhanced = materialize(
        serialize_records(
            enhance_batch(archives.items, links).select("*", record_text())
        )
    )
    n_unmatched = size("unmatched_ids").alias("n_unmatched")
    records = enhanced.select(
        *RECORD_KEY,
        "control_number",
        "n_before",
        "n_after",
        "changed",
        n_unmatched,
        "marc_text",
    )

    chunks = (
        _build_record_chunks(enhanced)
        .unionByName(_build_archive_chunks(archives, enhanced, batch_id))
        .dropna(subset="content")
    )
    folder, suffix = (
        get(lit(list(names)), col("output_no"))
        for names in (_OUTPUT_SUFFIXES, _OUTPUT_SUFFIXES.values())
    )
    path = concat(folder, lit("/"), "stem", suffix)
    staged_files, _ = run_concurrently(
        files.sparkSession,
        lambda: stage_files(
            repartition_and_sort(chunks, "stem", "output_no", "position").withColumn(
                "path", path
            ),
            out_dir,
        ),
        lambda: records.write.parquet(f"{out_dir}/records/batch={batch_id}"),
    )
    commit_staged_files(staged_files, out_dir)


def _filter_pending_archives(uri: str, batches: Batches) -> Batches:
    filesystem, folder = arrow_filesystem(uri)
    for batch in batches:
        markers = filesystem.get_file_info(
            [
                f"{folder}/{stem}{_OUTPUT_SUFFIXES['done']}"
                for stem in batch["stem"].to_pylist()
            ]
        )
        yield batch.select(["file_name"]).filter(
            pa.array([not marker.is_file for marker in markers], pa.bool_())
        )


def find_pending_archives(names: DataFrame, out_dir: str) -> DataFrame:
    """Return a materialized table of the ``file_name`` values that have no done marker.

    Markers are looked up by path, so the cost does not depend on the number of completed archives.
    """
    uri = SharedPath(names.sparkSession, f"{out_dir}/done").uri()
    stems = names.select("file_name", safe_file_name("file_name").alias("stem"))
    repartitioned = stems.repartition(
        names.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        repartitioned.mapInArrow(
            partial(_filter_pending_archives, uri), "file_name string"
        )
    )


def deliver_pending(
    inbox: Inbox,
    links: DataFrame,
    out_dir: str,
    archives_per_batch: int,
    max_batches: int = MAX_BATCHES,
) -> None:
    """Run ``write_delivery`` in batches on the archives without a done marker. No other archive is opened.

    Batches grow beyond ``archives_per_batch`` if the delivery would otherwise need more than ``max_batches``.
    """
    if max_batches < 1:
        raise ValueError("a delivery needs at least one batch")
    spark = inbox.spark
    pending = find_pending_archives(inbox.names(), out_dir)
    n_batches = min(-(-pending.count() // archives_per_batch), max_batches)
    for batch_no in range(n_batches):
        with scratch_scope(spark):
            names = pending.filter(pmod(xxhash64("file_name"), n_batches) == batch_no)
            write_delivery(inbox.load(names), links, out_dir)
