"""Jobs that process the MARCXML files of the monthly full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    min_by,
    regexp_replace,
    size,
)

from shelflink.functions.marc import control_number, control_value, record_text
from shelflink.functions.text import safe_file_name
from shelflink.operators import exports, harvest
from shelflink.schemas import RECORD_COLUMNS
from shelflink.sinks.archives import ARCHIVE_SUFFIX, write_archives
from shelflink.sinks.lists import write_id_list
from shelflink.sinks.marcxml import RECORDS_PER_FILE, record_xml, write_marcxml
from shelflink.sources.elements import NO_FIELDS, ONLY_LINKS
from shelflink.sources.marcxml import SPLIT_BYTES, parse_marcxml, read_marcxml
from shelflink.sources.oai import parse_pages
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import write_table
from shelflink.storage.versions import current_version, new_version


def read_marcxml_files(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of MARCXML files into a table of nested records, and quarantine unreadable files."""
    with new_version(spark, out_dir) as folder:
        files = read_marcxml(spark, files_dir).quarantine(folder)
        records = write_table(
            files.items.select("file_name", "record_pos", *RECORD_COLUMNS),
            f"{folder}/records",
        )
    return records.select(
        "file_name",
        "record_pos",
        control_number(),
        size("datafields").alias("n_fields"),
        record_text(),
    )


def split_marcxml_files(
    spark: SparkSession,
    files_dir: str,
    out_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Split MARCXML files of any size into ``archives`` of up to ``records_per_file`` records, in the delivery format.

    Preserves record order and quarantines unreadable files. Returns one row per archive with its source file,
    the position and control number of its first record, and its record count.
    """
    part_no = expr(f"record_pos DIV {records_per_file:d}")
    stem = regexp_replace("file_name", r"\.xml$", "")
    archive_name = format_string(
        f"%s_%06d{ARCHIVE_SUFFIX}", safe_file_name(stem), part_no
    )
    with new_version(spark, out_dir) as folder:
        files = read_marcxml(spark, files_dir, split_bytes).select_items(
            control_number(), record_xml()
        )
        records = files.quarantine(folder).items.withColumn(
            "archive_name", archive_name
        )
        write_archives(records, f"{folder}/archives", order=["record_pos"])
    return records.groupBy("archive_name", "file_name").agg(
        F.min("record_pos").alias("first_pos"),
        min_by("control_number", "record_pos").alias("first_control_number"),
        count("*").alias("n_records"),
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and titles per export file, per set, per month and overall."""
    return exports.count_records(
        parse_marcxml(Tables(spark, data_dir).export_files, NO_FIELDS)
    )


def approx_frequent_authorities(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent authority IDs in the exports, to prioritize their links for manual review."""
    records = parse_marcxml(Tables(spark, data_dir).export_files, ONLY_LINKS).items
    return exports.find_frequent_authorities(records, min_share)


def bundle_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each month's readable files into one tar.gz per ten files, and return each record's bundle assignment."""
    archive_name = format_string(
        f"export_%s_%06d{ARCHIVE_SUFFIX}",
        col("export_month").cast("string"),
        "bundle_no",
    )
    with new_version(spark, out_dir) as folder:
        files = parse_marcxml(Tables(spark, data_dir).export_files).select_items(
            control_number(), record_xml()
        )
        bundled = exports.bundle_by_month(files.quarantine(folder))
        write_archives(
            bundled.withColumn("archive_name", archive_name),
            f"{folder}/archives",
            order=["bundle_pos"],
        )
    return bundled.select(
        "export_month", "bundle_no", "bundle_pos", "file_name", "control_number"
    )


def concat_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the latest export of both sets with each repository's latest harvest, and count duplicates."""
    tables = Tables(spark, data_dir)
    latest_month = max(
        exports.list_export_months(tables.read("export_files")), default=None
    )
    export_records = parse_marcxml(
        tables.export_files.filter(col("export_month") == lit(latest_month))
    ).items.select(
        col("set_name").alias("origin"),
        col("file_name").alias("source_name"),
        "record_pos",
        control_value("001").alias("record_id"),
        *RECORD_COLUMNS,
    )
    entries = parse_pages(
        harvest.get_latest_harvests(harvest.filter_marc_pages(tables.oai_pages))
    ).items
    harvest_records = entries.filter("has_marc").select(
        lit("repository").alias("origin"),
        col("page_id").cast("string").alias("source_name"),
        col("entry_pos").alias("record_pos"),
        coalesce(control_value("001"), "oai_id").alias("record_id"),
        *RECORD_COLUMNS,
    )
    with new_version(spark, out_dir) as folder:
        collection = write_table(
            export_records.unionByName(harvest_records), f"{folder}/collection"
        )
    return exports.count_copies(collection).select(
        "origin", "source_name", "record_pos", "record_id", "n_copies", record_text()
    )


def monthly_export_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff each export against the previous one, and write only the additions, changes and removals.

    Check the quarantine before withdrawing anything: titles in an unreadable file are reported as removed.
    """
    tables = Tables(spark, data_dir)
    months = exports.list_export_months(tables.read("export_files"))
    join_keys = ["file_name", "record_pos"]
    with new_version(spark, out_dir) as folder:
        records = parse_marcxml(tables.export_files).quarantine(folder).items
        changes = write_table(
            exports.compute_monthly_changes(records, months), f"{folder}/changes"
        )
        is_removed = col("change_kind") == "removed"
        updates = records.join(changes.filter(~is_removed), join_keys, "left_semi")
        write_marcxml(updates, f"{folder}/updates", by=["export_month"])
        write_id_list(
            changes.filter(is_removed),
            "control_number",
            f"{folder}/removed",
            by=["export_month"],
        )
    return changes.drop(*join_keys)


def record_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the exports into a history table of each title's versions and their validity periods (SCD Type 2).

    ``data_dir`` may contain any months, new or already loaded, but must include all files for each of them.
    """
    tables = Tables(spark, data_dir)
    history = None
    months = tables.read("export_files").select("export_month")
    incoming_months = exports.list_export_months(months)
    previous_folder = current_version(spark, out_dir) if out_dir else None
    if previous_folder:
        history = spark.read.parquet(f"{previous_folder}/history")
        months = months.union(spark.read.parquet(f"{previous_folder}/months"))
    with new_version(spark, out_dir) as folder:
        all_months = exports.list_export_months(
            write_table(months.distinct(), f"{folder}/months")
        )
        merged = exports.merge_history(
            history,
            parse_marcxml(tables.export_files).items,
            incoming_months,
            all_months,
        )
        return write_table(merged, f"{folder}/history")
