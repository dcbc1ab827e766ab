"""Streaming jobs that process the monthly export files as they arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    unix_date,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from shelflink.functions import marc
from shelflink.functions.links import lc_ids
from shelflink.operators.exports import titles, version_order
from shelflink.sources.elements import ONLY_LINKS
from shelflink.sources.marcxml import summarize_files, parse_marcxml
from shelflink.storage.bucketed import filter_by_keys
from shelflink.storage.keyed_table import KeyedTable
from shelflink.storage.scratch import materialize
from shelflink.streaming.batches import AppendOnlyTable, for_each_batch

_HOUR_MICROS = 3_600_000_000
# Two files belong to the same export run if they arrive at most this many hours apart.
SAME_RUN_HOURS = 12

_TITLE_KEY = ["export_month", "control_number"]
_VERSION_SCHEMA = "export_month date, last_change string, file_name string, record_pos int, marc_text string"
# Salting spreads the join for one title over this many tasks. The salt is part of the streaming state, so this value
# must not change for an existing stream.
_N_JOIN_SALTS = 4


def decoded_records(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    """Return the table of all decoded input, partitioned by ``kind``.

    Each row is a "title", an "unnumbered" record, or an "empty" or "unreadable" file.
    """
    schema = f"control_number string, {_VERSION_SCHEMA}, problem string, xml_text string, kind string"
    return AppendOnlyTable(spark, f"{out_dir}/decoded", schema)


def unreadable_files(spark: SparkSession, out_dir: str) -> DataFrame:
    decoded_df = decoded_records(spark, out_dir).read()
    return decoded_df.filter("kind = 'unreadable'").select(
        "file_name", "problem", "xml_text"
    )


def unnumbered_records(spark: SparkSession, out_dir: str) -> DataFrame:
    decoded_df = decoded_records(spark, out_dir).read()
    return decoded_df.filter("kind = 'unnumbered'").select(
        "file_name", "record_pos", "marc_text"
    )


def decode_files(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Decode files into ``decoded_records``. This is a separate stream so that malformed input never enters state."""
    decoded_df = parse_marcxml(files).rows.select(
        marc.control_number(),
        "export_month",
        *version_order(),
        marc.record_text(),
        "problem",
        "xml_text",
    )
    kind = (
        when(isnotnull("problem"), "unreadable")
        .when(isnull("record_pos"), "empty")
        .when(isnull("control_number"), "unnumbered")
        .otherwise("title")
    )
    table = decoded_records(files.sparkSession, out_dir)
    return table.writer(
        decoded_df.withColumn("kind", kind),
        f"{out_dir}/decoding/checkpoint",
        by=["kind"],
    )


def _title_updates(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    schema = f"control_number string, n_seen bigint, {_VERSION_SCHEMA}, batch_id bigint"
    return AppendOnlyTable(spark, f"{out_dir}/titles", schema)


def record_store(spark: SparkSession, out_dir: str) -> DataFrame:
    return _title_updates(spark, out_dir).latest("control_number")


def track_latest_titles(decoded_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Maintain the latest version of each title in ``record_store`` from a stream of ``decoded_records``."""
    latest = F.max(
        struct("export_month", "last_change", "file_name", "record_pos", "marc_text")
    ).alias("winner")
    agg_df = (
        decoded_df.filter("kind = 'title'")
        .groupBy("control_number")
        .agg(count("*").alias("n_seen"), latest)
    )
    updates_table = _title_updates(decoded_df.sparkSession, out_dir)
    updated_titles = agg_df.select("control_number", "n_seen", "winner.*")
    return for_each_batch(
        updated_titles, out_dir, updates_table.add_updates
    ).outputMode("update")


def _count_updates(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    agg_ddl = (
        "n_fields bigint, n_files bigint, first_seen timestamp, last_seen timestamp"
    )
    return AppendOnlyTable(
        spark,
        f"{out_dir}/counts",
        f"export_month date, lc_id string, {agg_ddl}, batch_id bigint",
    )


def unmatched_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _count_updates(spark, out_dir).latest("export_month", "lc_id")


def _mark_first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add an ``is_first`` column that flags the first occurrence of each ``lc_id`` in each file.

    Relies on the decoder keeping a file's rows contiguous.
    """
    current_file, seen_ids = None, set()
    for batch in batches:
        is_first_flags = []
        for file_name, lc_id in zip(
            batch["file_name"].to_pylist(), batch["lc_id"].to_pylist()
        ):
            if file_name != current_file:
                current_file, seen_ids = file_name, set()
            is_first_flags.append(lc_id not in seen_ids)
            seen_ids.add(lc_id)
        yield batch.append_column("is_first", pa.array(is_first_flags, pa.bool_()))


def count_unmatched(
    files: DataFrame, known_ids: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Maintain ``unmatched_counts``: field and file counts per month for each ``lc_id`` missing from ``known_ids``.

    ``known_ids`` should be a bucketed table.
    """
    records = parse_marcxml(files, ONLY_LINKS).items
    occurrences = records.select(
        "export_month", "file_name", "arrived_at", explode(lc_ids()).alias("lc_id")
    )
    # Counting distinct files would keep their names in state, so count the first occurrence in each file instead.
    flagged_df = occurrences.mapInArrow(
        _mark_first_uses, occurrences.schema.toNullable().add("is_first", "boolean")
    )
    counts = flagged_df.groupBy("export_month", "lc_id").agg(
        count("*").alias("n_fields"),
        count_if("is_first").alias("n_files"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = materialize(batch_df)
        unmatched_df = updated_counts.join(
            filter_by_keys(known_ids, updated_counts, "lc_id"), "lc_id", "left_anti"
        )
        _count_updates(batch_df.sparkSession, out_dir).add_updates(
            unmatched_df, batch_id
        )

    return for_each_batch(counts, out_dir, process_batch).outputMode("update")


def hourly_deliveries(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = "set_name string, hour_start timestamp, n_files bigint, n_unreadable bigint, n_records bigint, n_late bigint"
    return KeyedTable(spark, f"{out_dir}/hours", schema, ["set_name", "hour_start"])


def track_deliveries(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Maintain ``hourly_deliveries``. The state is one row per set and hour, regardless of the size of the export."""
    late_cutoff_micros = (unix_date("export_month") + 1) * lit(24 * _HOUR_MICROS)
    hourly_counts = (
        summarize_files(files)
        .groupBy("set_name", window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("n_files"),
            count("problem").alias("n_unreadable"),
            F.sum("n_records").alias("n_records"),
            count_if(unix_micros("arrived_at") >= late_cutoff_micros).alias("n_late"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # These are running totals, so the upsert is idempotent. A replayed batch must be rerun to restore the state.
        updated_counts = batch_df.withColumn("hour_start", col("window.start")).drop(
            "window"
        )
        hourly_deliveries(batch_df.sparkSession, out_dir).upsert(
            materialize(updated_counts)
        )

    return for_each_batch(hourly_counts, out_dir, process_batch).outputMode("update")


def cross_set_pairs(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    schema = (
        "physical_file string, physical_pos int, electronic_file string, electronic_pos int, "
        "control_number string, same_text boolean"
    )
    return AppendOnlyTable(spark, f"{out_dir}/pairs", schema)


def _join_export_sets(physical_df: DataFrame, electronic_df: DataFrame) -> DataFrame:
    """Join physical and electronic records of the same title that arrive within ``SAME_RUN_HOURS`` of each other.

    The join key includes a time bin. Each physical record is replicated to the two bins that can contain its matches.
    """
    max_gap_micros = SAME_RUN_HOURS * _HOUR_MICROS

    def prepare_side(
        df: DataFrame, set_name: str, margin: int, salt: Column
    ) -> DataFrame:
        arrival = struct("file_name", "record_pos", "arrived_micros", "digest").alias(
            set_name
        )
        first, last = (
            expr(f"(arrived_micros + {offset}) DIV {2 * max_gap_micros}")
            for offset in (-margin, margin)
        )
        salted_df = df.filter(col("set_name") == set_name).withColumn("salt", salt)
        return salted_df.select(
            *_TITLE_KEY, "salt", explode(sequence(first, last)).alias("slot"), arrival
        )

    left_df = prepare_side(
        physical_df,
        "physical",
        max_gap_micros,
        explode(lit(list(range(_N_JOIN_SALTS)))),
    )
    right_df = prepare_side(
        electronic_df,
        "electronic",
        0,
        pmod(F.hash("file_name", "record_pos"), _N_JOIN_SALTS),
    )
    gap_micros = F.abs(
        col("physical.arrived_micros") - col("electronic.arrived_micros")
    )
    return (
        left_df.join(right_df, [*_TITLE_KEY, "salt", "slot"])
        .filter(gap_micros <= max_gap_micros)
        .selectExpr(
            "physical.file_name AS physical_file",
            "physical.record_pos AS physical_pos",
            "electronic.file_name AS electronic_file",
            "electronic.record_pos AS electronic_pos",
            "control_number",
            "physical.digest = electronic.digest AS same_text",
        )
    )


def find_cross_set_duplicates(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append titles that appear in both sets to ``cross_set_pairs``. A pair is emitted when its later record arrives.

    This is a stream-stream join whose state holds each record's location and digest, but not its text.
    """

    def parse_export_set(set_name: str) -> DataFrame:
        records = titles(parse_marcxml(files.filter(col("set_name") == set_name)).items)
        digest = unhex(sha2(marc.record_text(), 256))
        return records.withColumns(
            {"arrived_micros": unix_micros("arrived_at"), "digest": digest}
        )

    pairs = _join_export_sets(
        parse_export_set("physical"), parse_export_set("electronic")
    )
    return cross_set_pairs(files.sparkSession, out_dir).writer(
        pairs, f"{out_dir}/checkpoint"
    )
