"""Streaming queries that process harvested pages as they are saved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when, window
from pyspark.sql.streaming import DataStreamWriter

from shelflink.operators.harvest import VERSION_KEY, is_identified
from shelflink.operators.joins import lookup_join
from shelflink.sources.oai import summarize_pages, parse_pages
from shelflink.storage.keyed_table import KeyedTable
from shelflink.storage.scratch import materialize
from shelflink.streaming.batches import AppendOnlyTable, for_each_batch

# A longer gap between consecutive fetches means that the harvest stalled.
SESSION_GAP = "5 minutes"


def harvest_log(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    """Return the harvest log, partitioned by ``kind``: "version" (consumer change feed) or "unreadable" (bad pages)."""
    version_schema = (
        "repository string, oai_id string, datestamp string, is_deleted boolean"
    )
    page_schema = "page_id bigint, problem string, xml_text string"
    return AppendOnlyTable(
        spark, f"{out_dir}/feed", f"{version_schema}, {page_schema}, kind string"
    )


def version_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        harvest_log(spark, out_dir)
        .read()
        .filter("kind = 'version'")
        .select(*VERSION_KEY, "is_deleted")
    )


def unreadable_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        harvest_log(spark, out_dir)
        .read()
        .filter("kind = 'unreadable'")
        .select("page_id", "problem", "xml_text")
    )


def append_new_versions(pages_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append each new item version or deletion to ``harvest_log``. The deduplication state stores only the keys."""
    is_unreadable = isnotnull("problem")
    dedup_cols = [*VERSION_KEY, "is_deleted", "page_id"]
    parsed_df = parse_pages(pages_df, wanted=None).rows.filter(
        is_unreadable | is_identified()
    )
    kind = when(is_unreadable, "unreadable").otherwise("version").alias("kind")
    entries_df = parsed_df.withColumn(
        "page_id", when(is_unreadable, col("page_id"))
    ).select(*dedup_cols, "problem", "xml_text", kind)
    log_table = harvest_log(pages_df.sparkSession, out_dir)
    return log_table.writer(
        entries_df.dropDuplicates(dedup_cols), f"{out_dir}/checkpoint", by=["kind"]
    )


def fetch_sessions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = (
        "repository string, started_at timestamp, ended_at timestamp, "
        "n_pages bigint, n_unreadable bigint, n_entries bigint"
    )
    return KeyedTable(
        spark,
        f"{out_dir}/sessions",
        schema,
        ["repository", "started_at"],
        ["repository"],
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each repository's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    repository_window = Window.partitionBy("repository").orderBy(
        "started_at", "ended_at"
    )
    prev_max_end = F.max("ended_at").over(
        repository_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") > prev_max_end + expr(f"INTERVAL {SESSION_GAP}")
    return (
        sessions_df.withColumn("is_break", is_new_session)
        .withColumn("session_no", count_if("is_break").over(repository_window))
        .groupBy("repository", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("n_pages", "n_unreadable", "n_entries")
            ),
        )
        .drop("session_no")
    )


def track_sessions(pages_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Sessionize pages and upsert into ``fetch_sessions_table``. A late-arriving page may merge two sessions.

    Pages in the same tumbling window of length ``SESSION_GAP`` always share a session, so they are
    pre-aggregated. This bounds the rows per repository by the number of windows, regardless of page count.
    Only stored sessions within ``SESSION_GAP`` of the new pages' time range are merged again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages_by_window = summarize_pages(batch_df).groupBy(
            "repository", window("fetched_at", SESSION_GAP)
        )
        window_stats_df = pages_by_window.agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_pages"),
            count("problem").alias("n_unreadable"),
            F.sum("n_entries").alias("n_entries"),
        )
        new_sessions_df = materialize(window_stats_df.drop("window"))
        sessions_table = fetch_sessions_table(batch_df.sparkSession, out_dir)
        gap = expr(f"INTERVAL {SESSION_GAP}")
        time_ranges_df = new_sessions_df.groupBy("repository").agg(
            F.min("started_at").alias("since"), F.max("ended_at").alias("until")
        )
        is_within_gap = (col("ended_at") >= col("since") - gap) & (
            col("started_at") <= col("until") + gap
        )
        existing_df = lookup_join(
            sessions_table.matching(new_sessions_df, ["repository"]),
            time_ranges_df,
            "repository",
        )
        affected_df = existing_df.filter(is_within_gap).drop("since", "until")
        sessions_table.upsert(
            _merge_sessions(new_sessions_df.unionByName(affected_df)),
            remove=affected_df,
            batch_id=batch_id,
        )

    return for_each_batch(pages_df, out_dir, process_batch)
