"""Count, bundle, join and compare the monthly full exports.

``records`` are the items returned by ``sources.marcxml.parse_marcxml`` for the export files.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import groupby, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    expr,
    floor,
    get,
    grouping,
    isnull,
    lag,
    lit,
    max_by,
    nullif,
    posexplode,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import empty_if_null, evaluate_once_non_null
from shelflink.functions.links import lc_ids
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import number_rows
from shelflink.sources.documents import Documents
from shelflink.storage.scratch import materialize

FILES_PER_BUNDLE = 10

_SKETCH_BRANCHES = 256


def count_records(files: Documents) -> DataFrame:
    """Count files, unreadable files, records and distinct titles per file, per set, per month and in total."""
    grain = (
        when(grouping("export_month") == 1, "total")
        .when(grouping("set_name") == 1, "month")
        .when(grouping("file_name") == 1, "set")
        .otherwise("file")
    )
    rollup_cols = ("export_month", "set_name", "file_name")
    # A rollup of empty input has no grand total; this placeholder row forces one without affecting the counts.
    placeholder = files.rows.sparkSession.sql("SELECT false AS opens_file")
    counts = (
        files.rows.select(
            *rollup_cols,
            "problem",
            "record_pos",
            marc.control_number(),
            files.opens_document.alias("opens_file"),
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            count_if("opens_file").alias("n_files"),
            count("problem").alias("n_unreadable"),
            count("record_pos").alias("n_records"),
            count_distinct("control_number").alias("n_titles"),
        )
    )
    return counts.filter("n_files > 0 OR grain = 'total'").select(
        "grain", *rollup_cols, "n_files", "n_unreadable", "n_records", "n_titles"
    )


def assign_bundles(
    files: DataFrame,
    name_col: str,
    partition_cols: Sequence[str] = (),
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Add a zero-based ``bundle_no`` to a table with one row per file, batching files in ``name_col`` order.

    The result is materialized, so a join to the records sees its actual size and avoids shuffling them if it can.
    """
    numbered = number_rows(files, partition_cols, [name_col])
    bundle_no = floor(col("position") / files_per_bundle).cast("int")
    return materialize(numbered.select(*files.columns, bundle_no.alias("bundle_no")))


def bundle_by_month(files: Documents) -> DataFrame:
    """Return the records of readable files, with a per-month ``bundle_no`` and ``bundle_pos`` within the bundle."""
    readable = files.documents.filter(isnull("problem")).select(
        "export_month", "file_name", "n_records"
    )
    bundle_window = Window.partitionBy("export_month", "bundle_no").orderBy("file_name")
    file_offsets = assign_bundles(readable, "file_name", ["export_month"]).select(
        "file_name",
        "bundle_no",
        (F.sum("n_records").over(bundle_window) - col("n_records")).alias("offset"),
    )
    bundled = lookup_join(files.items, file_offsets, "file_name")
    return bundled.withColumn("bundle_pos", col("offset") + col("record_pos")).drop(
        "offset"
    )


def count_copies(collection: DataFrame) -> DataFrame:
    """Add ``n_copies``: the number of rows with the same ``record_id``, or 1 if the ID is null."""
    duplicate_counts = (
        collection.groupBy("record_id")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return lookup_join(
        collection, materialize(duplicate_counts), "record_id", "left"
    ).fillna({"n_copies": 1})


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``copy_of``: the minimum ``file_name`` with the same ``digest``, or null for that file itself."""
    originals = files.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    return lookup_join(files, originals, "digest").withColumn(
        "copy_of", nullif("copy_of", "file_name")
    )


def find_frequent_authorities(records: DataFrame, min_share: float) -> DataFrame:
    """Find the authority IDs used by at least ``min_share`` of all ``n_total`` linked fields, with a top-k sketch.

    The error in ``n_fields`` is less than a quarter of that share, and no ID below half of that share is
    returned. Only fixed-size sketches are shuffled, and they are merged in a two-stage aggregation.
    """
    capacity = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        records.select(explode(lc_ids()).alias("lc_id"))
        .withColumn("branch", spark_partition_id() % _SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(lc_id, {capacity}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than a sketch without an item type.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n_total"),
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
    )
    return (
        merged.selectExpr("n_total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= 0.75 * min_share * col("n_total"))
        .selectExpr("item AS lc_id", "n_total", "count AS n_fields")
    )


def list_export_months(files: DataFrame) -> list[date]:
    """Return the sorted months that have a file, readable or not. One row per month is safe to collect."""
    return sorted(
        row.export_month for row in files.select("export_month").distinct().collect()
    )


def _month_after(month: Column | str, months: Sequence[date]) -> Column:
    """Return the month that follows ``month`` in ``months``, or null for the last one."""
    month_array = lit(list(months)).cast("array<date>")
    return get(month_array, array_position(month_array, col(month)).cast("int"))


def version_order() -> list[Column]:
    """Return the sort keys for a title's records within a month: last change time (005), file name and position."""
    return [
        marc.control_value("005").alias("last_change"),
        col("file_name"),
        col("record_pos"),
    ]


def titles(records: DataFrame) -> DataFrame:
    """Add ``control_number`` and drop the records that have none."""
    return records.withColumn(
        "control_number", evaluate_once_non_null(marc.control_number())
    )


def get_latest_monthly_versions(
    records: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` of the latest record for each ``control_number`` and ``export_month``."""
    candidates = titles(records).select(
        "control_number",
        "export_month",
        struct(*version_order()).alias("order"),
        struct(*columns).alias("version"),
    )
    latest = candidates.groupBy("control_number", "export_month").agg(
        max_by("version", "order").alias("version")
    )
    return latest.select("control_number", "export_month", "version.*")


def compute_monthly_changes(records: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the titles that were added, were removed or had their datafields changed in each month.

    Versions are compared by digest. ``file_name`` and ``record_pos`` locate the new version.
    """
    digest = sha2(concat_ws("\n", marc.format_datafields()), 256).alias("digest")
    n_fields = size(empty_if_null("datafields")).alias("n_fields")
    versions = get_latest_monthly_versions(
        records, struct(digest, n_fields, "file_name", "record_pos").alias("title")
    )

    # Emit each version twice: as the new value for its own month and as the old value for the next.
    comparison_months = array("export_month", _month_after("export_month", months))
    version_pairs = (
        versions.select(
            "control_number",
            "title",
            posexplode(comparison_months).alias("is_old", "export_month"),
        )
        .filter(col("export_month") > lit(min(months, default=None)))
        .groupBy("export_month", "control_number")
        .agg(
            F.max(when(col("is_old") == 1, col("title"))).alias("old"),
            F.max(when(col("is_old") == 0, col("title"))).alias("new"),
        )
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return version_pairs.filter(~equal_null("old.digest", "new.digest")).select(
        "export_month",
        "control_number",
        change_kind.alias("change_kind"),
        col("old.n_fields").alias("n_fields_old"),
        col("new.n_fields").alias("n_fields_new"),
        "new.file_name",
        "new.record_pos",
    )


def _exclude_loaded_months(
    history: DataFrame, months: Sequence[date], loaded_months: Sequence[date]
) -> DataFrame:
    """Remove ``loaded_months`` from the validity intervals of a history table."""
    spans = []
    for is_loaded, group in groupby(
        zip_longest(months, months[1:]), key=lambda pair: pair[0] in loaded_months
    ):
        starts, ends = zip(*group)
        if not is_loaded:
            spans.append(array(lit(starts[0]), lit(ends[-1])))
    # ``least`` skips nulls, so an open-ended interval behaves as if it ended on the maximum date.
    clipped = history.withColumn(
        "span", explode(array(*spans).cast("array<array<date>>"))
    ).withColumns(
        {
            "valid_from": expr("greatest(valid_from, span[0])"),
            "valid_to": expr("least(valid_to, span[1])"),
        }
    )
    return clipped.filter("valid_to IS NULL OR valid_from < valid_to")


def merge_history(
    history: DataFrame | None,
    records: DataFrame,
    loaded_months: Sequence[date],
    months: Sequence[date],
) -> DataFrame:
    """Merge the records of ``loaded_months`` into an SCD Type 2 history, which then covers the sorted ``months``.

    The history has one row per title and run of consecutive months with the same text. Loading a month
    overwrites its existing history, so months can be loaded in any order, in batches or repeatedly. A title
    has at most one row per month, which bounds the size of each window partition.
    """
    intervals = get_latest_monthly_versions(records, marc.record_text()).select(
        "control_number",
        col("export_month").alias("valid_from"),
        _month_after("export_month", months).alias("valid_to"),
        "marc_text",
    )
    if history is not None:
        intervals = intervals.unionByName(
            _exclude_loaded_months(history, months, loaded_months).select(
                *intervals.columns
            )
        )

    title_window = Window.partitionBy("control_number").orderBy("valid_from")
    extends_previous = (lag("valid_to").over(title_window) == col("valid_from")) & (
        lag("marc_text").over(title_window) == col("marc_text")
    )
    return (
        intervals.withColumn("opens_run", when(extends_previous, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens_run").over(title_window).cast("int"))
        .groupBy("control_number", "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            any_value("marc_text").alias("marc_text"),
        )
    )
