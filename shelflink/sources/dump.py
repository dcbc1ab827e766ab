"""Reader for the entity dump: JSON arrays with one entity per line, in one or more gzipped text files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from shelflink.functions.arrays import evaluate_once
from shelflink.functions.entities import (
    IDENTITY_FIELDS,
    FieldTypes,
    as_number,
    as_string,
    parse_json_lenient,
    parse_json_strict,
)
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import materialize


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` with its ``dump_file``, ``block`` offset and ``serial`` number within the block.

    Gzip files are not splittable, so each file's single task only copies its lines to a table. The expensive JSON
    parsing then runs in parallel across that table's splits.
    """
    return materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_name").alias("dump_file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_no``, ``dump_file`` and ``line_text``, numbering lines from 0 across all files in name order."""
    lines = read_dump_lines(spark, path)
    # Serial numbers are consecutive within a block, so the window needs only one row per block, not per line.
    blocks = lines.groupBy("dump_file", "block").agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    lines_before = F.sum("n").over(Window.orderBy("dump_file", "block")) - col("n")
    offsets = materialize(
        blocks.select(
            "dump_file", "block", (lines_before - col("first")).alias("shift")
        )
    )
    return lookup_join(lines, offsets, ["dump_file", "block"]).select(
        (col("serial") + col("shift")).alias("line_no"), "dump_file", "line_text"
    )


def is_item(entity_id: Column) -> Column:
    """Check whether the entity is an item (Q-ID) rather than a property or lexeme."""
    return entity_id.contains("Q")


def parse_lines(lines: DataFrame, members: FieldTypes) -> DataFrame:
    """Add ``wd`` (the entity ID, or null if the line has none), ``lastrevid`` and the JSON fields in ``members``."""
    line = col("line_text")
    entity = col("entity")
    field_types = IDENTITY_FIELDS | members
    strictly_parsed = lines.withColumn(
        "entity", evaluate_once(parse_json_strict(line, field_types))
    )
    entity_with_fallback = coalesce(
        entity, parse_json_lenient(when(entity.isNull(), line), field_types)
    )
    return strictly_parsed.withColumn(
        "entity", evaluate_once(entity_with_fallback)
    ).select(
        *lines.columns,
        as_string(entity["id"]).alias("wd"),
        as_number(entity["lastrevid"], "bigint").alias("lastrevid"),
        *(entity[name].alias(name) for name in members),
    )


def parse_items(lines: DataFrame, members: FieldTypes) -> DataFrame:
    """Parse the lines and filter to items, keeping all revisions."""
    return parse_lines(lines, members).filter(is_item(col("wd")))


def revision_order() -> Column:
    """Return the sort key for an item's revisions; the highest value is the latest."""
    return struct("lastrevid", "line_no")


def current_items(
    lines: DataFrame, members: FieldTypes, **columns: Column
) -> DataFrame:
    """Return ``wd`` and ``columns`` for the latest revision of each item.

    The columns are computed before the aggregation to avoid shuffling the raw ``members`` fields.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    latest = max_by(values, revision_order()).alias("item")
    return parse_items(lines, members).groupBy("wd").agg(latest).select("wd", "item.*")
