"""Merge duplicate records for the same title into the most recently modified record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    expr,
    isnull,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from shelflink.functions import links, marc
from shelflink.functions.arrays import evaluate_once, empty_if_null
from shelflink.operators.fields import select_fields
from shelflink.operators.inventory import filter_unsuppressed
from shelflink.operators.joins import lookup_join, record_join

# Tags merged into the surviving record: headings, standard and system numbers, and web links.
MERGED_TAGS = (*marc.HEADING_TAGS, "020", "022", "035", "856", "956")


def choose_survivors(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each unsuppressed ``bib_id`` with its cluster's ``survivor_id`` and the ``n_members`` to merge.

    The survivor is the record with the latest modification time (005). Ties go to the smallest id.
    """
    timestamps = filter_unsuppressed(records).select(
        "bib_id", marc.control_value("005").alias("last_change")
    )
    members = record_join(timestamps, clusters.select("bib_id", "cluster_id"), "bib_id")
    latest_id = max_by("bib_id", struct("last_change", bitwise_not("bib_id")))
    survivors = members.groupBy("cluster_id").agg(
        latest_id.alias("survivor_id"), count("*").alias("n_members")
    )
    return lookup_join(members, survivors, "cluster_id").select(
        "bib_id", "survivor_id", "n_members"
    )


def _collect_added_fields(records: DataFrame, members: DataFrame) -> DataFrame:
    """Collect the fields to append to each survivor into an ``added`` array, keyed by ``bib_id``.

    Fields are deduplicated before they are collected, keeping the first occurrence, so a group is never larger than
    the merged record.
    """
    duplicates = record_join(records, members.filter("n_members > 1"), "bib_id")
    fields = select_fields(duplicates, "bib_id", "survivor_id", tags=MERGED_TAGS)
    fields = fields.withColumn("lc_id", evaluate_once(links.lc_id("subfields")))
    subfield_text = when(isnull("lc_id"), marc.format_subfields("subfields")).alias(
        "wording"
    )
    field = struct("tag", "ind1", "ind2", "subfields").alias("field")
    first = F.min(
        struct(expr("bib_id <> survivor_id AS is_new"), "bib_id", "field_pos", field)
    ).alias("first")
    new_fields = (
        fields.groupBy("survivor_id", "tag", "lc_id", subfield_text)
        .agg(first)
        .filter("first.is_new")
    )
    added = sort_array(collect_list("first"))["field"].alias("added")
    return new_fields.groupBy(col("survivor_id").alias("bib_id")).agg(added)


def merge_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """Return the survivors with their duplicates' fields appended, ordered by record and field position.

    Adds ``n_members`` and ``n_added`` (fields). Appended fields are deduplicated by tag and authority number, or by
    tag and subfields if they have no authority number.
    """
    survivors = record_join(
        records, members.filter("bib_id = survivor_id").drop("survivor_id"), "bib_id"
    )
    datafields = when(isnull("added"), col("datafields")).otherwise(
        marc.append_datafields("added")
    )
    merged = record_join(
        survivors, _collect_added_fields(records, members), "bib_id", "left"
    )
    return merged.withColumns(
        {"datafields": datafields, "n_added": size(empty_if_null("added"))}
    ).drop("added")


def reassign_holdings(holdings: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate the holdings of all cluster members and reassign them to the survivor's ``bib_id``."""
    reassigned = lookup_join(holdings.distinct(), members, "bib_id").withColumn(
        "bib_id", col("survivor_id")
    )
    return reassigned.select(*holdings.columns)
