"""Select publishable records, assign them to sets and attach their holdings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    isnull,
    size,
    sort_array,
    struct,
    transform,
)

from shelflink.functions import marc
from shelflink.functions.arrays import empty_if_null
from shelflink.operators.joins import lookup_join, record_join
from shelflink.operators.normalize import normalize, collect_rule_steps

# The published sets. A record belongs to a set if it has a holding whose kind matches the set name.
SET_NAMES = ("physical", "electronic")


def filter_unsuppressed(records: DataFrame) -> DataFrame:
    return records.filter(isnull("suppressed") | ~col("suppressed"))


def filter_inventory_holdings(holdings: DataFrame) -> DataFrame:
    """Return the holdings whose ``kind`` matches a published set."""
    return holdings.filter(col("kind").isin(*SET_NAMES))


def filter_publishable(records: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the unsuppressed records that have inventory."""
    return record_join(
        filter_unsuppressed(records),
        filter_inventory_holdings(holdings).select("bib_id").distinct(),
        "bib_id",
        "left_semi",
    )


def with_set_names(records: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return one row per publishable record, with the sorted ``set_names`` it belongs to."""
    record_sets = (
        filter_inventory_holdings(holdings)
        .groupBy("bib_id")
        .agg(sort_array(collect_set("kind")).alias("set_names"))
    )
    return record_join(filter_unsuppressed(records), record_sets, "bib_id")


def normalize_publishable(
    records: DataFrame, holdings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Normalize the publishable records. Filtering first avoids running rules on records that would be dropped."""
    return normalize(filter_publishable(records, holdings), collect_rule_steps(rules))


def get_set_members(records: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return one row per ``set_name`` and publishable record, with its ``n_holdings`` of that kind."""
    grouped = filter_inventory_holdings(holdings).groupBy(
        "bib_id", col("kind").alias("set_name")
    )
    return filter_unsuppressed(records).join(
        grouped.agg(count_distinct("holding_id").alias("n_holdings")), "bib_id"
    )


def group_holdings_by_record(holdings: DataFrame, records: DataFrame) -> DataFrame:
    """Collect the distinct ``holdings`` of each ``bib_id``, sorted by holding ID.

    Orphaned holdings are dropped first, because a placeholder ID could produce an unbounded group.
    """
    matched_holdings = lookup_join(
        holdings, records.select("bib_id"), "bib_id", "left_semi"
    )
    distinct_holdings = collect_set(
        struct("holding_id", "kind", "location_code", "call_number")
    )
    return matched_holdings.groupBy("bib_id").agg(
        sort_array(distinct_holdings).alias("holdings")
    )


def attach_holdings(records: DataFrame, holdings_by_record: DataFrame) -> DataFrame:
    """Append an 852 with location ($b) and call number ($h) for each holding. Adds ``n_holdings``."""

    def build_location_field(holding: Column) -> Column:
        subfields = array(
            marc.subfield("b", holding["location_code"]),
            marc.subfield("h", holding["call_number"]),
        )
        return marc.datafield(
            "852", F.filter(subfields, lambda subfield: subfield["value"] != "")
        )

    datafields = marc.append_datafields(transform("holdings", build_location_field))
    return (
        record_join(records, holdings_by_record, "bib_id", "left")
        .withColumns(
            {"datafields": datafields, "n_holdings": size(empty_if_null("holdings"))}
        )
        .drop("holdings")
    )
