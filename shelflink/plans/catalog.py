"""Jobs that prepare the catalog for export: selection, holdings, heading links and normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, format_string

from shelflink.functions.marc import control_number, record_text
from shelflink.operators import authorities, inventory, normalize
from shelflink.sinks.files import repartition_and_sort
from shelflink.sinks.marcxml import (
    RECORDS_PER_FILE,
    file_number,
    record_xml,
    write_marcxml,
    write_named_marcxml,
)
from shelflink.sources.marcxml import read_marcxml
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import materialize
from shelflink.storage.versions import new_version


def select_publishable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles to publish in each set: unsuppressed records with physical or electronic inventory."""
    tables = Tables(spark, data_dir)
    records = tables.records.select("bib_id", "suppressed", control_number())
    members = inventory.get_set_members(records, tables.holdings)
    return members.select("set_name", "bib_id", "control_number", "n_holdings")


def attach_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one 852 (location) field per holding to each record."""
    tables = Tables(spark, data_dir)
    holdings_by_record = inventory.group_holdings_by_record(
        tables.holdings, tables.records
    )
    return inventory.attach_holdings(tables.records, holdings_by_record).select(
        "bib_id", "n_holdings", record_text()
    )


def link_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unlinked heading to the authority whose text matches exactly."""
    tables = Tables(spark, data_dir)
    linked = authorities.link_headings(tables.records, tables.authorities)
    return linked.select("bib_id", "n_linked", record_text())


def normalize_records(
    spark: SparkSession, data_dir: str, verb: str | None = None
) -> DataFrame:
    """Apply the rule table to every record, optionally limited to steps with the given ``verb``."""
    tables = Tables(spark, data_dir)
    steps = [
        step
        for step in normalize.collect_rule_steps(tables.rules)
        if verb in (None, step.verb)
    ]
    return normalize.normalize(tables.records, steps).select(
        "bib_id", "n_removed", record_text()
    )


def preview_retagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records with only the "retag" steps applied, both conditional and unconditional."""
    return normalize_records(spark, data_dir, "retag").drop("n_removed")


def preview_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records with only the "remove" steps applied, both conditional and unconditional."""
    return normalize_records(spark, data_dir, "remove")


def preview_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records with only the "replace" steps applied."""
    return normalize_records(spark, data_dir, "replace").drop("n_removed")


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rules and count the fields and records affected by each step."""
    tables = Tables(spark, data_dir)
    return normalize.compute_rule_impact(tables.records, tables.rules)


def withheld_web_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web links that the rules publish and withhold, by host."""
    tables = Tables(spark, data_dir)
    return normalize.count_withheld_web_links(
        tables.records, normalize.collect_rule_steps(tables.rules)
    )


def export_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write the monthly full export of both sets as MARCXML, and return each record with its output file.

    Heading linking, holdings attachment and normalization run once per publishable record, even if it is in both sets.
    """
    tables = Tables(spark, data_dir)
    linked = authorities.link_headings(
        inventory.filter_unsuppressed(tables.records), tables.authorities
    )
    holdings_by_record = inventory.group_holdings_by_record(
        tables.holdings, tables.records
    )
    with_holdings = inventory.attach_holdings(
        inventory.with_set_names(linked, tables.holdings), holdings_by_record
    )
    normalized = normalize.normalize(
        with_holdings, normalize.collect_rule_steps(tables.rules)
    )

    file_no = file_number(records_per_file).alias("file_no")
    prepared = materialize(
        normalized.select("bib_id", "set_names", file_no, record_text(), record_xml())
    )
    file_name = format_string("%s_%012d.xml", "set_name", "file_no")
    exported = prepared.withColumn("set_name", explode("set_names")).withColumn(
        "file_name", file_name
    )
    with new_version(spark, out_dir) as version_dir:
        write_named_marcxml(
            repartition_and_sort(exported, "file_name", "bib_id"),
            f"{version_dir}/files",
            col("file_name"),
        )
    return exported.select("set_name", "bib_id", "marc_text", "file_name")


def write_marcxml_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write all records as MARCXML, then read them back and return them so the round trip can be verified."""
    with new_version(spark, out_dir) as version_dir:
        write_marcxml(
            Tables(spark, data_dir).records,
            f"{version_dir}/files",
            records_per_file=records_per_file,
        )
    return read_marcxml(spark, f"{version_dir}/files").items.select(
        control_number(), record_text(), "file_name"
    )
