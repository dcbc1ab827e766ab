"""Data quality jobs for record structure, standard numbers, deduplication and authority control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline, isnotnull, size, when

from shelflink.concurrency import run_concurrently
from shelflink.functions.marc import control_number, control_value, record_text
from shelflink.operators import authorities, corrections, matching, merging, quality
from shelflink.operators.fields import select_subfields
from shelflink.operators.joins import record_join
from shelflink.sinks.marcxml import write_marcxml
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import materialize, write_table
from shelflink.storage.versions import new_version


def flatten_subfields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: Sequence[str] | None = None,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Write the records in long format with one row per subfield, optionally filtered by tag and code."""
    subfields = select_subfields(
        Tables(spark, data_dir).records,
        "bib_id",
        control_number(),
        tags=tags,
        codes=codes,
    )
    flattened = subfields.selectExpr(
        "bib_id",
        "field_pos",
        "sub_pos",
        "control_number",
        "tag",
        "ind1",
        "ind2",
        "code",
        "value AS sub_value",
    )
    with new_version(spark, out_dir) as folder:
        return write_table(flattened, f"{folder}/subfields")


def control_numbers(spark: SparkSession, data_dir: str, tag: str = "001") -> DataFrame:
    """List the control number of each record, or the value of another control field."""
    return Tables(spark, data_dir).records.select(
        "bib_id", control_value(tag).alias("value")
    )


def field_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags and subfield codes that the catalog uses, as a basis for writing rules."""
    return quality.profile_field_usage(Tables(spark, data_dir).records)


def validate_marc_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the structure of all records and return one row per failed check.

    A single pass writes valid records to ``records/verdict=sound`` and invalid records, with their errors, to
    ``verdict=quarantine``.
    """
    validated = quality.with_validation_errors(Tables(spark, data_dir).records)
    verdict = when(size("faults") == 0, "sound").otherwise("quarantine")
    with new_version(spark, out_dir) as folder:
        results = write_table(
            validated.withColumn("verdict", verdict),
            f"{folder}/records",
            by=["verdict"],
        )
    return results.filter("verdict = 'quarantine'").select("bib_id", inline("faults"))


def validate_standard_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize the ISBNs and ISSNs used as match keys."""
    return quality.check_standard_numbers(Tables(spark, data_dir).records)


def resolve_linking_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve linking entries (host item, earlier title, etc.) to records. Zero targets means a dangling reference."""
    return quality.resolve_linking_entries(Tables(spark, data_dir).records)


def duplicate_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records by shared union catalog numbers and ISBNs."""
    return matching.cluster_duplicate_records(Tables(spark, data_dir).records)


def heading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List linked headings that use a variant of the authorized form, or differ from it in formatting or wording."""
    tables = Tables(spark, data_dir)
    return authorities.find_heading_conflicts(tables.records, tables.authorities)


def fuzzy_heading_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose authorities for unlinked headings that differ from the authorized form by case or a typo."""
    tables = Tables(spark, data_dir)
    return authorities.find_fuzzy_candidates(tables.records, tables.authorities)


def resolve_replaced_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced authority to the current one, and count the fields that need relinking."""
    tables = Tables(spark, data_dir)
    return authorities.resolve_replacements(tables.authorities, tables.records)


def trace_broader_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List broader-term links that are dangling or part of a cycle, so that catalogers can repair them."""
    return authorities.find_invalid_broader_links(Tables(spark, data_dir).authorities)


def correct_headings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relink headings from replaced authorities to current ones, and restore the authorized wording.

    Writes the ``corrected`` records as MARCXML for loading into the catalog, and the ``unresolved`` fields with
    the reason for each. Returns all records.
    """
    tables = Tables(spark, data_dir)
    heading_corrections = materialize(
        corrections.find_heading_corrections(tables.records, tables.authorities)
    )
    records = materialize(
        corrections.apply_corrections(tables.records, heading_corrections)
    )
    unresolved = heading_corrections.filter(isnotnull("problem")).drop(
        "target", "relinked", "reworded"
    )
    with new_version(spark, out_dir) as folder:
        write_marcxml(
            records.filter("n_relinked + n_reworded > 0"), f"{folder}/corrected"
        )
        unresolved.write.parquet(f"{folder}/unresolved")
    return records.select(
        "bib_id", "n_relinked", "n_reworded", "n_unresolved", record_text()
    )


def merge_duplicate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge unsuppressed duplicates into one record per title, combining their headings, numbers, links and holdings.

    Writes ``bib_records`` and ``holdings`` in the other jobs' input format, plus ``redirects`` for merged records.
    """
    tables = Tables(spark, data_dir)
    members = materialize(
        merging.choose_survivors(
            tables.records, matching.cluster_duplicate_records(tables.records)
        )
    )
    redirects = members.filter("bib_id <> survivor_id").drop("n_members")
    with new_version(spark, out_dir) as folder:
        records, holdings, _ = run_concurrently(
            spark,
            lambda: write_table(
                merging.merge_records(tables.records, members),
                f"{folder}/bib_records.parquet",
            ),
            lambda: write_table(
                merging.reassign_holdings(tables.holdings, members),
                f"{folder}/holdings.parquet",
            ),
            lambda: redirects.write.parquet(f"{folder}/redirects"),
        )
    with_counts = record_join(
        records,
        holdings.groupBy("bib_id").agg(count("*").alias("n_holdings")),
        "bib_id",
        "left",
    )
    return with_counts.fillna({"n_holdings": 0}).select(
        "bib_id", "n_members", "n_added", "n_holdings", record_text()
    )
