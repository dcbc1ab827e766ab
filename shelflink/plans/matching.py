"""Jobs that match the catalog against the lookup and report on coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, size

from shelflink.functions.arrays import evaluate_once_non_null
from shelflink.functions.links import lc_ids
from shelflink.functions.marc import control_number
from shelflink.operators import matching
from shelflink.operators.fields import select_authority_fields
from shelflink.sinks.lists import write_id_list
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import write_table
from shelflink.storage.versions import new_version


def extract_authority_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the authority ID from each field's last name or subject link, skipping fields without one."""
    return select_authority_fields(Tables(spark, data_dir).records, "bib_id").select(
        "bib_id", "field_pos", "tag", "lc_id"
    )


def records_with_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records under authority control, with counts of their linked fields and distinct authority IDs."""
    records = Tables(spark, data_dir).records.withColumn(
        "lc_ids", evaluate_once_non_null(lc_ids())
    )
    return records.filter(size("lc_ids") > 0).select(
        "bib_id",
        control_number(),
        size("lc_ids").alias("n_fields"),
        size(array_distinct("lc_ids")).alias("n_ids"),
    )


def match_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each field's authority ID to an entity in the lookup."""
    tables = Tables(spark, data_dir)
    return matching.match_authorities(tables.records, tables.lookup)


def unmatched_authorities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the authority IDs missing from the lookup, one row per field, for catalogers to review."""
    tables = Tables(spark, data_dir)
    unmatched = matching.find_unmatched_fields(
        tables.records, tables.lookup, "bib_id", control_number()
    )
    with new_version(spark, out_dir) as folder:
        report = write_table(
            unmatched.select(
                "bib_id", "field_pos", "lc_id", "control_number", "first_a"
            ),
            f"{folder}/fields",
        )
        write_id_list(report, "lc_id", f"{folder}/unmatched_ids")
    return report


def top_unmatched_authorities(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unmatched authority IDs per collection for review, ranked by affected record count."""
    tables = Tables(spark, data_dir)
    return matching.get_top_unmatched(
        tables.records, tables.lookup, tables.authorities, k
    )


def authority_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many headings have an authority ID and match an entity, by collection and tag."""
    tables = Tables(spark, data_dir)
    return matching.authority_coverage(tables.records, tables.lookup)


def resolver_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many exported resolver links resolve to an entity, by identifier type."""
    tables = Tables(spark, data_dir)
    return matching.audit_resolver_links(tables.records, tables.lookup)


def match_by_viaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entity and authority ID for headings that have only a VIAF link."""
    tables = Tables(spark, data_dir)
    return matching.match_by_viaf(tables.records, tables.lookup)


def match_works_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bibliographic records to entities by union catalog number, ISBN or ISSN."""
    tables = Tables(spark, data_dir)
    return matching.match_works(tables.records, tables.lookup)
