"""Jobs that process the saved OAI-PMH pages of repository harvests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, size

from shelflink.functions.marc import record_text
from shelflink.functions.text import safe_file_name
from shelflink.operators import harvest, keywords
from shelflink.operators.enhance import enhance
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import build_authority_links
from shelflink.sinks.archives import ARCHIVE_SUFFIX, write_archives
from shelflink.sinks.marcxml import serialize_records, write_marcxml
from shelflink.sources.elements import FieldSelection
from shelflink.sources.oai import (
    summarize_pages,
    parse_pages,
    read_saved_pages,
    with_status,
)
from shelflink.sources.tables import Tables
from shelflink.storage.keyed_table import KeyedTable
from shelflink.storage.scratch import materialize, resolve_output_folder, write_table
from shelflink.storage.versions import new_version


def load_saved_pages(
    spark: SparkSession, pages_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of saved responses into the ``oai_pages`` table, and return the parse status of each file.

    See ``sources.oai.read_saved_pages`` for the expected folder layout. Unreadable pages stay in the table so that
    the audits can count them, and are also copied to ``quarantine``.
    """
    with new_version(spark, out_dir) as folder:
        pages = write_table(
            with_status(read_saved_pages(spark, pages_dir)),
            f"{folder}/oai_pages.parquet",
        )
        pages.filter("status <> 'readable'").write.parquet(f"{folder}/quarantine")
    summary_columns = "status", "error_code", "response_date", "n_entries", "next_token"
    return pages.select("page_id", "harvest_id", "n_bytes", *summary_columns)


def harvest_repository(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert MARC harvests to records with web links, and write one tar.gz per harvest for upload."""
    pages = harvest.filter_marc_pages(Tables(spark, data_dir).oai_pages)
    with new_version(spark, out_dir) as folder:
        entries = parse_pages(harvest.unwrap_lines(pages)).quarantine(folder).items
        records = materialize(
            serialize_records(
                harvest.extract_harvested_records(entries).select("*", record_text())
            )
        )
        archive_records = records.withColumn(
            "archive_name", format_string(f"harvest_%d{ARCHIVE_SUFFIX}", "harvest_id")
        )
        write_archives(
            archive_records,
            f"{folder}/archives",
            order=["page_no", "page_id", "entry_pos"],
        )
    return records.select(
        "page_id", "entry_pos", "harvest_id", "oai_id", "n_added", "marc_text"
    )


def crosswalk_dublin_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert Dublin Core harvests to MARC and write them as MARCXML, so they can be published like MARC harvests."""
    pages = harvest.filter_dublin_core_pages(Tables(spark, data_dir).oai_pages)
    with new_version(spark, out_dir) as folder:
        records = harvest.crosswalk_dublin_core(
            parse_pages(pages).quarantine(folder).items
        )
        write_marcxml(records, f"{folder}/records")
    return records.select(
        "page_id",
        "entry_pos",
        "oai_id",
        size("datafields").alias("n_fields"),
        record_text(),
    )


def clean_oai_pages(
    spark: SparkSession, data_dir: str, squeeze: bool = False
) -> DataFrame:
    """Strip indentation, redundant namespaces and schema locations from pages, for tools that use unqualified paths.

    Values are unchanged unless ``squeeze`` is set, which also removes their line feeds and double spaces.
    """
    pages = Tables(spark, data_dir).oai_pages.select("page_id", "xml_text")
    cleaned = harvest.strip_schema_attributes(harvest.strip_indentation(pages))
    return harvest.unwrap_lines(cleaned) if squeeze else cleaned


def read_oai_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the MARC records in readable pages exactly as received from the repositories."""
    entries = parse_pages(
        harvest.filter_marc_pages(Tables(spark, data_dir).oai_pages)
    ).items
    return entries.filter("has_marc").select(
        "page_id", "entry_pos", "oai_id", record_text()
    )


def derive_link_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an 856 link field to catalog records for each 024 that contains a URL, as is done for harvested records."""
    return harvest.derive_link_fields(Tables(spark, data_dir).records).select(
        "bib_id", "n_added", record_text()
    )


def harvest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each harvest's entry count with the count declared by its repository."""
    return harvest.audit_harvests(summarize_pages(Tables(spark, data_dir).oai_pages))


def follow_resumption_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each harvest's page chain from its resumption tokens, and classify it as complete, broken or a loop."""
    return harvest.build_page_chains(summarize_pages(Tables(spark, data_dir).oai_pages))


def merge_harvests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge harvests into the stored state of their repositories, and return the current, non-deleted items.

    The ``versions`` table retains every datestamp of an item, including deletions, so a stale entry cannot
    overwrite newer data or restore a deleted item. Merges are therefore idempotent and order-independent.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    with new_version(spark, f"{out_dir}/loads") as folder:
        entries = (
            parse_pages(
                Tables(spark, data_dir).oai_pages, FieldSelection(tags=("245",))
            )
            .quarantine(folder)
            .items
        )
        incoming = harvest.select_item_versions(entries)
        versions = KeyedTable(
            spark,
            f"{out_dir}/versions",
            incoming.schema,
            harvest.VERSION_KEY,
            ["repository"],
        )
        versions.accumulate(incoming, harvest.last_sightings)

        latest_states = materialize(
            harvest.get_latest_item_states(
                versions.matching(incoming, harvest.ITEM_KEY)
            )
        )
        active_items = latest_states.filter("NOT is_deleted").drop("is_deleted")
        items = KeyedTable(
            spark,
            f"{out_dir}/items",
            active_items.schema,
            harvest.ITEM_KEY,
            ["repository"],
        )
        items.upsert(active_items, remove=latest_states.filter("is_deleted"))
    return items.read()


def repository_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository items that are also in the catalog and would be published as duplicates."""
    tables = Tables(spark, data_dir)
    entries = parse_pages(tables.oai_pages, FieldSelection(tags=("024", "856"))).items
    return harvest.find_catalog_overlap(entries, tables.records)


def link_repository_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link the keywords and author names of the current repository items to authorities, and add external links.

    Writes one archive per repository to ``archives``. Fields that match multiple authorities stay unlinked and are
    listed in ``ambiguous/fields``; ``ambiguous/candidates`` lists those authorities once per tag and heading text.
    """
    tables = Tables(spark, data_dir)
    key = harvest.ITEM_KEY
    candidates = materialize(keywords.build_candidate_wordings(tables.authorities))
    archive_name = format_string(
        f"repository_%s{ARCHIVE_SUFFIX}", safe_file_name("repository")
    ).alias("archive_name")
    with new_version(spark, out_dir) as folder:
        entries = parse_pages(tables.oai_pages, wanted=None).quarantine(folder).items
        records = materialize(harvest.get_current_records(tables.oai_pages, entries))
        matches = materialize(
            keywords.match_uncontrolled_fields(records, candidates, key)
        )
        linked = materialize(keywords.link_uncontrolled_fields(records, matches, key))
        enhanced = enhance(
            linked, build_authority_links(tables.lookup, tables.link_sources), key
        )
        items = materialize(
            serialize_records(enhanced.select("*", record_text(), archive_name))
        )
        write_archives(items, f"{folder}/archives", order=["oai_id"])

        ambiguous = write_table(
            matches.filter("n_candidates > 1").drop("uri"), f"{folder}/ambiguous/fields"
        )
        ambiguous_keys = ambiguous.select(*keywords.WORDING_KEY).distinct()
        lookup_join(candidates, ambiguous_keys, keywords.WORDING_KEY).write.parquet(
            f"{folder}/ambiguous/candidates"
        )
    return items.select(
        *key, "n_linked", "n_ambiguous", col("n_after").alias("n_links"), "marc_text"
    )
