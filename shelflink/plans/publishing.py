"""Jobs that publish the catalog as upload bundles, linked data and web markup."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    isnull,
    size,
)

from shelflink.concurrency import run_concurrently
from shelflink.operators import inventory, linked_data
from shelflink.operators.bibframe import to_bibframe
from shelflink.operators.enhance import enhance, enhance_with_provenance
from shelflink.operators.exports import assign_bundles
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import build_authority_links
from shelflink.operators.site_pages import select_page_metadata, build_site_pages
from shelflink.schemas import RECORD_COLUMNS, VIAF_ID
from shelflink.sinks.archives import ARCHIVE_SUFFIX, write_archives
from shelflink.sinks.lists import write_audit_files
from shelflink.sinks.marcxml import serialize_records
from shelflink.sinks.sitemaps import write_sitemaps
from shelflink.sinks.triples import write_ntriples
from shelflink.sources.tables import Tables, collect_config_rows
from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import (
    materialize,
    materialize_observed,
    resolve_output_folder,
    write_table,
)
from shelflink.storage.versions import current_version, new_version

_TOTALS_PATH = "manifest/_TOTALS.json"


def plan_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's bundle assignment and publishable record count, without publishing."""
    tables = Tables(spark, data_dir)
    records_by_file = inventory.filter_publishable(
        tables.records, tables.holdings
    ).groupBy("source_file")
    return assign_bundles(
        records_by_file.agg(count("*").alias("n_records")), "source_file"
    )


def _record_count_aggregates() -> dict[str, Column]:
    return {
        "n_records": count("*"),
        "n_changed": count_if("changed"),
        "n_links": F.sum("n_after"),
        "n_unmatched": F.sum(size("unmatched_ids")),
    }


def _enhance_and_count(
    records: DataFrame, lookup: DataFrame, link_sources: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Enhance, serialize and materialize the records. Return them with totals observed in the same pass."""
    source_metrics = {}
    for source in collect_config_rows(link_sources.filter(col("prop") != VIAF_ID)):
        n_offered = expr(
            f"sum(size(offered_by) - size(array_remove(offered_by, {source.ord}L)))"
        )
        source_metrics[f"n_offered_{source.prop}"] = n_offered + source_metrics.get(
            f"n_offered_{source.prop}", 0
        )
    extra_metrics = {
        "n_links_before": F.sum("n_before"),
        "n_unnumbered": count_if(isnull("control_number")),
    }
    enhanced = serialize_records(
        enhance_with_provenance(records, build_authority_links(lookup, link_sources))
    )
    return materialize_observed(
        enhanced, **_record_count_aggregates(), **extra_metrics, **source_metrics
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize, enhance and bundle the publishable records, with ten source files per tar.gz.

    Also writes the changed records, both audit lists, the ``manifest`` and the run totals. Returns the manifest.
    """
    tables = Tables(spark, data_dir)
    records = materialize(
        inventory.normalize_publishable(tables.records, tables.holdings, tables.rules)
    )
    enhanced, run_totals = _enhance_and_count(
        records, tables.lookup, tables.link_sources
    )
    bundles = assign_bundles(
        enhanced.select("source_file").distinct(), "source_file"
    ).withColumn(
        "archive_name", format_string(f"catalog_%06d{ARCHIVE_SUFFIX}", "bundle_no")
    )
    bundled = lookup_join(enhanced, bundles, "source_file")
    bundle_totals = bundled.groupBy("bundle_no", "archive_name").agg(
        count_distinct("source_file").cast("int").alias("n_files"),
        *(
            aggregate.alias(name)
            for name, aggregate in _record_count_aggregates().items()
        ),
    )
    with new_version(spark, out_dir) as folder:
        archives, _ = run_concurrently(
            spark,
            lambda: write_archives(
                bundled, f"{folder}/archives", order=["source_file", "bib_id"]
            ),
            lambda: write_audit_files(enhanced, folder),
        )
        manifest = write_table(
            bundle_totals.join(archives, "archive_name"), f"{folder}/manifest"
        )
        SharedPath(spark, f"{folder}/{_TOTALS_PATH}").write_bytes(
            json.dumps(run_totals).encode()
        )
    return manifest.select(
        "bundle_no",
        "n_files",
        "n_records",
        "n_changed",
        "n_links",
        "n_unmatched",
        "archive_name",
    )


def publication_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the totals recorded by ``publish_catalog``, publishing first if ``out_dir`` has no published version.

    Each ``counter`` counts records, links, unmatched fields, or the links provided by one source.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if not current_version(spark, out_dir):
        publish_catalog(spark, data_dir, out_dir)
    totals = json.loads(
        SharedPath(
            spark, f"{current_version(spark, out_dir)}/{_TOTALS_PATH}"
        ).read_bytes()
    )
    return spark.createDataFrame(totals.items(), "counter string, total bigint")


def export_link_triples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the links between unsuppressed records, authorities and external sources as N-Triples."""
    tables = Tables(spark, data_dir)
    links = build_authority_links(tables.lookup, tables.link_sources)
    triples = materialize(
        linked_data.build_link_triples(
            inventory.filter_unsuppressed(tables.records), links
        )
    )
    with new_version(spark, out_dir) as folder:
        expanded_triples = triples.replace(
            linked_data.PREDICATE_IRIS, subset="triple_predicate"
        )
        write_ntriples(expanded_triples, f"{folder}/triples", compression)
    return triples.drop("is_literal")


def convert_to_bibframe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the publishable records as BIBFRAME works, instances, items, agents and concepts in N-Triples."""
    tables = Tables(spark, data_dir)
    records = materialize(
        inventory.filter_publishable(tables.records, tables.holdings).select(
            "bib_id", *RECORD_COLUMNS
        )
    )
    links = build_authority_links(tables.lookup, tables.link_sources)
    with new_version(spark, out_dir) as folder:
        statements = write_table(
            to_bibframe(records, tables.holdings, links), f"{folder}/statements"
        )
        write_ntriples(statements, f"{folder}/triples", compression)
    return statements


def export_web_markup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_url: str = "https://catalog.example",
) -> DataFrame:
    """Write schema.org JSON-LD for the page of each publishable record, and sitemaps that list the pages."""
    tables = Tables(spark, data_dir)
    links = build_authority_links(tables.lookup, tables.link_sources)
    enhanced = enhance(
        materialize(inventory.filter_publishable(tables.records, tables.holdings)),
        links,
    )
    holdings_by_record = inventory.group_holdings_by_record(
        inventory.filter_inventory_holdings(tables.holdings), tables.records
    )
    with new_version(spark, out_dir) as folder:
        pages = write_table(
            linked_data.build_json_ld(enhanced, holdings_by_record, site_url),
            f"{folder}/pages",
        )
        sitemap_entries = pages.selectExpr(
            "url AS page_url", "date(null) AS last_modified"
        )
        write_sitemaps(sitemap_entries, f"{folder}/sitemaps", site_url)
    return pages


def build_sitemaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_url: str = "https://catalog.example",
) -> DataFrame:
    """Write ``sitemaps`` and a sitemap index for the pages of all publishable titles and their authorities."""
    tables = Tables(spark, data_dir)
    page_metadata = materialize(
        inventory.filter_publishable(
            select_page_metadata(tables.records), tables.holdings
        )
    )
    with new_version(spark, out_dir) as folder:
        return write_sitemaps(
            build_site_pages(page_metadata, site_url), f"{folder}/sitemaps", site_url
        )
