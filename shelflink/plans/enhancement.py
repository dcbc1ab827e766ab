"""Jobs that enhance the catalog with external links, in full or one step at a time, and report on the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from shelflink.concurrency import run_concurrently
from shelflink.functions.links import count_links
from shelflink.functions.marc import record_text
from shelflink.operators import enhance, link_reports
from shelflink.operators.joins import record_join
from shelflink.operators.lookup import (
    build_authority_links,
    extend_registry,
    extract_lookup_rows,
)
from shelflink.schemas import RECORD_COLUMNS
from shelflink.session import session_setting
from shelflink.sinks.lists import write_changed
from shelflink.sinks.marcxml import serialize_records, write_marcxml
from shelflink.sources.tables import Tables
from shelflink.storage.bucketed import materialize_bucketed
from shelflink.storage.keyed_table import KeyedTable, bucket_count
from shelflink.storage.scratch import materialize, resolve_output_folder, write_table
from shelflink.storage.versions import new_version


def _load_records_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.records, build_authority_links(tables.lookup, tables.link_sources)


def enhance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the registry's external links to every field with a known authority, and deduplicate links by host."""
    enhanced = enhance.enhance(*_load_records_and_links(spark, data_dir))
    return enhanced.select("bib_id", "n_before", "n_after", "changed", record_text())


def changed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the records that gain links, and their control numbers, for loading into a test system."""
    enhanced = enhance.enhance(*_load_records_and_links(spark, data_dir))
    changed = materialize(
        serialize_records(
            enhance.filter_changed_records(enhanced).select("*", record_text())
        )
    )
    with new_version(spark, out_dir) as folder:
        write_changed(changed, folder)
    return changed.select(
        "bib_id", "control_number", "n_before", "n_after", "marc_text"
    )


def strip_resolver_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records for publication without a lookup: drop resolver links and strip prefixes from the remaining links."""
    cleaned = enhance.strip_uri_prefix(
        enhance.strip_resolver_links(Tables(spark, data_dir).records)
    )
    return cleaned.select("bib_id", "n_dropped", "n_cleaned", record_text())


def strip_uri_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the "(uri) " prefix from the links in all fields, leaving everything else unchanged."""
    return enhance.strip_uri_prefix(Tables(spark, data_dir).records).select(
        "bib_id", "n_cleaned", record_text()
    )


def _with_link_counts(records: DataFrame) -> DataFrame:
    return records.select("bib_id", count_links().alias("n_links"), record_text())


def rewrite_viaf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace VIAF placeholders with direct links, without adding other links."""
    return _with_link_counts(
        enhance.rewrite_viaf_links(*_load_records_and_links(spark, data_dir))
    )


def append_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all external links for each field's authority, without deduplicating by host."""
    return _with_link_counts(
        enhance.append_links(*_load_records_and_links(spark, data_dir))
    )


def dedupe_links_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip prefixes from existing links and deduplicate them by host within each field."""
    stripped = enhance.strip_uri_prefix(Tables(spark, data_dir).records)
    return _with_link_counts(enhance.dedupe_links_by_host(stripped))


def reenhance_affected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored enhanced records from the latest dump, and return the updated records.

    Writes a baseline table using the old lookup, re-enhances only the records that reference an authority whose
    links changed, and upserts only those whose text changed. Full records are shuffled once, into buckets shared
    by all downstream steps and the stored table.
    """
    tables = Tables(spark, data_dir)
    registry = tables.link_sources
    n_buckets = bucket_count(tables.records.count())

    def apply_enhancement(records: DataFrame, links: DataFrame) -> DataFrame:
        return enhance.enhance(records, links).select(
            "bib_id", "n_after", *RECORD_COLUMNS
        )

    with session_setting(spark, "spark.sql.shuffle.partitions", n_buckets):
        records, old_links, new_links = run_concurrently(
            spark,
            lambda: materialize_bucketed(
                tables.records.select("bib_id", *RECORD_COLUMNS), "bib_id"
            ),
            lambda: materialize(build_authority_links(tables.lookup, registry)),
            lambda: materialize(
                build_authority_links(
                    extract_lookup_rows(tables.dump_lines, registry), registry
                )
            ),
        )
        baseline = apply_enhancement(records, old_links)
        target = KeyedTable(
            spark,
            f"{resolve_output_folder(spark, out_dir)}/enhanced",
            baseline.schema,
            ["bib_id"],
        )
        affected, _ = run_concurrently(
            spark,
            lambda: materialize_bucketed(
                enhance.find_affected_records(records, old_links, new_links), "bib_id"
            ),
            lambda: target.replace(baseline, n_buckets=n_buckets),
        )
        digest = sha2(record_text(), 256)
        n_links_old = expr("n_after AS n_links_old")
        stored = target.matching(affected).select(
            "bib_id", n_links_old, digest.alias("old_digest")
        )
        joined = record_join(apply_enhancement(affected, new_links), stored, "bib_id")
        updates = materialize_bucketed(
            joined.filter(digest != col("old_digest")), "bib_id"
        )
        target.upsert(updates.select(*baseline.columns))
    return updates.select(
        "bib_id", "n_links_old", col("n_after").alias("n_links_new"), record_text()
    )


def add_link_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[str] | None = None,
    unspaced: Sequence[str] | None = None,
) -> DataFrame:
    """Add external sources to the registry, rebuild the lookup with their columns, and enhance the catalog with it.

    Each entry in ``sources`` has the format ``p213=https://host/$1`` and has lower priority than all earlier sources.
    Spaces are removed from the identifiers of the properties in ``unspaced``. Writes ``link_sources`` and ``id_lookup``
    in the format the other jobs expect. ``n_new`` counts the links that each record gains from the new sources.
    """
    tables = Tables(spark, data_dir)
    extended = extend_registry(
        tables.link_sources,
        dict(s.partition("=")[::2] for s in sources or ()),
        unspaced or (),
    )
    with new_version(spark, out_dir) as folder:
        registry = write_table(extended.coalesce(1), f"{folder}/link_sources.parquet")
        lookup = write_table(
            extract_lookup_rows(tables.dump_lines, registry),
            f"{folder}/id_lookup.parquet",
        )
    links = materialize(build_authority_links(lookup, registry))
    new_link_counts = link_reports.count_new_links_from_sources(
        tables.records, links, registry.join(tables.link_sources, "ord", "left_anti")
    )
    enhanced = record_join(
        enhance.enhance(tables.records, links), new_link_counts, "bib_id", "left"
    ).fillna({"n_new": 0})
    return enhanced.select("bib_id", "n_before", "n_after", "n_new", record_text())


def review_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of changed records from each collection, and write it as MARCXML."""
    records, links = _load_records_and_links(spark, data_dir)
    links = materialize(links)
    sample = materialize(
        enhance.enhance(link_reports.sample_changed(records, links, size, seed), links)
    )
    with new_version(spark, out_dir) as folder:
        write_marcxml(sample, f"{folder}/sample")
    return sample.select(
        "bib_id",
        "collection_code",
        "n_population",
        "n_before",
        "n_after",
        record_text(),
    )


def links_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total links, linked records and newly added links per host in the enhanced catalog."""
    return link_reports.count_links_by_host(*_load_records_and_links(spark, data_dir))


def link_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links that each source contributes, before and after deduplication by host."""
    registry = Tables(spark, data_dir).link_sources
    return link_reports.count_links_by_source(
        *_load_records_and_links(spark, data_dir), registry
    )


def host_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sources with links dropped by host deduplication, and whether an existing link or a source took priority."""
    return link_reports.find_host_conflicts(*_load_records_and_links(spark, data_dir))


def enhancement_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link that enhancement drops, rewrites or adds, so that catalogers can audit a run."""
    return link_reports.build_change_log(*_load_records_and_links(spark, data_dir))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct resources the enhanced catalog links to, per host and overall (null host)."""
    return link_reports.estimate_distinct_links(
        *_load_records_and_links(spark, data_dir)
    )


def approx_link_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the number of links gained per record, by collection."""
    return link_reports.estimate_gain_quantiles(
        *_load_records_and_links(spark, data_dir)
    )
