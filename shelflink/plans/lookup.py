"""Jobs that build and maintain the lookup table of external identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelflink.functions.arrays import count_where
from shelflink.functions.entities import ARTICLE_FIELDS, article_title
from shelflink.operators import dump_reports, lookup, matching
from shelflink.operators.stored_links import write_links
from shelflink.schemas import LC_ID, VIAF_ID
from shelflink.sources.dump import is_item, parse_lines, read_dump
from shelflink.sources.tables import Tables
from shelflink.storage.keyed_table import KeyedTable
from shelflink.storage.scratch import materialize, resolve_output_folder
from shelflink.storage.versions import new_version


def build_lookup(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    data_dir: str | None = None,
) -> DataFrame:
    """Rebuild the stored lookup from a folder of gzipped dump files, with one row per item line.

    Lines without an item are skipped. The result also includes each row's source ``line_no``. If ``data_dir`` is
    given, every property in its source registry gets a column, in addition to the standard ones.
    """
    registry = Tables(spark, data_dir).link_sources if data_dir else None
    rows = materialize(lookup.extract_lookup_rows(read_dump(spark, dump_dir), registry))
    with new_version(spark, out_dir) as folder:
        rows.drop("line_no").write.parquet(f"{folder}/id_lookup.parquet")
    return rows


def store_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the links for every authority ID, bucketed and sorted for the jobs that take a ``links_dir``.

    Rerun whenever the lookup or the registry changes. Returns each ID's direct VIAF link and its other links.
    """
    tables = Tables(spark, data_dir)
    return write_links(tables.lookup, tables.link_sources, out_dir).selectExpr(
        "lc_id",
        "viaf_url",
        "size(offers) AS n_offers",
        "array_join(offers.url, ' ') AS offered_urls",
    )


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity line in the dump, with its ID, revision, item flag and article title."""
    entities = parse_lines(Tables(spark, data_dir).dump_lines, ARTICLE_FIELDS).filter(
        isnotnull("wd")
    )
    return entities.select(
        "line_no",
        "wd",
        "lastrevid",
        is_item(col("wd")).alias("is_item"),
        article_title().alias("wp"),
    )


def audit_dump_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count all dump lines by kind and quarantine the malformed ones, to prevent silent data loss."""
    classified = materialize(
        dump_reports.classify_lines(Tables(spark, data_dir).dump_lines)
    )
    malformed = classified.filter("kind = 'broken'").select(
        "line_no", "dump_file", "line_text"
    )
    with new_version(spark, out_dir) as folder:
        malformed.write.parquet(f"{folder}/quarantine")
    return dump_reports.count_lines_by_kind(classified)


def choose_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that enhancement uses for each authority ID, with counts of the rows and entities sharing the ID."""
    return lookup.dedupe_with_counts(Tables(spark, data_dir).lookup, LC_ID).select(
        col(LC_ID).alias("lc_id"),
        "wd",
        "wp",
        col(VIAF_ID).alias("viaf_id"),
        count_where(lookup.row_values(), lambda value: value != "").alias("n_values"),
        "n_rows",
        "n_entities",
    )


def expand_lookup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every identifier in the lookup into a URL for its source."""
    tables = Tables(spark, data_dir)
    return lookup.expand_links(tables.lookup, tables.link_sources).drop("value")


def unsafe_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup values that would produce broken links: full URLs, whitespace padding or unsafe characters."""
    tables = Tables(spark, data_dir)
    return lookup.find_unsafe_values(tables.lookup, tables.link_sources)


def lookup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a value-level diff between the stored lookup and the latest dump."""
    tables = Tables(spark, data_dir)
    latest_rows = lookup.get_latest_lookup_rows(tables.dump_lines, like=tables.lookup)
    return lookup.diff_lookups(lookup.dedupe_by_entity(tables.lookup), latest_rows)


def lookup_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest dump into the stored lookup, retaining entities whose lines are missing or malformed.

    The first run initializes the table from ``id_lookup``. Returns the merged table with each row's ``outcome``.
    """
    tables = Tables(spark, data_dir)
    target = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/lookup",
        tables.lookup.schema,
        ["wd"],
    )
    if not target.exists():
        target.replace(lookup.dedupe_by_entity(tables.lookup))
    latest_rows = lookup.get_latest_lookup_rows(tables.dump_lines, like=tables.lookup)
    incoming = materialize(lookup.classify_upserts(target.read(), latest_rows))
    target.upsert(incoming.filter("outcome <> 'unchanged'").drop("outcome"))
    return (
        target.read()
        .join(incoming.select("wd", "outcome"), "wd", "left")
        .fillna({"outcome": "kept"})
    )


def first_claim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers where using the first claim publishes a deprecated value or misses a higher-ranked one."""
    tables = Tables(spark, data_dir)
    return dump_reports.find_first_claim_conflicts(
        tables.dump_lines, tables.link_sources
    )


def candidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier properties missing from the registry, with the potential catalog coverage of each."""
    tables = Tables(spark, data_dir)
    return dump_reports.find_candidate_sources(
        tables.dump_lines, tables.link_sources, tables.records
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources cover the same catalog headings, to help decide which are worth linking."""
    tables = Tables(spark, data_dir)
    return dump_reports.compute_source_overlap(
        tables.records, tables.lookup, tables.link_sources
    )


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities that share authority identifiers, directly or transitively, as merge candidates."""
    return matching.cluster_duplicate_entities(Tables(spark, data_dir).lookup)
