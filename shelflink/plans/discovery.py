"""Jobs that build the public site's tables: the search index and the pages for people, places and subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from shelflink.functions.marc import record_subfield_values
from shelflink.operators import authorities, concepts, places, search
from shelflink.operators.batch_search import search_all
from shelflink.operators.inventory import filter_publishable, filter_unsuppressed
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import materialize, resolve_output_folder, write_table
from shelflink.storage.sorted_table import SortedTable
from shelflink.storage.versions import current_version, new_version


def concept_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ordered list of unsuppressed titles for each authority page.

    Files are sorted by authority number, so filtering on it reads only the matching Parquet pages.
    """
    title_lists = concepts.build_concept_pages(
        filter_unsuppressed(Tables(spark, data_dir).records)
    )
    with new_version(spark, out_dir) as version_dir:
        return write_table(
            title_lists.sortWithinPartitions("lc_id", "list_no"), f"{version_dir}/lists"
        )


def knowledge_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card for each linked heading: label, description, birth and death years, article URL and title count."""
    tables = Tables(spark, data_dir)
    return places.build_knowledge_cards(
        tables.records, tables.lookup, tables.link_sources, tables.dump_lines
    )


def related_concepts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` co-occurring headings for each heading, requiring at least two shared records."""
    return concepts.find_related_concepts(Tables(spark, data_dir).records, k)


def nearby_places(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Pair each place heading with the catalog's other place headings within ``radius_km``."""
    tables = Tables(spark, data_dir)
    return places.find_nearby_places(
        places.geocode_places(tables.records, tables.lookup, tables.dump_lines),
        radius_km,
    )


def subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles under each subject, including narrower subjects, for browsing the hierarchy."""
    tables = Tables(spark, data_dir)
    return authorities.roll_up_subjects(tables.authorities, tables.records)


def concept_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank heading pages by their PageRank in the graph of unsuppressed records and their authorities."""
    return concepts.compute_concept_pagerank(
        filter_unsuppressed(Tables(spark, data_dir).records)
    )


def build_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an inverted index of publishable titles from their own text and the names linked to their headings.

    The ``index`` is a ``SortedTable`` keyed by term and is queried with ``operators.search.search``.
    """
    tables = Tables(spark, data_dir)
    records = materialize(
        filter_publishable(search.extract_index_texts(tables.records), tables.holdings)
    )
    postings = search.build_postings(
        records,
        search.get_linked_names(tables.authorities, tables.lookup, tables.dump_lines),
    )
    with new_version(spark, out_dir) as version_dir:
        return SortedTable(spark, f"{version_dir}/index", "term").write(
            postings, then_by="bib_id"
        )


def search_titles(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    searches_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Run a batch of queries against the inverted index, returning the top ``k`` titles and match count for each.

    ``searches_dir`` is a Parquet table of ``search_id`` and ``text``, such as a search log or a vendor title list.
    If omitted, each record whose ``bib_id`` is divisible by 20 is queried by its title proper, which measures
    known-item search quality. The index is built first if ``index_dir`` does not contain one.
    """
    index_dir = resolve_output_folder(spark, index_dir)
    if not current_version(spark, index_dir):
        build_search_index(spark, data_dir, index_dir)
    if searches_dir:
        queries = spark.read.parquet(searches_dir)
    else:
        sample = Tables(spark, data_dir).records.filter("bib_id % 20 = 0")
        title = record_subfield_values(["245"], "a")
        queries = sample.select(
            col("bib_id").alias("search_id"), concat_ws(" ", title).alias("text")
        )
    return search_all(
        SortedTable(spark, f"{current_version(spark, index_dir)}/index", "term").read(),
        queries,
        k,
    )
