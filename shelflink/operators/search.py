"""The catalog's inverted index. Titles are also indexed by the authority and entity names linked to their headings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    log1p,
)

from shelflink.functions import marc
from shelflink.functions.arrays import value_counts
from shelflink.functions.entities import LABEL_AND_ALIAS_FIELDS, labels_and_aliases
from shelflink.functions.links import lc_ids
from shelflink.functions.text import fast_fold, words
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import dedupe_by_authority
from shelflink.sources.dump import current_items
from shelflink.storage.scratch import materialize
from shelflink.storage.sorted_table import SortedTable


def term_frequencies(texts: Column | str) -> Column:
    """Return each distinct ``term`` of a string or array of strings, in order, with its frequency ``n``."""
    return value_counts(words(fast_fold(concat_ws(" ", texts))), "term", "n")


def get_linked_names(
    authorities: DataFrame, lookup: DataFrame, dump_lines: DataFrame
) -> DataFrame:
    """Return the ``names`` of each ``lc_id``: one row from its authority and one from its matched entity."""
    authority_names = authorities.select(
        "lc_id", concat_ws(" ", "heading", "variants").alias("names")
    )
    items = current_items(
        dump_lines, LABEL_AND_ALIAS_FIELDS, names=concat_ws(" ", labels_and_aliases())
    )
    return authority_names.unionByName(
        lookup_join(
            dedupe_by_authority(lookup).select("lc_id", "wd"), items, "wd"
        ).drop("wd")
    )


def extract_index_texts(records: DataFrame) -> DataFrame:
    """Extract each record's title, summary and headings as ``texts``, along with the headings' distinct ``lc_ids``."""
    texts = concat(
        marc.record_subfield_values(["245"], "a", "b"),
        marc.record_subfield_values(["520", *marc.HEADING_TAGS], "a"),
    )
    authority_ids = array_distinct(
        lc_ids(marc.filter_fields_by_tag(*marc.HEADING_TAGS))
    )
    return records.select(
        "bib_id", "suppressed", texts.alias("texts"), authority_ids.alias("lc_ids")
    )


def build_postings(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Build a posting per ``term`` and ``bib_id``, with counts ``n_own`` and ``n_linked`` and the term's ``n_records``.

    Each authority's names are tokenized once, regardless of how many records reference it.
    """
    own_terms = documents.select(
        "bib_id", inline(term_frequencies("texts"))
    ).selectExpr("*", "true AS is_own")
    authority_refs = documents.select("bib_id", explode("lc_ids").alias("lc_id"))
    linked_terms = lookup_join(
        authority_refs,
        names.select("lc_id", term_frequencies("names").alias("terms")),
        "lc_id",
    )
    occurrences = own_terms.unionByName(
        linked_terms.selectExpr("bib_id", "inline(terms)", "false AS is_own")
    )
    counts = expr("sum(if(is_own, n, 0)) AS n_own"), expr(
        "sum(if(is_own, 0, n)) AS n_linked"
    )
    postings = materialize(occurrences.groupBy("term", "bib_id").agg(*counts))
    return lookup_join(
        postings,
        materialize(postings.groupBy("term").agg(count("*").alias("n_records"))),
        "term",
    )


def posting_weight() -> Column:
    """Return a posting's score contribution. Rare terms weigh more; own terms count twice as much as linked terms."""
    return log1p(2 * col("n_own") + col("n_linked")) / log1p("n_records")


def search(index: SortedTable, query: str) -> DataFrame:
    """Return the ``bib_id`` of each title matching all terms in ``query``, reading only the files with those terms.

    A higher ``score`` means a more relevant title. To run many queries at once, see ``batch_search``.
    """
    terms = index.spark.range(1).select(term_frequencies(lit(query))["term"]).first()[0]
    score = F.sum(posting_weight()).alias("score")
    candidates = (
        index.rows_of(terms).groupBy("bib_id").agg(count("*").alias("n_terms"), score)
    )
    return candidates.filter(col("n_terms") == len(terms)).drop("n_terms")
