"""Enhancement: add external links to every field whose authority ID is in the lookup.

Records stay nested. Only (record key, field position, authority ID) is joined to the links, so a skewed
authority never sends full records to a single task, and the records themselves are shuffled once, by their
unique key. Throughout, ``links`` is the result of ``operators.lookup.build_authority_links``.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    equal_null,
    exists,
    expr,
    isnull,
    map_entries,
    map_filter,
    map_values,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shelflink.functions import marc
from shelflink.functions import links as L
from shelflink.functions.arrays import (
    count_where,
    flat_map,
    let,
    evaluate_once,
    empty_if_null,
    sum_over,
)
from shelflink.operators.fields import (
    attach_to_records,
    select_authority_fields,
    select_record_authorities,
)
from shelflink.operators.joins import lookup_join

RECORD_KEY = ("bib_id",)


def _with_matches(
    records: DataFrame,
    links: DataFrame,
    key: Sequence[str],
    candidates_col: str = "contenders",
    *extra_exprs: str,
) -> DataFrame:
    """Add ``matches``, a map from field position to ``viaf_url``, the candidate ``urls`` and ``unmatched_id``."""
    authority_fields = select_authority_fields(records, *key).select(
        *key, "field_pos", "lc_id"
    )
    candidates = links.selectExpr(
        "lc_id", "viaf_url", f"{candidates_col}.url AS urls", *extra_exprs
    )
    match = struct(
        *candidates.columns[1:],
        when(isnull("urls"), col("lc_id")).alias("unmatched_id"),
    )
    return attach_to_records(
        records,
        key,
        lookup_join(authority_fields, candidates, "lc_id", "left"),
        match,
        "matches",
    )


def _edit_linked_fields(edit: Callable[[Column, Column], Column]) -> Column:
    """Apply ``edit(subfields, match)`` to each linked datafield. Most fields have no link and pass through."""

    def edit_field(field: Column, position: Column) -> Column:
        subfields = field["subfields"]
        edited = let(
            try_element_at("matches", position), lambda match: edit(subfields, match)
        )
        return when(
            exists(subfields, L.is_link), field.withField("subfields", edited)
        ).otherwise(field)

    return transform("datafields", edit_field)


def _candidate_subfields(match: Column) -> Column:
    return transform(empty_if_null(match["urls"]), lambda url: marc.subfield("0", url))


@cache
def _enhanced_columns() -> dict[str, Column]:
    def enrich_subfields(subfields: Column, match: Column) -> Column:
        return L.enrich_subfield_links(
            subfields, match["viaf_url"], _candidate_subfields(match)
        )

    unmatched = map_entries(
        map_filter("matches", lambda _, match: match["unmatched_id"].isNotNull())
    )
    unmatched_ids = empty_if_null(sort_array(unmatched))["value"]["unmatched_id"]
    return {
        "datafields": _edit_linked_fields(enrich_subfields),
        "unmatched_ids": unmatched_ids,
        "n_before": L.count_links(),
    }


def _apply_matches(matched: DataFrame) -> DataFrame:
    enhanced = matched.withColumns(_enhanced_columns()).drop("matches")
    return enhanced.withColumn("n_after", L.count_links()).withColumn(
        "changed", expr("n_after > n_before")
    )


def enhance(
    records: DataFrame, links: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Add authority links to records that are uniquely identified by the ``key`` columns.

    In each field, strip prefixes and resolver links, replace a VIAF placeholder with the direct link, append
    the authority's other links, and deduplicate by host, keeping the first link. Adds ``n_before`` and
    ``n_after`` (the record's link counts), ``changed`` (whether the count increased) and ``unmatched_ids``
    (one per unmatched field, in field order).
    """
    return _apply_matches(_with_matches(records, links, key))


def enhance_with_provenance(records: DataFrame, links: DataFrame) -> DataFrame:
    """Like ``enhance``, but also add ``offered_by``: the source ``ord`` of each candidate link, kept or not."""
    matched = _with_matches(
        records, links, RECORD_KEY, "contenders", "offers.ord AS sources"
    )
    sources = flat_map(map_values("matches"), lambda match: match["sources"])
    return _apply_matches(matched.withColumn("offered_by", sources))


def filter_changed_records(enhanced: DataFrame) -> DataFrame:
    """Return the enhanced records that have more links than before."""
    return enhanced.withColumn("changed", evaluate_once(col("changed"))).filter(
        "changed"
    )


def rewrite_viaf_links(
    records: DataFrame, links: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Replace VIAF placeholders with direct links, without running the other enhancement steps."""
    datafields = _edit_linked_fields(
        lambda subfields, match: L.replace_viaf_placeholder(
            subfields, match["viaf_url"]
        )
    )
    return (
        _with_matches(records, links, key)
        .withColumn("datafields", datafields)
        .drop("matches")
    )


def append_links(
    records: DataFrame, links: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Append the links of each field's authority, without deduplicating by host."""
    datafields = _edit_linked_fields(
        lambda subfields, match: concat(subfields, _candidate_subfields(match))
    )
    return (
        _with_matches(records, links, key, "offers")
        .withColumn("datafields", datafields)
        .drop("matches")
    )


def dedupe_links_by_host(records: DataFrame) -> DataFrame:
    """Deduplicate the links in each field, keeping the first per host."""
    return records.withColumn(
        "datafields", marc.edit_subfields(L.with_one_link_per_host)
    )


def _count_subfields(predicate: Callable[[Column], Column]) -> Column:
    return sum_over(
        "datafields", lambda field: count_where(field["subfields"], predicate)
    )


def strip_uri_prefix(records: DataFrame) -> DataFrame:
    """Strip the URI prefix from links. Adds ``n_cleaned``, the number of links that had one."""
    n_cleaned = _count_subfields(
        lambda subfield: L.is_link(subfield) & subfield["value"].contains(L.URI_PREFIX)
    )
    return records.withColumns(
        {"datafields": marc.edit_subfields(L.without_prefixes), "n_cleaned": n_cleaned}
    )


def strip_resolver_links(
    records: DataFrame, marker: str = L.RESOLVER_MARKER
) -> DataFrame:
    """Drop the links that contain ``marker``. Adds their count as ``n_dropped``."""
    return records.withColumns(
        {
            "datafields": marc.edit_subfields(
                lambda subfields: L.remove_resolver_links(subfields, marker)
            ),
            "n_dropped": _count_subfields(
                lambda subfield: L.is_resolver_link(subfield, marker)
            ),
        }
    )


def find_affected_records(
    records: DataFrame, old_links: DataFrame, new_links: DataFrame
) -> DataFrame:
    """Return the raw records that reference an authority whose links differ between two lookups."""

    def select_urls(links: DataFrame, alias: str) -> DataFrame:
        return links.select("lc_id", struct("viaf_url", "offers.url").alias(alias))

    joined = select_urls(old_links, "old").join(
        select_urls(new_links, "new"), "lc_id", "full"
    )
    changed_ids = joined.filter(~equal_null("old", "new")).select("lc_id")
    affected = lookup_join(
        select_record_authorities(records, "bib_id"), changed_ids, "lc_id", "left_semi"
    )
    return records.join(affected, "bib_id", "left_semi")
