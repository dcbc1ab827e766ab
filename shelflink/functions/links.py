"""Parse, clean and enrich the links in a field's $0 subfields.

Each transformation takes and returns a subfield array and preserves any extra struct fields, so reports can
annotate subfields with their lineage and reuse the same transformations.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_remove,
    coalesce,
    concat,
    instr,
    lit,
    locate,
    regexp_extract,
    replace,
    substr,
    transform,
    try_element_at,
    when,
)

from shelflink.functions.arrays import (
    count_where,
    first_of_each,
    contains_value,
    let,
    map_non_null,
    empty_if_null,
    sum_over,
)
from shelflink.functions.marc import values_of
from shelflink.functions.text import null_if_empty

# Markers that the catalog system adds to exported links.
URI_PREFIX = "(uri) "
RESOLVER_MARKER = "resolver/wikidata"
VIAF_PLACEHOLDERS = ("/viaf/sourceID/LC", "/viaf/LC|")
NAME_AUTHORITY_PATH = "authorities/names/"
SUBJECT_AUTHORITY_PATH = "authorities/subjects/s"

# The host ends at the first slash at or after this 1-based position, which skips "https://".
_HOST_SEARCH_START = 10


def is_link(subfield: Column) -> Column:
    return subfield["code"].eqNullSafe("0")


def is_resolver_link(subfield: Column, marker: str = RESOLVER_MARKER) -> Column:
    return is_link(subfield) & coalesce(subfield["value"].contains(marker), lit(False))


def bare(value: Column) -> Column:
    """Remove every ``URI_PREFIX`` from a $0 value."""
    return replace(value, lit(URI_PREFIX))


def extract_links(subfields: Column | str) -> Column:
    """Return the field's $0 values with their prefixes removed."""
    return transform(values_of(subfields, "0"), bare)


@cache
def count_links() -> Column:
    """Count the $0 subfields in a record."""
    return sum_over(
        "datafields", lambda field: count_where(field["subfields"], is_link)
    )


def text_after(text: Column, marker: str) -> Column:
    """Return the substring after the first occurrence of ``marker``, which must be present in ``text``."""
    return substr(text, instr(text, marker) + len(marker))


def lc_id(subfields: Column | str) -> Column:
    """Extract the untrimmed LC authority ID from the field's last name or subject link, or null if there is none."""

    def keep_last_id(acc: Column, link: Column) -> Column:
        return (
            when(link.contains(SUBJECT_AUTHORITY_PATH), text_after(link, "/subjects/"))
            .when(link.contains(NAME_AUTHORITY_PATH), text_after(link, "/names/"))
            .otherwise(acc)
        )

    return aggregate(
        extract_links(subfields),
        lit(""),
        keep_last_id,
        lambda acc: when(acc != "", acc),
    )


def lc_ids(datafields: Column | str = "datafields") -> Column:
    """Return the non-null LC authority IDs of the datafields, including duplicates."""
    return map_non_null(datafields, lambda field: lc_id(field["subfields"]))


def viaf_id(subfields: Column | str) -> Column:
    """Extract the ID from the field's last direct VIAF link, or null if there is none."""
    viaf_ids = transform(
        extract_links(subfields),
        lambda link: regexp_extract(link, r"/viaf/([0-9]+)/?\z", 1),
    )
    return null_if_empty(
        try_element_at(array_remove(array_compact(viaf_ids), ""), lit(-1))
    )


def host_key(url: Column | str) -> Column:
    """Extract the host from a URL, preserving case and any "www." prefix. Return null if the URL has no path.

    ``parse_url`` is unsuitable because links with placeholders or unencoded titles are not valid URLs.
    """
    slash_pos = locate("/", url, _HOST_SEARCH_START)
    origin = when(slash_pos > 0, substr(url, lit(1), slash_pos - 1))
    return replace(replace(origin, lit("https://")), lit("http://"))


def is_web_address(text: Column) -> Column:
    return text.startswith("http://") | text.startswith("https://")


def without_prefixes(subfields: Column) -> Column:
    return transform(
        subfields,
        lambda item: when(
            is_link(item), item.withField("value", bare(item["value"]))
        ).otherwise(item),
    )


def remove_resolver_links(subfields: Column, marker: str = RESOLVER_MARKER) -> Column:
    """Remove resolver links, which are never published because they time out and are often broken."""
    return F.filter(subfields, lambda item: ~is_resolver_link(item, marker))


def replace_viaf_placeholder(subfields: Column, viaf_url: Column) -> Column:
    """Replace the last VIAF placeholder with ``viaf_url``. No-op if there is no placeholder or the URL is null."""

    def is_placeholder(item: Column) -> Column:
        long_form, short_form = VIAF_PLACEHOLDERS
        return is_link(item) & (
            item["value"].contains(long_form) | item["value"].contains(short_form)
        )

    def replace_last_placeholder(items: Column) -> Column:
        last_index = array_max(
            transform(items, lambda item, i: when(is_placeholder(item), i))
        )
        updated_items = let(
            last_index,
            lambda target_index: transform(
                items,
                lambda item, i: when(
                    i == target_index, item.withField("value", viaf_url)
                ).otherwise(item),
            ),
        )
        return when(viaf_url.isNull(), items).otherwise(updated_items)

    return let(subfields, replace_last_placeholder)


def _extract_hosts(subfields: Column) -> Column:
    return transform(
        subfields, lambda item: when(is_link(item), host_key(item["value"]))
    )


def with_one_link_per_host(subfields: Column) -> Column:
    """Deduplicate links by host, keeping the first. Links without a host and non-link subfields are preserved."""
    return let(_extract_hosts(subfields), lambda hosts: first_of_each(subfields, hosts))


def enrich_subfield_links(
    subfields: Column, viaf_url: Column, candidates: Column
) -> Column:
    """Clean a field's links, deduplicate them by host, and append ``candidates`` whose host is not already present.

    The candidate subfields must have distinct hosts.
    """

    def merge_candidates(items: Column, hosts: Column) -> Column:
        def has_new_host(candidate: Column) -> Column:
            return let(
                host_key(candidate["value"]), lambda host: ~contains_value(hosts, host)
            )

        return concat(
            first_of_each(items, hosts),
            F.filter(empty_if_null(candidates), has_new_host),
        )

    cleaned = replace_viaf_placeholder(
        remove_resolver_links(without_prefixes(subfields)), viaf_url
    )
    return let(
        cleaned,
        lambda items: let(
            _extract_hosts(items), lambda hosts: merge_candidates(items, hosts)
        ),
    )
