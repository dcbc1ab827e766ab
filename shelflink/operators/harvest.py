"""Repository harvests: extract records from saved OAI-PMH pages and check harvests for completeness.

``entries`` are the items of ``sources.oai.parse_pages``; ``summaries`` is the result of ``summarize_pages``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    try_element_at,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import nested_literal, map_non_null, empty_if_null
from shelflink.functions.text import null_if_empty
from shelflink.operators.graphs import number_chain_nodes
from shelflink.operators.joins import lookup_join, record_join, salted_join
from shelflink.schemas import CONTROLFIELDS_TYPE, RECORD_COLUMNS
from shelflink.sources.oai import parse_pages
from shelflink.storage.scratch import materialize

# Maps each Dublin Core element to its MARC tag and subfield code.
DUBLIN_CORE_TO_MARC = {
    "title": ("245", "a"),
    "creator": ("720", "a"),
    "subject": ("653", "a"),
    "description": ("520", "a"),
    "date": ("260", "c"),
    "type": ("655", "a"),
    "identifier": ("024", "a"),
}

ITEM_KEY = ["repository", "oai_id"]
VERSION_KEY = [*ITEM_KEY, "datestamp"]

# CDATA and comments can contain markup-like text. The patterns below capture them first, in group 1, to preserve them.
_CDATA_OR_COMMENT = r"<!\[CDATA\[.*?]]>|<!--.*?-->"
# Whitespace before or after an element. Whitespace between a start tag and its own end tag is a value and is kept.
_INDENTATION = rf"(?s)({_CDATA_OR_COMMENT})|(</[^<>]*>|<[^<>]*[/?]>)\s+(?=<)|(<[^<>]*>)\s+(?=<[^/!])"
# Matches an attribute by name. Text content and other attributes' values are also captured and preserved.
_QUOTED = """(?:"[^"<]*"|'[^'<]*')"""
_ATTRIBUTE = (
    rf"(?s)((?:{_CDATA_OR_COMMENT}|<\?.*?\?>|>|^)[^<]*|{_QUOTED})|\s+%s={_QUOTED}"
)


def filter_marc_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("metadata_prefix") == "marc")


def filter_dublin_core_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("metadata_prefix") == "oai_dc")


def get_latest_harvests(pages: DataFrame) -> DataFrame:
    """Return the pages of each repository's latest harvest."""
    latest = materialize(
        pages.groupBy("repository").agg(F.max("harvest_id").alias("harvest_id"))
    )
    return lookup_join(pages, latest, ["repository", "harvest_id"], "left_semi")


def strip_indentation(pages: DataFrame) -> DataFrame:
    """Strip the whitespace between elements, leaving all values unchanged."""
    return pages.withColumn(
        "xml_text", regexp_replace("xml_text", _INDENTATION, "$1$2$3")
    )


def unwrap_lines(pages: DataFrame) -> DataFrame:
    """Undo XML line wrapping, even within values: remove line feeds and replace each double space with one space."""
    return pages.withColumn(
        "xml_text", replace(replace("xml_text", lit("\n")), lit("  "), lit(" "))
    )


def strip_schema_attributes(pages: DataFrame) -> DataFrame:
    """Strip default namespaces and schema locations from each page, then any unused prefix declarations."""

    def remove_attribute(xml: Column, name_pattern: Column) -> Column:
        return regexp_replace(xml, format_string(_ATTRIBUTE, name_pattern), "$1")

    def remove_unused_namespace(xml: Column, prefix: Column) -> Column:
        is_used = regexp_like(xml, format_string(r"""[<\s"']\Q%s\E:""", prefix))
        return when(is_used, xml).otherwise(
            remove_attribute(xml, format_string(r"xmlns:\Q%s\E", prefix))
        )

    stripped = pages.withColumn(
        "xml_text",
        remove_attribute(col("xml_text"), lit("(?:xmlns|xsi:schemaLocation)")),
    )
    prefixes = array_distinct(
        regexp_extract_all("xml_text", lit(r"\sxmlns:([\w.-]+)="))
    )
    return stripped.withColumn(
        "xml_text", aggregate(prefixes, col("xml_text"), remove_unused_namespace)
    )


def derive_link_fields(records: DataFrame) -> DataFrame:
    """Append an 856 for each 024 whose first $a contains a URL. Adds their count as ``n_added``."""

    def build_link_field(field: Column) -> Column:
        url = marc.first_subfield_value(field["subfields"], "a")
        link = marc.datafield("856", array(marc.subfield("u", url)), indicator=None)
        return when(url.contains("http"), link)

    return (
        records.withColumn(
            "added", map_non_null(marc.filter_fields_by_tag("024"), build_link_field)
        )
        .withColumns(
            {"datafields": marc.append_datafields("added"), "n_added": size("added")}
        )
        .drop("added")
    )


def extract_harvested_records(entries: DataFrame) -> DataFrame:
    """Return the entries that contain a MARC record, with their URLs added as 856 fields."""
    return derive_link_fields(entries.filter("has_marc"))


def crosswalk_dublin_core(entries: DataFrame) -> DataFrame:
    """Convert Dublin Core entries to MARC records, with one field per mapped element and 856 fields for URLs."""
    crosswalk = nested_literal(DUBLIN_CORE_TO_MARC, "map<string, array<string>>")

    def convert_element(element: Column) -> Column:
        target = try_element_at(crosswalk, element["name"])
        converted = marc.datafield(
            target[0], array(marc.subfield(target[1], element["value"]))
        )
        return when(target.isNotNull() & (element["value"] != ""), converted)

    marc_columns = {
        "leader": lit(None).cast("string"),
        "controlfields": array().cast(CONTROLFIELDS_TYPE),
        "datafields": map_non_null("dublin_core", convert_element),
    }
    return derive_link_fields(
        entries.filter(isnotnull("dublin_core")).withColumns(marc_columns)
    )


def audit_harvests(summaries: DataFrame) -> DataFrame:
    """Reconcile each harvest's entry count with the total declared on its first page.

    If a page number was retried, only the latest readable attempt counts.
    """
    attempt = when(
        isnull("problem"), struct("page_id", "n_entries", "n_deleted", "declared_size")
    )
    pages = summaries.groupBy("harvest_id", "page_no").agg(
        count("*").alias("n_saved"),
        count("problem").alias("n_unreadable"),
        F.max(attempt).alias("page"),
    )
    declared_size = regexp_extract("page.declared_size", r"^[0-9]+\z", 0).try_cast(
        "bigint"
    )
    return (
        pages.groupBy("harvest_id")
        .agg(
            F.sum("n_saved").alias("n_saved"),
            F.sum("n_unreadable").alias("n_unreadable"),
            count("page").alias("n_pages"),
            F.sum(col("page.n_entries") - col("page.n_deleted")).alias("n_records"),
            F.sum("page.n_deleted").alias("n_deleted"),
            F.max(when(col("page_no") == 0, declared_size)).alias("n_declared"),
        )
        .fillna(0, ["n_records", "n_deleted"])
        .withColumn("is_complete", expr("n_records + n_deleted = n_declared"))
    )


def build_page_chains(summaries: DataFrame) -> DataFrame:
    """Number each harvest's pages by following its resumption tokens, and set ``end_state`` on the last page."""
    attempts = summaries.filter(isnull("problem")).groupBy(
        "harvest_id", "request_token"
    )
    last_attempt = F.max(
        struct("page_id", "n_entries", null_if_empty("next_token").alias("next_token"))
    )
    pages = materialize(
        attempts.agg(last_attempt.alias("page")).select(
            "harvest_id", "request_token", "page.*"
        )
    )

    next_pages = pages.selectExpr(
        "harvest_id", "request_token AS next_token", "page_id AS target"
    )
    pointers = lookup_join(
        pages, next_pages, ["harvest_id", "next_token"], "left"
    ).withColumns({"node": col("page_id"), "is_start": isnull("request_token")})
    chains = pointers.join(number_chain_nodes(pointers), "node")
    last_steps = chains.groupBy("harvest_id").agg(F.max("step_no").alias("last_step"))
    state = (
        when(isnull("next_token"), "complete")
        .when(isnull("target"), "broken")
        .otherwise("loop")
    )
    end_state = when(col("step_no") == col("last_step"), state).alias("end_state")
    return lookup_join(chains, last_steps, "harvest_id").select(
        "harvest_id", "step_no", "page_id", "n_entries", end_state
    )


def is_identified() -> Column:
    """Return whether an entry has a non-empty ``oai_id`` and ``datestamp``."""
    return (col("oai_id") != "") & (col("datestamp") != "")


def _dublin_core_values(name: str) -> Column:
    return F.filter(
        empty_if_null("dublin_core"), lambda element: element["name"] == name
    )["value"]


def select_item_versions(entries: DataFrame) -> DataFrame:
    """Return each identified entry as its ``VERSION_KEY`` and an ``entry`` struct that sorts in harvest order."""
    title = null_if_empty(coalesce(marc.title(), get(_dublin_core_values("title"), 0)))
    entry = struct("page_id", "entry_pos", "is_deleted", title.alias("title"))
    return entries.filter(is_identified()).select(*VERSION_KEY, entry.alias("entry"))


def last_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ``VERSION_KEY``, keeping the most recently harvested entry."""
    return sightings.groupBy(*VERSION_KEY).agg(F.max("entry").alias("entry"))


def get_latest_item_states(versions: DataFrame) -> DataFrame:
    """Return each item's latest version (possibly a deletion) and version count, given deduplicated versions."""
    latest = F.max(
        struct("datestamp", "entry.page_id", "entry.title", "entry.is_deleted")
    )
    states = versions.groupBy(*ITEM_KEY).agg(
        latest.alias("newest"), count("*").alias("n_versions")
    )
    return states.select(*ITEM_KEY, "newest.*", "n_versions")


def get_current_records(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``ITEM_KEY`` and the harvested or crosswalked record of each item whose latest entry has one.

    ``entries`` only needs the entry headers. Pages that contain no item's latest entry are not parsed further.
    """
    latest = F.max(struct("datestamp", "page_id", "entry_pos", "is_deleted")).alias(
        "newest"
    )
    current_entries = (
        entries.filter(is_identified())
        .groupBy(*ITEM_KEY)
        .agg(latest)
        .filter("NOT newest.is_deleted")
    )
    current_entries = materialize(
        current_entries.select(*ITEM_KEY, "newest.page_id", "newest.entry_pos")
    )
    pages = record_join(
        pages, current_entries.select("page_id").distinct(), "page_id", "left_semi"
    )
    join_keys = ["page_id", "entry_pos"]
    harvested = extract_harvested_records(
        parse_pages(unwrap_lines(filter_marc_pages(pages))).items
    ).select(*join_keys, *RECORD_COLUMNS)
    converted = crosswalk_dublin_core(
        parse_pages(filter_dublin_core_pages(pages)).items
    ).select(*join_keys, *RECORD_COLUMNS)
    return record_join(harvested.union(converted), current_entries, join_keys).drop(
        *join_keys
    )


def find_catalog_overlap(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Match repository items to catalog records by URL, returning the minimum shared ``url`` for each pair."""
    item_url_array = concat(
        marc.record_subfield_values(["024"], "a"),
        marc.record_subfield_values(["856"], "u"),
        _dublin_core_values("identifier"),
    )
    item_urls = entries.filter(col("oai_id") != "").select(
        *ITEM_KEY, explode(item_url_array).alias("url")
    )
    catalog_url_array = array_union(
        marc.record_subfield_values(["024"], "a"),
        marc.record_subfield_values(["856", "956"], "u"),
    )
    catalog_urls = records.select("bib_id", explode(catalog_url_array).alias("url"))
    is_http_url = col("url").startswith("http")
    matches = salted_join(
        catalog_urls.filter(is_http_url),
        materialize(item_urls.filter(is_http_url).distinct()),
        "url",
    )
    return matches.groupBy(*ITEM_KEY, "bib_id").agg(F.min("url").alias("url"))
