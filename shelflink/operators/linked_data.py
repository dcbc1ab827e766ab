"""Export the catalog as linked data: RDF link triples and schema.org markup.

``links`` is the result of ``operators.lookup.build_authority_links``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    replace,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from shelflink.functions import description, marc
from shelflink.functions.arrays import nested_literal, map_non_null, empty_if_null
from shelflink.functions.links import is_web_address
from shelflink.operators.link_reports import trace_field_links
from shelflink.operators.site_pages import page_url

RECORD_NAMESPACE = "urn:bib:"
AUTHORITY_NAMESPACE = "urn:lc:"

# The full IRI of each predicate used in the link triples.
PREDICATE_IRIS = {
    "about": "http://purl.org/dc/terms/subject",
    "related": "http://purl.org/dc/terms/relation",
    "sameAs": "http://www.w3.org/2002/07/owl#sameAs",
}

# The schema.org type for each record type (leader position 6) and each heading type.
_WORK_TYPES = {
    "a": "Book",
    "c": "SheetMusic",
    "e": "Map",
    "g": "Movie",
    "i": "AudioObject",
    "j": "MusicRecording",
    "k": "ImageObject",
    "m": "SoftwareApplication",
    "t": "Manuscript",
}
_HEADING_TYPES = {
    "00": "Person",
    "10": "Organization",
    "11": "Organization",
    "30": "CreativeWorkSeries",
    "51": "Place",
}


def triple(
    subject: Column,
    predicate: Column | str,
    value: Column | str,
    is_literal: bool = False,
) -> Column:
    return struct(
        subject.alias("triple_subject"),
        lit(predicate).alias("triple_predicate"),
        lit(value).alias("triple_object"),
        lit(is_literal).alias("is_literal"),
    )


def record_iri() -> Column:
    return concat(lit(RECORD_NAMESPACE), F.col("bib_id").cast("string"))


def authority_iri(lc_id: Column | str) -> Column:
    return concat(lit(AUTHORITY_NAMESPACE), lc_id)


def same_as_triples(predicate: str) -> Column:
    """Build a triple from the authority of a ``trace_field_links`` row to each of its web links."""
    return transform(
        F.filter("after.value", is_web_address),
        lambda url: triple(authority_iri("lc_id"), predicate, url),
    )


def build_link_triples(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct triples from records to their authorities, and from authorities to their enhanced links."""
    predicate = when(marc.is_subject_tag(F.col("tag")), "about").otherwise("related")
    triples = concat(
        F.array(triple(record_iri(), predicate, authority_iri("lc_id"))),
        same_as_triples("sameAs"),
    )
    fields = trace_field_links(records, links, "bib_id").filter(isnotnull("lc_id"))
    return fields.select(inline(triples)).distinct()


def _null_if_empty(items: Column) -> Column:
    """Replace an empty array with null so it is omitted from the JSON output."""
    return get(F.filter(F.array(items), lambda array: size(array) > 0), 0)


def _schema_org_type(code: Column, types: dict[str, str], default: str) -> Column:
    return coalesce(
        try_element_at(nested_literal(types, "map<string, string>"), code), lit(default)
    )


def _schema_org_things(*tags: str) -> Column:
    """Convert the headings with these tags to schema.org ``Thing`` objects, each with its links as ``sameAs``."""

    def build_thing(field: Column) -> Column:
        name = marc.heading_text(field["subfields"])
        same_as = F.filter(marc.values_of(field["subfields"], "0"), is_web_address)
        thing_type = _schema_org_type(
            marc.heading_type(field["tag"]), _HEADING_TYPES, "Thing"
        )
        return when(
            name != "",
            struct(
                thing_type.alias("@type"),
                name.alias("name"),
                _null_if_empty(same_as).alias("sameAs"),
            ),
        )

    return _null_if_empty(
        array_distinct(map_non_null(marc.filter_fields_by_tag(*tags), build_thing))
    )


def _offer(holding: Column) -> Column:
    place = struct(lit("Place").alias("@type"), holding["location_code"].alias("name"))
    return struct(
        lit("Offer").alias("@type"),
        holding["kind"].alias("category"),
        when(holding["call_number"] != "", holding["call_number"]).alias("sku"),
        when(holding["location_code"] != "", place).alias("availableAtOrFrom"),
    )


def build_json_ld(
    enhanced: DataFrame, holdings_by_record: DataFrame, site_url: str
) -> DataFrame:
    """Build each record's page ``url`` and schema.org ``json_ld``, escaped for embedding in a script element."""
    url = page_url(site_url, "title", "bib_id")
    work_type = when(description.is_serial(), "Periodical").otherwise(
        _schema_org_type(description.record_type(), _WORK_TYPES, "CreativeWork")
    )
    properties = {
        "@context": lit("https://schema.org"),
        "@type": work_type,
        "@id": url,
        "name": description.first_subfield_text(["245"], "a"),
        "alternativeHeadline": description.first_subfield_text(["245"], "b"),
        "author": _schema_org_things("100", "110", "111"),
        "contributor": _schema_org_things("700", "710"),
        "about": _schema_org_things("600", "610", "650", "651"),
        "isPartOf": _schema_org_things("830"),
        "description": description.summary(),
        "publisher": description.first_subfield_text(description.IMPRINT_TAGS, "b"),
        "datePublished": description.publication_year(),
        "inLanguage": description.language(),
        "isbn": _null_if_empty(description.isbns()),
        "issn": _null_if_empty(description.issns()),
        "offers": _null_if_empty(transform(empty_if_null("holdings"), _offer)),
    }
    json_ld = to_json(
        struct(*(col.alias(name) for name, col in properties.items())),
        {"ignoreNullFields": "true"},
    )
    return enhanced.join(holdings_by_record, "bib_id", "left").select(
        "bib_id",
        url.alias("url"),
        replace(json_ld, lit("<"), lit("\\u003c")).alias("json_ld"),
    )
