"""Convert MARC records to BIBFRAME 2 triples.

Each record maps to a work and an instance, and each holding to an item. Their IRIs are scoped to the record,
so their triples are unique without a shuffle. Agents and concepts are shared across records: their IRIs derive from
the authority ID, or from the heading text if there is no ID, and they are described once for the whole catalog.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    rtrim,
    size,
    struct,
    try_element_at,
    url_encode,
    when,
)

from shelflink.functions import description, marc
from shelflink.functions.arrays import (
    flat_map,
    let,
    nested_literal,
    evaluate_once_non_null,
)
from shelflink.operators.fields import select_heading_fields
from shelflink.operators.joins import lookup_join
from shelflink.operators.link_reports import trace_field_links
from shelflink.operators.linked_data import (
    PREDICATE_IRIS,
    authority_iri,
    record_iri,
    same_as_triples,
    triple,
)
from shelflink.storage.scratch import materialize

BF = "http://id.loc.gov/ontologies/bibframe/"
LANGUAGES = "http://id.loc.gov/vocabulary/languages/"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
VALUE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#value"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"

# The BIBFRAME class for each record type (leader position 6) and each heading type.
_WORK_CLASSES = {
    "a": "Text",
    "c": "NotatedMusic",
    "d": "NotatedMusic",
    "e": "Cartography",
    "f": "Cartography",
    "g": "MovingImage",
    "i": "Audio",
    "j": "Audio",
    "k": "StillImage",
    "m": "Multimedia",
    "o": "MixedMaterial",
    "p": "MixedMaterial",
    "r": "Object",
    "t": "Text",
}
_HEADING_CLASSES = {
    "00": "Person",
    "10": "Organization",
    "11": "Meeting",
    "30": "Hub",
    "50": "Topic",
    "51": "Place",
}


def _part(*segments: Column | str) -> Column:
    """Build the IRI of a record-scoped resource, such as ``urn:bib:7#item-12``."""
    return concat(
        record_iri(),
        lit("#"),
        concat_ws("-", *(lit(seg).cast("string") for seg in segments)),
    )


def _class_iri(code: Column, classes: dict[str, str]) -> Column:
    return concat(
        lit(BF), try_element_at(nested_literal(classes, "map<string, string>"), code)
    )


def _literal_triple(subject: Column, predicate: str, text: Column) -> Column:
    return triple(subject, predicate, text, is_literal=True)


def _node_triples(
    parent: Column,
    predicate: str,
    node: Column,
    class_name: str,
    literals: dict[str, Column],
) -> Column:
    """Build triples for a typed node linked from ``parent``, or an empty array if all its literals are null or empty."""
    base_triples = array(
        triple(parent, BF + predicate, node), triple(node, TYPE, BF + class_name)
    )
    literal_triples = F.filter(
        array(*(_literal_triple(node, prop, text) for prop, text in literals.items())),
        lambda statement: statement["triple_object"] != "",
    )
    return let(
        literal_triples,
        lambda arr: when(size(arr) > 0, concat(base_triples, arr)).otherwise(arr),
    )


def _explode_triples(df: DataFrame, *triple_arrays: Column) -> DataFrame:
    return df.select(inline(concat(*triple_arrays))).filter(col("triple_object") != "")


@cache
def _work_and_instance_triples() -> Column:
    work, instance = _part("work"), _part("instance")

    def build_identifier_triples(id_type: str, values: Column) -> Column:
        return flat_map(
            values,
            lambda value: _node_triples(
                instance, "identifiedBy", _part(id_type, value), id_type, {VALUE: value}
            ),
        )

    def get_literals(tags: tuple[str, ...], **codes: str) -> dict[str, Column]:
        return {
            BF + prop: description.first_subfield_text(tags, code)
            for prop, code in codes.items()
        }

    base_triples = array(
        triple(work, TYPE, BF + "Work"),
        triple(work, TYPE, _class_iri(description.record_type(), _WORK_CLASSES)),
        triple(work, TYPE, when(description.is_serial(), BF + "Serial")),
        _literal_triple(work, LABEL, description.first_subfield_text(["245"], "a")),
        triple(work, BF + "language", concat(lit(LANGUAGES), description.language())),
        triple(instance, TYPE, BF + "Instance"),
        triple(instance, BF + "instanceOf", work),
    )
    imprint = get_literals(
        description.IMPRINT_TAGS, simplePlace="a", simpleAgent="b", simpleDate="c"
    )
    return concat(
        base_triples,
        _node_triples(
            work, "summary", _part("summary"), "Summary", {LABEL: description.summary()}
        ),
        _node_triples(
            instance,
            "title",
            _part("title"),
            "Title",
            get_literals(("245",), mainTitle="a", subtitle="b"),
        ),
        _node_triples(
            instance, "provisionActivity", _part("publication"), "Publication", imprint
        ),
        build_identifier_triples("Local", array(marc.control_value("001"))),
        build_identifier_triples("Isbn", description.isbns()),
        build_identifier_triples("Issn", description.issns()),
        build_identifier_triples("OclcNumber", description.union_numbers()),
    )


def _build_item_triples(holdings: DataFrame) -> DataFrame:
    item = _part("item", col("holding_id"))
    base_triples = array(
        triple(item, TYPE, BF + "Item"),
        triple(item, BF + "itemOf", _part("instance")),
        _literal_triple(item, BF + "physicalLocation", col("location_code")),
    )
    shelf_mark = _part("shelf-mark", col("holding_id"))
    return _explode_triples(
        holdings,
        base_triples,
        _node_triples(
            item, "shelfMark", shelf_mark, "ShelfMark", {LABEL: col("call_number")}
        ),
    )


def _extract_headings(records: DataFrame) -> DataFrame:
    """Return the heading fields that have an authority ID or text, with their ``iri``, ``label`` and ``role``."""

    def trim_subfield(code: str) -> Column:
        return rtrim(marc.first_subfield_value("subfields", code), lit(" ,."))

    dates = trim_subfield("d")
    label = when(
        col("heading_text") != "",
        concat_ws(", ", "heading_text", when(dates != "", dates)),
    )
    fallback_iri = concat(
        lit("urn:heading:"), "heading_type", lit(":"), url_encode("label")
    )
    return (
        select_heading_fields(records, "bib_id")
        .withColumn("label", label)
        .withColumn(
            "iri",
            evaluate_once_non_null(coalesce(authority_iri("lc_id"), fallback_iri)),
        )
        .select(
            "bib_id",
            "field_pos",
            "tag",
            "heading_type",
            "iri",
            "label",
            trim_subfield("e").alias("role"),
        )
    )


def _build_relation_triples(headings: DataFrame) -> DataFrame:
    """Link each work to its contributors, subjects and series. Subjects and series are deduplicated per record."""
    tag = col("tag")
    iri = col("iri")
    work = _part("work")
    is_agent = tag.startswith("1") | tag.startswith("7")
    contribution = _part("contribution", col("field_pos"))
    contribution_class = when(
        tag.startswith("1"), BF + "PrimaryContribution"
    ).otherwise(BF + "Contribution")
    contributions = _explode_triples(
        headings.filter(is_agent),
        array(
            triple(work, BF + "contribution", contribution),
            triple(contribution, TYPE, contribution_class),
            triple(contribution, BF + "agent", iri),
        ),
        _node_triples(
            contribution,
            "role",
            _part("role", col("field_pos")),
            "Role",
            {LABEL: col("role")},
        ),
    )
    predicate = when(marc.is_subject_tag(tag), BF + "subject").otherwise(
        BF + "hasSeries"
    )
    subjects_and_series = _explode_triples(
        headings.filter(~is_agent), array(triple(work, predicate, iri))
    )
    return contributions.unionByName(subjects_and_series.distinct())


def _build_agent_and_concept_triples(headings: DataFrame) -> DataFrame:
    """Build class and label triples for each agent or concept from its most frequent (heading type, label) pair."""
    label_counts = headings.groupBy(
        "iri", struct("heading_type", "label").alias("wording")
    ).count()
    most_frequent = label_counts.groupBy("iri").agg(
        F.max(struct("count", "wording"))["wording"].alias("usual")
    )
    heading_class = _class_iri(col("usual.heading_type"), _HEADING_CLASSES)
    return _explode_triples(
        most_frequent,
        array(
            triple(col("iri"), TYPE, heading_class),
            _literal_triple(col("iri"), LABEL, col("usual.label")),
        ),
    )


def _build_external_link_triples(records: DataFrame, links: DataFrame) -> DataFrame:
    fields = trace_field_links(records, links).filter(
        col("tag").isin(*marc.HEADING_TAGS) & isnotnull("lc_id")
    )
    return _explode_triples(
        fields, same_as_triples(PREDICATE_IRIS["sameAs"])
    ).distinct()


def to_bibframe(records: DataFrame, holdings: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct BIBFRAME triples for the records, their holdings and their headings, including enhanced links."""
    headings = materialize(_extract_headings(records))
    matched_holdings = lookup_join(
        holdings.distinct(), records.select("bib_id"), "bib_id", "left_semi"
    )
    return (
        _explode_triples(records, _work_and_instance_triples())
        .unionByName(_build_item_triples(matched_holdings))
        .unionByName(_build_relation_triples(headings))
        .unionByName(_build_agent_and_concept_triples(headings))
        .unionByName(_build_external_link_triples(records, links))
    )
