"""Authority control: link and validate record headings against the authority file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    map_keys,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import let, empty_if_null
from shelflink.functions.links import extract_links
from shelflink.functions.text import fold
from shelflink.operators.concepts import build_authority_sets, explode_authority_sets
from shelflink.operators.fields import (
    attach_to_records,
    count_authority_usage,
    select_heading_fields,
)
from shelflink.operators.fuzzy import find_similar_texts
from shelflink.operators.graphs import find_chain_ends, transitive_closure
from shelflink.operators.joins import lookup_join, salted_join
from shelflink.operators.loops import find_strong_components
from shelflink.storage.scratch import materialize

# Join key that matches a heading field to authorities with the same text and a compatible tag.
HEADING_KEY = ["heading_type", "heading_text"]

_SUBJECT_TAG = "150"


def with_heading_key(authorities: DataFrame) -> DataFrame:
    """Add the ``HEADING_KEY`` columns to the authorities."""
    return authorities.withColumns(
        {"heading_type": marc.heading_type("tag"), "heading_text": col("heading")}
    )


def link_headings(records: DataFrame, authorities: DataFrame) -> DataFrame:
    """Append the matching authority's URI to heading fields that have no authority ID.

    The heading text must match exactly. If several authorities match, the smallest URI is used. Adds ``n_linked``,
    the number of fields linked in each record.
    """
    uris = (
        with_heading_key(authorities)
        .groupBy(*HEADING_KEY)
        .agg(F.min("uri").alias("uri"))
    )
    unlinked = (
        select_heading_fields(records, "bib_id")
        .filter(isnull("lc_id"))
        .select(
            "bib_id",
            "field_pos",
            *HEADING_KEY,
            extract_links("subfields").alias("links")
        )
    )
    new_links = lookup_join(unlinked, uris, HEADING_KEY).filter(
        array_position("links", col("uri")) == 0
    )

    def append_link(field: Column, uri: Column) -> Column:
        subfields = concat(field["subfields"], array(marc.subfield("0", uri)))
        return when(uri.isNull(), field).otherwise(
            field.withField("subfields", subfields)
        )

    datafields = transform(
        "datafields",
        lambda field, pos: let(
            try_element_at("uris", pos), lambda uri: append_link(field, uri)
        ),
    )
    return (
        attach_to_records(records, ["bib_id"], new_links, "uri", "uris")
        .withColumn(
            "datafields", when(isnull("uris"), col("datafields")).otherwise(datafields)
        )
        .withColumn("n_linked", size(empty_if_null(map_keys("uris"))))
        .drop("uris")
    )


def find_heading_conflicts(records: DataFrame, authorities: DataFrame) -> DataFrame:
    """Find linked headings whose text differs from the authorized heading, and classify each conflict."""
    linked = select_heading_fields(records, "bib_id").select(
        "bib_id", "lc_id", col("heading_text").alias("used_text")
    )
    is_variant = array_contains("variants", col("used_text")).alias("is_variant")
    conflicts = (
        lookup_join(linked, authorities.select("lc_id", "heading", "variants"), "lc_id")
        .filter("used_text <> heading")
        .groupBy("lc_id", "used_text", "heading", is_variant)
        .agg(count("*").alias("n_fields"), count_distinct("bib_id").alias("n_records"))
    )

    def normalize(col_name: str) -> Column:
        return regexp_replace(fold(col_name), " +", " ")

    kind = (
        when(col("is_variant"), "variant")
        .when(normalize("used_text") == normalize("heading"), "form")
        .otherwise("other")
    )
    return conflicts.select(
        "lc_id",
        "used_text",
        "heading",
        kind.alias("conflict_kind"),
        "n_fields",
        "n_records",
    )


def find_fuzzy_candidates(records: DataFrame, authorities: DataFrame) -> DataFrame:
    """Find all authorities of the same type within edit distance 2 of each unlinked heading with no exact match.

    Matching ignores case and Unicode normalization form. Each distinct text is matched once, regardless of how many
    fields or authorities share it.
    """
    authorized = with_heading_key(authorities).select("lc_id", *HEADING_KEY)
    unlinked = select_heading_fields(records).filter(
        isnull("lc_id") & (col("heading_text") != "")
    )
    unmatched = (
        unlinked.select(*HEADING_KEY)
        .distinct()
        .join(authorized.select(*HEADING_KEY).distinct(), HEADING_KEY, "left_anti")
    )
    normalized = materialize(
        authorized.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "text", fold("heading_text")
        )
    )
    probes = normalized.filter(isnull("lc_id")).drop("lc_id")
    targets = normalized.filter(isnotnull("lc_id"))
    pairs = find_similar_texts(probes, targets, within=["heading_type"])
    authority_lookup = targets.selectExpr(
        "heading_type", "text AS similar_text", "lc_id", "heading_text AS heading"
    )
    matches = lookup_join(probes, pairs, ["heading_type", "text"])
    return salted_join(
        matches, authority_lookup, ["heading_type", "similar_text"]
    ).select("heading_text", "lc_id", "heading", "distance")


def resolve_replacement_chains(authorities: DataFrame) -> DataFrame:
    """Return each replaced ``lc_id`` with its ``status`` and, if "resolved", the active ``final_id`` and ``n_hops``."""
    replaced = authorities.filter(isnotnull("replaced_by"))
    chain_ends = find_chain_ends(
        replaced.selectExpr("lc_id AS node", "replaced_by AS target")
    )
    active = authorities.filter(isnull("replaced_by")).selectExpr(
        "lc_id AS end", "lc_id AS final_id"
    )
    is_resolved = isnotnull("final_id")
    return lookup_join(chain_ends, active, "end", "left").select(
        col("node").alias("lc_id"),
        when(is_resolved, "resolved")
        .when(isnull("end"), "loop")
        .otherwise("dangling")
        .alias("status"),
        "final_id",
        when(is_resolved, col("n_hops")).alias("n_hops"),
    )


def resolve_replacements(authorities: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each replaced authority to its final replacement and count the fields that still use the old ID."""
    usage = count_authority_usage(records).select("lc_id", "n_fields")
    return (
        resolve_replacement_chains(authorities)
        .join(usage, "lc_id", "left")
        .fillna({"n_fields": 0})
    )


def _broader_edges(authorities: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an edge from each ``node`` to each distinct broader ``target``.

    ``is_known`` indicates whether the target exists in ``authorities``.
    """
    targets = explode(array_distinct(array_compact("broader_ids"))).alias("target")
    edges = authorities.select(col("lc_id").alias("node"), targets, *extra_cols)
    known_ids = authorities.selectExpr("lc_id AS target", "true AS is_known")
    return materialize(
        lookup_join(edges, known_ids, "target", "left").fillna({"is_known": False})
    )


def find_invalid_broader_links(authorities: DataFrame) -> DataFrame:
    """Find broader-term links that are part of a cycle (``fault`` is "loop") or reference a missing ID ("unknown").

    Cycles that share an authority are reported as one strongly connected component. ``loop_id`` is its smallest
    authority ID and ``n_members`` is its size.
    """
    edges = _broader_edges(authorities, "heading")
    components = find_strong_components(edges.filter("is_known"))
    source_labeled = lookup_join(edges, components, "node", "left")
    labeled = lookup_join(
        source_labeled,
        components.selectExpr("node AS target", "component AS reached"),
        "target",
        "left",
    )
    return labeled.filter(
        "NOT is_known OR node = target OR component = reached"
    ).selectExpr(
        "node AS lc_id",
        "target AS broader_id",
        "heading",
        "if(is_known, 'loop', 'unknown') AS fault",
        "if(is_known, coalesce(component, node), null) AS loop_id",
        "if(is_known, coalesce(n_members, 1), null) AS n_members",
    )


def _build_hierarchy(authorities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the subjects' ``lc_id`` to ``node`` mapping and the direct ``node`` to ``ancestor`` edges.

    Subjects in a strongly connected component have the same narrower subjects, so they are collapsed into one node.
    """
    subjects = authorities.filter(col("tag") == _SUBJECT_TAG)
    edges = _broader_edges(subjects).filter("is_known")
    nodes = subjects.join(
        find_strong_components(edges).withColumnRenamed("node", "lc_id"),
        "lc_id",
        "left",
    )
    nodes = materialize(nodes.selectExpr("lc_id", "coalesce(component, lc_id) AS node"))
    links = edges.selectExpr("node AS lc_id", "target").join(nodes, "lc_id")
    return nodes, lookup_join(links, nodes.toDF("target", "ancestor"), "target")


def roll_up_subjects(authorities: DataFrame, records: DataFrame) -> DataFrame:
    """Count each subject's descendants, its directly linked records, and its records including descendants.

    Records with the same authorities are rolled up together as one authority set.
    """
    nodes, edges = _build_hierarchy(authorities)
    sizes = materialize(nodes.groupBy("node").count())
    closure = transitive_closure(edges).union(sizes.select("node", "node"))
    narrower = (
        lookup_join(closure, sizes, "node")
        .groupBy("ancestor")
        .agg(expr("sum(count) - 1 AS n_narrower"))
    )

    members = explode_authority_sets(build_authority_sets(records))
    direct_counts = members.groupBy("lc_id").agg(F.sum("n_records").alias("n_direct"))
    set_nodes = (
        lookup_join(members, nodes, "lc_id")
        .select("set_id", "n_records", "node")
        .distinct()
    )
    ancestors = salted_join(set_nodes, closure, "node").drop("node").distinct()
    totals = narrower.join(
        ancestors.groupBy("ancestor").agg(F.sum("n_records").alias("n_records")),
        "ancestor",
        "left",
    )
    rollup = lookup_join(
        nodes, totals.withColumnRenamed("ancestor", "node"), "node"
    ).join(direct_counts, "lc_id", "left")
    return rollup.fillna(0).select("lc_id", "n_narrower", "n_direct", "n_records")
