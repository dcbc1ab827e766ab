"""Entity dump reports: skipped lines, claim conflicts, unregistered sources and source overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_entries,
    size,
    struct,
    transform,
    trim,
    when,
)

from shelflink.functions.arrays import first_where, let, map_non_null
from shelflink.functions.entities import (
    ALL_CLAIM_FIELDS,
    as_string,
    cited_authority_id,
    claim_value,
)
from shelflink.functions.links import lc_ids
from shelflink.operators.fields import select_record_authorities
from shelflink.operators.joins import lookup_join
from shelflink.operators.lookup import dedupe_by_authority, source_links
from shelflink.sources.dump import current_items, is_item, parse_lines, revision_order
from shelflink.sources.tables import collect_config_rows
from shelflink.storage.scratch import materialize


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines by ``kind``: blank, bracket, item, other_entity or broken. Only broken lines keep their text."""
    kind = (
        when(trim("line_text") == "", "blank")
        .when(col("line_text").isin("[", "]"), "bracket")
        .when(is_item(col("wd")), "item")
        .when(isnotnull("wd"), "other_entity")
        .otherwise("broken")
    )
    classified = parse_lines(lines, members={}).withColumn("kind", kind)
    return classified.withColumn(
        "line_text", when(col("kind") == "broken", col("line_text"))
    )


def count_lines_by_kind(classified: DataFrame) -> DataFrame:
    """Count lines per file and kind. An item with a newer revision anywhere in the dump counts as "superseded"."""
    duplicate_items = (
        classified.filter("kind = 'item'")
        .groupBy("wd")
        .agg(
            F.max(revision_order())["line_no"].alias("current_line"),
            count("*").alias("n_revisions"),
        )
        .filter("n_revisions > 1")
    )
    kind = when(col("line_no") != col("current_line"), "superseded").otherwise(
        col("kind")
    )
    return (
        lookup_join(classified, duplicate_items, "wd", "left")
        .groupBy("dump_file", kind.alias("kind"))
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def _is_registered(prop: Column, registry: DataFrame) -> Column:
    return lower(prop).isin(
        [row.prop.lower() for row in collect_config_rows(registry.select("prop"))]
    )


def find_first_claim_conflicts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Find each item's registered properties whose first claim value differs from the best-ranked value."""

    def parse_claim(claim: Column) -> Column:
        value = let(as_string(claim_value(claim)), lambda text: when(text != "", text))
        return struct(
            value.alias("value"), coalesce(claim["rank"], lit("")).alias("rank")
        )

    def summarize(prop: Column, claims: Column) -> Column:
        valid_claims = F.filter(claims, lambda claim: claim["value"].isNotNull())
        best_claim = coalesce(
            first_where(valid_claims, lambda claim: claim["rank"] == "preferred"),
            first_where(valid_claims, lambda claim: claim["rank"] != "deprecated"),
        )
        return struct(
            lower(prop).alias("prop"),
            get(claims, 0)["value"].alias("taken_value"),
            best_claim["value"].alias("best_value"),
            size(claims).alias("n_claims"),
        )

    registered = F.filter(
        map_entries("claims"), lambda entry: _is_registered(entry["key"], registry)
    )
    summaries = transform(
        registered,
        lambda entry: let(
            transform(entry["value"], parse_claim),
            lambda claims: summarize(entry["key"], claims),
        ),
    )
    conflicts = F.filter(
        summaries,
        lambda summary: ~summary["taken_value"].eqNullSafe(summary["best_value"]),
    )
    return current_items(lines, ALL_CLAIM_FIELDS, conflicts=conflicts).select(
        "wd", inline("conflicts")
    )


def find_candidate_sources(
    lines: DataFrame, registry: DataFrame, records: DataFrame
) -> DataFrame:
    """Find identifier properties missing from the registry and count the items, fields and records they cover."""

    def get_candidate_prop(entry: Column) -> Column:
        claim = get(entry["value"], 0)
        is_identifier = (claim["mainsnak"]["datatype"] == "external-id") & (
            as_string(claim_value(claim)) != ""
        )
        return when(
            ~_is_registered(entry["key"], registry) & is_identifier, lower(entry["key"])
        )

    props = array_distinct(map_non_null(map_entries("claims"), get_candidate_prop))
    items = current_items(
        lines, ALL_CLAIM_FIELDS, lc_id=cited_authority_id(), props=props
    )
    candidates = materialize(
        items.select("lc_id", explode("props").alias("prop"))
        .groupBy("lc_id", "prop")
        .count()
    )
    coverage = (
        lookup_join(
            select_record_authorities(records, "bib_id"),
            candidates.drop("count"),
            "lc_id",
        )
        .groupBy("prop")
        .agg(
            F.sum("n_fields").alias("n_fields"),
            count_distinct("bib_id").alias("n_records"),
        )
    )
    return (
        candidates.groupBy("prop")
        .agg(F.sum("count").alias("n_items"))
        .join(coverage, "prop", "left")
        .fillna(0)
    )


def compute_source_overlap(
    records: DataFrame, lookup: DataFrame, registry: DataFrame
) -> DataFrame:
    """For each pair of sources, count the catalog's matched authorities covered by each source and by both.

    Authorities are pre-aggregated by their set of sources. Pairs are generated only within each set, whose size is
    bounded by the registry.
    """
    used_ids = records.select(explode(lc_ids()).alias("lc_id")).distinct()
    sources = transform(
        source_links(lookup, registry), lambda link: link.dropFields("value", "url")
    )
    source_sets = (
        dedupe_by_authority(lookup)
        .join(used_ids, "lc_id", "left_semi")
        .groupBy(sources.alias("sources"))
        .count()
    )
    pairs = (
        source_sets.withColumn("a", explode("sources"))
        .withColumn("b", explode("sources"))
        .filter("a.ord <= b.ord")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_both"))
    )
    # A source's maximum count comes from its self-pair, which equals its total coverage.
    totals = {
        f"n_{side}": F.max("n_both").over(Window.partitionBy(side)) for side in "ab"
    }
    return (
        pairs.withColumns(totals)
        .filter("a.ord < b.ord")
        .selectExpr("a.prop AS prop_a", "b.prop AS prop_b", "n_a", "n_b", "n_both")
        .withColumn("overlap", expr("n_both / (n_a + n_b - n_both)"))
    )
