"""Reports on how enhancement changes the catalog's links.

These reports do not need whole records, so they apply the transformations in ``functions.links`` to a flat table of
just the $0 subfields. ``links`` is the result of ``operators.lookup.build_authority_links``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflink.functions import links as L
from shelflink.functions.arrays import (
    first_where,
    contains_value,
    let,
    map_non_null,
    evaluate_once,
)
from shelflink.operators.fields import select_linked_fields
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import top_per_group
from shelflink.schemas import VIAF_ID
from shelflink.storage.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _link_with_provenance(
    value: Column, sub_pos: Column | None = None, source: Column | None = None
) -> Column:
    """Build a link struct with its provenance: its ``sub_pos`` in the input, or the ``ord`` of its source."""
    return struct(
        lit("0").alias("code"),
        value.alias("value"),
        lit(sub_pos).cast("int").alias("sub_pos"),
        lit(source).cast("bigint").alias("ord"),
    )


def trace_field_links(
    records: DataFrame, links: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one row per linked field, with its links ``before`` and ``after`` and its candidate links (``offers``)."""
    indexed = transform(
        "subfields",
        lambda item, pos: when(
            L.is_link(item), _link_with_provenance(item["value"], pos)
        ),
    )
    fields = select_linked_fields(records, *keep_cols).select(
        *keep_cols,
        "field_pos",
        "tag",
        array_compact(indexed).alias("before"),
        evaluate_once(L.lc_id("subfields")).alias("lc_id")
    )
    candidates = transform(
        "contenders",
        lambda link: _link_with_provenance(link["url"], source=link["ord"]),
    )
    enhanced = L.enrich_subfield_links(col("before"), col("viaf_url"), candidates)
    return lookup_join(fields, links, "lc_id", "left").withColumn(
        "after", evaluate_once(enhanced)
    )


def _select_links_with_host(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per link that has a ``host_key`` after enhancement."""
    enhanced = trace_field_links(records, links, "bib_id").select(
        "bib_id", inline("after")
    )
    return enhanced.withColumn("host_key", evaluate_once(L.host_key("value"))).filter(
        isnotnull("host_key")
    )


def count_links_by_host(records: DataFrame, links: DataFrame) -> DataFrame:
    """Count links, distinct records and appended links per host after enhancement."""
    return (
        _select_links_with_host(records, links)
        .groupBy("host_key")
        .agg(
            count("*").alias("n_links"),
            count_distinct("bib_id").alias("n_records"),
            count("ord").alias("n_new"),
        )
    )


def estimate_distinct_links(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return link counts and approximate distinct counts per host, plus a grand total row with a null host."""
    host_sketches = (
        _select_links_with_host(records, links)
        .groupBy("host_key")
        .agg(
            count("*").alias("n_links"),
            hll_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
        )
    )
    host_and_total = explode(array("host_key", lit(None)))
    zero_row = records.sparkSession.sql("SELECT 0L AS n_links")
    return (
        host_sketches.withColumn("host_key", host_and_total)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("host_key")
        .agg(
            F.sum("n_links").alias("n_links"),
            hll_sketch_estimate(
                hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("n_distinct"),
        )
    )


def count_links_by_source(
    records: DataFrame, links: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count candidate links, retained links and records with a retained link for each source of appended links."""
    candidates = (
        trace_field_links(records, links, "bib_id")
        .select(
            "bib_id",
            col("after.ord").alias("survivors"),
            explode("offers.ord").alias("ord"),
        )
        .withColumn("kept", array_contains("survivors", col("ord")))
    )
    counts = candidates.groupBy("ord").agg(
        count("*").alias("n_offered"),
        count_if("kept").alias("n_kept"),
        count_distinct(when(col("kept"), col("bib_id"))).alias("n_records"),
    )
    sources = registry.filter(col("prop") != VIAF_ID).select(
        "ord", "prop", "source_label"
    )
    return sources.join(counts, "ord", "left").drop("ord").fillna(0)


def count_new_links_from_sources(
    records: DataFrame, links: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count links appended from the given registry rows as ``n_new``, for each record that retains any."""
    added = trace_field_links(records, links, "bib_id").selectExpr(
        "bib_id", "explode(array_compact(after.ord)) AS ord"
    )
    return (
        lookup_join(added, sources, "ord", "left_semi")
        .groupBy("bib_id")
        .agg(expr("int(count(*)) AS n_new"))
    )


def find_host_conflicts(records: DataFrame, links: DataFrame) -> DataFrame:
    """Count candidate links dropped by per-host deduplication, grouped by source and by what took precedence."""

    def build_conflict(candidate: Column) -> Column:
        retained = first_where(
            "after", lambda link: L.host_key(link["value"]) == candidate["host"]
        )
        top_candidate = first_where(
            "contenders", lambda other: other["host"] == candidate["host"]
        )
        return struct(
            candidate.alias("loser"),
            retained.alias("winner"),
            top_candidate["prop"].alias("rival"),
        )

    dropped = F.filter(
        "offers", lambda candidate: ~contains_value("after.ord", candidate["ord"])
    )
    conflicts = trace_field_links(records, links).select(
        "lc_id", inline(transform(dropped, build_conflict))
    )
    superseded_by = when(isnull("winner.ord"), "existing").otherwise(col("rival"))
    return conflicts.groupBy("loser.prop", superseded_by.alias("lost_to")).agg(
        count("*").alias("n_lost"),
        count_if(col("loser.url") != col("winner.value")).alias("n_different"),
        count_distinct("lc_id").alias("n_ids"),
    )


def build_change_log(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per link that is dropped, modified, or appended and retained."""

    def build_entry(sub_pos: Column, kind: Column, old: Column, new: Column) -> Column:
        return struct(
            sub_pos.alias("sub_pos"),
            kind.alias("change_kind"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    def classify_change(link: Column, retained: Column) -> Column:
        old, new = link["value"], retained["value"]
        kind = (
            when(L.bare(old).contains(L.RESOLVER_MARKER), "resolver_dropped")
            .when(retained.isNull(), "host_dropped")
            .when(new != L.bare(old), "viaf_rewritten")
            .when(new != old, "prefix_removed")
        )
        return build_entry(link["sub_pos"], kind, old, new)

    def build_existing_entry(link: Column) -> Column:
        retained = first_where(
            "after", lambda other: other["sub_pos"] == link["sub_pos"]
        )
        return let(retained, lambda retained_link: classify_change(link, retained_link))

    def build_added_entry(link: Column) -> Column:
        added = build_entry(
            link["sub_pos"], lit("added"), lit(None).cast("string"), link["value"]
        )
        return when(link["sub_pos"].isNull(), added)

    entries = concat(
        transform("before", build_existing_entry),
        map_non_null("after", build_added_entry),
    )
    change_log = trace_field_links(records, links, "bib_id").select(
        "bib_id", "field_pos", inline(entries)
    )
    return change_log.filter(isnotnull("change_kind"))


def compute_link_gains(records: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each record's ``gain``: its link count after enhancement minus its link count before."""
    key = ("bib_id", "collection_code")
    field_gains = trace_field_links(records, links, *key).select(
        *key, (F.size("after") - F.size("before")).alias("gain")
    )
    zero_gains = records.select(*key, lit(0).alias("gain"))
    return (
        field_gains.unionByName(zero_gains)
        .groupBy(*key)
        .agg(F.sum("gain").cast("int").alias("gain"))
    )


def estimate_gain_quantiles(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the maximum gain and the approximate median, 90th and 99th percentile gain per collection."""
    collection_stats = (
        compute_link_gains(records, links)
        .groupBy("collection_code")
        .agg(
            count("*").alias("n_records"),
            F.max("gain").alias("max_gain"),
            percentile_approx("gain", [0.5, 0.9, 0.99]).alias("quantiles"),
        )
    )
    names = ("gain_p50", "gain_p90", "gain_p99")
    quantiles = {name: get("quantiles", i) for i, name in enumerate(names)}
    return collection_stats.withColumns(quantiles).drop("quantiles")


def sample_changed(
    records: DataFrame, links: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` raw records per collection from those that gain links, adding ``n_population``.

    Records are ranked by a hash of id and seed, so the sample does not depend on row order or partitioning.
    """
    population = materialize(compute_link_gains(records, links).filter("gain > 0"))
    selected = top_per_group(
        population, ["collection_code"], [xxhash64(lit(seed), "bib_id"), "bib_id"], size
    )
    counts = population.groupBy(col("collection_code").alias("code")).agg(
        count("*").alias("n_population")
    )
    sample = selected.join(counts, equal_null("collection_code", "code")).select(
        "bib_id", "n_population"
    )
    return records.join(materialize(sample), "bib_id")
