"""Operators on the record-authority graph that backs the public site's concept pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelflink.functions import marc
from shelflink.functions.arrays import evaluate_once, empty_if_null
from shelflink.functions.links import lc_ids
from shelflink.operators.joins import lookup_join, salted_join
from shelflink.operators.ranking import number_rows, top_per_group
from shelflink.storage.scratch import materialize

# Only authority sets up to this size are exploded into all of their pairs.
MAX_NARROW_SET_SIZE = 32
# Minimum number of shared records for two authorities to count as related.
MIN_SHARED_RECORDS = 2


def build_concept_pages(records: DataFrame) -> DataFrame:
    """Build each authority's full title list, ordered by relation ("about" before "by") and then by title."""
    fields = empty_if_null("datafields")
    ids = records.select(
        "bib_id",
        marc.title().alias("title"),
        lc_ids(F.filter(fields, lambda field: marc.is_subject_tag(field["tag"]))).alias(
            "subjects"
        ),
        lc_ids(
            F.filter(fields, lambda field: ~marc.is_subject_tag(field["tag"]))
        ).alias("others"),
    )
    relation = when(array_contains("subjects", col("lc_id")), "about").otherwise("by")
    entries = ids.withColumn(
        "lc_id", explode(array_union("subjects", "others"))
    ).select("lc_id", "bib_id", relation.alias("relation"), "title")
    numbered = number_rows(
        materialize(entries), ["lc_id"], ["relation", asc_nulls_last("title"), "bib_id"]
    )
    return numbered.selectExpr(
        *entries.columns, "position + 1 AS list_no", "group_size AS n_records"
    )


def build_authority_sets(
    records: DataFrame, datafields: Column | str = "datafields"
) -> DataFrame:
    """Group records by their set of authorities, returning ``set_id``, sorted ``ids`` and ``n_records``.

    Records with the same set are equivalent in the graph, so they are aggregated into a single row.
    """
    ids = sort_array(array_distinct(lc_ids(datafields)))
    sets = records.select(evaluate_once(ids).alias("ids")).filter(size("ids") > 0)
    set_counts = sets.groupBy("ids").agg(count("*").alias("n_records"))
    return materialize(set_counts.withColumn("set_id", monotonically_increasing_id()))


def explode_authority_sets(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``lc_id``, with the set's ``n_records`` and size (``width``)."""
    return sets.select(
        "set_id", "n_records", size("ids").alias("width"), explode("ids").alias("lc_id")
    )


def _count_cooccurrences(sets: DataFrame, k: int) -> DataFrame:
    """Compute exact ``n_shared`` counts for a superset of each authority's top ``k`` co-occurring authorities.

    Authorities that belong to the same wide sets form a group, identified by its smallest ID (the ``team`` column).
    Co-occurrences in wide sets are counted between groups, so the cost depends on how much the sets differ rather
    than on their size. Members of a group have equal counts, so only the first few by ID can reach the top ``k``
    without additional co-occurrences from a narrow set.
    """
    is_wide = size("ids") > MAX_NARROW_SET_SIZE
    narrow_members = sets.filter(~is_wide).select(
        "ids", "n_records", explode("ids").alias("lc_id")
    )
    narrow_pairs = narrow_members.select(
        "lc_id", explode("ids").alias("related_id"), "n_records"
    )

    wide_members = explode_authority_sets(sets.filter(is_wide))
    signature = struct(
        *(bit_xor(xxhash64(lit(seed), "set_id")) for seed in (1, 2))
    ).alias("signature")
    signatures = wide_members.groupBy("lc_id").agg(signature)
    group_ids = signatures.groupBy("signature").agg(F.min("lc_id").alias("team"))
    groups = materialize(
        lookup_join(signatures, group_ids, "signature").select("lc_id", "team")
    )
    set_groups = materialize(
        lookup_join(wide_members, groups.filter("lc_id = team"), "lc_id").drop(
            "lc_id", "width"
        )
    )
    group_pairs = salted_join(
        set_groups, set_groups.selectExpr("set_id", "team AS other_team"), "set_id"
    )
    wide_counts = materialize(
        group_pairs.groupBy("team", "other_team").agg(
            F.sum("n_records").alias("n_wide")
        )
    )

    lowest_ids = top_per_group(groups, ["team"], ["lc_id"], k + 1).selectExpr(
        "team AS other_team", "lc_id AS related_id"
    )
    top_related = top_per_group(
        lookup_join(wide_counts, lowest_ids, "other_team"),
        ["team"],
        [desc("n_wide"), "related_id"],
        k + 1,
    )
    wide_pairs = lookup_join(groups, top_related, "team").selectExpr(
        "lc_id", "related_id", "0 AS n_records"
    )

    candidates = narrow_pairs.unionByName(wide_pairs).filter("lc_id <> related_id")
    candidates = candidates.groupBy("lc_id", "related_id").agg(
        F.sum("n_records").alias("n_narrow")
    )
    for id_col, group_col in (("lc_id", "team"), ("related_id", "other_team")):
        candidates = lookup_join(
            candidates, groups.toDF(id_col, group_col), id_col, "left"
        )
        candidates = candidates.withColumn(group_col, coalesce(group_col, id_col))
    return lookup_join(
        candidates, wide_counts, ["team", "other_team"], "left"
    ).selectExpr("lc_id", "related_id", "n_narrow + coalesce(n_wide, 0) AS n_shared")


def find_related_concepts(records: DataFrame, k: int) -> DataFrame:
    """Return each authority's top ``k`` related authorities by shared record count, with their Jaccard index."""
    sets = build_authority_sets(records)
    related = _count_cooccurrences(sets, k).filter(
        col("n_shared") >= MIN_SHARED_RECORDS
    )
    top_related = top_per_group(related, ["lc_id"], [desc("n_shared"), "related_id"], k)
    usage = (
        explode_authority_sets(sets)
        .groupBy("lc_id")
        .agg(F.sum("n_records").alias("n_own"))
    )
    with_counts = lookup_join(
        top_related.join(usage, "lc_id"),
        usage.toDF("related_id", "n_other"),
        "related_id",
    )
    return with_counts.selectExpr(
        "lc_id",
        "rank_no",
        "related_id",
        "n_shared",
        "n_shared / (n_own + n_other - n_shared) AS similarity",
    )


def compute_concept_pagerank(
    records: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each authority's PageRank ``score`` in the undirected record-authority graph.

    The graph is bipartite, so an authority's score depends on the authority scores from two iterations earlier.
    Each loop pass runs two iterations, so ``iterations`` must be even.
    """
    if iterations % 2:
        raise ValueError("the number of iterations must be even")
    sets = build_authority_sets(records)
    members = explode_authority_sets(sets)
    degrees = materialize(
        members.groupBy("lc_id").agg(F.sum("n_records").alias("n_records"))
    )
    n_nodes = degrees.count() + (sets.agg(F.sum("n_records")).first()[0] or 0)
    initial_score = 1 / max(n_nodes, 1)

    def compute_score(contribution: Column) -> Column:
        return ((1 - damping) * initial_score + damping * F.sum(contribution)).alias(
            "score"
        )

    scores = degrees.withColumn("score", lit(initial_score))
    for _ in range(iterations // 2):
        contributions = scores.selectExpr("lc_id", "score / n_records AS share")
        record_scores = (
            lookup_join(members, contributions, "lc_id")
            .groupBy("set_id", "n_records", "width")
            .agg(compute_score(col("share")), collect_list("lc_id").alias("ids"))
        )
        scores = (
            record_scores.withColumn("lc_id", explode("ids"))
            .groupBy("lc_id")
            .agg(
                F.sum("n_records").alias("n_records"),
                compute_score(expr("n_records * score / width")),
            )
        )
    return scores
