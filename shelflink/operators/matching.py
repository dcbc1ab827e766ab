"""Match catalog fields and records to entities in the lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    replace,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from shelflink.functions import description, links, marc
from shelflink.functions.arrays import (
    map_non_null,
    evaluate_once,
    evaluate_once_non_null,
)
from shelflink.functions.numbers import normal_isbn, normal_issn
from shelflink.functions.text import null_if_empty
from shelflink.operators.fields import (
    ColumnOrName,
    select_authority_fields,
    count_authority_usage,
    select_heading_fields,
    select_linked_fields,
    select_subfields,
)
from shelflink.operators.graphs import cluster_by_shared_keys
from shelflink.operators.joins import lookup_join, salted_join
from shelflink.operators.lookup import (
    dedupe_by_authority,
    dedupe_with_counts,
    get_known_authorities,
)
from shelflink.operators.ranking import top_per_group
from shelflink.schemas import (
    FAST_ID,
    ISBN_10,
    ISBN_13,
    ISSN,
    LC_ID,
    UNION_NUMBER,
    VIAF_ID,
)
from shelflink.storage.scratch import materialize

# Width of the length prefix that makes entity ids sort numerically when compared as strings.
_LENGTH_DIGITS = 10


def match_authorities(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each field that has an authority number, with its matching lookup entity, if any."""
    fields = select_authority_fields(records, "bib_id").select(
        "bib_id", "field_pos", "tag", "lc_id"
    )
    entities = dedupe_by_authority(lookup).select(
        "lc_id", "wd", "wp", col(VIAF_ID).alias("viaf_id")
    )
    return lookup_join(fields, entities, "lc_id", "left").select(
        *fields.columns, isnotnull("wd").alias("is_matched"), "wd", "wp", "viaf_id"
    )


def find_unmatched_fields(
    records: DataFrame, lookup: DataFrame, *keep_cols: ColumnOrName
) -> DataFrame:
    """Return the fields whose authority number is missing from the lookup, with their first $a as ``first_a``."""
    fields = select_authority_fields(records, *keep_cols).withColumn(
        "first_a", marc.first_subfield_value("subfields", "a")
    )
    return lookup_join(fields, get_known_authorities(lookup), "lc_id", "left_anti")


def get_top_unmatched(
    records: DataFrame, lookup: DataFrame, authorities: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unmatched authority numbers per collection, ranked by record count."""
    usage = count_authority_usage(records, "collection_code")
    unmatched = lookup_join(usage, get_known_authorities(lookup), "lc_id", "left_anti")
    top = top_per_group(unmatched, ["collection_code"], [desc("n_records"), "lc_id"], k)
    return top.join(authorities.select("lc_id", "heading"), "lc_id", "left").select(
        "collection_code", "rank_no", "lc_id", "heading", "n_records", "n_fields"
    )


def authority_coverage(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count all, linked and matched heading fields by collection and tag, with subtotals and a grand total."""
    usage = (
        select_heading_fields(records, "collection_code")
        .groupBy("collection_code", "tag", "lc_id")
        .count()
    )
    known = get_known_authorities(lookup).withColumn("is_matched", lit(True))
    # A cube over empty input has no grand total; this row guarantees one without affecting the counts.
    zero_row = records.sparkSession.sql("SELECT 0L AS count")
    grain = get(lit(["both", "collection", "tag", "total"]), grouping_id().cast("int"))

    def count_fields_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    cube = (
        lookup_join(usage, known, "lc_id", "left")
        .unionByName(zero_row, allowMissingColumns=True)
        .cube("collection_code", "tag")
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("n_fields"),
            count_fields_where(isnotnull("lc_id")).alias("n_with_id"),
            count_fields_where(col("is_matched")).alias("n_matched"),
            count_distinct("lc_id").alias("n_ids"),
        )
    )
    return cube.filter("n_fields > 0 OR grain = 'total'").select(
        "grain",
        "collection_code",
        "tag",
        "n_fields",
        "n_with_id",
        "n_matched",
        "n_ids",
        try_divide("n_matched", "n_with_id").alias("match_rate"),
    )


def _match_keys(scheme: str, numbers: Column) -> Column:
    """Build join keys from the distinct non-null, non-empty numbers, as structs of ``scheme`` and ``number``."""
    non_empty = array_distinct(F.filter(numbers, lambda number: number != ""))
    return transform(
        non_empty,
        lambda number: struct(lit(scheme).alias("scheme"), number.alias("number")),
    )


def audit_resolver_links(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the catalog's resolver links per scheme, and how many of them reference a number in the lookup."""
    marker = f"{links.RESOLVER_MARKER}/"
    path_parts = split(links.text_after(col("value"), marker), "/", 2)
    resolver_links = (
        select_subfields(records, "bib_id", codes=["0"])
        .filter(col("value").contains(marker))
        .select(
            "bib_id",
            path_parts[0].alias("scheme"),
            coalesce(get(path_parts, 1), lit("")).alias("number"),
        )
    )
    lookup_keys = concat(
        _match_keys("lc", array(LC_ID)),
        _match_keys("oclc", array(UNION_NUMBER)),
        _match_keys("isbn", array(replace(ISBN_13, lit("-")))),
    )
    known = (
        lookup.select(inline(lookup_keys)).distinct().withColumn("resolves", lit(True))
    )
    return (
        lookup_join(resolver_links, known, ["scheme", "number"], "left")
        .groupBy("scheme")
        .agg(
            count("*").alias("n_links"),
            count_distinct("number").alias("n_numbers"),
            count("resolves").alias("n_resolved"),
            count_distinct(when(isnull("resolves"), col("bib_id"))).alias(
                "n_records_dead"
            ),
        )
    )


def match_by_viaf(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Look up the entity and authority number for each field that has a direct VIAF link but no authority number."""
    fields = (
        select_linked_fields(records, "bib_id")
        .withColumn("viaf_id", evaluate_once_non_null(links.viaf_id("subfields")))
        .withColumn("lc_id", evaluate_once(links.lc_id("subfields")))
        .filter(isnull("lc_id"))
        .select("bib_id", "field_pos", "viaf_id")
    )
    entities = dedupe_with_counts(lookup, VIAF_ID).select(
        col(VIAF_ID).alias("viaf_id"),
        "wd",
        null_if_empty(LC_ID).alias("lc_id"),
        "n_entities",
    )
    matches = lookup_join(fields, entities, "viaf_id", "left").fillna({"n_entities": 0})
    return matches.select(*fields.columns, "wd", "lc_id", "n_entities")


def _edition_numbers() -> Column:
    """Build join keys from a record's union catalog numbers and valid ISBNs."""
    return concat(
        _match_keys("union", description.union_numbers()),
        _match_keys("isbn", description.isbns()),
    )


def match_works(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the distinct (record, entity, scheme) matches on union catalog number, ISBN or ISSN."""
    issn_keys = _match_keys("issn", description.issns())
    record_keys = records.select(
        "bib_id", inline(concat(_edition_numbers(), issn_keys))
    )
    entity_numbers = concat(
        _match_keys("union", array(UNION_NUMBER)),
        _match_keys(
            "isbn", map_non_null(array_compact(array(ISBN_13, ISBN_10)), normal_isbn)
        ),
        _match_keys("issn", map_non_null(array_compact(array(ISSN)), normal_issn)),
    )
    lookup_keys = materialize(lookup.select("wd", inline(entity_numbers)).distinct())
    matches = salted_join(record_keys, lookup_keys, ["scheme", "number"])
    return matches.select("bib_id", "wd", col("scheme").alias("matched_by")).distinct()


def cluster_duplicate_records(records: DataFrame) -> DataFrame:
    """Cluster records that share union catalog numbers or ISBNs, using the smallest ``bib_id`` as the cluster id."""
    node = col("bib_id").alias("node")
    keys = transform(
        _edition_numbers(), lambda key: concat_ws(" ", key["scheme"], key["number"])
    )
    clusters = cluster_by_shared_keys(
        records.select(node), records.select(node, explode(keys).alias("key"))
    )
    return clusters.selectExpr(
        "node AS bib_id", "cluster AS cluster_id", "cluster_size"
    )


def cluster_duplicate_entities(lookup: DataFrame) -> DataFrame:
    """Cluster entities that share an LC, VIAF or FAST id, using the lowest-numbered entity as the cluster id."""
    node = concat(lpad(length("wd").cast("string"), _LENGTH_DIGITS, "0"), "wd").alias(
        "node"
    )
    keys = array(
        *(
            concat(lit(f"{name} "), null_if_empty(name))
            for name in (LC_ID, VIAF_ID, FAST_ID)
        )
    )
    memberships = lookup.select(node, explode(keys).alias("key")).filter(
        isnotnull("key")
    )

    def strip_length_prefix(name: str) -> Column:
        return substr(name, lit(_LENGTH_DIGITS + 1))

    return cluster_by_shared_keys(lookup.select(node).distinct(), memberships).select(
        strip_length_prefix("node").alias("wd"),
        strip_length_prefix("cluster").alias("cluster_id"),
        "cluster_size",
    )
