"""Link the uncontrolled keywords and author names of repository items to authorities when the match is unambiguous."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    count,
    explode,
    isnull,
    map_values,
    try_element_at,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import count_where, nested_literal, empty_if_null
from shelflink.functions.text import fast_fold
from shelflink.operators.fields import (
    attach_to_records,
    edit_marked_fields,
    select_fields,
)
from shelflink.operators.joins import lookup_join

# Maps each authority tag to the uncontrolled field that may refer to it: a keyword (653) or a name (720).
UNCONTROLLED_TAGS = {"150": "653", "151": "653", "100": "720", "110": "720"}

WORDING_KEY = ["tag", "wording"]


def build_candidate_wordings(authorities: DataFrame) -> DataFrame:
    """Return one row per active authority, uncontrolled ``tag`` and normalized heading or variant (``wording``)."""
    tag = try_element_at(
        nested_literal(UNCONTROLLED_TAGS, "map<string, string>"), col("tag")
    ).alias("tag")
    wordings = explode(array_prepend(empty_if_null("variants"), col("heading"))).alias(
        "wording"
    )
    active_authorities = authorities.filter(
        isnull("replaced_by") & col("tag").isin(*UNCONTROLLED_TAGS)
    )
    candidates = active_authorities.select(
        "lc_id", "heading", "dates", "uri", tag, wordings
    ).filter("wording <> ''")
    return candidates.withColumn("wording", fast_fold("wording")).distinct()


def match_uncontrolled_fields(
    records: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return uncontrolled fields matching ``build_candidate_wordings``, with ``n_candidates`` and ``uri`` if unique."""
    uri = when(count("*") == 1, F.min("uri")).alias("uri")
    candidate_counts = candidates.groupBy(*WORDING_KEY).agg(
        count("*").alias("n_candidates"), uri
    )
    fields = select_fields(records, *key, tags=sorted(set(UNCONTROLLED_TAGS.values())))
    headings = fields.select(
        *key, "field_pos", "tag", marc.heading_text("subfields").alias("heading_text")
    )
    return lookup_join(
        headings.withColumn("wording", fast_fold("heading_text")),
        candidate_counts,
        WORDING_KEY,
    )


def link_uncontrolled_fields(
    records: DataFrame, matches: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append a link to each field with exactly one candidate, and add ``n_linked`` and ``n_ambiguous`` counts."""

    def append_link(subfields: Column, uri: Column) -> Column:
        return concat(subfields, array(marc.subfield("0", uri)))

    output_columns = {
        "datafields": edit_marked_fields("uris", append_link),
        "n_linked": count_where(map_values("uris"), lambda uri: uri.isNotNull()),
        "n_ambiguous": count_where(map_values("uris"), lambda uri: uri.isNull()),
    }
    return (
        attach_to_records(records, key, matches, "uri", "uris")
        .withColumns(output_columns)
        .drop("uris")
    )
