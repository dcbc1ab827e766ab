"""Build and deduplicate the lookup table of external identifiers, and generate links from it."""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    replace,
    struct,
    transform,
    when,
)

from shelflink.functions.arrays import (
    first_of_each,
    first_where,
    let,
    nested_literal,
    evaluate_once,
)
from shelflink.functions.entities import (
    ARTICLE_FIELDS,
    FieldTypes,
    article_title,
    claim_value_fields,
    first_claim_strings,
)
from shelflink.functions.links import host_key, is_web_address
from shelflink.operators.ranking import top_per_group
from shelflink.schemas import LC_ID, LOOKUP_COLUMNS, VIAF_ID, lookup_columns
from shelflink.sources.dump import current_items, parse_items
from shelflink.sources.tables import collect_config_rows


def row_values(columns: Sequence[str] = LOOKUP_COLUMNS) -> Column:
    """Return a row's lookup columns as one array, in column order."""
    return expr(f"array({', '.join(columns)})")


def _properties(columns: Sequence[str]) -> list[str]:
    return [name.upper() for name in columns if name.startswith("p")]


def _members(columns: Sequence[str]) -> FieldTypes:
    return ARTICLE_FIELDS | claim_value_fields(*_properties(columns))


@cache
def _identifiers(columns: tuple[str, ...]) -> Column:
    """Return an item's values for the lookup columns after ``wd``. ``lcnum`` is always null."""
    return concat(
        array(article_title(), lit(None)), first_claim_strings(_properties(columns))
    )


def _expand_identifier_columns(
    items: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    return items.selectExpr(
        *keep_cols,
        "wd",
        *(f"identifiers[{i}] AS {name}" for i, name in enumerate(columns[1:])),
    )


def _nullify_empty_values(lookup: DataFrame) -> DataFrame:
    exprs = (
        f"if({name} = '', null, {name}) AS {name}"
        for name in lookup_columns(lookup.columns)[1:]
    )
    return lookup.selectExpr("wd", *exprs)


def extract_lookup_rows(
    lines: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Extract the lookup columns from each dump line that holds an item, preceded by ``line_no`` if present.

    Each additional property in the ``registry`` gets a column after the standard ones. A property's value comes
    from its first claim, regardless of rank, and only if it is a string.
    """
    columns = lookup_columns(
        source.prop
        for source in (collect_config_rows(registry.select("prop")) if registry else ())
    )
    items = parse_items(lines, _members(columns)).withColumn(
        "identifiers", evaluate_once(_identifiers(columns))
    )
    return _expand_identifier_columns(
        items, columns, *{"line_no"}.intersection(lines.columns)
    )


def get_latest_lookup_rows(lines: DataFrame, like: DataFrame) -> DataFrame:
    """Return the latest revision of each item with the lookup columns of ``like``, replacing empty values with null."""
    columns = lookup_columns(like.columns)
    items = current_items(lines, _members(columns), identifiers=_identifiers(columns))
    return _nullify_empty_values(_expand_identifier_columns(items, columns))


def extend_registry(
    registry: DataFrame,
    templates: Mapping[str, str],
    strip_spaces: Collection[str] = (),
) -> DataFrame:
    """Append properties and their URL templates to the registry, at lower precedence than all existing entries.

    Properties listed in ``strip_spaces`` have the spaces removed from their identifiers in links.
    """
    rows = collect_config_rows(registry)
    for prop in {*templates, *strip_spaces}:
        if prop not in lookup_columns([prop]) or "$1" not in templates.get(prop, ""):
            raise ValueError(
                f"{prop!r} needs to be a property such as p213, and to have a template with $1"
            )
    next_ord = max((row.ord for row in rows), default=-1) + 1
    for precedence, (prop, template) in enumerate(templates.items(), next_ord):
        rows.append(
            (
                precedence,
                prop,
                prop.upper(),
                template,
                "" if prop in strip_spaces else None,
            )
        )
    return registry.sparkSession.createDataFrame(rows, registry.schema)


def dedupe_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """Deduplicate the lookup, keeping one whole row per value of the ``key`` column.

    The row with the lowest entity number is kept (Q9 before Q10). The other columns break ties deterministically.
    """
    order_by = [length("wd"), *map(asc_nulls_last, lookup_columns(lookup.columns))]
    return top_per_group(lookup, [key], order_by, 1).drop("rank_no")


def dedupe_by_authority(lookup: DataFrame) -> DataFrame:
    """Return one lookup row per authority number, added as ``lc_id``. Several entities may share a number."""
    return dedupe_lookup(lookup.filter(col(LC_ID) != ""), LC_ID).withColumn(
        "lc_id", col(LC_ID)
    )


def dedupe_by_entity(lookup: DataFrame) -> DataFrame:
    """Return one lookup row per entity, replacing empty values with null."""
    return _nullify_empty_values(dedupe_lookup(lookup, "wd"))


def dedupe_with_counts(lookup: DataFrame, key: str) -> DataFrame:
    """Apply ``dedupe_lookup`` to rows with a non-empty ``key``, adding ``n_rows`` and ``n_entities`` per key."""
    non_empty = lookup.filter(col(key) != "")
    counts = non_empty.groupBy(key).agg(
        count("*").alias("n_rows"), count_distinct("wd").alias("n_entities")
    )
    return dedupe_lookup(non_empty, key).join(counts, key)


def get_known_authorities(lookup: DataFrame) -> DataFrame:
    """Return the distinct authority numbers in the lookup as ``lc_id``."""
    return (
        lookup.select(col(LC_ID).alias("lc_id")).filter(col("lc_id") != "").distinct()
    )


def source_links(lookup: DataFrame, registry: DataFrame) -> Column:
    """Build a ``lookup`` row's links in order of precedence, as structs of ``ord``, ``prop``, ``value`` and ``url``.

    Each value is substituted for "$1" in its source's template, with spaces replaced by the source's ``space_as``
    (default "_"). Values are not trimmed or URL-encoded, and are skipped if they end up empty. Sources with no column
    in the lookup are also skipped until the lookup is rebuilt.
    """
    columns = lookup_columns(lookup.columns)
    sources = [
        {**source.asDict(), "slot": columns.index(source.prop)}
        for source in sorted(
            collect_config_rows(registry), key=lambda source: source.ord
        )
        if source.prop in columns
    ]
    source_schema = (
        "ord: bigint, prop: string, url_template: string, space_as: string, slot: int"
    )

    def format_identifier(source: Column, value: Column) -> Column:
        return replace(value, lit(" "), coalesce(source["space_as"], lit("_")))

    def build_link(source: Column, value: Column) -> Column:
        url = replace(
            source["url_template"], lit("$1"), format_identifier(source, value)
        )
        return struct(
            source["ord"].alias("ord"),
            source["prop"].alias("prop"),
            value.alias("value"),
            url.alias("url"),
        )

    def build_links(values: Column) -> Column:
        sources_literal = nested_literal(sources, f"array<struct<{source_schema}>>")
        non_empty = F.filter(
            sources_literal,
            lambda source: format_identifier(source, values[source["slot"]]) != "",
        )
        return transform(
            non_empty, lambda source: build_link(source, values[source["slot"]])
        )

    return let(row_values(columns), build_links)


def expand_links(lookup: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode each lookup row into one row per source it has a value for, with the link and its ``host_key``."""
    return lookup.select("wd", inline(source_links(lookup, registry))).withColumn(
        "host_key", host_key("url")
    )


def build_authority_links(lookup: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the links available to enhancement for each ``lc_id``.

    ``viaf_url`` replaces placeholders. ``offers`` holds the other candidate links (``ord``, ``prop``, ``url``,
    ``host``), and ``contenders`` holds the first per host, precomputed to avoid deduplicating them for every field.
    """
    links = dedupe_by_authority(lookup).select(
        "lc_id", source_links(lookup, registry).alias("links")
    )
    viaf = first_where("links", lambda link: link["prop"] == VIAF_ID)
    candidates = transform(
        F.filter("links", lambda link: link["prop"] != VIAF_ID),
        lambda link: link.dropFields("value").withField("host", host_key(link["url"])),
    )
    with_candidates = links.select(
        "lc_id", viaf["url"].alias("viaf_url"), candidates.alias("offers")
    )
    return with_candidates.withColumn(
        "contenders", let(col("offers.host"), partial(first_of_each, col("offers")))
    )


def find_unsafe_values(lookup: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct values that produce broken links, each with its first failed check as ``fault``."""
    value = col("value")
    fault = (
        when(is_web_address(value), "is_url")
        .when(value.startswith(" ") | value.endswith(" "), "padded")
        .when(value.rlike(r'[\x00-\x1f"\\<>#?%]'), "unsafe_character")
    )
    invalid = (
        expand_links(lookup, registry)
        .withColumn("fault", fault)
        .filter(isnotnull("fault"))
    )
    return invalid.groupBy("wd", "prop", value.alias("raw_value"), "fault").agg(
        min_by("url", "ord").alias("url")
    )


def diff_lookups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two lookups with one row per entity. An added or removed entity is reported as a change to ``wd``."""
    columns = lookup_columns(old.columns)
    row = row_values(columns)
    joined = old.select("wd", row.alias("old")).join(
        new.select("wd", row.alias("new")), "wd", "full"
    )
    on_both_sides = isnotnull("old") & isnotnull("new")
    compared_cols = when(
        on_both_sides, nested_literal(columns, "array<string>")
    ).otherwise(lit(["wd"]))
    values = (
        joined.filter(~equal_null("old", "new"))
        .select("*", posexplode(compared_cols).alias("slot", "prop"))
        .selectExpr("wd", "prop", "old[slot] AS old_value", "new[slot] AS new_value")
    )
    kind = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("changed")
    )
    return values.filter(~equal_null("old_value", "new_value")).select(
        "wd", "prop", kind.alias("change_kind"), "old_value", "new_value"
    )


def classify_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming row with its upsert ``outcome``: "inserted", "updated" or "unchanged"."""
    row = row_values(lookup_columns(stored.columns))
    joined = incoming.join(stored.select("wd", row.alias("stored")), "wd", "left")
    outcome = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == row, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("outcome", outcome).drop("stored")
