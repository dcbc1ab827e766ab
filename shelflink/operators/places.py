"""Enrich catalog headings with knowledge base data: knowledge cards and nearby places."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct

from shelflink.functions import entities, geo, marc
from shelflink.functions.arrays import first_where
from shelflink.operators.fields import count_authority_usage
from shelflink.operators.joins import lookup_join, salted_join
from shelflink.operators.lookup import dedupe_by_authority, source_links
from shelflink.sources.dump import current_items
from shelflink.storage.scratch import materialize


def build_knowledge_cards(
    records: DataFrame, lookup: DataFrame, registry: DataFrame, dump_lines: DataFrame
) -> DataFrame:
    """Return the English label and description, birth and death years and article URL per matched authority in use."""
    article_link = first_where(
        source_links(lookup, registry), lambda link: link["prop"] == "wp"
    )
    deduped_lookup = dedupe_by_authority(lookup).select(
        "lc_id", "wd", article_link["url"].alias("article_url")
    )
    entity_attrs = current_items(
        dump_lines,
        entities.ENGLISH_TERM_FIELDS
        | entities.claim_value_fields(
            entities.BIRTH_DATE_PROPERTY, entities.DEATH_DATE_PROPERTY
        ),
        label_en=entities.english_term("labels"),
        description_en=entities.english_term("descriptions"),
        birth_year=entities.birth_year(),
        death_year=entities.death_year(),
    )
    cards = lookup_join(
        count_authority_usage(records).join(deduped_lookup, "lc_id"),
        entity_attrs,
        "wd",
        "left",
    )
    return cards.select("lc_id", *entity_attrs.columns, "article_url", "n_records")


def geocode_places(
    records: DataFrame, lookup: DataFrame, dump_lines: DataFrame
) -> DataFrame:
    """Return ``lc_id``, ``n_records`` and ``point`` for place headings (651) whose entity has valid coordinates."""
    coordinates = {
        axis: entities.coordinate(axis) for axis in ("latitude", "longitude")
    }
    items = current_items(
        dump_lines, entities.claim_value_fields(entities.LOCATION), **coordinates
    )
    valid_points = items.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    usage = count_authority_usage(records, datafields=marc.filter_fields_by_tag("651"))
    places = usage.join(dedupe_by_authority(lookup).select("lc_id", "wd"), "lc_id")
    return lookup_join(places, valid_points, "wd").select(
        "lc_id", "n_records", struct(*coordinates).alias("point")
    )


def find_nearby_places(places: DataFrame, radius_km: float) -> DataFrame:
    """Return all ordered pairs of distinct places within the radius, with the second place's ``n_records``.

    Each place is only joined to places in its own and adjacent grid cells. Skewed cells are salted.
    """
    gridded = materialize(
        places.withColumn("cell", geo.grid_cell(col("point"), radius_km))
    )
    search_cells = gridded.select(
        "lc_id", "point", explode(geo.surrounding_cells(col("cell"))).alias("cell")
    )
    candidates = gridded.selectExpr(
        "cell", "lc_id AS nearby_id", "point AS nearby_point", "n_records"
    )
    distance = geo.distance_km(col("point"), col("nearby_point"))
    return (
        salted_join(search_cells, candidates, "cell", allow_broadcast=False)
        .select("lc_id", "nearby_id", distance.alias("distance_km"), "n_records")
        .filter((col("lc_id") != col("nearby_id")) & (col("distance_km") <= radius_km))
    )
