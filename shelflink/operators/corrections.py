"""Update linked headings to use the active authority and its authorized heading text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    map_values,
    rtrim,
    struct,
    substr,
    transform,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import count_where, let
from shelflink.functions.links import is_link
from shelflink.functions.text import null_if_empty
from shelflink.operators.authorities import resolve_replacement_chains
from shelflink.operators.fields import (
    attach_to_records,
    edit_marked_fields,
    select_heading_fields,
)
from shelflink.operators.joins import lookup_join


def _resolve_targets(authorities: DataFrame) -> DataFrame:
    """Map each ``lc_id`` and ``heading_type`` to its active ``target`` authority, or to a ``problem`` if unresolved."""
    with_type = authorities.withColumn("heading_type", marc.heading_type("tag"))
    with_final_id = with_type.join(
        resolve_replacement_chains(authorities), "lc_id", "left"
    ).selectExpr(
        "lc_id",
        "heading_type",
        "status",
        "if(replaced_by IS NULL, lc_id, final_id) AS final_id",
    )
    target = struct(
        "lc_id", "heading", null_if_empty("dates").alias("dates"), "uri"
    ).alias("target")
    targets = with_type.select(col("lc_id").alias("final_id"), "heading_type", target)
    problem = when(
        isnull("target"), expr("if(status = 'resolved', 'misfit', status)")
    ).alias("problem")
    joined = lookup_join(with_final_id, targets, ["final_id", "heading_type"], "left")
    return joined.select("lc_id", "heading_type", "target", problem)


def find_heading_corrections(records: DataFrame, authorities: DataFrame) -> DataFrame:
    """Find heading fields that need to be ``relinked`` or ``reworded``, or that have a ``problem``.

    Only fields linked to an authority of the same heading type are checked. ``problem`` is "dangling" or "loop" if
    the replacement chain cannot be resolved, and "misfit" if it resolves to a different heading type, such as a
    place instead of a person.
    """
    fields = select_heading_fields(records, "bib_id", marc.control_number()).filter(
        isnotnull("lc_id")
    )
    fields = fields.select(
        "bib_id",
        "control_number",
        "field_pos",
        "tag",
        "heading_type",
        "heading_text",
        "lc_id",
    )
    flagged = lookup_join(
        fields, _resolve_targets(authorities), ["lc_id", "heading_type"]
    ).withColumns(
        {
            "relinked": expr("(lc_id <> target.lc_id) IS TRUE"),
            "reworded": expr("(heading_text <> target.heading) IS TRUE"),
        }
    )
    return flagged.filter("relinked OR reworded OR problem IS NOT NULL").drop(
        "heading_type"
    )


def _replace_heading_text(subfields: Column, heading: Column) -> Column:
    """Replace the first $a value with ``heading``, preserving its trailing punctuation."""

    def replace_value(sf: Column) -> Column:
        suffix = substr(
            sf["value"], length(rtrim(sf["value"], lit(marc.HEADING_TRIM_CHARS))) + 1
        )
        return sf.withField("value", concat(heading, suffix))

    return let(
        array_position(subfields["code"], "a") - 1,
        lambda a_pos: transform(
            subfields,
            lambda sf, pos: when(pos == a_pos, replace_value(sf)).otherwise(sf),
        ),
    )


def _replace_heading_link(subfields: Column, target: Column) -> Column:
    """Replace all links with the target's URI. Set each $d to the target's dates, or drop it if there are none."""

    def is_date_subfield(sf: Column) -> Column:
        return sf["code"].eqNullSafe("d")

    filtered = F.filter(
        subfields,
        lambda sf: ~is_link(sf) & ~(is_date_subfield(sf) & target["dates"].isNull()),
    )
    dates = marc.subfield("d", target["dates"])
    with_dates = transform(
        filtered, lambda sf: when(is_date_subfield(sf), dates).otherwise(sf)
    )
    return concat(with_dates, array(marc.subfield("0", target["uri"])))


def apply_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the corrections from ``find_heading_corrections`` to the records.

    Adds the per-record field counts ``n_relinked``, ``n_reworded`` and ``n_unresolved``.
    """

    def apply_fix(subfields: Column, fix: Column) -> Column:
        updated = when(
            fix["reworded"], _replace_heading_text(subfields, fix["target"]["heading"])
        ).otherwise(subfields)
        return let(
            updated,
            lambda arr: when(
                fix["relinked"], _replace_heading_link(arr, fix["target"])
            ).otherwise(arr),
        )

    def count_flagged(flag: str) -> Column:
        return count_where(map_values("fixes"), lambda fix: fix[flag])

    fix = struct(
        "relinked", "reworded", isnotnull("problem").alias("unresolved"), "target"
    )
    counts = {
        f"n_{flag}": count_flagged(flag)
        for flag in ("relinked", "reworded", "unresolved")
    }
    with_fixes = attach_to_records(records, ["bib_id"], corrections, fix, "fixes")
    return with_fixes.withColumns(
        {"datafields": edit_marked_fields("fixes", apply_fix)} | counts
    ).drop("fixes")
