"""Column expressions for reading and building MARC record fields.

Functions without a column argument read the ``leader``, ``controlfields`` and ``datafields`` columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    right,
    rtrim,
    struct,
    transform,
)

from shelflink.functions.arrays import (
    ColumnTransform,
    first_where,
    flat_map,
    empty_if_null,
)
from shelflink.functions.text import null_if_empty

# Heading fields for persons, corporate bodies, meetings, subjects, places and series.
HEADING_TAGS = ("100", "110", "111", "600", "610", "650", "651", "700", "710", "830")
# Trailing characters that catalogers append to headings.
HEADING_TRIM_CHARS = " ,."


def subfield(code: str | Column, value: Column) -> Column:
    return struct(lit(code).alias("code"), value.alias("value"))


def datafield(
    tag: str | Column, subfields: Column, indicator: str | None = " "
) -> Column:
    """Build a datafield struct with both indicators set to ``indicator``."""
    ind = lit(indicator).cast("string")
    return struct(
        lit(tag).alias("tag"),
        ind.alias("ind1"),
        ind.alias("ind2"),
        subfields.alias("subfields"),
    )


def edit_subfields(func: ColumnTransform) -> Column:
    """Return the datafields with ``func`` applied to each subfield array."""
    return transform(
        "datafields",
        lambda field: field.withField("subfields", func(field["subfields"])),
    )


def append_datafields(fields: Column | str) -> Column:
    return concat(empty_if_null("datafields"), empty_if_null(fields))


@cache
def control_value(tag: str) -> Column:
    """Return the value of the first control field with the given tag, or null if it is missing or empty."""
    return null_if_empty(
        first_where("controlfields", lambda field: field["tag"] == tag)["value"]
    )


def control_number() -> Column:
    return control_value("001").alias("control_number")


def filter_fields_by_tag(*tags: str) -> Column:
    return F.filter(empty_if_null("datafields"), lambda field: field["tag"].isin(*tags))


def values_of(subfields: Column | str, *codes: str) -> Column:
    """Return the values of the subfields matching any of ``codes``, preserving their order."""
    return F.filter(empty_if_null(subfields), lambda item: item["code"].isin(*codes))[
        "value"
    ]


def first_subfield_value(subfields: Column | str, code: str) -> Column:
    return get(values_of(subfields, code), 0)


def record_subfield_values(tags: Sequence[str], *codes: str) -> Column:
    """Return the subfield values for ``codes`` from all datafields matching any of ``tags``."""
    return flat_map(
        filter_fields_by_tag(*tags), lambda field: values_of(field["subfields"], *codes)
    )


def title() -> Column:
    """Return the raw value of the first 245$a."""
    return get(record_subfield_values(["245"], "a"), 0)


def heading_text(subfields: Column | str) -> Column:
    """Return the first $a with trailing spaces, commas and periods stripped."""
    return rtrim(first_subfield_value(subfields, "a"), lit(HEADING_TRIM_CHARS))


def heading_type(tag: Column | str) -> Column:
    """Return the last two characters of a tag, which a heading field shares with its authority record's heading."""
    return right(tag, lit(2))


def is_subject_tag(tag: Column) -> Column:
    """Check whether the tag denotes a subject field (6XX), as opposed to a creator field."""
    return coalesce(tag.startswith("6"), lit(False))


def _concat_non_null(*parts: Column) -> Column:
    """Concatenate the parts, skipping nulls."""
    return array_join(array(*parts), "")


def format_subfields(subfields: Column | str) -> Column:
    """Format subfields in MARC display notation, such as ``$aOne :$btwo``."""
    formatted = transform(
        empty_if_null(subfields),
        lambda item: _concat_non_null(lit("$"), item["code"], item["value"]),
    )
    return array_join(formatted, "")


def format_datafields() -> Column:
    """Format each datafield in MARC display notation, such as ``245 10$aOne :$btwo``."""

    def format_field(field: Column) -> Column:
        return _concat_non_null(
            field["tag"],
            lit(" "),
            field["ind1"],
            field["ind2"],
            format_subfields(field["subfields"]),
        )

    return transform(empty_if_null("datafields"), format_field)


@cache
def record_text() -> Column:
    """Format the full record in MARC display notation: the leader, then one line per field."""
    control_lines = transform(
        "controlfields",
        lambda field: _concat_non_null(field["tag"], lit(" "), field["value"]),
    )
    leader = coalesce("leader", lit(""))
    return concat_ws("\n", leader, control_lines, format_datafields()).alias(
        "marc_text"
    )
