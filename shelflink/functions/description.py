"""Extract bibliographic metadata from MARC records for display or matching."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    lit,
    regexp_extract,
    rtrim,
    substring,
)

from shelflink.functions import marc
from shelflink.functions.arrays import map_non_null
from shelflink.functions.numbers import normal_isbn, normal_issn, union_number
from shelflink.functions.text import null_if_empty, words

# Legacy and current imprint fields: place ($a), publisher ($b) and date ($c).
IMPRINT_TAGS = ("260", "264")


def first_subfield_text(tags: Sequence[str], code: str) -> Column:
    """Return the first matching subfield with trailing separator punctuation stripped, or null if empty."""
    return null_if_empty(
        rtrim(get(marc.record_subfield_values(tags, code), 0), lit(" ,.:;/="))
    )


def summary() -> Column:
    return null_if_empty(get(marc.record_subfield_values(["520"], "a"), 0))


def descriptive_words() -> Column:
    """Return the distinct words in the full title and all summaries."""
    return array_distinct(
        words(concat_ws(" ", marc.record_subfield_values(["245", "520"], "a", "b")))
    )


def record_type() -> Column:
    """Return the record type code (text, map, film, etc.) from the leader."""
    return substring("leader", 7, 1)


def is_serial() -> Column:
    return substring("leader", 8, 1) == "s"


def publication_year() -> Column:
    return null_if_empty(
        regexp_extract(marc.control_value("008"), "^.{7}([0-9]{4})", 1)
    )


def language() -> Column:
    """Return the three-letter MARC language code."""
    return null_if_empty(
        regexp_extract(marc.control_value("008"), "^.{35}([a-z]{3})", 1)
    )


@cache
def isbns() -> Column:
    """Return the distinct valid ISBNs, normalized to ISBN-13."""
    return array_distinct(
        map_non_null(marc.record_subfield_values(["020"], "a"), normal_isbn)
    )


@cache
def issns() -> Column:
    return array_distinct(
        map_non_null(marc.record_subfield_values(["022"], "a"), normal_issn)
    )


@cache
def union_numbers() -> Column:
    return array_distinct(
        map_non_null(marc.record_subfield_values(["035"], "a"), union_number)
    )
