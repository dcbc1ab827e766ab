"""Public site pages: one per title, and one per authority linked from a heading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
)

from shelflink.functions import marc
from shelflink.functions.links import lc_ids
from shelflink.functions.text import percent_encode


def page_url(site_url: str, page_type: str, id_col: str) -> Column:
    """Build the URL of a "title" or "authority" page."""
    return concat(
        lit(f"{site_url.rstrip('/')}/{page_type}/"),
        percent_encode(col(id_col).cast("string")),
    )


def last_modified_date() -> Column:
    """Parse the date at the start of the record's first 005 field, or return null if it is invalid."""
    digits = regexp_extract(marc.control_value("005"), "^(?!0000)[0-9]{8}", 0)
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def select_page_metadata(records: DataFrame) -> DataFrame:
    """Select the columns needed to build the page list, plus the ``suppressed`` flag for filtering."""
    authority_ids = array_distinct(
        lc_ids(marc.filter_fields_by_tag(*marc.HEADING_TAGS))
    ).alias("lc_ids")
    return records.select(
        "bib_id",
        "suppressed",
        last_modified_date().alias("last_modified"),
        authority_ids,
    )


def build_site_pages(page_metadata: DataFrame, site_url: str) -> DataFrame:
    """Return one row per ``page_url``, with the latest ``last_modified`` date among the page's titles."""
    title_pages = page_metadata.select(
        page_url(site_url, "title", "bib_id").alias("page_url"), "last_modified"
    )
    authority_refs = page_metadata.select(
        explode("lc_ids").alias("lc_id"), "last_modified"
    )
    authority_dates = authority_refs.groupBy("lc_id").agg(
        F.max("last_modified").alias("last_modified")
    )
    return title_pages.union(
        authority_dates.select(
            page_url(site_url, "authority", "lc_id"), "last_modified"
        )
    )
