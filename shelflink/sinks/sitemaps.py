"""Writer for sitemaps and sitemap indexes, following the sitemaps.org protocol."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    octet_length,
    replace,
)

from shelflink.operators.ranking import with_running_totals
from shelflink.sinks.files import repartition_and_sort, write_files
from shelflink.storage.scratch import materialize_observed

_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"
# Escapes required by the protocol. The ampersand must come first to avoid double escaping.
_XML_ESCAPES = {"&": "&amp;", "'": "&apos;", '"': "&quot;", ">": "&gt;", "<": "&lt;"}


@dataclass(frozen=True)
class SitemapLimits:
    """Maximum entries and bytes per sitemap or index file. The defaults are within the protocol's limits."""

    entries: int = 50_000
    n_bytes: int = 50_000_000


def _format_entry(entry_tag: str) -> Column:
    url = col("page_url")
    for character, entity in _XML_ESCAPES.items():
        url = replace(url, lit(character), lit(entity))
    lastmod = concat(
        lit("<lastmod>"), col("last_modified").cast("string"), lit("</lastmod>")
    )
    return concat_ws(
        "",
        lit(f"<{entry_tag}><loc>"),
        url,
        lit("</loc>"),
        lastmod,
        lit(f"</{entry_tag}>\n"),
    )


def _write_url_files(
    pages: DataFrame,
    output_dir: str,
    prefix: str,
    root_tag: str,
    entry_tag: str,
    limits: SitemapLimits,
) -> DataFrame:
    """Write the pages to size-limited files in URL order, and return them with their ``file_name``.

    A new file starts when the running count crosses a multiple of the entry limit, or the running byte total crosses
    a multiple of the byte budget, which reserves room for the largest entry. No row depends on earlier file boundaries.
    """
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag} xmlns="{_NAMESPACE}">\n'.encode()
    footer = f"</{root_tag}>\n".encode()
    entry_size = octet_length(_format_entry(entry_tag))
    pages, metrics = materialize_observed(
        pages.select("page_url", "last_modified"), longest=F.max(entry_size)
    )
    byte_budget = limits.n_bytes - len(header) - len(footer) - metrics["longest"] + 1
    if byte_budget < 1 or limits.entries < 1:
        raise ValueError(
            f"an entry of {metrics['longest']} bytes does not fit a file within {limits}"
        )
    with_totals = with_running_totals(
        pages, [], ["page_url"], pages_before=lit(1), bytes_before=entry_size
    )
    file_number = expr(
        f"pages_before DIV {limits.entries:d} + bytes_before DIV {byte_budget:d}"
    )
    assigned_pages = with_totals.select(
        *pages.columns,
        format_string(f"{prefix}_%06d.xml", file_number).alias("file_name"),
    )
    fragments = repartition_and_sort(
        assigned_pages, "file_name", "page_url"
    ).withColumn("content", _format_entry(entry_tag))
    write_files(
        fragments.withColumnRenamed("file_name", "path"), output_dir, header, footer
    )
    return assigned_pages


def write_sitemaps(
    pages: DataFrame,
    output_dir: str,
    site_url: str,
    limits: SitemapLimits = SitemapLimits(),
) -> DataFrame:
    """Write each distinct ``page_url`` and optional ``last_modified`` to one sitemap; return them with ``file_name``.

    The index is written after all sitemaps and assumes they are served from the site root. The same limits apply to
    it, so more index files follow ``sitemap_index_000000.xml`` beyond 2.5 billion pages. Empty input writes no files.
    """
    assigned_pages = _write_url_files(
        pages, output_dir, "sitemap", "urlset", "url", limits
    )
    sitemap_url = concat(lit(f"{site_url.rstrip('/')}/"), "file_name").alias("page_url")
    sitemaps = assigned_pages.groupBy(sitemap_url).agg(
        F.max("last_modified").alias("last_modified")
    )
    _write_url_files(
        sitemaps, output_dir, "sitemap_index", "sitemapindex", "sitemap", limits
    )
    return assigned_pages
