"""Precomputed authority links, bucketed for the enhancement join.

The lookup only changes with each dump, while archives arrive throughout the month. Deduplicating it and building its
links shuffles the whole lookup table. Runs that use the stored links skip that shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflink.operators.lookup import build_authority_links
from shelflink.sources.tables import Tables
from shelflink.storage.bucketed import (
    materialize_bucketed,
    read_bucketed,
    write_bucketed,
)
from shelflink.storage.versions import current_version, new_version


def write_links(
    lookup: DataFrame, registry: DataFrame, links_dir: str | None
) -> DataFrame:
    """Write the authority links as a new version of ``links_dir``. Readers of earlier versions are unaffected."""
    with new_version(lookup.sparkSession, links_dir) as version_dir:
        return write_bucketed(
            build_authority_links(lookup, registry), "lc_id", f"{version_dir}/links"
        )


def load_bucketed_links(
    spark: SparkSession, data_dir: str, links_dir: str | None
) -> DataFrame:
    """Read the current links from ``links_dir``. If it is None, materialize them from ``data_dir`` for this run."""
    if links_dir is None:
        tables = Tables(spark, data_dir)
        return materialize_bucketed(
            build_authority_links(tables.lookup, tables.link_sources), "lc_id"
        )
    if not (version_dir := current_version(spark, links_dir)):
        raise FileNotFoundError(
            f"{links_dir} holds no finished links; write them with store_links"
        )
    return read_bucketed(spark, f"{version_dir}/links")
