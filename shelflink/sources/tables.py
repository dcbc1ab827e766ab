"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from shelflink.defaults import DEFAULT_ROWS
from shelflink.schemas import TABLE_SCHEMAS, lookup_columns
from shelflink.sources.oai import read_saved_pages
from shelflink.storage.paths import SharedPath

_log = logging.getLogger(__name__)

# The rule and source tables are maintained by hand, so exceeding this size indicates a mistake.
MAX_CONFIG_ROWS = 10_000


def collect_config_rows(table: DataFrame) -> list[Row]:
    """Collect a small config table to the driver, for use as literals in the query plan."""
    rows = table.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"the table of {table.columns} has more than {MAX_CONFIG_ROWS} rows"
        )
    return rows


class Tables:
    """The input tables in a data directory. Their schemas are defined in ``shelflink.schemas``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read the named table as a plain Parquet scan."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the named table as a stream, picking up Parquet files as they are added."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A plain path would have to be a directory; a glob also matches a single file.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def _or_default(self, name: str) -> DataFrame:
        """Read a config table, falling back to the built-in default if the data directory exists but lacks it."""
        if (
            SharedPath(self._spark, self._path(name)).exists()
            or not SharedPath(self._spark, self._data_dir).exists()
        ):
            return self.read(name)
        _log.warning("%s has no %s table; using the built-in one", self._data_dir, name)
        return self._spark.createDataFrame(DEFAULT_ROWS[name], TABLE_SCHEMAS[name])

    @cached_property
    def records(self) -> DataFrame:
        """The catalog: one MARC record per ``bib_id``."""
        return self.read("bib_records")

    @cached_property
    def holdings(self) -> DataFrame:
        """Physical and electronic holdings; rows that share a ``holding_id`` are copies."""
        return self.read("holdings")

    @cached_property
    def authorities(self) -> DataFrame:
        """One authorized name or subject per ``lc_id``."""
        return self.read("authority_headings")

    @cached_property
    def lookup(self) -> DataFrame:
        """The external identifiers of each entity, plus any additional property columns. There is no primary key."""
        path = self._path("id_lookup")
        columns = lookup_columns(self._spark.read.parquet(path).columns)
        return self._spark.read.schema(
            ", ".join(f"{name} string" for name in columns)
        ).parquet(path)

    @cached_property
    def link_sources(self) -> DataFrame:
        """The registry of external sources: one URL template per lookup column, ranked by ascending ``ord``."""
        return self._or_default("link_sources")

    @cached_property
    def rules(self) -> DataFrame:
        """The steps of the normalization rules."""
        return self._or_default("norm_rules")

    @cached_property
    def dump_lines(self) -> DataFrame:
        """The raw lines of the latest entity dump."""
        return self.read("entity_dump")

    @cached_property
    def export_files(self) -> DataFrame:
        """The MARCXML files of the monthly exports."""
        return self.read("export_files")

    @cached_property
    def export_archives(self) -> DataFrame:
        """The delivered tar.gz archives."""
        return self.read("export_archives")

    @cached_property
    def oai_pages(self) -> DataFrame:
        """Saved OAI-PMH harvest responses, from the table if it exists, otherwise from the ``oai_pages`` directory."""
        if SharedPath(self._spark, self._path("oai_pages")).exists():
            return self.read("oai_pages")
        return read_saved_pages(self._spark, f"{self._data_dir}/oai_pages")
