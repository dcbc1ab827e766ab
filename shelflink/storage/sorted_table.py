"""A globally sorted Parquet table, so that looking up a few keys opens only a few files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit

from shelflink.storage.scratch import write_table


@dataclass(frozen=True)
class SortedTable:
    """A table stored in ``<root>/rows``, with an index of each file's min and max ``key`` in ``<root>/ranges``."""

    spark: SparkSession
    root: str
    key: str

    def write(self, rows: DataFrame, then_by: str) -> DataFrame:
        """Write the table to a new folder. A skewed key is split across tasks and files by ``then_by``."""
        sorted_df = rows.repartitionByRange(self.key, then_by).sortWithinPartitions(
            self.key, then_by
        )
        table = write_table(sorted_df, f"{self.root}/rows")
        by_file = table.groupBy(col("_metadata.file_name").alias("file_name"))
        by_file.agg(
            F.min(self.key).alias("first"), F.max(self.key).alias("last")
        ).write.parquet(f"{self.root}/ranges")
        return table

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows")

    def rows_of(self, keys: Sequence[str]) -> DataFrame:
        """Return the rows for ``keys``. Only candidate files are read, and Parquet statistics prune their pages."""
        key_array = lit(list(keys)).cast("array<string>")
        ranges = self.spark.read.parquet(f"{self.root}/ranges")
        candidate_files = ranges.filter(
            exists(key_array, lambda key: key.between(col("first"), col("last")))
        )
        paths = [
            f"{self.root}/rows/{row.file_name}" for row in candidate_files.collect()
        ]
        return (
            self.spark.read.parquet(*paths).filter(col(self.key).isin(*keys))
            if paths
            else self.read().limit(0)
        )
