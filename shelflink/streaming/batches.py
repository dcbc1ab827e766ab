"""Streaming sinks and helpers for running streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from shelflink.session import session_setting
from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import empty_table, scratch_scope


def for_each_batch(
    stream: DataFrame, out_dir: str, process: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process`` on each micro-batch in its own scratch scope.

    The checkpoint is stored alongside the output, and a batch is committed only after ``process`` has returned.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_and_clean_up).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table written by a single stream. Other streams can read it as a source."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        if not SharedPath(self.spark, self.path).exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def follow(self, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.path)

    def writer(
        self, stream: DataFrame, checkpoint_dir: str, by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends each row exactly once. Readers see a batch's files only after it commits."""
        writer = stream.writeStream.format("parquet").partitionBy(*by)
        return writer.options(path=self.path, checkpointLocation=checkpoint_dir)

    def add_updates(self, updates: DataFrame, batch_id: int) -> None:
        """Append the new values of the keys that a batch changed. A replayed batch appends harmless duplicates."""
        updates.withColumn("batch_id", lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(self.path)

    def latest(self, *key: str) -> DataFrame:
        """Return the latest update for each key."""
        updates = self.read()
        values = struct(*updates.drop(*key, "batch_id").columns)
        return (
            updates.groupBy(*key)
            .agg(max_by(values, "batch_id").alias("values"))
            .select(*key, "values.*")
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    spark = writer._spark
    # Spark lists the files of each batch again, by default with one task per file.
    n_tasks = spark.sparkContext.defaultParallelism
    with session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_tasks
    ):
        writer.trigger(availableNow=True).start().awaitTermination()
