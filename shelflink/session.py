"""Spark session configuration for the CLI. The library also works with any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation doubles the time to build these plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Joins on frequently used authorities rely on these two settings to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Records compress well and are expensive to process, so even small files and shuffles benefit from parallelism.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Decoders receive whole documents. With the default of 64 MB, eight tasks need over 1 GB for their batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "shelflink") -> SparkSession.Builder:
    """Return a builder configured with ``SPARK_CONF``. The master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session setting. If overlapping contexts set the same value, the first restores it."""
    previous_value = spark.conf.get(name)
    if previous_value == str(value):
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batch size when passing whole documents to Python, as each task holds several copies of its batch."""
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")
