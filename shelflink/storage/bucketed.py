"""Tables bucketed by join key, so that they are shuffled once on write rather than in every batch or run.

Spark tracks bucketing only for catalog tables, and the session catalog is sufficient. A DataFrame retains the bucket
spec, so each table is dropped from the catalog immediately, which leaves its files intact. A sidecar file holds the
metadata that another application needs to register the table again, so no metastore is required.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import scratch_path

_BUCKET_SPEC_FILE = "_BUCKETS.json"


def _create_unregistered_table(
    spark: SparkSession, create_table: Callable[[str], object]
) -> DataFrame:
    name = f"shelflink_{uuid.uuid4().hex}"
    create_table(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def save_buckets(
    df: DataFrame, key: str, n_buckets: int, path: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write a bucketed table without a shuffle. Each task writes a file for every bucket it has rows for."""
    spark = df.sparkSession
    writer = (
        df.write.partitionBy(list(by))
        .bucketBy(n_buckets, key)
        .sortBy(key)
        .option("compression", "zstd")
    )
    location = SharedPath(spark, path).qualified()
    return _create_unregistered_table(
        spark, lambda name: writer.saveAsTable(name, format="parquet", path=location)
    )


def open_buckets(
    spark: SparkSession, schema_ddl: str, key: str, n_buckets: int, path: str
) -> DataFrame:
    """Read the output of ``save_buckets`` as a bucketed table. ``path`` is a folder or a glob matching folders."""
    location = (
        SharedPath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    ddl = f"({schema_ddl}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets:d} BUCKETS"
    return _create_unregistered_table(
        spark,
        lambda name: spark.sql(f"CREATE TABLE {name} {ddl} LOCATION '{location}'"),
    )


def write_bucketed(df: DataFrame, key: str, path: str) -> DataFrame:
    """Like ``write_table``, with one sorted file per hash bucket of ``key`` and one bucket per shuffle partition."""
    spark = df.sparkSession
    folder = SharedPath(df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists; a bucketed table needs a new folder")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = save_buckets(df.repartition(n_buckets, key), key, n_buckets, path)
    bucket_spec = {"columns": table.schema.toDDL(), "key": key, "n_buckets": n_buckets}
    SharedPath(spark, f"{path}/{_BUCKET_SPEC_FILE}").write_bytes(
        json.dumps(bucket_spec).encode()
    )
    return table


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` with its original bucket spec, from any application."""
    bucket_spec = json.loads(
        SharedPath(spark, f"{path}/{_BUCKET_SPEC_FILE}").read_bytes()
    )
    return open_buckets(
        spark,
        bucket_spec["columns"],
        bucket_spec["key"],
        bucket_spec["n_buckets"],
        path,
    )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but write a table bucketed by ``key``."""
    return write_bucketed(df, key, scratch_path(df.sparkSession))


def filter_by_keys(
    bucketed_df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows of a bucketed table whose ``key`` is in ``keys_df``, or is not if ``how`` is "left_anti".

    Only the distinct keys are shuffled, so a hot key causes no skew. Each bucket is streamed against a hash table of
    the keys that fall in it, without shuffling or sorting the bucketed table.
    """
    # Recomputing the key hides the output partitioning of ``distinct`` from the planner. Otherwise, Spark would
    # shuffle a table with fewer buckets to match it.
    distinct_keys = keys_df.select(key).distinct().select(greatest(key, key).alias(key))
    return bucketed_df.join(distinct_keys.hint("shuffle_hash"), key, how)
