"""Skew-resistant equi-joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelflink.storage.scratch import materialize


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _forget_partitioning(df: DataFrame, key: list[str]) -> DataFrame:
    """Wrap the key columns in a no-op expression so Spark no longer treats the data as partitioned by them."""
    return df.withColumns({name: greatest(name, name) for name in key})


def repartition_for_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before an explode or an expensive transformation.

    Adaptive query execution (AQE) only considers size in bytes, and would coalesce it into one or two tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def record_join(
    records: DataFrame,
    per_record: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join ``records`` on the record key to a table with at most one row per record.

    That table grows with the records, so it is never broadcast. The key is unique, so expensive downstream
    processing of whole records is distributed evenly across tasks, regardless of the input partitioning.
    """
    return records.join(per_record.hint("merge"), _as_list(key), how)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``dimension`` with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise AQE splits each skewed partition of
    facts across many tasks, but only if both sides come directly from a shuffle and the next step does
    not reuse that shuffle. Joining an aggregate on its grouping key, or grouping by the join key
    afterwards, would silently leave a hot key in one task; this join prevents that in both cases.
    """
    join_keys = _as_list(on)
    joined = _forget_partitioning(facts, join_keys).join(
        _forget_partitioning(dimension, join_keys), join_keys, how
    )
    return _forget_partitioning(joined, join_keys)


def shuffled_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` without broadcasting, for iterative algorithms on tables that grow with the data.

    Spark decides based on their compressed size, and would broadcast them through the driver on every iteration.
    """
    return lookup_join(facts, dimension.hint("merge"), on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    fan_out: int = 256,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys. The rows of ``right`` must be distinct.

    Each hot key of ``right`` is salted into buckets of about ``fan_out`` rows, and the matching rows of ``left`` are
    replicated to every bucket. No match is lost, and no task outputs much more than ``fan_out`` times its input.
    ``right`` is read twice, so it should be cheap to compute. Set ``allow_broadcast=False`` if either side has been
    heavily exploded, because Spark would estimate its size from before the explode.
    """
    join_keys = _as_list(on)
    bucket_counts = right.groupBy(*join_keys).agg(
        ceil(count("*") / fan_out).alias("_buckets")
    )
    hot_keys = materialize(bucket_counts.filter("_buckets > 1"))
    if not hot_keys.isEmpty():
        n_buckets = coalesce("_buckets", lit(1))
        salt = pmod(xxhash64(*right.columns), n_buckets)
        all_salts = explode(sequence(lit(0), n_buckets - 1))
        right = lookup_join(right, hot_keys, join_keys, "left").select(
            *right.columns, salt.alias("_salt")
        )
        left = lookup_join(left, hot_keys, join_keys, "left").select(
            *left.columns, all_salts.alias("_salt")
        )
        join_keys = [*join_keys, "_salt"]
        allow_broadcast = False
    return lookup_join(
        left, right if allow_broadcast else right.hint("merge"), join_keys
    ).drop("_salt")
