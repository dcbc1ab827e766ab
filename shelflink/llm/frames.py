"""Helpers for running NumPy code on Spark DataFrames in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.llm.arrays import lengths_to_offsets, run_offsets, chunk_slices
from shelflink.llm.texts import Texts

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# Per-row overhead added to the text size, so that a byte limit also caps the row count.
ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def chunk_rows_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_bytes``. An oversized row gets its own slice."""
    return chunk_slices(
        lengths_to_offsets(Texts.of(column).lengths + ROW_BYTES), max_bytes
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns`` using the schema's field names, order and types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and both Arrow and NumPy retain freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    for batch in batches:
        release_memory()
        yield batch


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: pa.Schema
) -> DataFrame:
    """Stream the Arrow batches of each partition through ``func``."""

    def run(batches: Batches) -> Batches:
        return (
            to_record_batch(columns, schema)
            for columns in func(_iter_with_memory_release(batches))
        )

    return df.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterator[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream the Arrow batches of each group through ``func``, so that a group need not fit in memory."""

    def run(batches: Batches) -> Batches:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.groupBy(key).applyInArrow(run, from_arrow_schema(schema))


def map_task_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[Batches]], Iterator[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``map_groups`` for an integer key, but ``func`` receives all groups in a task so it can batch its output."""

    def run(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_offsets(batch[key].to_numpy()))
        )
        return func(
            group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py())
        )

    return map_batches(df.repartition(key).sortWithinPartitions(key), run, schema)


def with_struct_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Expand struct fields into columns, overwriting columns with the same name. The struct is evaluated once."""
    struct_name = names[0]
    packed_df = df.withColumn(struct_name, struct).drop(*names[1:])
    return packed_df.withColumns({name: col(struct_name)[name] for name in names})


def _quoted_column(df: DataFrame, name: str) -> Column:
    return df[f"`{name.replace('`', '``')}`"]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's internal columns."""
    return F.struct(
        *(_quoted_column(df, name).alias(f"_{i}") for i, name in enumerate(df.columns))
    ).alias("row")


def unpack_rows(
    df: DataFrame, names: list[str], extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Unpack a ``pack_row`` struct into ``names`` and append ``extra_columns``, replacing columns of the same name."""
    original_columns = (
        col("row")[f"_{i}"].alias(name)
        for i, name in enumerate(names)
        if name.lower() not in extra_columns
    )
    return df.select(
        *original_columns,
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def sample_by_hash(df: DataFrame, hash_column: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hash, prefiltering to about twice as many before sorting."""
    return (
        df.where(pmod(hash_column, df.count() + 1) < 2 * max_rows)
        .orderBy(hash_column)
        .limit(max_rows)
    )


def apply_text_udf(
    func: Callable[[Texts], Columns], schema: pa.Schema, chunk_bytes: int = 1 << 20
) -> Column:
    """Compute a struct column from each row's ``text``. No other column leaves the JVM, and no shuffle is needed."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in _iter_with_memory_release(columns):
            for row_slice in chunk_rows_by_bytes(column, chunk_bytes):
                yield to_record_batch(
                    func(Texts.of(column[row_slice])), schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its result.
    return arrow_udf(run, from_arrow_schema(schema)).asNondeterministic()(
        col("text").cast("string")
    )


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of hash buckets for a target ``bucket_size``, with at least one per shuffle partition."""
    return max(
        -(-total_size // bucket_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files once a step's table is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
