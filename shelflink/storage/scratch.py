"""Working space under ``spark.checkpoint.dir``, the folder that all executors share."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shelflink.storage.paths import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. If none is set, only a local session falls back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelflink-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or else a new output path under the shared root."""
    return out_dir or f"{shared_root(spark)}/shelflink-output/{uuid.uuid4().hex}"


def _temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{shared_root(spark)}/shelflink-scratch")


def scratch_path(spark: SparkSession) -> str:
    """Return an unused shared path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    return f"{(_scope.get() or _temporary_folder(spark)).path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables on exit, so that they do not accumulate in a long-running application."""
    folder = _temporary_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it can be eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new Parquet table, partitioned on the ``by`` columns, and return the written table."""
    rows.write.partitionBy(list(by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, for reuse by several readers or by the next iteration of a loop.

    Unlike a cache, the written table survives executor loss, truncates the lineage, lets each reader prune
    columns, and gives the planner an accurate size for broadcast decisions.
    """
    return write_table(rows, scratch_path(rows.sparkSession))


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like ``materialize``, but also collect integer aggregates in the same pass. They are 0 for empty input."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, {name: observation.get.get(name) or 0 for name in aggregates}


class IterationCheckpointer:
    """Checkpoints a loop's state as tables in the scratch scope where the loop began, keeping only the latest."""

    def __init__(self):
        self._scope = _scope.get()
        self._folder: TemporaryFolder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but then delete the previous iteration's table, which must not be read again."""
        spark = rows.sparkSession
        folder = (
            TemporaryFolder(spark, self._scope.path)
            if self._scope
            else _temporary_folder(spark)
        )
        table = write_table(rows, f"{folder.path}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return table
