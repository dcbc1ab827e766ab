"""Materialized document shards for operators that compute corpus-wide results and join them back to the documents.

Each shard emits small records about its texts into a shuffle, and the results are joined back by shard number. Rows
are therefore identified by position rather than by id, and texts are only shuffled compressed and evenly distributed.
"""

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelflink.llm.frames import (
    Batches,
    Columns,
    to_record_batch,
    map_batches,
    chunk_rows_by_bytes,
)
from shelflink.llm.texts import Texts
from shelflink.storage.scratch import materialize

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_bytes": pa.int64(),
        "rows": pa.binary(),
        "index": pa.list_(pa.binary()),
    }
)
_SHARDS_PER_TASK = 1 << 20

KEEP_COLUMN = "keep these rows"


@dataclass(frozen=True)
class Shard:
    """A batch of documents sorted by id, nulls last. ``rows`` holds the id and text columns, then any others."""

    number: int
    rows: pa.RecordBatch
    index: list[bytes]

    @cached_property
    def texts(self) -> Texts:
        return Texts.of(self.rows.column(1))

    @cached_property
    def doc_ids(self) -> np.ndarray:
        """Document ids, with nulls replaced by 0."""
        return self.rows.column(0).fill_null(0).to_numpy().astype(np.int64)

    @cached_property
    def has_id(self) -> np.ndarray:
        return self.rows.column(0).is_valid().to_numpy(False)


def _serialize_shards(
    shard_bytes: int, index: Callable[[Shard], list[bytes]] | None, batches: Batches
) -> Iterator[Columns]:
    shard_numbers = count(TaskContext.get().partitionId() * _SHARDS_PER_TASK)
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", compression_level=4), use_threads=False
    )
    for batch in batches:
        for rows in chunk_rows_by_bytes(batch.column(1), shard_bytes):
            shard = Shard(
                next(shard_numbers), batch[rows].sort_by(batch.schema.names[0]), []
            )
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                writer.write_batch(shard.rows)
            yield {
                "shard": [shard.number],
                "n_bytes": [len(shard.texts.data)],
                "rows": [stream.getvalue().to_pybytes()],
                "index": [index(shard) if index else []],
            }


def _unpack(serialized: pa.RecordBatch | pa.Table, row: int = 0) -> Shard:
    reader = pa.ipc.open_stream(
        serialized["rows"][row].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return Shard(
        serialized["shard"][row].as_py(),
        reader.read_next_batch(),
        serialized["index"][row].as_py(),
    )


def shard_column_name(docs: DataFrame, name: str) -> str:
    """Return the positional name that a column of ``docs`` has in ``Shard.rows``."""
    return f"_{docs.columns.index(name)}"


class Shards:
    """The rows of ``docs``, materialized to shared scratch storage in shards of at most ``shard_bytes`` of text.

    A larger document gets its own shard. The optional ``index`` function builds an index to store with each shard.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int,
        index: Callable[[Shard], list[bytes]] | None = None,
    ):
        self._names = docs.columns
        leading_positions = [
            [name.lower() for name in self._names].index(name)
            for name in ("doc_id", "text")
        ]
        self._order = leading_positions + [
            i for i in range(len(self._names)) if i not in leading_positions
        ]
        # Use positional column names inside the shards to avoid name collisions.
        positional_df = docs.toDF(*(f"_{i}" for i in range(len(self._names))))
        positional_df = positional_df.select(*(f"_{i}" for i in self._order))
        self._fields = positional_df.schema.fields
        self._table = materialize(
            map_batches(
                positional_df,
                partial(_serialize_shards, shard_bytes, index),
                _SHARD_SCHEMA,
            )
        )

    @cached_property
    def _totals(self) -> Row:
        return self._table.selectExpr(
            "count(*) AS n_shards", "coalesce(sum(n_bytes), 0) AS n_bytes"
        ).first()

    def __len__(self) -> int:
        return self._totals.n_shards

    @property
    def n_bytes(self) -> int:
        """Total size of all texts, in bytes."""
        return self._totals.n_bytes

    def index_part(self, position: int) -> DataFrame:
        """Return each ``shard`` number with its index ``part`` at ``position``, for steps that do not need the text."""
        return self._table.select("shard", self._table["index"][position].alias("part"))

    def with_index_parts(self, n_parts: int) -> "Shards":
        """Return a copy with only the first ``n_parts`` index parts, to avoid shuffling the rest."""
        pruned = copy(self)
        pruned._table = self._table.withColumn("index", F.slice("index", 1, n_parts))
        return pruned

    def map(
        self, func: Callable[[Shard], Iterator[Columns]], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each shard and return the output rows."""
        return self.map_tasks(
            lambda shards: chain.from_iterable(map(func, shards)), schema
        )

    def map_tasks(
        self, func: Callable[[Iterator[Shard]], Iterator[Columns]], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to an iterator over each partition's shards and return the output rows."""

        def process_partition(batches: Batches) -> Iterator[Columns]:
            return func(
                _unpack(batch, row)
                for batch in batches
                for row in range(batch.num_rows)
            )

        return map_batches(self._table, process_partition, schema)

    def map_with(
        self,
        results: DataFrame,
        func: Callable[[Shard, pa.Table], Iterator[Columns]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its ``results``, matched on ``shard``. Unmatched shards are skipped."""

        def process_shard(serialized: pa.Table, shard_results: pa.Table) -> pa.Table:
            outputs = (
                func(_unpack(serialized), shard_results)
                if shard_results.num_rows
                else ()
            )
            return pa.Table.from_batches(
                [to_record_batch(columns, schema) for columns in outputs], schema
            )

        return self._deliver(results, process_shard, from_arrow_schema(schema))

    def annotate(
        self,
        results: DataFrame,
        func: Callable[[Shard, pa.Table], Columns],
        schema: pa.Schema,
    ) -> DataFrame:
        """Return the documents with the columns that ``func`` computes from each shard and its ``results``, if any.

        If ``func`` also returns a boolean mask under ``KEEP_COLUMN``, the rows are filtered by that mask.
        """

        def annotate_shard(serialized: pa.Table, shard_results: pa.Table) -> pa.Table:
            shard = _unpack(serialized)
            computed = func(shard, shard_results)
            columns = shard.rows.columns + to_record_batch(computed, schema).columns
            rows = pa.table(columns, schema=pa.schema([*shard.rows.schema, *schema]))
            return (
                rows.filter(computed[KEEP_COLUMN]) if KEEP_COLUMN in computed else rows
            )

        annotated = self._deliver(
            results,
            annotate_shard,
            StructType(self._fields + from_arrow_schema(schema).fields),
        )
        column_mapping = {}
        for i, name in enumerate(self._names):
            column_mapping |= (
                {name.lower(): name.lower()}
                if name.lower() in schema.names
                else {f"_{i}": name}
            )
        column_mapping |= {name: name for name in schema.names}
        return annotated.select(*column_mapping).toDF(*column_mapping.values())

    def _deliver(
        self,
        results: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ):
        return (
            self._table.groupBy("shard")
            .cogroup(results.groupBy("shard"))
            .applyInArrow(func, schema)
        )
