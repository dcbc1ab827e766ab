"""Run Python decoders over whole documents on the executors, using Arrow batches."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelflink.sources.documents import Documents, LazyDocuments

Emit = Callable[[object], None]
Decode = Callable[[bytes, Emit], dict]

# Items are returned to Spark in blocks of this size, so a large document never becomes one oversized row.
_ITEMS_PER_BLOCK = 1000
# Output batches are flushed by byte size, because an archive expands tenfold when decoded.
_BATCH_BYTES = 1 << 20


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Pause cyclic garbage collection, which would spend a third of the decode time scanning small objects."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _as_bytes(contents: pa.Array) -> Iterator[bytes]:
    return (content.as_py() or b"" for content in contents.cast(pa.large_binary()))


def _decode_to_blocks(
    decode: Decode, data: bytes, items_type: pa.DataType
) -> tuple[dict, list[pa.Array]]:
    """Return metadata and at least one block. Blocks are buffered as compact Arrow arrays until decoding succeeds."""
    blocks, items = [], []

    def emit(item: object) -> None:
        if len(items) == _ITEMS_PER_BLOCK:
            blocks.append(pa.array([items], items_type))
            items.clear()
        items.append(item)

    with _pause_gc():
        metadata = decode(data, emit)
    if metadata.get("problem"):
        return metadata, [pa.array([[]], items_type)]
    return metadata, [*blocks, pa.array([items], items_type)]


def _decode_partition(
    decode: Decode,
    content: str,
    facts_type: pa.DataType,
    items_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Repeat each input row per block, adding ``facts``, ``offset`` and ``items``. Keep content only if unreadable."""

    def build_output_batch(
        batch: pa.RecordBatch, decoded_rows: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, metadata, offsets, blocks = zip(*decoded_rows)
        all_indices = pa.array(row_indices)
        failed_indices = pa.array(
            [
                i if meta.get("problem") else None
                for i, meta in zip(row_indices, metadata)
            ],
            all_indices.type,
        )
        columns = {
            name: batch[name].take(failed_indices if name == content else all_indices)
            for name in batch.schema.names
        }
        columns["facts"] = pa.array(metadata, facts_type)
        columns["offset"] = pa.array(offsets, pa.int32())
        columns["items"] = pa.concat_arrays(blocks)
        return pa.record_batch(columns)

    for batch in batches:
        buffer, n_bytes = [], 0
        for row_index, data in enumerate(_as_bytes(batch[content])):
            metadata, blocks = _decode_to_blocks(decode, data, items_type)
            for block_index, block in enumerate(blocks):
                buffer.append(
                    (row_index, metadata, block_index * _ITEMS_PER_BLOCK, block)
                )
                n_bytes += block.get_total_buffer_size()
                if n_bytes >= _BATCH_BYTES:
                    yield build_output_batch(batch, buffer)
                    buffer, n_bytes = [], 0
        if buffer:
            yield build_output_batch(batch, buffer)


@dataclass(frozen=True)
class Decoder:
    """Wrapper for ``decode(content, emit)``, which passes each item to ``emit`` and returns document metadata.

    ``facts_type`` and ``item_type`` are the DDL struct types of the metadata and the items. If a document is
    unreadable, its metadata includes a ``problem`` and any emitted items are discarded.
    """

    decode: Decode
    facts_type: str
    item_type: str

    def facts(self, content: Column | str) -> Column:
        """Return each document's metadata, discarding its items."""
        decode = self.decode
        spark_type = DataType.fromDDL(self.facts_type)
        arrow_type = to_arrow_type(spark_type)

        def extract_metadata(contents: pa.Array) -> pa.Array:
            return pa.array(
                [decode(data, lambda _: None) for data in _as_bytes(contents)],
                arrow_type,
            )

        # Nondeterministic so the optimizer cannot copy the UDF into filters, which would decode everything twice.
        return arrow_udf(extract_metadata, spark_type).asNondeterministic()(content)

    def documents(
        self, source: DataFrame | LazyDocuments, content: str, position_column: str
    ) -> Documents:
        """Decode the ``content`` column and number each document's items in ``position_column``."""
        facts_type = DataType.fromDDL(self.facts_type)
        items_type = DataType.fromDDL(f"array<{self.item_type}>")
        schema = (
            source.schema.toNullable()
            .add("facts", facts_type)
            .add("offset", "integer")
            .add("items", items_type)
        )
        to_blocks = partial(
            _decode_partition,
            self.decode,
            content,
            to_arrow_type(facts_type),
            to_arrow_type(items_type),
        )
        blocks = (
            source.map(to_blocks, schema)
            if isinstance(source, LazyDocuments)
            else source.mapInArrow(to_blocks, schema)
        )
        exploded = blocks.select("*", posexplode_outer("items").alias("place", "item"))
        rows = exploded.select(
            *source.schema.names,
            "facts.*",
            expr("offset + place").alias(position_column),
            "item.*",
        )
        return Documents(
            rows, position_column, tuple(items_type.elementType.names), content
        )
