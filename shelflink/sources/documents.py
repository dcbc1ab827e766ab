"""Document containers shared by the file, archive and page readers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit
from pyspark.sql.types import StructType

from shelflink.session import small_arrow_batches
from shelflink.storage.scratch import materialize

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class LazyDocuments:
    """Lazily loaded documents. Within a task, ``read`` loads the file locations in ``places`` as ``schema`` rows.

    The decoder reads files on demand, so their bytes never accumulate in the batches between Python and the JVM.
    """

    places: DataFrame
    read: BatchTransform
    schema: StructType

    def loaded(self) -> DataFrame:
        return self.places.mapInArrow(self.read, self.schema)

    def map(self, transform: BatchTransform, schema: StructType) -> DataFrame:
        """Like ``loaded().mapInArrow``, but read and transform in a single Python process."""
        read = self.read
        return self.places.mapInArrow(lambda batches: transform(read(batches)), schema)


@dataclass(frozen=True)
class Documents:
    """Decoded documents as a flat table: one row per item, or one placeholder row for a document without items.

    ``problem`` is null for readable documents. Unreadable documents have no items and keep their raw content.
    """

    rows: DataFrame
    position: str
    item_columns: tuple[str, ...]
    content: str

    @property
    def items(self) -> DataFrame:
        """The records or entries of the readable documents."""
        return self.rows.filter(isnotnull(self.position)).drop("problem", self.content)

    @property
    def documents(self) -> DataFrame:
        """One row per document, readable or not."""
        return self.rows.filter(self.opens_document).drop(
            self.position, *self.item_columns, self.content
        )

    @property
    def unreadable(self) -> DataFrame:
        """The unreadable documents, with their raw content and ``problem``."""
        return self.rows.filter(isnotnull("problem")).drop(
            self.position, *self.item_columns
        )

    @property
    def opens_document(self) -> Column:
        """True only for the first row of each document."""
        return coalesce(self.position, lit(0)) == 0

    def select_items(self, *columns: Column) -> Self:
        """Replace the item columns with ``columns``, so that ``stored`` materializes only what the job needs."""
        non_item_columns = [
            name for name in self.rows.columns if name not in self.item_columns
        ]
        rows = self.rows.select(*non_item_columns, *columns)
        return replace(
            self, rows=rows, item_columns=tuple(rows.columns[len(non_item_columns) :])
        )

    def stored(self) -> Self:
        """Materialize the documents so that repeated reads do not decode them again."""
        with small_arrow_batches(self.rows.sparkSession):
            return replace(self, rows=materialize(self.rows))

    def quarantine(self, output_dir: str) -> Self:
        """Write unreadable documents to ``<output_dir>/quarantine`` and return all documents, materialized."""
        materialized = self.stored()
        materialized.unreadable.write.parquet(f"{output_dir}/quarantine")
        return materialized
