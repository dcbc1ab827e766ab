"""List and read whole files from a landing directory."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.operators.joins import repartition_for_parallelism
from shelflink.sources.documents import LazyDocuments
from shelflink.storage.paths import SharedPath, arrow_filesystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_NAMES_PER_BATCH = 10_000
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Inbox:
    """A landing directory of files ending in ``suffix``. Producers should upload with another suffix, then rename.

    Listing and reading are separate steps, so a job can filter by name before opening files. Unlike Spark's file
    sources, both include files that are empty, start with "." or "_", or have a colon in their name.
    """

    spark: SparkSession
    folder: str
    suffix: str
    content: str

    def listing(self, recursive: bool = False) -> DataFrame:
        """List the relative ``file_name``, ``n_bytes`` and ``modified_at`` of each file currently present.

        A directory listing cannot be split, so it runs in a single task.
        """
        uri = SharedPath(self.spark, self.folder).uri()
        suffix = self.suffix

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = arrow_filesystem(uri)
            entries = filesystem.get_file_info(FileSelector(path, recursive=recursive))
            for files in batched(
                (
                    file
                    for file in entries
                    if file.is_file and file.path.endswith(suffix)
                ),
                _NAMES_PER_BATCH,
            ):
                rows = (
                    (file.path[len(path) :].lstrip("/"), file.size, file.mtime)
                    for file in files
                )
                yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)

        return self.spark.range(1, numPartitions=1).mapInArrow(
            list_files, from_arrow_schema(_LISTING_SCHEMA)
        )

    def names(self) -> DataFrame:
        """Return the ``file_name`` of each file, excluding subdirectories."""
        return self.listing().select("file_name")

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream the names of incoming files. Spark skips empty and hidden files; ``names`` includes them."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.load(
            self.folder,
            pathGlobFilter=f"*{self.suffix}",
            maxFilesPerTrigger=files_per_batch,
        )
        return files.select(substring_index("path", "/", -1).alias("file_name"))

    def load(self, files: DataFrame) -> DataFrame:
        """Read the files named in ``file_name`` in parallel, adding their bytes as the ``content`` column."""
        return self.unread(files).loaded()

    def unread(self, files: DataFrame) -> LazyDocuments:
        """Like ``load``, but defer reading until the files are decoded."""
        uri = SharedPath(self.spark, self.folder).uri()
        content_column = self.content

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = arrow_filesystem(uri)
            for batch in batches:
                contents, n_bytes = [], 0
                for end, name in enumerate(batch["file_name"].to_pylist(), 1):
                    with filesystem.open_input_file(f"{path}/{name}") as file:
                        contents.append(file.read())
                    n_bytes += len(contents[-1])
                    if n_bytes >= _BATCH_BYTES or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            content_column, pa.array(contents)
                        )
                        contents, n_bytes = [], 0

        return LazyDocuments(
            repartition_for_parallelism(files),
            read_files,
            files.schema.toNullable().add(content_column, "binary"),
        )

    def read(self) -> DataFrame:
        """Read all files currently in the inbox."""
        return self.load(self.names())
