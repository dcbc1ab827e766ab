"""Write files with custom names, which Spark's built-in writers do not support.

Tasks write hidden staging files, and a commit step renames only those reported by successful attempts. A failed,
retried or speculative task therefore never exposes a partial file.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.session import small_arrow_batches
from shelflink.storage.paths import SharedPath, arrow_filesystem
from shelflink.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_STAGED_FILE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "draft": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_STAGED_FILES_SCHEMA = pa.schema({"drafts": pa.list_(_STAGED_FILE_TYPE)})


def concat_content_by_path(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated ``content`` for each run of rows with the same ``path`` within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        start = 0
        for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield path, b"".join(batch["content"][start:end].to_pylist())
            start = end


def _write_drafts(uri: str, head: bytes, tail: bytes, batches: Batches) -> Batches:
    filesystem, root = arrow_filesystem(uri)
    staged_files = []
    for path, runs in groupby(concat_content_by_path(batches), key=itemgetter(0)):
        folder = posixpath.dirname(f"{root}/{path}")
        staging_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        digest = hashlib.sha256()
        n_bytes = 0
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(staging_path) as output:
            for chunk in chain([head], map(itemgetter(1), runs), [tail]):
                n_bytes += output.write(chunk)
                digest.update(chunk)
        staged_files.append(
            {
                "path": path,
                "draft": staging_path,
                "n_bytes": n_bytes,
                "sha256": digest.hexdigest(),
            }
        )
    if staged_files:
        yield pa.record_batch({"drafts": [staged_files]}, _STAGED_FILES_SCHEMA)


def _rename_staged_files(uri: str, batches: Batches) -> Batches:
    filesystem, root = arrow_filesystem(uri)
    for batch in batches:
        for file in batch["drafts"].flatten().to_pylist():
            staged, target = filesystem.get_file_info(
                [file["draft"], f"{root}/{file['path']}"]
            )
            already_committed = target.is_file and not staged.is_file
            if not already_committed:
                filesystem.move(staged.path, target.path)
        yield batch


def repartition_and_sort(rows: DataFrame, by: str, *order: str) -> DataFrame:
    """Repartition on ``by`` and sort each partition on ``by``, then ``order``. The sort spills to disk if needed."""
    return rows.repartition(by).sortWithinPartitions(by, *order)


def stage_files(
    chunks: DataFrame, folder: str, head: bytes = b"", tail: bytes = b""
) -> DataFrame:
    """Write hidden staging files and return a materialized list of them (the first step of ``write_files``)."""
    uri = SharedPath(chunks.sparkSession, folder).uri()
    contents = chunks.select("path", col("content").cast("binary"))
    with small_arrow_batches(chunks.sparkSession):
        return materialize(
            contents.mapInArrow(
                partial(_write_drafts, uri, head, tail),
                from_arrow_schema(_STAGED_FILES_SCHEMA),
            )
        )


def commit_staged_files(drafts: DataFrame, folder: str) -> DataFrame:
    """Rename staged files to their final paths (the second step of ``write_files``)."""
    uri = SharedPath(drafts.sparkSession, folder).uri()
    drafts.mapInArrow(partial(_rename_staged_files, uri), drafts.schema).write.format(
        "noop"
    ).mode("append").save()
    return drafts.select(inline("drafts")).drop("draft")


def write_files(
    chunks: DataFrame, folder: str, head: bytes = b"", tail: bytes = b""
) -> DataFrame:
    """Stream the ``content`` of the chunks into one file per ``path``; return ``path``, ``n_bytes`` and ``sha256``.

    A file's chunks must be consecutive rows in a single partition. Files are committed in order within each partition.
    """
    return commit_staged_files(stage_files(chunks, folder, head, tail), folder)
