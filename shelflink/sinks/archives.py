"""Writer for tar.gz archives that each contain one MARCXML collection.

gzip streams can be concatenated (RFC 1952), so tasks serialize and compress ranges of an archive's records in
parallel, and the task that writes the file only copies the compressed blocks. One archive can therefore be much
larger than the others without causing a straggler task or exhausting a task's memory.
"""

import gzip
import tarfile
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    posexplode,
    when,
)

from shelflink.sinks.files import (
    Batches,
    repartition_and_sort,
    concat_content_by_path,
    write_files,
)
from shelflink.sinks.marcxml import COLLECTION_HEADER, COLLECTION_FOOTER
from shelflink.storage.scratch import materialize

ARCHIVE_SUFFIX = ".xml.tar.gz"


def _compress(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=6, mtime=0)


def _compress_blocks(batches: Batches) -> Batches:
    for path, xml in concat_content_by_path(batches):
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "xml_bytes": len(xml), "content": _compress(xml)}]
        )


def _build_header_and_footer(archive_name: str, xml_bytes: int) -> list[bytes]:
    """Return the compressed header and footer blocks that enclose an archive's records."""
    member = tarfile.TarInfo(archive_name.removesuffix(".tar.gz"))
    member.size = len(COLLECTION_HEADER) + xml_bytes + len(COLLECTION_FOOTER)
    tar_trailer = bytes(-member.size % tarfile.BLOCKSIZE + 2 * tarfile.BLOCKSIZE)
    return [
        _compress(member.tobuf() + COLLECTION_HEADER),
        _compress(COLLECTION_FOOTER + tar_trailer),
    ]


def _build_headers_and_footers(names: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array(
        map(_build_header_and_footer, names.to_pylist(), sizes.to_pylist()),
        pa.list_(pa.binary()),
    )


def write_archives(records: DataFrame, folder: str, order: Sequence[str]) -> DataFrame:
    """Write the output of ``serialize_records`` to one archive per ``archive_name``, sorted by the ``order`` columns.

    Returns ``archive_name``, ``n_bytes`` and ``sha256`` for each archive. Range partitioning samples the records
    before sorting, so they should be materialized first.
    """
    sort_key = ["archive_name", *order]
    partitioned = records.select(*sort_key, "xml").repartitionByRange(*sort_key)
    xml_chunks = partitioned.sortWithinPartitions(*sort_key).select(
        col("archive_name").alias("path"), col("xml").cast("binary").alias("content")
    )
    blocks = materialize(
        xml_chunks.mapInArrow(
            _compress_blocks, "path string, xml_bytes bigint, content binary"
        ).withColumn("block_no", monotonically_increasing_id())
    )
    sizes = blocks.groupBy("path").agg(
        F.sum("xml_bytes").alias("xml_bytes"), F.max("block_no").alias("last")
    )
    header_and_footer = arrow_udf(_build_headers_and_footers, "array<binary>")(
        "path", "xml_bytes"
    )
    header_footer_blocks = sizes.select(
        "*", posexplode(header_and_footer).alias("side", "content")
    )
    block_no = when(col("side") == 0, -1).otherwise(col("last") + 1).alias("block_no")
    chunks = header_footer_blocks.select("path", block_no, "content").unionByName(
        blocks.drop("xml_bytes")
    )
    return write_files(
        repartition_and_sort(chunks, "path", "block_no"), folder
    ).withColumnRenamed("path", "archive_name")
