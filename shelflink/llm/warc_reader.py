"""Read WARC files of any size in parallel, without an index and without mistaking payload content for records.

A payload can contain a record's magic bytes, or even whole archives, so a task cannot find record boundaries from its
split alone. The real records are exactly those on the chain of next-record offsets from the start of the file.

1. Each split finds every *candidate* that parses as a record, along with its next-record offset. Pointer jumping
   within the split then gives each candidate its *exit*: the first offset on its chain that is not a candidate there.
2. Pointer jumping over the exits, using joins, marks the chain from offset 0 in a logarithmic number of iterations.
3. Each split is read starting from the single candidate at which that chain enters it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.llm.arrays import search_sorted
from shelflink.llm.frames import ROW_BYTES, Batches, Columns, map_batches
from shelflink.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    ReadFn,
    payload_digest,
    read_record,
    find_record_boundaries,
)
from shelflink.llm.warc_writer import PAGE_ID_FIELD
from shelflink.operators.joins import lookup_join, repartition_for_parallelism
from shelflink.storage.paths import SharedPath, arrow_filesystem
from shelflink.storage.scratch import IterationCheckpointer, empty_table, materialize

DAMAGED = "damaged"

_BATCH_BYTES = 4 << 20

_CANDIDATES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "offset": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _rows(batches: Batches) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_range(listed_path: str, start: int, end: int) -> Iterator[ReadFn]:
    """Open a file for random access, prefetching the bytes from ``start`` to ``end`` in one request."""
    filesystem, path = arrow_filesystem(quote(listed_path, safe=":/@"))
    with filesystem.open_input_file(path) as file:
        length = file.size()

        def fetch(offset: int, size: int) -> bytes:
            return (
                file.read_at(min(size, length - offset), offset)
                if offset < length
                else b""
            )

        buffer = fetch(start, end - start)
        yield lambda offset, size: (
            buffer[offset - start : offset - start + size]
            if offset + size <= end
            else fetch(offset, size)
        )


def _find_magic_offsets(data: bytes, magic: bytes) -> Iterator[int]:
    offset = -1
    while (offset := data.find(magic, offset + 1)) >= 0:
        yield offset


def _find_candidates(batches: Batches) -> Iterator[Columns]:
    for path, length, start, end in _rows(batches):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with _open_range(path, start, end + len(magic)) as read:
            magic_offsets = (
                start + offset
                for offset in _find_magic_offsets(
                    read(start, end - start + len(magic) - 1), magic
                )
            )
            boundaries = find_record_boundaries(read, magic_offsets, compressed)
        offsets, exits = np.array(boundaries, np.int64).reshape(-1, 2).T
        while (is_candidate := (lookup := search_sorted(offsets, exits))[1]).any():
            exits = np.where(is_candidate, exits[lookup[0]], exits)
        yield {
            "path": [path] * len(boundaries),
            "length": [length] * len(boundaries),
            "offset": offsets,
            "exit": exits,
        }


def _resolve_split_offsets(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each split's entry ``offset`` and ``exit`` on its file's record chain. A null ``exit`` marks a break."""
    join_keys = ["path", "offset"]
    targets = (
        candidates.where("exit < length")
        .select("path", col("exit").alias("offset"))
        .distinct()
    )
    nodes = targets.union(files.select("path", lit(0))).join(
        candidates.drop("length"), join_keys, "left"
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.write(
        nodes.withColumns({"jump": col("exit"), "reached": col("offset") == 0})
    )
    while state.where("offset = 0 AND jump IS NOT NULL").count():
        reached_targets = (
            state.where("reached")
            .selectExpr("path", "jump AS offset", "true AS landed")
            .dropna()
        )
        next_jumps = state.selectExpr("path", "offset AS jump", "jump AS further")
        # Give each finished chain a unique join key to avoid skewing them all into one task.
        salted = state.withColumn("jump", coalesce("jump", -1 - col("offset"))).join(
            reached_targets, join_keys, "left"
        )
        joined = lookup_join(salted, next_jumps, ["path", "jump"], "left")
        state = checkpointer.write(
            joined.selectExpr(
                *join_keys,
                "exit",
                "further AS jump",
                "reached OR landed IS TRUE AS reached",
            )
        )
    return state.where("reached").select(*join_keys, "exit")


def _iter_split_records(path: str, offset: int, end: int | None) -> Iterator[tuple]:
    if end is None:
        yield path, offset, DAMAGED, [], b"", None
        return
    with _open_range(path, offset, end) as read:
        while offset < end:
            record, next_offset = read_record(read, offset, path.endswith(".gz"))
            fields, payload = record.fields, record.payload()
            yield path, offset, fields.get("warc-type"), [
                *fields.items()
            ], payload, payload_digest(payload)
            offset = next_offset


def _read_records(batches: Batches) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for split in _rows(batches):
        for row in _iter_split_records(*split):
            rows.append(row)
            *_, fields, payload, _ = row
            n_bytes += (
                ROW_BYTES
                + len(payload)
                + sum(len(name) + len(value) for name, value in fields)
            )
            if n_bytes >= _BATCH_BYTES:
                yield dict(zip(_RECORDS_SCHEMA.names, zip(*rows)))
                rows, n_bytes = [], 0
    if rows:
        yield dict(zip(_RECORDS_SCHEMA.names, zip(*rows)))


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the records of a directory's ``*.warc`` files and ``*.warc.gz`` files (one gzip member per record).

    Returns ``path``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, the stored ``payload``
    and its computed ``payload_digest``. If a record chain breaks before the end of its file, one ``damaged`` row is
    emitted; nothing after it can be trusted. Empty files and a missing or empty directory produce no rows.
    """
    if not SharedPath(spark, input_dir).exists():
        return empty_table(spark, from_arrow_schema(_RECORDS_SCHEMA))
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    files = listing.select("path", "length").where("length > 0")
    starts = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits = repartition_for_parallelism(
        starts.withColumn("end", least(col("start") + split_bytes, "length")),
        "path",
        "start",
    )
    candidates = materialize(map_batches(splits, _find_candidates, _CANDIDATES_SCHEMA))
    return map_batches(
        repartition_for_parallelism(
            _resolve_split_offsets(files, candidates), "path", "offset"
        ),
        _read_records,
        _RECORDS_SCHEMA,
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    A revisit gets the size and digest of the response it references, and that response's page id as ``refers_to``; all
    three are null if the response is missing. Damaged records are also listed, with nulls in the other columns.
    """
    fields = col("fields")
    captures = materialize(
        records.where(col("record_type").isin("response", "revisit", DAMAGED)).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            "record_type",
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_response = col("record_type") == "response"
    responses = (
        captures.where(is_response)
        .select("holder", *payload_cols, col("page_id").alias("refers_to"))
        .distinct()
    )
    non_responses = lookup_join(
        captures.where(~is_response).drop(*payload_cols), responses, "holder", "left"
    )
    all_captures = non_responses.unionByName(
        captures.where(is_response), allowMissingColumns=True
    )
    return all_captures.select("page_id", *payload_cols, "record_type", "refers_to")
