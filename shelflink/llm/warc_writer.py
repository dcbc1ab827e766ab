"""Write web pages to WARC files, deduplicating identical payloads with revisit records."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from shelflink.llm.frames import Batches, Columns, map_batches, chunk_rows_by_bytes
from shelflink.llm.warc_records import Record, payload_digest
from shelflink.operators.joins import lookup_join
from shelflink.sinks.files import write_files

PAGE_ID_FIELD = "Page-ID"

# The standard WARC profile for a revisit that references an earlier record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CHUNK_BYTES = 4 << 20

_CHUNKS_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(
    page_id: int | None, url: str | None, content_key: bytes, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {content_key.hex()} {date}').urn}>"


def _build_page_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["content_key"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["page_id"])
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["content_key"], date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return Record(
        fields,
        _HTTP_HEADER.format(len(payload)).encode() + (b"" if original else payload),
    )


def _serialize(
    date: str, compressed: bool, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    bytes_written = 0
    for batch in batches:
        for rows in chunk_rows_by_bytes(
            batch["payload"], min(_CHUNK_BYTES, file_bytes)
        ):
            content = b"".join(
                _build_page_record(page, date).to_bytes(compressed)
                for page in batch[rows].to_pylist()
            )
            filename = (
                f"part-{partition_id:05d}-{bytes_written // file_bytes:05d}.warc"
                + (".gz" if compressed else "")
            )
            bytes_written += len(content)
            yield {"path": [filename], "content": [content]}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new directory, and return the list of files.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the largest ``page_id`` is a response and
    the rest are revisits. Each task writes its own files of about ``file_bytes``, which appear only once complete.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. A null ``page_id`` sorts first.
    Rows that tie for the largest id, such as duplicate rows, are all responses. Empty input produces no files, and
    other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    content_key = unhex(sha2(payload, 256)).alias("content_key")
    captures = pages.select("page_id", "url", payload.alias("payload"), content_key)
    payload_groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = payload_groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    ).filter("n > 1")
    records = lookup_join(captures, duplicates.drop("n"), "content_key", "left")
    records = records.withColumn(
        "original", expr("if(page_id <=> original.page_id, null, original)")
    )
    return write_files(
        map_batches(
            records, partial(_serialize, date, compressed, file_bytes), _CHUNKS_SCHEMA
        ),
        output_dir,
    )
