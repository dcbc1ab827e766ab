"""Split XML files of any size into small documents at the boundaries between the root element's children.

A byte range alone does not show whether ``<record>`` is inside a comment or nested in another element. Each range is
therefore scanned once per possible starting section, and its summary records the end state for each case. Chaining a
file's summaries, one small row per range, then resolves the actual starting states and the safe split points.

Each split gets the file's own prolog and root tags, including their namespaces and entities. The file is well-formed
if and only if all of its splits are.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import pairwise
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from shelflink.operators.joins import repartition_for_parallelism
from shelflink.sources.documents import LazyDocuments
from shelflink.storage.paths import SharedPath, arrow_filesystem

# Opening and closing delimiters of the sections in which markup is ignored. The first entry is ordinary content.
_SECTION_DELIMITERS = [
    (b"", b""),
    (b"<!--", b"-->"),
    (b"<![CDATA[", b"]]>"),
    (b"<?", b"?>"),
]
_SECTION_START = re.compile(rb"<(?:(!--)|(!\[CDATA\[)|(\?))")
_ATTRIBUTES = rb"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+"""
_START_TAG = re.compile(rb"<([^\s/>]+)" + _ATTRIBUTES + b">")
_EMPTY_TAG = re.compile(b"<" + _ATTRIBUTES + b"(?<=/)>")
_READ_BYTES = 1 << 14

# The section a range ends in, its net depth change, and the depth and offset of its first outermost start tag.
_SCAN_RESULT_TYPE = pa.struct(
    {
        "section": pa.int32(),
        "change": pa.int64(),
        "tag_depth": pa.int64(),
        "tag_at": pa.int64(),
    }
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cases": pa.list_(_SCAN_RESULT_TYPE),
    }
)
_SPLIT_RANGE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SPLIT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "start": pa.int64(), "xml_text": pa.binary()}
)


def _read_header_and_footer(file: pa.NativeFile) -> tuple[bytes, bytes]:
    """Return the file's bytes through the root start tag, and the matching end tag.

    If no root is found, return the bytes read before parsing failed and an empty footer.
    """
    parser = expat.ParserCreate("UTF-8")
    tag_offsets = []
    header = bytearray()
    parser.StartElementHandler = lambda *_: tag_offsets.append(parser.CurrentByteIndex)
    with suppress(expat.ExpatError):
        while not tag_offsets:
            chunk = file.read_at(_READ_BYTES, len(header))
            header += chunk
            parser.Parse(chunk, not chunk)
    root = _START_TAG.match(header, tag_offsets[0]) if tag_offsets else None
    return (
        (bytes(header[: root.end()]), b"</%b>" % root[1])
        if root
        else (bytes(header), b"")
    )


def _find_next_bracket(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first ``<`` at or after ``offset``, or the file size if there is none.

    No tag or section delimiter spans this position.
    """
    for start in range(offset, file.size(), _READ_BYTES):
        if (index := file.read_at(_READ_BYTES, start).find(b"<")) >= 0:
            return start + index
    return file.size()


def _scan_range(data: bytes, section: int) -> tuple[int, int, int | None, int | None]:
    """Scan a byte range assuming it starts in ``section``, and return the fields of ``_SCAN_RESULT_TYPE``."""
    content, pos = bytearray(len(data) + 1), 0
    while (close_pos := data.find(_SECTION_DELIMITERS[section][1], pos)) >= 0:
        pos = close_pos + len(_SECTION_DELIMITERS[section][1])
        open_match = _SECTION_START.search(data, pos)
        end = open_match.start() if open_match else len(data)
        content[pos:end] = data[pos:end]
        section, pos = (
            (open_match.lastindex, open_match.end()) if open_match else (0, end + 1)
        )
    byte_values = np.frombuffer(content, np.uint8)
    tag_offsets = np.flatnonzero(byte_values == ord("<"))
    is_start_tag = byte_values[tag_offsets + 1] != ord("/")
    depth_deltas = np.where(is_start_tag, 1, -1)
    if b"/>" in content:
        depth_deltas[
            np.searchsorted(
                tag_offsets, [tag.start() for tag in _EMPTY_TAG.finditer(content)]
            )
        ] = 0
    depths = (np.cumsum(depth_deltas) - depth_deltas)[is_start_tag]
    outermost_tag = (
        (depths.min(), tag_offsets[is_start_tag][depths.argmin()])
        if len(depths)
        else (None, None)
    )
    return section, depth_deltas.sum(), *outermost_tag


def _open_ranges(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pa.NativeFile, int, int]]:
    filesystem, folder = arrow_filesystem(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{row['file_name']}") as file:
            yield row["file_name"], file, row["start"], row["end"]


def _summarize_ranges(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name, file, *bounds in _open_ranges(uri, batches):
        body_start = len(_read_header_and_footer(file)[0])
        start, end = (
            _find_next_bracket(file, max(bound, body_start)) for bound in bounds
        )
        data = file.read_at(end - start, start)
        scan_results = [
            _scan_range(data, section) for section in range(len(_SECTION_DELIMITERS))
        ]
        yield pa.record_batch(
            [[file_name], [start], [end], [scan_results]], schema=_RANGE_SUMMARY_SCHEMA
        )


def _choose_split_ranges(summaries: pa.Table) -> pa.Table:
    """Return the split ranges of one file. Unbalanced tags yield one empty split, which flags the file as malformed."""
    split_offsets, section, depth = [0], 0, 1
    for summary in summaries.sort_by(
        [("start", "ascending"), ("end", "ascending")]
    ).to_pylist():
        scan_result = summary["cases"][section]
        if scan_result["tag_depth"] == 1 - depth:
            split_offsets.append(summary["start"] + scan_result["tag_at"])
        section = scan_result["section"]
        depth = depth + scan_result["change"]
    # A self-closing root has no end tag, so it leaves the depth at one.
    is_balanced = section == 0 and depth in (0, 1)
    starts, ends = zip(
        *pairwise([*split_offsets, summary["end"]] if is_balanced else [0, 0])
    )
    return pa.table(
        [[summary["file_name"]] * len(starts), starts, ends], schema=_SPLIT_RANGE_SCHEMA
    )


def _load_splits(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name, file, start, end in _open_ranges(uri, batches):
        header, footer = _read_header_and_footer(file)
        split_xml = (
            header * (start > 0)
            + file.read_at(end - start, start)
            + footer * (end < file.size())
        )
        yield pa.record_batch(
            {"file_name": [file_name], "start": [start], "xml_text": [split_xml]}
        )


def read_splits(folder: str, files: DataFrame, split_bytes: int) -> DataFrame:
    """Split the files in a folder, given by ``file_name`` and ``n_bytes``, into documents of about ``split_bytes``.

    Returns ``file_name``, the split's ``start`` offset in the file, and its ``xml_text`` as bytes. A child of the root
    is never divided, so an oversized child produces a larger split.
    """
    return read_splits_lazily(folder, files, split_bytes).loaded()


def read_splits_lazily(
    folder: str, files: DataFrame, split_bytes: int
) -> LazyDocuments:
    """Like ``read_splits``, but defer reading to the decoder, which holds one split in memory at a time."""
    uri = SharedPath(files.sparkSession, folder).uri()
    starts = explode(sequence(lit(0), col("n_bytes"), lit(split_bytes))).alias("start")
    ranges = files.select("file_name", starts).withColumn(
        "end", col("start") + split_bytes
    )
    summaries = repartition_for_parallelism(ranges).mapInArrow(
        partial(_summarize_ranges, uri), from_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    )
    splits = summaries.groupBy("file_name").applyInArrow(
        _choose_split_ranges, from_arrow_schema(_SPLIT_RANGE_SCHEMA)
    )
    return LazyDocuments(
        repartition_for_parallelism(splits),
        partial(_load_splits, uri),
        from_arrow_schema(_SPLIT_SCHEMA),
    )
