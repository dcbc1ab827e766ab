"""Reader for MARCXML collection files. A malformed file yields no records, even those before the error."""

import codecs
import io
from dataclasses import replace
from functools import partial
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, format_string, isnotnull, when

from shelflink.operators.joins import lookup_join
from shelflink.schemas import RECORD_TYPE
from shelflink.sources.decoding import Decoder, Emit
from shelflink.sources.documents import Documents, LazyDocuments
from shelflink.sources.elements import (
    ALL_FIELDS,
    NO_FIELDS,
    FieldSelection,
    children,
    local_name,
    parse_marc_record,
)
from shelflink.sources.inbox import Inbox
from shelflink.sources.xml_splits import read_splits_lazily
from shelflink.storage.scratch import materialize_observed

XML_ERRORS = (ParseError, UnicodeDecodeError)
SPLIT_BYTES = 8 << 20

_CHUNK_BYTES = 1 << 16


def decode_collection(stream: BinaryIO, emit: Emit, wanted: FieldSelection) -> int:
    """Emit each record of a UTF-8 collection and return the count. Processed elements are released to save memory."""

    def emit_records(elements: list[Element]) -> int:
        records = children(elements, "record")
        for record in records:
            emit(parse_marc_record(record, wanted))
        return len(records)

    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    n_records = 0
    for chunk in codecs.iterdecode(
        iter(partial(stream.read, _CHUNK_BYTES), b""), "utf-8"
    ):
        parser.feed(chunk)
        for root in document:
            n_records += emit_records(root[:-1])
            del root[:-1]
    parser.close()
    if local_name(document[0].tag) != "collection":
        raise ParseError("the root element is not a collection")
    return n_records + emit_records(list(document[0]))


def _decode_file(content: bytes, emit: Emit, wanted: FieldSelection) -> dict:
    try:
        return {"n_records": decode_collection(io.BytesIO(content), emit, wanted)}
    except XML_ERRORS as error:
        return {"problem": str(error), "n_records": 0}


def _build_decoder(wanted: FieldSelection) -> Decoder:
    decode = partial(_decode_file, wanted=wanted)
    return Decoder(decode, "struct<problem: string, n_records: bigint>", RECORD_TYPE)


def parse_marcxml(
    files: DataFrame | LazyDocuments, wanted: FieldSelection = ALL_FIELDS
) -> Documents:
    """Decode the ``xml_text`` column (string or binary) into records, numbered by ``record_pos`` within each file."""
    return _build_decoder(wanted).documents(files, "xml_text", "record_pos")


def summarize_files(files: DataFrame) -> DataFrame:
    """Return one row per file, replacing ``xml_text`` with ``problem`` and ``n_records``."""
    with_metadata = files.withColumn(
        "facts", _build_decoder(NO_FIELDS).facts("xml_text")
    )
    return with_metadata.select("*", "facts.*").drop("facts", "xml_text")


def _merge_splits(splits: Documents) -> DataFrame:
    """Merge decoded splits into whole-file results. For a malformed file, keep only its first malformed split."""
    file_window = Window.partitionBy("file_name")
    start = col("start")
    split_stats = splits.documents.select(
        "file_name",
        start,
        (F.sum("n_records").over(file_window.orderBy(start)) - col("n_records")).alias(
            "n_before"
        ),
        F.sum("n_records").over(file_window).alias("n_all"),
        F.min(when(isnotnull("problem"), start)).over(file_window).alias("damaged_at"),
    )
    keep_condition = "coalesce(start = damaged_at, record_pos IS NOT NULL OR n_all = 0 AND start = 0)"
    return (
        lookup_join(splits.rows, split_stats, ["file_name", "start"])
        .filter(keep_condition)
        .withColumns(
            {
                "record_pos": expr("int(n_before + record_pos)"),
                "n_records": expr("if(damaged_at IS NULL, n_all, 0)"),
                "problem": concat(
                    format_string("in the piece from byte %d: ", start), "problem"
                ),
            }
        )
    )


def read_marcxml(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> Documents:
    """Decode a directory's ``*.xml`` files. Files over ``split_bytes`` are split across tasks, with the same result."""
    inbox = Inbox(spark, input_dir, ".xml", "xml_text")
    files, metrics = materialize_observed(inbox.listing(), largest=F.max("n_bytes"))
    is_large = col("n_bytes") > split_bytes
    small_documents = parse_marcxml(
        inbox.unread(files.filter(~is_large).select("file_name"))
    )
    if metrics["largest"] <= split_bytes:
        return small_documents
    large_file_rows = _merge_splits(
        parse_marcxml(
            read_splits_lazily(input_dir, files.filter(is_large), split_bytes)
        ).stored()
    )
    return replace(
        small_documents,
        rows=small_documents.rows.unionByName(
            large_file_rows.select(small_documents.rows.columns)
        ),
    )
