"""MARCXML writer. Strips characters that are invalid in XML 1.0 and omits null attributes."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    isnull,
    regexp_replace,
    struct,
    to_xml,
    transform,
    when,
)

from shelflink.functions.marc import control_number
from shelflink.schemas import RECORD_COLUMNS
from shelflink.sinks.files import write_files
from shelflink.sinks.xml import write_xml

RECORDS_PER_FILE = 10_000
COLLECTION_HEADER = b'<?xml version="1.0" encoding="UTF-8"?>\n<collection>\n'
COLLECTION_FOOTER = b"</collection>\n"

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"

# The record schema in Spark's XML naming convention: "_" prefixes an attribute, and "_VALUE" is the element text.
_RECORD_ELEMENT_TYPE = """struct<
    leader: string,
    controlfield: array<struct<_tag: string, _VALUE: string>>,
    datafield: array<struct<
        _tag: string, _ind1: string, _ind2: string, subfield: array<struct<_code: string, _VALUE: string>>
    >>
>"""


def _may_need_cleaning() -> Column:
    """Cheaply check for possibly invalid characters, and for null fields or subfields, which Spark would omit."""

    def has_null(items: Column | str) -> Column:
        return exists(items, lambda item: isnull(item))

    has_suspect_chars = struct(*RECORD_COLUMNS).cast("string").rlike(r"[^\x20-\uFFFD]")
    has_datafield_nulls = exists(
        "datafields", lambda field: isnull(field) | has_null(field["subfields"])
    )
    return has_suspect_chars | has_null("controlfields") | has_datafield_nulls


@cache
def _record_element() -> Column:
    """Cast the record columns to ``_RECORD_ELEMENT_TYPE``, sanitizing values only in the few records that need it."""
    record = struct(*RECORD_COLUMNS)

    def sanitize(item: Column, *names: str) -> list[Column]:
        return [
            regexp_replace(item[name], _INVALID_XML_CHARS, "").alias(name)
            for name in names
        ]

    def sanitize_pairs(items: Column | str, key_name: str) -> Column:
        return transform(items, lambda item: struct(*sanitize(item, key_name, "value")))

    def sanitize_datafield(field: Column) -> Column:
        return struct(
            *sanitize(field, "tag", "ind1", "ind2"),
            sanitize_pairs(field["subfields"], "code"),
        )

    sanitized = struct(
        *sanitize(record, "leader"),
        sanitize_pairs("controlfields", "tag"),
        transform("datafields", sanitize_datafield),
    )
    return when(_may_need_cleaning(), sanitized.cast(_RECORD_ELEMENT_TYPE)).otherwise(
        record.cast(_RECORD_ELEMENT_TYPE)
    )


def record_xml() -> Column:
    """Serialize the record as a ``record`` element followed by a newline."""
    return to_xml(_record_element(), {"rowTag": "record", "indent": ""}).alias("xml")


def serialize_records(records: DataFrame) -> DataFrame:
    """Replace the nested record columns with ``control_number`` and ``xml``.

    Jobs with multiple outputs materialize this form because it is cheaper to store and shuffle.
    """
    return records.select("*", control_number(), record_xml()).drop(*RECORD_COLUMNS)


def file_number(records_per_file: int = RECORDS_PER_FILE) -> Column:
    """Assign file numbers to each partition's rows. Materialize the result if it must be stable across actions."""
    return expr(f"monotonically_increasing_id() DIV {records_per_file:d}")


def write_marcxml(
    records: DataFrame,
    output_dir: str,
    by: Sequence[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write records as collection files without a shuffle, partitioned by the ``by`` columns if given."""
    elements = records.select(*by, _record_element().alias("element")).select(
        *by, "element.*"
    )
    write_xml(elements, output_dir, "collection", "record", records_per_file, by)


def write_named_marcxml(records: DataFrame, output_dir: str, file_name: Column) -> None:
    """Write ``serialize_records`` output as one collection per file name. Each file's rows must be contiguous."""
    fragments = records.select(file_name.alias("path"), col("xml").alias("content"))
    write_files(fragments, output_dir, COLLECTION_HEADER, COLLECTION_FOOTER)
