"""Reader for saved OAI-PMH ``ListRecords`` responses."""

from functools import partial
from xml.etree.ElementTree import Element, fromstring

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
)

from shelflink.functions.text import null_if_empty, percent_decode
from shelflink.operators.ranking import number_rows
from shelflink.schemas import CONTROLFIELDS_TYPE, DATAFIELDS_TYPE, RECORD_COLUMNS
from shelflink.sources.decoding import Decoder, Emit
from shelflink.sources.documents import Documents
from shelflink.sources.elements import (
    ALL_FIELDS,
    FieldSelection,
    get_attribute,
    find_child,
    children,
    local_name,
    parse_marc_record,
    text,
)
from shelflink.sources.inbox import Inbox
from shelflink.sources.marcxml import XML_ERRORS
from shelflink.storage.scratch import materialize_observed

_ENTRY_TYPE = f"""struct<
    oai_id: string, datestamp: string, is_deleted: boolean,
    has_marc: boolean, leader: string, controlfields: {CONTROLFIELDS_TYPE}, datafields: {DATAFIELDS_TYPE},
    dublin_core: array<struct<name: string, value: string>>
>"""
_PAGE_TYPE = "struct<problem: string, n_entries: int, n_deleted: int, next_token: string, declared_size: string>"
_RESPONSE_TYPE = "struct<status: string, error_code: string, response_date: string, n_entries: int, next_token: string>"
_REQUEST_TOKEN_PATTERN = r"""<(?:\w+:)?request\s[^<>]*\bresumptionToken=(["'])(.*?)\1"""


def _decode_entry(element: Element, wanted: FieldSelection | None) -> dict:
    header = find_child(element, "header")
    metadata = find_child(element, "metadata")
    marc = find_child(metadata, "record")
    dublin_core = find_child(metadata, "dc")
    entry = {
        "oai_id": text(find_child(header, "identifier")),
        "datestamp": text(find_child(header, "datestamp")),
        "is_deleted": get_attribute(header, "status") == "deleted",
        "has_marc": marc is not None,
    }
    if wanted and marc is not None:
        entry.update(zip(RECORD_COLUMNS, parse_marc_record(marc, wanted)))
    if wanted and dublin_core is not None:
        entry["dublin_core"] = [
            (local_name(term.tag), text(term)) for term in dublin_core
        ]
    return entry


def _decode_page(content: bytes, emit: Emit, wanted: FieldSelection | None) -> dict:
    try:
        list_records = find_child(fromstring(content.decode()), "ListRecords")
    except XML_ERRORS as error:
        return {"problem": str(error), "n_entries": 0, "n_deleted": 0}
    entries = [
        _decode_entry(element, wanted) for element in children(list_records, "record")
    ]
    for entry in entries:
        emit(entry)
    token = find_child(list_records, "resumptionToken")
    return {
        "problem": "the response lists no records" if list_records is None else None,
        "n_entries": len(entries),
        "n_deleted": sum(entry["is_deleted"] for entry in entries),
        "next_token": text(token),
        "declared_size": get_attribute(token, "completeListSize"),
    }


def _build_decoder(wanted: FieldSelection | None) -> Decoder:
    return Decoder(partial(_decode_page, wanted=wanted), _PAGE_TYPE, _ENTRY_TYPE)


def parse_pages(
    pages: DataFrame, wanted: FieldSelection | None = ALL_FIELDS
) -> Documents:
    """Decode the ``xml_text`` column into entries, including deletions, numbered by ``entry_pos`` within each page.

    If ``wanted`` is None, only the entry headers are decoded.
    """
    return _build_decoder(wanted).documents(pages, "xml_text", "entry_pos")


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, replacing ``xml_text`` with its ``problem``, counts and resumption token."""
    with_metadata = pages.withColumn(
        "facts", _build_decoder(wanted=None).facts("xml_text")
    )
    return with_metadata.select("*", "facts.*").drop("facts", "xml_text")


def _classify_response(content: bytes, _: Emit) -> dict:
    try:
        root = fromstring(content.decode())
    except XML_ERRORS:
        return {"status": "malformed" if content else "empty"}
    list_records = find_child(root, "ListRecords")
    error = find_child(root, "error")
    metadata = {
        "status": "other",
        "response_date": text(find_child(root, "responseDate")) or None,
    }
    if list_records is not None:
        token = text(find_child(list_records, "resumptionToken"))
        metadata.update(
            status="readable",
            n_entries=len(children(list_records, "record")),
            next_token=token or None,
        )
    elif error is not None:
        metadata.update(
            status="oai_error", error_code=get_attribute(error, "code") or None
        )
    return metadata


def with_status(pages: DataFrame) -> DataFrame:
    """Add each page's ``n_bytes`` and response status columns.

    ``status`` is "empty", "malformed", "readable", "oai_error" or "other". Well-formed pages may have a
    ``response_date`` and errors an ``error_code``. Readable pages have ``n_entries`` and an optional ``next_token``.
    """
    content = col("xml_text").cast("binary")
    size = coalesce(length(content), lit(0)).cast("bigint")
    metadata = Decoder(_classify_response, _RESPONSE_TYPE, _ENTRY_TYPE).facts(content)
    return (
        pages.withColumns({"n_bytes": size, "facts": metadata})
        .select("*", "facts.*")
        .drop("facts")
    )


def _extract_partition_value(name: str) -> Column:
    """Extract and percent-decode the value of the first ``name=value`` segment in the file path."""
    matches = regexp_extract_all(
        "file_name", lit(rf"(?:^|[/;]){name}=([^/;]*?)(?=[/;]|\.xml\z)")
    )
    return percent_decode(get(matches, 0))


def read_saved_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read pages from files saved as ``repository=R/metadata_prefix=P/harvest_id=N/<page_no>.xml``.

    Values are percent-encoded. Any suffix may follow the page number, so a retry can be saved alongside the first
    attempt; ``;page_id=``, ``;request_token=`` or ``;fetched_at=`` in the suffix set those columns. By default,
    page IDs are assigned after the highest explicit ID, the token is the one echoed in the response, and the fetch
    time is the file's modification time. Every file produces a row; ``xml_text`` is null for empty files.
    """
    inbox = Inbox(spark, input_dir, ".xml", "content")
    file_metadata = inbox.listing(recursive=True).select(
        "file_name",
        *(
            _extract_partition_value(name).try_cast("bigint").alias(name)
            for name in ("page_id", "harvest_id")
        ),
        *(
            _extract_partition_value(name).alias(name)
            for name in ("repository", "metadata_prefix")
        ),
        regexp_extract("file_name", "(?:^|/)([0-9]+)[^/]*$", 1)
        .try_cast("int")
        .alias("page_no"),
        _extract_partition_value("request_token").alias("request_token"),
        coalesce(
            _extract_partition_value("fetched_at").try_cast("timestamp"), "modified_at"
        ).alias("fetched_at"),
    )
    files, id_metrics = materialize_observed(
        file_metadata, next=F.max("page_id") + 1, n_missing=count_if(isnull("page_id"))
    )
    if id_metrics["n_missing"]:
        numbered = number_rows(
            files, [], ["harvest_id", "page_no", "fetched_at", "file_name"]
        )
        files = numbered.withColumn(
            "page_id", coalesce("page_id", col("position") + id_metrics["next"])
        )
    xml_text = col("content").cast("string")
    echoed_token = replace(
        regexp_extract(xml_text, _REQUEST_TOKEN_PATTERN, 2), lit("&amp;"), lit("&")
    )
    pages = inbox.load(files).withColumn(
        "request_token", null_if_empty(coalesce("request_token", echoed_token))
    )
    return pages.select(
        *file_metadata.columns[1:], null_if_empty(xml_text).alias("xml_text")
    )
