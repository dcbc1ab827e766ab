"""Reader for tar.gz archives of MARCXML files. Members are streamed and never extracted to disk."""

import gzip
import io
import tarfile
import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, sha2, when

from shelflink.schemas import RECORD_TYPE
from shelflink.sources.decoding import Decoder, Emit
from shelflink.sources.documents import Documents
from shelflink.sources.elements import ALL_FIELDS, NO_FIELDS, FieldSelection
from shelflink.sources.inbox import Inbox
from shelflink.sources.marcxml import XML_ERRORS, decode_collection

_ARCHIVE_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError, ValueError)


def _decode_archive(content: bytes, emit: Emit, wanted: FieldSelection) -> dict:
    n_records = 0
    n_members = 0
    has_invalid_member = False
    try:
        stream = gzip.GzipFile(fileobj=io.BytesIO(content))
        with tarfile.open(fileobj=stream, mode="r|") as archive:
            for member in archive:
                if member.isfile() and member.name.endswith(".xml"):
                    n_members += 1
                    try:
                        n_records += decode_collection(
                            archive.extractfile(member), emit, wanted
                        )
                    except XML_ERRORS:
                        has_invalid_member = True
        # Read to the end: only the trailing checksum confirms that the gzip stream is intact.
        stream.seek(0, io.SEEK_END)
    except _ARCHIVE_ERRORS:
        return {"problem": "corrupt"}
    if has_invalid_member or not n_members:
        return {"problem": "bad_xml" if n_members else "no_xml", "n_members": n_members}
    return {"n_members": n_members, "n_records": n_records}


def _build_decoder(wanted: FieldSelection) -> Decoder:
    decode = partial(_decode_archive, wanted=wanted)
    return Decoder(
        decode,
        "struct<problem: string, n_members: int, n_records: bigint>",
        RECORD_TYPE,
    )


def parse_archives(archives: DataFrame) -> Documents:
    """Decode the ``archive_bytes`` column into records, numbered by ``record_pos`` across each archive's members.

    ``problem`` is "corrupt" (invalid or truncated tar.gz), "no_xml" (no ``*.xml`` member), "bad_xml" (an XML
    member is not a readable collection) or null. Non-XML members are ignored.
    """
    return _build_decoder(ALL_FIELDS).documents(archives, "archive_bytes", "record_pos")


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's size, ``digest``, ``problem`` and counts, keeping raw bytes only for invalid archives."""
    content = col("archive_bytes")
    return archives.withColumn(
        "facts", _build_decoder(NO_FIELDS).facts(content)
    ).select(
        "file_name",
        "facts.problem",
        "facts.n_members",
        "facts.n_records",
        length(content).cast("bigint").alias("n_bytes"),
        sha2(content, 256).alias("digest"),
        when(isnotnull("facts.problem"), content).alias("archive_bytes"),
    )


def archive_inbox(spark: SparkSession, input_dir: str) -> Inbox:
    """Return an inbox that reads a directory's ``*.gz`` files as ``file_name`` and ``archive_bytes`` rows."""
    return Inbox(spark, input_dir, ".gz", "archive_bytes")
