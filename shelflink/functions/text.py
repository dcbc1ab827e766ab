"""Text helpers for normalization, tokenization and escaping."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    try_url_decode,
    url_encode,
    when,
)

# File systems limit names to 255 bytes; leave room for a prefix and a suffix.
_MAX_FILE_NAME_LENGTH = 220


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def safe_file_name(text: Column | str) -> Column:
    """Encode text as a file name that is unique per input, prevents path traversal and is not hidden from Spark."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    file_name = regexp_replace(regexp_replace(encoded, r"^\.", "%2E"), "^_", "%5F")
    return when(length(encoded) <= _MAX_FILE_NAME_LENGTH, file_name).otherwise(
        sha2(text, 256)
    )


def percent_encode(text: Column | str) -> Column:
    """Encode text as a URL path segment, escaping every byte except ASCII letters, digits and ``-._~`` as ``%XX``."""
    encoded = url_encode(text)
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded


def percent_decode(text: Column) -> Column:
    """Reverse ``percent_encode``. Text with a malformed percent escape is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def escape_line_breaks(text: Column | str) -> Column:
    """Escape line breaks so that the text occupies exactly one line of output."""
    return replace(replace(text, lit("\n"), lit("\\n")), lit("\r"), lit("\\r"))


def fold(text: Column | str) -> Column:
    """Normalize to Unicode NFC and lowercase. Spark has no built-in for NFC, so apply this UDF to distinct values."""

    def normalize_batch(batch: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value).lower()
            for value in batch.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return arrow_udf(normalize_batch, "string")(text)


def fast_fold(text: Column | str) -> Column:
    """Like ``fold``, but optimized for large inputs: ASCII-only values stay in the JVM."""
    return coalesce(
        fold(when(length(text) != octet_length(text), make_valid_utf8(text))),
        lower(text),
    )
