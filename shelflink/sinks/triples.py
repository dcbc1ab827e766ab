"""N-Triples writer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from shelflink.functions.text import escape_line_breaks

_INVALID_IRI_CHARS = r'[\x00-\x20<>"{}|^`\\]'


def _format_iri(column_name: str) -> Column:
    def encode_if_invalid(character: Column) -> Column:
        encoded = concat(lit("%"), F.hex(character))
        return when(character.rlike(_INVALID_IRI_CHARS), encoded).otherwise(character)

    iri = col(column_name)
    escaped = array_join(transform(split(iri, ""), encode_if_invalid), "")
    return concat(
        lit("<"), when(iri.rlike(_INVALID_IRI_CHARS), escaped).otherwise(iri), lit(">")
    )


def _format_string_literal(column_name: str) -> Column:
    return concat(
        lit('"'),
        escape_line_breaks(regexp_replace(column_name, r'["\\]', r"\\$0")),
        lit('"'),
    )


def write_ntriples(
    triples: DataFrame, output_dir: str, compression: str = "none"
) -> None:
    """Write ``triple_subject``, ``triple_predicate`` and ``triple_object`` (an IRI unless ``is_literal``) as N-Triples.

    Every line repeats full IRIs, so a ``compression`` codec such as "gzip" greatly reduces the output size.
    """
    object_term = when(
        col("is_literal"), _format_string_literal("triple_object")
    ).otherwise(_format_iri("triple_object"))
    # Predicates come from our own vocabularies and need no escaping.
    predicate = concat(lit("<"), "triple_predicate", lit(">"))
    line = concat_ws(
        " ", _format_iri("triple_subject"), predicate, object_term, lit(".")
    )
    triples.select(line.alias("line")).write.text(output_dir, compression=compression)
