"""Parse JSON entities from a Wikidata dump.

Each job declares the fields it needs and their types, and the parser skips the rest of the entity. Leaf values are
read as variants because they may be strings, numbers or objects, and only the expected type is accepted.
"""

import json
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_values,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelflink.functions.arrays import flat_map, let, map_non_null, empty_if_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_DATAVALUE_FIELD = "datavalue: struct<value: variant>"

# Wikidata properties that jobs handle specially.
AUTHORITY_ID_PROPERTY = "P244"
INSTANCE_OF_PROPERTY = "P31"
BIRTH_DATE_PROPERTY = "P569"
DEATH_DATE_PROPERTY = "P570"
LOCATION = "P625"

# Maps entity field names to the Spark SQL types to parse them as. Merge mappings with "|".
FieldTypes = dict[str, str]

IDENTITY_FIELDS = {"id": "variant", "lastrevid": "variant"}
ARTICLE_FIELDS = {"sitelinks": "struct<enwiki: struct<title: variant>>"}
ENGLISH_TERM_FIELDS = dict.fromkeys(
    ["labels", "descriptions"], "struct<en: struct<value: variant>>"
)
LABEL_AND_ALIAS_FIELDS = {
    "labels": "map<string, struct<value: variant>>",
    "aliases": "map<string, array<struct<value: variant>>>",
}
ALL_NAME_FIELDS = LABEL_AND_ALIAS_FIELDS | {
    "sitelinks": "map<string, struct<title: variant>>"
}
ALL_CLAIM_FIELDS = {
    "claims": f"map<string, array<struct<rank: string, mainsnak: struct<datatype: string, {_DATAVALUE_FIELD}>>>>"
}


def claim_value_fields(*property_ids: str) -> FieldTypes:
    """Return field types that select only the claim values of the given properties."""
    fields_ddl = ", ".join(
        f"{prop}: array<struct<mainsnak: struct<{_DATAVALUE_FIELD}>>>"
        for prop in property_ids
    )
    return {"claims": f"struct<{fields_ddl}>"}


def parse_json_strict(line: Column, field_types: FieldTypes) -> Column:
    """Parse exactly one JSON object with an optional trailing comma. Return null on bad JSON or a type mismatch.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is parsed as the first
    element of a two-element array. The second is a sentinel holding the line's hash, which the line cannot forge.
    """
    line_hash = xxhash64(line)
    comma = when(line.endswith(","), "").otherwise(",")
    envelope = concat(
        lit('{"pair":['),
        line,
        comma,
        lit('{"_seal":'),
        line_hash.cast("string"),
        lit("}]}"),
    )
    fields_ddl = ", ".join(
        f"{name}: {dtype}"
        for name, dtype in (field_types | {"_seal": "bigint"}).items()
    )
    parsed = from_json(
        envelope,
        f"pair array<struct<{fields_ddl}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_entity(row: Column) -> Column:
        has_valid_sentinel = (size(row["pair"]) == 2) & (
            get(row["pair"], 1)["_seal"] == line_hash
        )
        return when(
            has_valid_sentinel & row["damage"].isNull(),
            get(row["pair"], 0).dropFields("_seal"),
        )

    return let(parsed, extract_entity)


def _deduplicate_json_keys(line: str) -> str | None:
    """Re-serialize a JSON line, keeping the last value of each duplicate key. Return None if it is not strict JSON."""

    def parse_clamped_float(number: str) -> float:
        return max(-sys.float_info.max, min(float(number), sys.float_info.max))

    try:
        return json.dumps(
            json.loads(line.removesuffix(","), parse_float=parse_clamped_float),
            allow_nan=False,
        )
    except (ValueError, RecursionError):
        return None


def parse_json_lenient(line: Column, field_types: FieldTypes) -> Column:
    """Parse any JSON object, setting values with mismatched types to null. Slower than ``parse_json_strict``.

    Whether variants allow duplicate keys depends on the session config, so keys are deduplicated in Python first.
    """

    def deduplicate_keys(lines: pa.Array) -> pa.Array:
        return pa.array(
            [text and _deduplicate_json_keys(text) for text in lines.to_pylist()],
            pa.string(),
        )

    def cast_to_struct(entity: Column) -> Column:
        fields = (
            try_variant_get(entity, f"$.{name}", dtype).alias(name)
            for name, dtype in field_types.items()
        )
        return when(entity.isNotNull(), struct(*fields))

    return let(
        try_parse_json(arrow_udf(deduplicate_keys, "string")(make_valid_utf8(line))),
        cast_to_struct,
    )


def as_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_number(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it holds a JSON number; otherwise return null."""
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, try_variant_get(value, "$", data_type))


def english_term(column_name: str) -> Column:
    """Return the English text from the ``labels`` or ``descriptions`` column."""
    return as_string(col(f"{column_name}.en.value"))


def article_title() -> Column:
    """Return the title of the entity's English Wikipedia article."""
    return as_string(col("sitelinks.enwiki.title"))


def _term_values() -> Column:
    return concat(
        empty_if_null(map_values("labels")),
        flat_map(map_values("aliases"), lambda terms: terms),
    )["value"]


def labels_and_aliases() -> Column:
    """Return the labels and aliases in all languages, including duplicates."""
    return map_non_null(_term_values(), as_string)


def all_names() -> Column:
    """Return the distinct labels, aliases and article titles in all languages."""
    names = concat(_term_values(), empty_if_null(map_values("sitelinks"))["title"])
    return array_distinct(map_non_null(names, as_string))


def claim_value(claim: Column) -> Column:
    return claim["mainsnak"]["datavalue"]["value"]


def first_claim_value(property_id: str, field_name: str | None = None) -> Column:
    """Return the value of a property's first claim, or one field of that value, as a variant."""
    value = claim_value(get(f"claims.{property_id}", 0))
    return try_variant_get(value, f"$.{field_name}", "variant") if field_name else value


def first_claim_strings(property_ids: Sequence[str]) -> Column:
    """Return an array of each property's first claim value, with null for non-string values."""
    claim_arrays = expr(
        f"array({', '.join(f'claims.{prop}' for prop in property_ids)})"
    )
    return transform(
        claim_arrays, lambda claims: as_string(claim_value(get(claims, 0)))
    )


def cited_authority_id() -> Column:
    return as_string(first_claim_value(AUTHORITY_ID_PROPERTY))


def entity_class() -> Column:
    """Return the class ID from the entity's first "instance of" claim."""
    return as_string(first_claim_value(INSTANCE_OF_PROPERTY, "id"))


def coordinate(axis: str) -> Column:
    """Return the entity's "latitude" or "longitude" in degrees."""
    return as_number(first_claim_value(LOCATION, axis), "double")


def _claim_year(property_id: str) -> Column:
    return regexp_extract(
        as_string(first_claim_value(property_id, "time")), "^[+-]?[0-9]+", 0
    ).try_cast("int")


def birth_year() -> Column:
    return _claim_year(BIRTH_DATE_PROPERTY)


def death_year() -> Column:
    return _claim_year(DEATH_DATE_PROPERTY)
