"""Data quality checks and profiling for the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelflink.functions import marc, numbers
from shelflink.functions.arrays import ColumnTransform, count_where, empty_if_null
from shelflink.operators.fields import select_fields, select_subfields
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import top_per_group
from shelflink.storage.scratch import materialize

# Linking entry fields (host item, preceding and succeeding title, etc.), whose $w references another record.
LINKING_TAGS = tuple(str(tag) for tag in range(760, 788))


def _has_wrong_length(text: Column | str, length: int) -> Column:
    return ~F.length(text).eqNullSafe(length)


def _is_blank(text: Column) -> Column:
    return coalesce(text, lit("")) == ""


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add ``faults``: the ``check_name`` and ``n_faults`` of each structural check that a record fails."""

    def count_fields(predicate: ColumnTransform) -> Column:
        return count_where("datafields", predicate)

    def has_empty_subfield(field: Column) -> Column:
        return exists(
            field["subfields"],
            lambda item: _is_blank(item["code"]) | _is_blank(item["value"]),
        )

    checks = {
        "no_control_number": isnull("control_number"),
        "shared_control_number": isnotnull("n_sharing"),
        "bad_leader": _has_wrong_length("leader", 24),
        "bad_008": _has_wrong_length(marc.control_value("008"), 40),
        "title_count": size(marc.filter_fields_by_tag("245")) != 1,
        "bad_tag": count_fields(
            lambda field: field["tag"].isNull() | ~field["tag"].rlike(r"^[0-9]{3}\z")
        ),
        "bad_indicator": count_fields(
            lambda field: _has_wrong_length(field["ind1"], 1)
            | _has_wrong_length(field["ind2"], 1)
        ),
        "no_subfields": count_fields(
            lambda field: size(empty_if_null(field["subfields"])) == 0
        ),
        "empty_subfield": count_fields(has_empty_subfield),
    }
    results = array(
        *(
            struct(
                lit(name).alias("check_name"), failures.cast("int").alias("n_faults")
            )
            for name, failures in checks.items()
        )
    )
    keyed = records.withColumn("control_number", marc.control_number())
    duplicate_keys = (
        keyed.groupBy("control_number")
        .agg(count("*").alias("n_sharing"))
        .filter("n_sharing > 1")
    )
    return lookup_join(
        keyed, materialize(duplicate_keys), "control_number", "left"
    ).select(
        *records.columns,
        F.filter(results, lambda result: result["n_faults"] > 0).alias("faults")
    )


def check_standard_numbers(records: DataFrame) -> DataFrame:
    """Validate every ISBN (020$a) and ISSN (022$a), returning its ``status`` and ``normal_form``."""
    value = col("value")
    is_isbn = col("tag") == "020"
    normal_form = when(is_isbn, numbers.normal_isbn(value)).otherwise(
        numbers.normal_issn(value)
    )
    has_valid_format = when(is_isbn, numbers.has_isbn_format(value)).otherwise(
        numbers.has_issn_format(value)
    )
    status = (
        when(isnotnull("normal_form"), "valid")
        .when(has_valid_format, "bad_check")
        .otherwise("bad_form")
    )
    return (
        select_subfields(records, "bib_id", tags=["020", "022"], codes=["a"])
        .withColumn("normal_form", normal_form)
        .select(
            "bib_id",
            "field_pos",
            "sub_pos",
            "tag",
            status.alias("status"),
            "normal_form",
        )
    )


def profile_field_usage(records: DataFrame) -> DataFrame:
    """Compute usage counts and value statistics for each tag and subfield code."""
    # Prefix the codes so that array_position also matches null codes.
    codes = transform("subfields.code", lambda code: concat_ws("$", lit(""), code))
    subfields = select_fields(records, "bib_id").withColumn("codes", codes)
    subfields = subfields.select(
        "bib_id", "tag", "codes", posexplode("subfields").alias("sub_pos", "subfield")
    )
    is_first_in_field = (
        array_position("codes", get("codes", "sub_pos")) == col("sub_pos") + 1
    )
    value = col("subfield.value")
    return (
        subfields.groupBy("tag", "subfield.code")
        .agg(
            count("*").alias("n_subfields"),
            count_if(is_first_in_field).alias("n_fields"),
            count_distinct("bib_id").alias("n_records"),
            count_if(_is_blank(value)).alias("n_blank"),
            count_distinct(value).alias("n_values"),
            F.max(F.length(value)).alias("max_length"),
        )
        .withColumn("record_share", col("n_records") / records.agg(count("*")).scalar())
    )


def resolve_linking_entries(records: DataFrame) -> DataFrame:
    """Resolve each linking field's $w to the other records with a matching 035$a.

    Each number is pre-aggregated to its record count and two smallest ``bib_id`` values, which is enough to
    exclude self-references. This avoids joining each entry to every matching record.
    """
    system_numbers = array_distinct(marc.record_subfield_values(["035"], "a"))
    targets = materialize(
        records.select("bib_id", explode(system_numbers).alias("target_number")).filter(
            "target_number <> ''"
        )
    )
    smallest_ids = top_per_group(targets, ["target_number"], ["bib_id"], 2).groupBy(
        "target_number"
    )
    target_summary = smallest_ids.agg(collect_list("bib_id").alias("smallest")).join(
        targets.groupBy("target_number").count(), "target_number"
    )
    linking_records = records.filter(
        arrays_overlap("datafields.tag", lit(list(LINKING_TAGS)))
    )
    entries = select_subfields(
        linking_records,
        "bib_id",
        system_numbers.alias("own"),
        tags=LINKING_TAGS,
        codes=["w"],
    )
    entries = entries.withColumns(
        {
            "target_number": col("value"),
            "is_owner": array_position("own", col("value")) > 0,
        }
    )
    return lookup_join(entries, target_summary, "target_number", "left").select(
        "bib_id",
        "field_pos",
        "sub_pos",
        "tag",
        "target_number",
        coalesce(col("count") - col("is_owner").cast("int"), lit(0)).alias("n_targets"),
        array_min(array_remove("smallest", col("bib_id"))).alias("target_bib_id"),
    )
