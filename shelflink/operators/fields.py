"""Flatten nested records into field-level tables, and join field-level results back to the records."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    inline,
    isnull,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from shelflink.functions import links, marc
from shelflink.functions.arrays import (
    let,
    evaluate_once,
    evaluate_once_non_null,
    value_counts,
)
from shelflink.operators.joins import record_join

ColumnOrName = Column | str


def select_fields(
    records: DataFrame, *columns: ColumnOrName, tags: Sequence[str] | None = None
) -> DataFrame:
    """Explode to one row per datafield, with ``columns``, ``field_pos``, ``tag``, indicators and ``subfields``."""
    projected = records.select(*columns, "datafields")
    fields = projected.select(
        "*", posexplode("datafields").alias("field_pos", "field")
    ).drop("datafields")
    fields = fields.select("*", "field.*").drop("field")
    return fields if tags is None else fields.filter(col("tag").isin(list(tags)))


def select_subfields(
    records: DataFrame,
    *columns: ColumnOrName,
    tags: Sequence[str] | None = None,
    codes: Sequence[str] | None = None
) -> DataFrame:
    """Explode to one row per subfield, with its field's columns followed by ``sub_pos``, ``code`` and ``value``."""
    fields = select_fields(records, *columns, tags=tags)
    subfields = fields.select(
        "*", posexplode("subfields").alias("sub_pos", "subfield")
    ).drop("subfields")
    subfields = subfields.select("*", "subfield.*").drop("subfield")
    return (
        subfields if codes is None else subfields.filter(col("code").isin(list(codes)))
    )


def select_linked_fields(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the datafields that have a $0. This cheap prefilter avoids expensive link parsing for most fields."""
    return select_fields(records, *columns).filter(
        array_contains("subfields.code", "0")
    )


def select_authority_fields(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the datafields that have an authority ID, with that ID as ``lc_id``."""
    return select_linked_fields(records, *columns).withColumn(
        "lc_id", evaluate_once_non_null(links.lc_id("subfields"))
    )


def select_record_authorities(
    records: DataFrame, *columns: ColumnOrName, datafields: Column | str = "datafields"
) -> DataFrame:
    """Return one row per record and distinct ``lc_id``, with ``n_fields``. Deduplicates without a shuffle."""
    return records.select(
        *columns, inline(value_counts(links.lc_ids(datafields), "lc_id", "n_fields"))
    )


def count_authority_usage(
    records: DataFrame, *group_cols: str, datafields: Column | str = "datafields"
) -> DataFrame:
    """Compute ``n_records`` and ``n_fields``, grouped by ``group_cols`` and ``lc_id``."""
    usage = select_record_authorities(records, *group_cols, datafields=datafields)
    return usage.groupBy(*group_cols, "lc_id").agg(
        count("*").alias("n_records"), F.sum("n_fields").alias("n_fields")
    )


def select_heading_fields(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the heading fields, with ``heading_type``, ``heading_text`` and ``lc_id`` (null if unlinked)."""
    heading = struct(
        marc.heading_type("tag").alias("heading_type"),
        marc.heading_text("subfields").alias("heading_text"),
        links.lc_id("subfields").alias("lc_id"),
    )
    fields = select_fields(records, *columns, tags=marc.HEADING_TAGS)
    return fields.withColumn("heading", evaluate_once(heading)).select(
        *fields.columns, "heading.*"
    )


def attach_to_records(
    records: DataFrame,
    key: Sequence[str],
    fields: DataFrame,
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Join field-level results back to their records, as a map from ``field_pos`` to ``value``.

    ``key`` must uniquely identify a record, so that each group is bounded by the size of one record.
    """
    entries = collect_list(struct("field_pos", value))
    return record_join(
        records,
        fields.groupBy(*key).agg(map_from_entries(entries).alias(output_col)),
        key,
        "left",
    )


def edit_marked_fields(
    map_col: str, edit: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``edit(subfields, value)`` to each datafield with a value in ``map_col`` (see ``attach_to_records``)."""

    def edit_field(field: Column, value: Column) -> Column:
        return when(value.isNull(), field).otherwise(
            field.withField("subfields", edit(field["subfields"], value))
        )

    datafields = transform(
        "datafields",
        lambda field, pos: let(
            try_element_at(map_col, pos), partial(edit_field, field)
        ),
    )
    return when(isnull(map_col), col("datafields")).otherwise(datafields)
