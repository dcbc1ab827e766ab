"""Helpers for higher-order array functions, where Spark has no aliases or common subexpression elimination."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    exists,
    explode,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

ColumnTransform = Callable[[Column], Column]


def let(value: Column, body: ColumnTransform) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it any number of times.

    Aggregating over an empty array passes the initial value to the finish function without copying it.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def evaluate_once(value: Column) -> Column:
    """Project ``value`` so that downstream filters reuse the result instead of re-evaluating the expression."""
    return explode(array(value))


def evaluate_once_non_null(value: Column) -> Column:
    """Like ``evaluate_once``, but drop rows where ``value`` is null."""
    return explode(F.filter(array(value), lambda item: isnotnull(item)))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type from Python lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def empty_if_null(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def contains_value(items: Column | str, value: Column) -> Column:
    """Check whether any item equals ``value``; never null. Much faster than ``array_contains`` inside a lambda."""
    return coalesce(exists(items, lambda item: item == value), lit(False))


def first_of_each(items: Column, keys: Column) -> Column:
    """Deduplicate by the parallel ``keys`` array, keeping the first item per key and all items with a null key."""

    def is_first_occurrence(_: Column, index: Column) -> Column:
        key = get(keys, index)
        return isnull(key) | (
            size(F.filter(keys, lambda other_key, i: (i < index) & (other_key == key)))
            == 0
        )

    return F.filter(items, is_first_occurrence)


def first_where(items: Column | str, predicate: ColumnTransform) -> Column:
    """Return the first item matching ``predicate``, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def count_where(items: Column | str, predicate: ColumnTransform) -> Column:
    """Count the items matching ``predicate``. Return 0 for a null array."""
    return array_size(F.filter(empty_if_null(items), predicate))


def sum_over(items: Column | str, func: ColumnTransform) -> Column:
    """Return the integer sum of ``func`` applied to each item, or 0 for a null array."""
    return aggregate(empty_if_null(items), lit(0), lambda acc, item: acc + func(item))


def value_counts(items: Column, item_field: str, count_field: str) -> Column:
    """Return an (item, count) struct for each distinct item. Sorting keeps this fast for long arrays."""

    def run_length_encode(sorted_items: Column, ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            run_length = end - coalesce(get(ends, i - 1), lit(-1))
            return struct(
                get(sorted_items, end).alias(item_field), run_length.alias(count_field)
            )

        return transform(ends, encode_run)

    def find_run_ends(sorted_items: Column) -> Column:
        end_indices = transform(
            sorted_items,
            lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
        )
        return array_compact(end_indices)

    return let(
        sort_array(items),
        lambda arr: let(find_run_ends(arr), lambda ends: run_length_encode(arr, ends)),
    )


def flat_map(items: Column | str, func: ColumnTransform) -> Column:
    """Apply ``func`` to each item and flatten the results. Null arrays are treated as empty."""
    return flatten(
        transform(empty_if_null(items), lambda item: empty_if_null(func(item)))
    )


def map_non_null(items: Column | str, func: ColumnTransform) -> Column:
    """Apply ``func`` to each item and drop null results."""
    mapped = transform(empty_if_null(items), lambda item: func(item))
    return F.filter(mapped, lambda item: isnotnull(item))
