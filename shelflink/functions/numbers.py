"""Validate and normalize ISBNs, ISSNs and OCLC numbers for use as join keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    pmod,
    regexp_extract,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from shelflink.functions.arrays import let, nested_literal, sum_over

_ISBN_10_PATTERN = r"^[0-9]{9}[0-9X]\z"
_ISBN_13_PATTERN = r"^[0-9]{13}\z"
_ISSN_PATTERN = r"^[0-9]{7}[0-9X]\z"
_OCLC_NUMBER_PATTERN = r"^\(OCoLC\)[a-z]*0*([1-9][0-9]*)\z"


def _normalize_identifier(value: Column) -> Column:
    """Truncate the value at the first space, remove hyphens and uppercase any "x"."""
    return translate(substring_index(value, " ", 1), "x-", "X")


def _weighted_sum(digits: Column, weights: Iterable[int]) -> Column:
    """Return the weighted sum of the leading digits, treating X as 10."""

    def apply_weight(weight: Column, index: Column) -> Column:
        return weight * instr(lit("123456789X"), substr(digits, index + 1, lit(1)))

    return sum_over(
        transform(nested_literal(list(weights), "array<int>"), apply_weight),
        lambda product: product,
    )


def _passes_modulus_11(digits: Column, length: int) -> Column:
    return _weighted_sum(digits, range(length, 0, -1)) % 11 == 0


def _append_check_digit(digits: Column) -> Column:
    """Append the check digit to the first 12 digits of an ISBN-13."""
    return concat(digits, pmod(-_weighted_sum(digits, [1, 3] * 6), 10).cast("string"))


def normal_isbn(value: Column) -> Column:
    """Normalize an ISBN-10 or ISBN-13 to 13 digits. Return null if it is invalid."""

    def normalize(isbn: Column) -> Column:
        is_valid_isbn13 = isbn.rlike(_ISBN_13_PATTERN) & (
            _append_check_digit(substring(isbn, 1, 12)) == isbn
        )
        is_valid_isbn10 = isbn.rlike(_ISBN_10_PATTERN) & _passes_modulus_11(isbn, 10)
        converted_isbn = _append_check_digit(concat(lit("978"), substring(isbn, 1, 9)))
        return when(is_valid_isbn13, isbn).when(is_valid_isbn10, converted_isbn)

    return let(_normalize_identifier(value), normalize)


def normal_issn(value: Column) -> Column:
    """Normalize an ISSN to 8 characters. Return null if it is invalid."""
    return let(
        _normalize_identifier(value),
        lambda issn: when(
            issn.rlike(_ISSN_PATTERN) & _passes_modulus_11(issn, 8), issn
        ),
    )


def has_isbn_format(value: Column) -> Column:
    """Check whether the value matches the ISBN format, without validating the check digit."""
    return _normalize_identifier(value).rlike(f"{_ISBN_10_PATTERN}|{_ISBN_13_PATTERN}")


def has_issn_format(value: Column) -> Column:
    """Check whether the value matches the ISSN format, without validating the check digit."""
    return _normalize_identifier(value).rlike(_ISSN_PATTERN)


def union_number(value: Column) -> Column:
    """Extract the OCLC number, without leading zeros, from a 035$a such as ``(OCoLC)ocm0042``; null if no match."""
    return let(
        regexp_extract(value, _OCLC_NUMBER_PATTERN, 1),
        lambda digits: when(digits != "", digits),
    )
