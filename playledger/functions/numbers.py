"""Parse, cast and validate the counters and measures reported by the stats service."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    pmod,
    regexp_extract,
    rpad,
    when,
)

from playledger.functions.columns import ColumnOrName, column

INT_MAX = 2**31 - 1

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1f" and surrounding whitespace.
_DECIMAL_PATTERN = (
    r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]{1,3}))?\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def as_int(counter: ColumnOrName) -> Column:
    """Cast a counter to a 32-bit integer, returning null on overflow instead of wrapping."""
    # try_cast would work, but it throws and catches an exception for every out-of-range value.
    return when(column(counter).between(-INT_MAX - 1, INT_MAX), column(counter)).cast(
        "int"
    )


def is_valid_count(counter: ColumnOrName) -> Column:
    """Return whether a counter is non-negative and fits the warehouse's 32-bit integer type."""
    return column(counter).between(0, INT_MAX)


def valid_count_or_null(counter: ColumnOrName) -> Column:
    """Return the counter if it is in the valid range, otherwise null."""
    return when(is_valid_count(counter), column(counter))


def is_finite(measure: ColumnOrName) -> Column:
    """Return whether a measure is neither NaN nor infinite. Spark sorts NaN above every number."""
    return column(measure).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(measure: ColumnOrName) -> Column:
    """Return the measure if it is finite, otherwise null."""
    return when(is_finite(measure), column(measure))


def single_bit_mask(bit_index: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(bit_index, 64).cast("int")
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return finite_or_null(
        when(column(text).rlike(_DECIMAL_PATTERN), column(text)).try_cast("double")
    )


def parse_counter(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero.

    Truncation is done on the string, so nothing is rounded and counters beyond 2**53 stay exact.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    integer_length = length(integer_part) + coalesce(exponent.try_cast("int"), lit(0))
    truncated = concat(
        sign,
        lit("0"),
        rpad(concat(integer_part, fractional_part), integer_length, lit("0")),
    )
    value = column(text)
    return (
        when(value.rlike(_INTEGER_PATTERN), value)
        .when(value.rlike(_DECIMAL_PATTERN), truncated)
        .try_cast("bigint")
    )
