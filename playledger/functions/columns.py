"""Small helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    transform,
    trim,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating ``value`` only once per row."""
    return transform(array(value), func)[0]


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(column(denominator) > 0, column(numerator) / column(denominator))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. Spaces are not trimmed."""
    return column(text).isNotNull() & (column(text) != "")


def is_non_blank(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty after trimming spaces."""
    return column(text).isNotNull() & (trim(text) != "")


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email, returning null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def make_unique_name(name: str, columns: Iterable[str]) -> str:
    """Append underscores to ``name`` until it collides with none of ``columns``, ignoring case."""
    existing_names = {col_name.lower() for col_name in columns}
    while name.lower() in existing_names:
        name += "_"
    return name
