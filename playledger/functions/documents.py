"""Strict JSON parsing: a body is valid only if it is exactly one well-formed value.

On its own, ``from_json`` ignores trailing content, accepts an object where the schema declares an
array and returns partially parsed rows. The body is therefore wrapped in an envelope, between two
random sentinel keys. The parsed keys match the sentinels exactly only if the body is one complete
value. This takes a single pass and stays in the JVM.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    map_keys,
    map_values,
    nvl2,
    regexp_replace,
    schema_of_variant,
    substring,
    try_validate_utf8,
    when,
)

from playledger.functions.columns import ColumnOrName, column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Shared by all rows, because the parser copies its symbol table for every new field name.
_SENTINELS = [secrets.token_hex(8) for _ in range(2)]

# Maps Spark variant types to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

_STRING_TAIL_PATTERN = r'''(?:[^"\\]++|\\.)*+"'''
_FRACTION_HINT_PATTERN = r"[.eE][+-]?\d++\s*+[,}]"
_NEXT_FRACTION_PATTERN = (
    rf"""\G((?:"{_STRING_TAIL_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def is_well_formed(body: ColumnOrName) -> Column:
    """Return whether the body is exactly one JSON value of any type. Never returns null."""
    return _parse_with_sentinels(
        body, "string", lambda is_valid, _: coalesce(is_valid, lit(False))
    )


def parse_document(body: ColumnOrName, value_type: str) -> Column:
    """Parse the body as ``value_type``, returning null on malformed JSON or a schema mismatch."""
    return _parse_with_sentinels(body, value_type, when)


def parse_objects(body: ColumnOrName, object_type: str) -> Column:
    """Parse an array of ``object_type``, returning null unless the body is an array of objects."""
    return _parse_with_sentinels(
        body,
        f"array<{object_type}>",
        lambda is_valid, items: when(is_valid & forall(items, isnotnull), items),
    )


def quote_fractions(body: ColumnOrName) -> Column:
    """Quote each JSON number that has a fractional part or an exponent.

    When reading such a number as a string, the parser reformats it from a double. Quoting preserves
    the original text and does not change whether the body is well-formed.
    """
    quoted = regexp_replace(try_validate_utf8(body), _NEXT_FRACTION_PATTERN, '$1"$2"')
    return when(column(body).rlike(_FRACTION_HINT_PATTERN), quoted).otherwise(
        column(body)
    )


def mark_strings(body: ColumnOrName) -> Column:
    """Prefix every JSON string and key with ``s``, for use with :func:`get_marked_json_type`."""
    return regexp_replace(
        try_validate_utf8(body), f'"({_STRING_TAIL_PATTERN}?)', '"s$1'
    )


def get_marked_json_type(text: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string after :func:`mark_strings`."""
    type_by_prefix = {
        "s": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }
    type_map = create_map(
        *(lit(item) for pair in type_by_prefix.items() for item in pair)
    )
    return coalesce(
        type_map[left(text, lit(1))], nvl2(text, lit("number"), lit("null"))
    )


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    map_args = [
        lit(item)
        for spark_type, json_name in _JSON_TYPES.items()
        for item in (spark_type[:4], json_name)
    ]
    return create_map(*map_args)[substring(schema_of_variant(variant), 1, 4)]


def _parse_with_sentinels(
    body: ColumnOrName,
    value_type: str,
    build_result: Callable[[Column, Column], Column],
) -> Column:
    start_key, end_key = _SENTINELS
    prefix = f'{{"sealed":{{"{start_key}":'
    suffix = f',"{end_key}":null}}}}'
    # Validate UTF-8 first: the parser would decode different invalid bytes to the same character.
    envelope = concat(lit(prefix), try_validate_utf8(body), lit(suffix))

    def unwrap_envelope(parsed: Column) -> Column:
        keys_match = map_keys(parsed["sealed"]) == lit(_SENTINELS)
        value = get(map_values(parsed["sealed"]), 0)
        return build_result(parsed["error"].isNull() & keys_match, value)

    schema = f"sealed map<string, {value_type}>, error string"
    return let(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope)
