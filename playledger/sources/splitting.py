"""Split a snapshot body into the raw JSON text of each object.

Spark's JSON functions reserialize what they parse and return null for malformed documents.
Jobs that must preserve records verbatim use Python's JSON scanner instead.
"""

from __future__ import annotations

import re
from contextlib import suppress
from json import JSONDecoder

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playledger.sources.snapshots import STATUS_MALFORMED, STATUS_OK, STATUS_WRONG_SHAPE
from playledger.sources.tasks import ship_package_to_executors, create_strict_decoder

_JSON_WHITESPACE = " \t\n\r"
_ARRAY_START_PATTERN = re.compile(r"[ \t\n\r]*+\[[ \t\n\r]*+(?=\{)")
_SEPARATOR_PATTERN = re.compile(r"[ \t\n\r]*+,[ \t\n\r]*+(?=\{)")
_SPLIT_RESULT_TYPE = pa.struct(
    {"status": pa.string(), "objects": pa.list_(pa.string())}
)


def split_objects(body: Column, is_list: Column) -> Column:
    """Return a struct of the body's ``status`` and its ``objects`` up to the first parse error.

    The body is expected to be an array of objects if ``is_list``, and a single object otherwise.
    """

    def split_batch(bodies: pa.Array, is_list_flags: pa.Array) -> pa.Array:
        decoder = create_strict_decoder()
        pairs = zip(bodies.fill_null(b"").to_pylist(), is_list_flags.to_pylist())
        return pa.array(
            (_split_body(decoder, *pair) for pair in pairs), _SPLIT_RESULT_TYPE
        )

    ship_package_to_executors()
    split_udf = arrow_udf(split_batch, "struct<status: string, objects: array<string>>")
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call at each reference.
    return split_udf.asNondeterministic()(body.cast("binary"), is_list)


def _split_body(
    decoder: JSONDecoder, body: bytes, is_list: bool
) -> tuple[str, list[str]]:
    try:
        text = body.decode()
    except UnicodeDecodeError as error:
        return STATUS_MALFORMED, _split_body(decoder, body[: error.start], is_list)[1]

    objects, end = [], 0
    with suppress(ValueError, RecursionError):
        while is_list and (
            delimiter := (
                _SEPARATOR_PATTERN if objects else _ARRAY_START_PATTERN
            ).match(text, end)
        ):
            _, end = decoder.raw_decode(text, delimiter.end())
            objects.append(text[delimiter.end() : end])
        if objects and text[end:].strip(_JSON_WHITESPACE) == "]":
            return STATUS_OK, objects
        value = decoder.decode(text)
        if not is_list and isinstance(value, dict):
            return STATUS_OK, [text.strip(_JSON_WHITESPACE)]
        return STATUS_OK if is_list and value == [] else STATUS_WRONG_SHAPE, objects
    return STATUS_MALFORMED, objects
