"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from pyspark.sql.functions import parse_json

from playledger.functions import documents, numbers, times
from playledger.sources.tasks import create_strict_decoder
from tests.support import at, create_df, collect_rows


def apply_column_function(spark, column_fn, values, data_type="string") -> dict:
    values = list(values)
    df = create_df(spark, f"n int, value {data_type}", enumerate(values))
    return {
        values[n]: result
        for n, result in collect_rows(df.select("n", column_fn("value")))
    }


def is_valid_json(text: str) -> bool:
    try:
        create_strict_decoder().decode(text)
    except ValueError:
        return False
    return True


def test_is_well_formed_matches_strict_parser_on_fuzzed_json(spark):
    rng = Random(0)
    valid_json = json.dumps(
        [{"a": [1.5e3, None, True], 'b"': {"c": "é\n\\"}}, {}, -0.0, "x"]
    )
    prefixes = [valid_json[:end] for end in range(len(valid_json) + 1)]
    mutations = [
        valid_json[:pos]
        + rng.choice('{}[],:"\\0-e. \t\n')
        + valid_json[pos + rng.randint(0, 1) :]
        for pos in rng.choices(range(len(valid_json) + 1), k=2_000)
    ]
    nonstandard_json = [
        "NaN",
        "[Infinity]",
        "{'a': 1}",
        "{a: 1}",
        "[1,]",
        "01",
        "/**/1",
        "﻿{}",
    ]
    nonstandard_json += ["{1.5: 2.5}", "[01.5]"]
    injection_cases = [
        '1,"more":2',
        "1}}",
        '{}},"sealed":{"a":1',
        "[] []",
        "null",
        " 7 ",
    ]
    texts = {*prefixes, *mutations, *nonstandard_json, *injection_cases}
    assert apply_column_function(spark, documents.is_well_formed, texts) == {
        t: is_valid_json(t) for t in texts
    }
    for rewrite in (documents.quote_fractions, documents.mark_strings):
        actual = apply_column_function(
            spark, lambda text: documents.is_well_formed(rewrite(text)), texts
        )
        assert actual == {t: is_valid_json(t) for t in texts}
    assert apply_column_function(spark, documents.is_well_formed, [None]) == {
        None: False
    }


def test_parse_objects_requires_array_of_objects(spark):
    expected = {
        "[]": [],
        '[{"a": 1},\n {"b": 2}]': [{"a": "1"}, {"a": None}],
        **dict.fromkeys(
            ['{"a": 1}', '[{"a": 1}, 2]', '[{"a": 1}, null]', "[[{}]]", '[""]']
        ),
    }
    parsed = apply_column_function(
        spark, lambda t: documents.parse_objects(t, "struct<a: string>"), expected
    )
    assert parsed == expected


def test_json_types(spark):
    expected = {
        "null": "null",
        "true": "boolean",
        '"1"': "string",
        "[{}]": "array",
        '{"a": []}': "object",
        **dict.fromkeys(["1", "1.5", "1e300"], "number"),
    }
    assert (
        apply_column_function(
            spark, lambda t: documents.json_type(parse_json(t)), expected
        )
        == expected
    )


def test_parse_counter_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1_000,
        "0.99999999999999999999": 0,
        "-29.99999999999999999999999e-1": -2,
        "+.5e-7": 0,
        "1.2345E2": 123,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1e30", "NaN", "1f", "0x10", "1,000", "", None]
        ),
    }
    assert apply_column_function(spark, numbers.parse_counter, expected) == expected


def test_parse_double_accepts_only_decimal_numbers(spark):
    expected = {
        "0.435": 0.435,
        "-3": -3.0,
        "2.5E-1": 0.25,
        "Infinity": None,
        "1d": None,
    }
    assert apply_column_function(spark, numbers.parse_double, expected) == expected


def test_as_int_returns_null_on_overflow(spark):
    expected = {
        2**31 - 1: 2**31 - 1,
        2**31: None,
        -(2**31): -(2**31),
        -(2**31) - 1: None,
    }
    assert apply_column_function(spark, numbers.as_int, expected, "bigint") == expected


def test_written_date_ignores_utc_offset(spark):
    expected = {
        "2023-12-30T23:30:00-05:00": date(2023, 12, 30),
        "2024-02-29 and more": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29T00:00:00Z", "2024-2-3", " 2024-02-03", "2024", ""]
        ),
    }
    assert apply_column_function(spark, times.written_date, expected) == expected


def test_parse_instant_requires_seconds_and_timezone(spark):
    expected = {
        "2024-03-04T05:30:00+05:30": at(),
        "2024-03-04T00:00:00.7001829Z": at(microseconds=700_182),
        **dict.fromkeys(
            ["2024-03-04T00:00:00", "2024-03-04T00:00Z", "2024-03-04T24:00:00Z"]
        ),
    }
    assert apply_column_function(spark, times.parse_instant, expected) == expected


def test_parse_stamp_requires_valid_date_and_time(spark):
    expected = {
        "20240304_235959": at(1, seconds=-1),
        "20240229_010203": at(-4, hours=1, minutes=2, seconds=3),
        "00010101_000000": datetime(1, 1, 1, tzinfo=timezone.utc),
        "99991231_000000": datetime(9999, 12, 31, tzinfo=timezone.utc),
        **dict.fromkeys(
            ["20230229_000000", "20241301_000000", "00000101_000000", "", None]
        ),
        **dict.fromkeys(
            ["20240304_240000", "20240304_006000", "20240304_000060", "2024030x_0"]
        ),
    }
    assert apply_column_function(spark, times.parse_stamp, expected) == expected


def test_timestamps_are_formatted_in_utc(spark):
    timestamp = at(hours=1, microseconds=250)

    def apply_to_timestamp(column_fn):
        return apply_column_function(spark, column_fn, [timestamp, None], "timestamp")

    assert apply_to_timestamp(times.iso_text) == {
        timestamp: "2024-03-04T01:00:00.000250+00:00",
        None: None,
    }
    assert apply_to_timestamp(times.stamp_text)[timestamp] == "20240304_010000"
    assert apply_to_timestamp(times.utc_day)[timestamp] == date(2024, 3, 4)
    assert apply_to_timestamp(lambda col: times.parse_stamp(times.stamp_text(col)))[
        timestamp
    ] == at(hours=1)


def test_run_time_treats_naive_datetime_as_utc():
    assert times.run_time(datetime(2024, 3, 4)) == at()
    eastern = timezone(timedelta(hours=-5))
    assert times.run_time(datetime(2024, 3, 3, 19, tzinfo=eastern)).date() == date(
        2024, 3, 4
    )
