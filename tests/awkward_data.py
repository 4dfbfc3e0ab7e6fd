"""Generate small input tables by sampling edge-case values.

All ids, addresses, names and malformed documents here are synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from playledger.schemas import INPUT_TABLES, MEDIA_FIELDS
from tests.support import create_arrow_table, at

MEDIA_IDS = [
    *(
        "m1",
        "M1",
        "m1 ",
        " ",
        "007",
        "7",
        "_hidden",
        "..",
        "50%2F",
        "a:b*[c]",
        "k=v",
        "é😀",
        "￮",
    ),
    *('x","payload":1', "long" * 13, "longer" * 50),
]
VISITOR_KEYS = [
    None,
    "",
    " ",
    "V1",
    "v1 ",
    "é😀",
    "￮",
    "k" * 201,
    *(f"v{n}" for n in range(25)),
]
COUNTERS = [
    None,
    -1,
    0,
    0,
    1,
    1,
    2,
    3,
    50,
    60,
    100,
    2**31 - 1,
    2**31,
    -(2**31) - 1,
    2**53 + 1,
]
MEASURES = [None, math.nan, math.inf, -math.inf, -0.5, 0.0, 0.25, 0.25, 1.0, 1.5, 20.0]
JSON_NUMBERS = [
    *COUNTERS,
    *(12.7, -12.7, 1e30, "7", "-3.9", "n/a", "", "NaN", "1f", True, [1], {"a": 1}),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "0000-00-00T00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-02-29",
    ),
    *("2024-02-20T10:00:00", "2024-02-20T10:00:00Z\n", " 2024-02-20T10:00:00Z"),
    "2024-2-3T10:00:00Z",
    *(
        "2024-02-18T23:30:00-05:00",
        "2024-02-19T04:30:00.000Z",
        "2024-02-19T10:00:00+05:30",
    ),
    *("2024-02-21T04:30:00Z", "2024-02-23T04:30:00.000001Z", "2023-12-31T23:59:59Z"),
    *(f"2024-03-{day:02}T12:00:00Z" for day in (1, 2, 4, 7, 11, 17, 18)),
]
VISITOR_STRING_VALUES = {
    "visitor_key": VISITOR_KEYS,
    "country": [None, "", "  ", "DE", "de", " DE", "FR"],
    "created_at": TIMESTAMP_STRINGS,
    "last_active_at": [*TIMESTAMP_STRINGS, "t" * 51],
    "browser": [None, "Lark", "Lark", "lark", 'a"}\\,{\n', "😀" * 100, "b" * 100 + " "],
    "browser_version": [
        None,
        "",
        "9",
        "9.1",
        "10.0.1",
        "010.2",
        "1234567890.1",
        "x.1",
        "9\n",
    ],
    "platform": [None, "desk", "desk", "pad"],
    "visitor_name": [None, "Ana", "n" * 200],
}
INVALID_BODIES = [
    *("", " ", "null", "7", '"x"', "<html>"),
    *('{"a": 1', "[{}] x", "[{}]]", "{}{}", "[1]", "[null]"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table that still satisfy its data contract."""
    rng = Random(seed)
    listed_ids = [None, "", "unknown", "m1", *MEDIA_IDS[:-2], MEDIA_IDS[-1]]
    return {
        "media_list": [{"media_id": media_id} for media_id in listed_ids],
        "api_responses": _with_duplicates(rng, _generate_responses(rng)),
        "raw_files": _generate_raw_files(rng),
        "run_state": _generate_run_state(rng),
        "media_records": _with_duplicates(rng, _generate_media_records(rng)),
        "visitor_records": _with_duplicates(rng, _generate_visitor_records(rng)),
        "staged_media": _with_duplicates(rng, _generate_staged_rows(rng, 20)),
        "staged_visitors": _with_duplicates(rng, _generate_staged_rows(rng, 35)),
        "staged_facts": _with_duplicates(rng, _generate_staged_rows(rng, 60)),
        "erasure_requests": _with_duplicates(rng, _generate_erasure_requests()),
        "relanded_files": _generate_raw_files(rng),
    }


def write(rows_by_table: Mapping[str, list[dict]], data_dir: Path) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_visitor(rng: Random, counters: list = COUNTERS) -> dict:
    visitor = {
        name: rng.choice(values) for name, values in VISITOR_STRING_VALUES.items()
    }
    key_index = VISITOR_KEYS.index(visitor["visitor_key"])
    email = f"p{key_index // 3}@example.org" if key_index < 15 else None
    return visitor | {
        "ip": rng.choice([None, "", "192.0.2.1", f"198.51.100.{key_index // 2}"]),
        "visitor_email": rng.choice(
            [None, "", "  ", email, email and f" {email.upper()}"]
        ),
        "is_mobile": rng.choice([None, True, False]),
        "load_count": rng.choice(counters),
        "play_count": rng.choice([0, None, -1] if key_index % 5 == 0 else counters),
    }


def _generate_snapshot_metadata(rng: Random, media_id: str, day: int) -> dict:
    seconds = rng.choice([0, 21_600, 21_600, 21_601, 22_200, 22_201, 86_399])
    snapshot_ts = at(day, seconds=seconds)
    delay = timedelta(hours=rng.choice([0, 0, 0, 1, 1.01, 200, -0.0001]))
    return {
        "media_id": media_id,
        "snapshot_ts": snapshot_ts,
        "landed_at": snapshot_ts + delay,
    }


def _generate_visitor_records(rng: Random) -> list[dict]:
    records = []
    for media_id in MEDIA_IDS[1:]:
        for _ in range(rng.choice([1, 2, 25])):
            metadata = _generate_snapshot_metadata(rng, media_id, rng.randint(-10, 13))
            records += [
                metadata | _generate_visitor(rng) for _ in range(rng.choice([1, 2, 12]))
            ]
    shuffled = rng.sample(records, len(records))
    return [record | {"record_id": index} for index, record in enumerate(shuffled)]


def _generate_media_records(rng: Random) -> list[dict]:
    values_by_field = {
        name: MEASURES if dtype == "double" else COUNTERS
        for name, dtype in MEDIA_FIELDS.items()
    }
    records = {}
    for media_id in MEDIA_IDS[:-1]:
        play_count = rng.choice([0, 80, 950])
        for day in range(rng.randint(-21, -10), rng.randint(9, 14)):
            play_count += rng.choice([0, 3, 3, 4, 5, 5, 5, 6, 90, -20])
            for _ in range(rng.choice([0, *[1] * 8, 2, 3])):
                metadata = _generate_snapshot_metadata(rng, media_id, day)
                fields = {
                    name: rng.choice(values) for name, values in values_by_field.items()
                }
                overrides = {"play_count": play_count} if rng.random() < 0.9 else {}
                records[media_id, metadata["snapshot_ts"]] = (
                    metadata | fields | overrides
                )
    return list(records.values())


def _generate_json_object(rng: Random, entity: str) -> dict:
    if entity == "media":
        fields = {name: rng.choice(JSON_NUMBERS) for name in MEDIA_FIELDS}
    else:
        fields = _generate_visitor(rng, JSON_NUMBERS)
        fields["is_mobile"] = rng.choice([None, True, False, "true", "TRUE", 1])
    fields |= {
        "media_id": "decoy",
        "Play_Count": 1,
        "nested": {"play_count": 9, "x": [None]},
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.85}


def _generate_body(rng: Random, entity: str, size: int) -> str:
    if rng.random() < 0.2:
        return rng.choice([*INVALID_BODIES, "[]", "{}", "[{}]"])
    objects = [
        _generate_json_object(rng, entity)
        for _ in range(1 if entity == "media" else size)
    ]
    payload = objects[0] if entity == "media" else objects
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_raw_files(rng: Random) -> list[dict]:
    invalid_paths = [
        "notes.txt",
        "media/m1/20240230_060000.json",
        "media//20240304_060000.json",
    ]
    invalid_paths += [
        "Media/m1/20240304_060000.json",
        "media/m1/20240304_060000.json.tmp",
    ]
    invalid_paths += [
        "media/m1/x/20240304_060000.json",
        "media/m1/20240304_060000.json\n",
    ]
    files = {
        path: {"file_path": path, "landed_at": at(), "body": "{}"}
        for path in invalid_paths
    }
    for _ in range(150):
        entity = rng.choice(["media", "visitors"])
        metadata = _generate_snapshot_metadata(
            rng, rng.choice(MEDIA_IDS), rng.randint(14, 17)
        )
        path = f"{entity}/{metadata['media_id']}/{metadata['snapshot_ts']:%Y%m%d_%H%M%S}.json"
        body = _generate_body(rng, entity, rng.randint(0, 6))
        files[path] = metadata | {"file_path": path, "body": body}
    return list(files.values())


def _generate_erasure_requests() -> list[dict]:
    keys = [None, "", " ", "v1 ", "v20", "unknown", None, None]
    emails = [
        None,
        "",
        "  ",
        None,
        " P1@Example.org ",
        "unknown",
        "p3@example.org",
        None,
    ]
    identifiers = (
        {"visitor_key": key, "visitor_email": email} for key, email in zip(keys, emails)
    )
    return [
        row | {"request_id": index, "requested_at": at()}
        for index, row in enumerate(identifiers)
    ]


def _generate_run_state(rng: Random) -> list[dict]:
    timestamps = [
        None,
        5,
        "never",
        "2024-03-20T06:00:00Z",
        "2024-03-21T11:40:00.700182+05:30",
    ]
    bodies = [
        *INVALID_BODIES[:3],
        "{}",
        *(json.dumps({"last_run": ts}) for ts in timestamps * 2),
    ]
    return [
        {"media_id": media_id, "body": rng.choice(bodies)} for media_id in MEDIA_IDS[2:]
    ]


def _generate_responses(rng: Random) -> list[dict]:
    def generate_attempts(
        media_id: str, run_ts: datetime, endpoint: str, page: int, size: int
    ) -> list:
        request = {
            "media_id": media_id,
            "run_ts": run_ts,
            "endpoint": endpoint,
            "page": page,
        }
        return [
            request
            | {
                "attempt": attempt,
                "status": rng.choice([*[200] * 9, 304, 400, 429, 503, None]),
                "elapsed_ms": rng.choice([None, 5, 5, 20, rng.randint(0, 900)]),
                "body": (
                    _generate_body(rng, endpoint, size) if rng.random() < 0.95 else None
                ),
            }
            for attempt in range(5)
            if rng.random() < 0.85
        ]

    responses = []
    for run_ts in (at(17, hours=6), at(17, hours=9, microseconds=250), at(18, hours=6)):
        for media_id in MEDIA_IDS:
            page_sizes = rng.choice(
                [[0], [3], [2, 100], [5], [100, 0], [100, 101, 4, 100], [100]]
            )
            responses += generate_attempts(media_id, run_ts, "media", 1, 1)
            for page, size in enumerate(page_sizes, start=1):
                responses += generate_attempts(media_id, run_ts, "visitors", page, size)
    return responses


def _generate_staged_rows(rng: Random, num_rows: int) -> list[dict]:
    """Generate rows with the columns of all three staged tables."""
    visitors = [_generate_visitor(rng, COUNTERS[:12]) for _ in range(num_rows)]
    return [
        visitor
        | {
            "media_id": rng.choice(MEDIA_IDS),
            "visitor_id": visitor["visitor_key"],
            "first_seen_at": visitor["created_at"],
            "date": rng.choice([None, at().date(), at(-40).date()]),
            "play_rate": rng.choice(MEASURES),
            "total_watch_time": rng.choice(MEASURES),
            "ingested_at": rng.choice([at(-25), at(-24, microseconds=120)]),
            "engagement_id": index,
        }
        for index, visitor in enumerate(visitors)
    ]
