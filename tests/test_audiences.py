"""Tests for identity resolution, lead export and erasure, with hand-computed expected results.

All names, IP addresses and emails are synthetic.
"""

from __future__ import annotations

import csv
from itertools import product

from playledger.audiences import queries
from playledger.sources.tables import read_table, table_path
from tests import awkward_data
from tests.support import at, record, collect_rows, get_file_mtimes


def test_links_visitors_transitively_by_email_and_ip_except_widely_shared_ips(ask):
    identifiers = [
        ("c", " X@example.org", None),
        ("b", "x@example.org", "home"),
        ("a", "", "home"),
    ]
    identifiers += [(f"v{n}", " ", "office") for n in range(6)]
    records = [
        record(0, key, visitor_email=email, ip=ip) for key, email, ip in identifiers
    ]
    unlinked = [(f"v{n}", f"v{n}", 1) for n in range(6)]
    linked = [(key, "a", 3) for key in "abc"]
    assert ask("visitor_identities", visitor_records=records) == linked + unlinked


def test_groups_videos_by_shared_visitors_ignoring_empty_keys(ask):
    visitors_by_media = {"c": ["u", ""], "b": ["u", "v"], "a": ["v"], "x": ["", None]}
    records = [
        record(0, key, media_id=m)
        for m, keys in visitors_by_media.items()
        for key in keys
    ]
    linked = [(m, "a", 3, 2) for m in "abc"]
    assert ask("media_audience_groups", visitor_records=records) == [
        *linked,
        ("x", "x", 1, 0),
    ]


def test_attributes_visitor_key_only_to_email_of_latest_record(ask):
    records = [
        record(1, "moved", 0, visitor_email="a@example.org", play_count=50),
        record(2, "moved", 1, visitor_email=" "),
        record(
            3,
            "phone",
            1,
            visitor_email="A@example.org ",
            play_count=2,
            visitor_name="Old",
        ),
        record(
            4, "desk", 2, visitor_email="a@example.org", play_count=-1, country="DE"
        ),
        record(5, "", 3, visitor_email="b@example.org"),
    ]
    assert ask("export_leads", visitor_records=records * 2) == [
        ("a@example.org", None, "DE", 2, 0, 2, at(0))
    ]


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    special_chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é😀", "\0"]
    names = [None, *{"".join(chars) for chars in product(special_chars, repeat=3)}]
    emails = [f"{name}{n}".lower().strip(" ") for n, name in enumerate(names)]
    contacts = zip(emails, names)
    records = [
        record(0, email, visitor_email=email, visitor_name=name)
        for email, name in contacts
    ]
    data_dir = awkward_data.write({"visitor_records": records}, tmp_path)
    for _ in range(2):
        exported_df = queries.export_leads(spark, data_dir, f"{tmp_path}/leads")
    assert collect_rows(exported_df, "email", "visitor_name") == sorted(
        zip(emails, names)
    )

    [path] = tmp_path.glob("leads/*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        actual = {row["email"]: row["visitor_name"] for row in csv.DictReader(csv_file)}
    assert actual == {email: name or "" for email, name in zip(emails, names)}


def test_erasure_follows_email_links_one_hop_and_preserves_other_data(spark, tmp_path):
    retained_json = '{"visitor_key": "friend", "visitor_email": "new@example.org",\n "n": 1.10, "x": {}}'
    erased_json = '{"visitor_key": "linked", "visitor_email": "OLD@example.org "}'
    bodies = {
        "visitors/m/list.tmp": f'[{erased_json}, {retained_json}, {{"visitor_key": "named"}}, {{}}]',
        "visitors/m/gone.json": f"[{erased_json}]",
        "visitors/m/kept.json": f" [ {retained_json} ] ",
        "visitors/m/cut.json": f"[{erased_json}",
        "media/m/cut.json": "{",
    }
    visitors = [
        ("linked", "new@example.org"),
        ("friend", "new@example.org"),
        ("Named", ""),
        ("", ""),
    ]
    visitors += [(None, "old@example.org"), ("friend", None)]
    tables = {
        "erasure_requests": [
            (1, "named", ""),
            (2, "", " old@Example.org"),
            (3, None, None),
        ],
        "raw_files": [(path, at(), body) for path, body in bodies.items()],
        "visitor_records": [
            record(0, key, visitor_email=email) for key, email in visitors
        ],
        "staged_visitors": [("named",)],
        "staged_facts": [("m", "linked"), ("m", None), ("m", None)],
    }
    source_dir = awkward_data.write(tables, tmp_path)
    output_dir = f"{tmp_path}/clean"
    mtimes_before = get_file_mtimes(source_dir)
    assert collect_rows(queries.erase_visitors(spark, source_dir, output_dir)) == [
        ("raw_files", "visitors/m/cut.json", None, None, None),
        ("raw_files", "visitors/m/gone.json", 1, 0, 0),
        ("raw_files", "visitors/m/kept.json", 0, 1, 1),
        ("raw_files", "visitors/m/list.tmp", 2, 2, 1),
        ("staged_facts", "m", 1, 2, 0),
        ("staged_visitors", "all", 1, 0, 0),
        ("visitor_records", "m", 2, 4, 3),
    ]
    assert dict(
        collect_rows(read_table(spark, output_dir, "raw_files"), "file_path", "body")
    ) == {
        "visitors/m/list.tmp": f"[{retained_json},{{}}]",
        "visitors/m/gone.json": "[]",
        "visitors/m/kept.json": f" [ {retained_json} ] ",
        "media/m/cut.json": "{",
    }
    assert get_file_mtimes(source_dir).items() >= mtimes_before.items()

    requests_df = read_table(spark, source_dir, "erasure_requests")
    requests_df.write.parquet(table_path(output_dir, "erasure_requests"))
    assert set(
        collect_rows(queries.erase_visitors(spark, output_dir), "erased_rows")
    ) == {(0,)}
