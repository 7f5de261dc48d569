"""Dump-line numbering, parsing, validation and profiling on hand-written lines."""

from __future__ import annotations

import json

import pytest

from table_checks import rows_of
from navstream.operators import parsing as P
from navstream.operators import profiling as prof

# Made-up dump lines covering each parse rule.
F2 = [
    "en Main_Page 10 0",
    "de Zwei  Worte 3 50",
    "",
    '"" Orphan 1 0',
    '"fr" Paris 2 10',
    "en Short 5",
    "en Bad x 0",
    '{"project":"en","page":"Main_Page","views":4,"bytes":100}',
    '{"project":"en","title":"T","views":"7","bytes":"9"}',
    '{"project":null,"page":"X","bytes":2.5}',
]

# Odd lines: white space of several kinds, JSON that is not an object, trailing text, big numbers.
ODD = [
    "　\t en A　B 1 2\r",
    "   ",
    "​",
    '{"project":"en","page":"P","views":1,"bytes":2} trailing',
    "[1,2]",
    '"just text"',
    "en Big 1 99999999999999999999",
    "en Wide 1 ０",
    "en Under 1_000 5",
    "en Signed -3 +4",
    '{"views": 1e2, "bytes": true, "project": 5}',
    " ",
]


def lines_df(spark, rows, name="pageviews-20240304-010000-s00.gz"):
    data = [(name, i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "source_file string, line_pos bigint, line string")


@pytest.fixture(scope="module")
def f2(spark):
    return lines_df(spark, F2)


def test_number_lines_skips_blank(f2):
    got = rows_of(P.number_lines(f2))
    assert [r[2] for r in got] == list(range(1, 10))
    assert got[2][1] == 4 and got[2][3] == '"" Orphan 1 0'


def test_number_lines_across_blocks(spark):
    rows = [("f", i, "" if i % 3 == 0 else f"x{i}") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "source_file string, line_pos bigint, line string")
    got = P.number_within(
        df.filter("line != ''"), ["source_file"], "line_pos", "line_number", block_rows=7
    ).orderBy("line_pos")
    numbers = [r.line_number for r in got.collect()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_parse_pageviews_f2(f2):
    got = rows_of(P.parse_pageviews(f2))
    by_line = {r[1]: r[2:] for r in got}
    assert by_line[1] == ("en", "Main_Page", 10, 0, None)
    assert by_line[2] == ("de", "Zwei Worte", 3, 50, None)
    assert by_line[3] == (None, "Orphan", 1, 0, None)
    assert by_line[4] == ("fr", "Paris", 2, 10, None)
    assert by_line[5] == (None, None, None, None, "too_few_fields")
    assert by_line[6] == (None, None, None, None, "bad_integer")
    assert by_line[7] == ("en", "Main_Page", 4, 100, None)
    assert by_line[8] == ("en", None, None, None, None)
    assert by_line[9] == (None, "X", None, None, None)


def test_parse_odd_lines(spark):
    got = {r[1]: r[2:] for r in rows_of(P.parse_pageviews(lines_df(spark, ODD)))}
    assert len(got) == 10  # the white-space-only lines have no number; zero-width space is text
    assert got[1] == ("en", "A B", 1, 2, None)
    assert got[2][-1] == "too_few_fields"  # zero-width space alone
    assert got[3] == (None, None, None, None, "too_few_fields")  # trailing text: not JSON, two tokens
    assert got[4][-1] == "not_object"
    assert got[5][-1] == "not_object"
    assert got[6][-1] == "bad_integer"
    assert got[7][-1] == "bad_integer"
    assert got[8][-1] == "bad_integer"
    assert got[9] == ("en", "Signed", -3, 4, None)
    assert got[10] == (None, None, None, None, None)


def test_zero_width_space_is_not_blank(spark):
    got = rows_of(P.number_lines(lines_df(spark, ["​"])))
    assert len(got) == 1


def test_parse_rejects_f2(f2):
    (row,) = rows_of(P.parse_rejects(f2))
    assert row[1:7] == (9, 7, 2, 1, 1, 0)
    assert row[7] == ("en Short 5", "en Bad x 0")


def test_raw_keeps_json_and_builds_text_objects(f2):
    recs = {r.line_number: r for r in P.accepted_records(f2, numbered=True).selectExpr("line_number", "to_json(raw) AS raw").collect()}
    assert json.loads(recs[8].raw) == {"project": "en", "title": "T", "views": "7", "bytes": "9"}
    assert json.loads(recs[3].raw) == {"project": None, "page": "Orphan", "views": 1, "bytes": 0}


def test_profile_f2(f2):
    recs = P.accepted_records(f2)
    comp = {r[0]: r[1:] for r in rows_of(prof.field_completeness(recs))}
    assert comp["project"] == (7, 7, 100.0)
    assert comp["page"][:2] == (7, 6)
    assert comp["views"][:2] == (7, 6)
    assert comp["bytes"] == (7, 7, 100.0)
    assert rows_of(prof.profile_totals(recs)) == [(7, 160, round(160 / 7, 6))]
    assert rows_of(prof.profile_top_projects(recs)) == [(1, "en", 3), (2, None, 2), (3, "de", 1), (4, "fr", 1)]
    assert rows_of(prof.profile_top_pages(recs)) == [
        (1, "Main_Page", 2),
        (2, "Orphan", 1),
        (3, "Paris", 1),
        (4, "X", 1),
        (5, "Zwei Worte", 1),
    ]


def test_profile_totals_empty(spark):
    recs = P.accepted_records(lines_df(spark, ["", "x"]))
    assert rows_of(prof.profile_totals(recs)) == [(0, 0, None)]
    assert {r[0]: r[3] for r in rows_of(prof.field_completeness(recs))} == {
        "bytes": 0.0,
        "page": 0.0,
        "project": 0.0,
        "views": 0.0,
    }


def test_encode_messages_key(f2):
    got = {r[1]: r[2] for r in rows_of(P.encode_messages(P.accepted_records(f2, numbered=True)))}
    assert got[8] == "T" and got[1] == "Main_Page"


def test_project_hour_totals(f2):
    import datetime as dt

    got = rows_of(prof.project_hour_totals(P.accepted_records(f2)))
    assert {r[0] for r in got} == {dt.datetime(2024, 3, 4, 1, 0)}
    assert (dt.datetime(2024, 3, 4, 1, 0), "en", 3, 14, 100) in got


def test_head_rows_limit(spark):
    lines = [f"en P{i} 1 1" for i in range(30)] + ["bad"]
    got = rows_of(P.head_rows(lines_df(spark, ["bad"] + lines)))
    assert [r[1] for r in got] == list(range(2, 22))
