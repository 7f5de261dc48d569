"""Values too large to sum end no job, and numbers keep the form they were written in."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import rows_of

from navstream.operators import messages, parsing, profiling

FILE = "pageviews-20240304-050000-s00.gz"
NEXT = "pageviews-20240304-060000-s00.gz"
HUGE = 9_000_000_000_000_000_000


def records(spark, *lines):
    rows = [(name, i + 1, line) for i, (name, line) in enumerate(lines)]
    return parsing.accepted_records(spark.createDataFrame(rows, "source_file string, line_pos bigint, line string"))


def test_profile_sums(spark):
    lines = [(FILE, f"en A {HUGE} 1"), (FILE, f"en A {HUGE} 1"), (FILE, "en B 5 1"), (NEXT, "en B 7 1")]
    found = records(spark, *lines)
    totals = profiling.project_hour_totals(found).select("records", "views", "bytes")
    assert rows_of(totals) == [(1, 7, 1), (3, None, 3)]
    assert rows_of(profiling.top_pages_per_project(found)) == [("en", 1, "A", None), ("en", 2, "B", 12)]
    edges = spark.createDataFrame([("other-search", "B", "external", 10)], "prev string, curr string, type string, n bigint")
    traffic = profiling.page_traffic_report(found, edges).select("page", "views", "inbound")
    assert rows_of(traffic) == [("A", None, 0), ("B", 12, 10)]
    assert rows_of(profiling.trending_pages(found).select("page", "views", "previous_views", "gain")) == [("B", 7, 5, 2)]


@pytest.mark.parametrize(
    "value, project",
    [
        ('{"project":1.0,"x":{"project":1.00}}', "1.0"),
        ('{"x":[{"project":1.00}],"project" : 1.50 ,"note":"\\"project\\":1.500"}', "1.50"),
        ('{"project":"2.0","project":2.000}', "2.000"),
        ('{"note":"project","project":-3e2}', "-3e2"),
        ('{"project":{"project":1.0}}', '{"project":1}'),
    ],
)
def test_numbers_as_written(spark, value, project):
    row = (None, value.encode(), "t", 0, 0, dt.datetime(2024, 1, 1))
    table = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    assert [row.project for row in messages.clean_events(table).collect()] == [project]
