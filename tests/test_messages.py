"""Topic operators on hand-made messages and against DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from table_checks import duck, rows_of
from navstream.functions import json as J
from navstream.operators import messages as M
from navstream.sources.tables import read_table

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2024, 1, 1, 0, 0)


def msgs(spark, rows):
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "pv", p, o, T0 + dt.timedelta(minutes=m))
        for (p, o, k, v, m) in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


# Made-up messages: objects, a double-encoded payload, a non-object and malformed JSON.
F3 = [
    (0, 0, "A", '{"project":"en","page":"A","views":1,"bytes":2}', 0),
    (1, 0, None, '{"project":"de"}', 1),
    (0, 1, "", '"{\\"project\\":\\"fr\\"}"', 2),
    (1, 1, "B", '{"page":"B"}', 3),
    (2, 0, None, "[1,2]", 4),
    (2, 1, None, "not json", 5),
]


@pytest.fixture(scope="module")
def f3(spark):
    return msgs(spark, F3)


def test_decode(f3):
    got = {(r.partition, r.offset): r for r in M.decode_messages(f3).selectExpr("*", "to_json(value) AS j").collect()}
    assert got[(0, 1)].key is None and got[(1, 0)].key is None and got[(0, 0)].key == "A"
    assert got[(0, 1)].j == '"{\\"project\\":\\"fr\\"}"'
    assert got[(2, 1)].malformed and not got[(2, 0)].malformed


def test_unwrap(f3):
    got = {(r.partition, r.offset): json.loads(r.j) for r in M.unwrap_payloads(f3).selectExpr("*", "to_json(record) AS j").collect()}
    assert set(got) == {(0, 0), (1, 0), (0, 1), (1, 1)}
    assert got[(0, 1)] == {"project": "fr"}


def test_clean_events(f3):
    got = rows_of(M.clean_events(f3).drop("event_ts"))
    assert got == [(0, 0, "en", "A", 1, 2), (1, 0, "de", None, 0, 0)]


def test_clean_events_lenient_types(spark):
    rows = [
        (0, 0, None, '{"project": 5, "page": true, "views": "7", "bytes": 2.5}', 0),
        (0, 1, None, '{"project": "", "views": null}', 0),
        (0, 2, None, '{"project": null}', 0),
    ]
    got = rows_of(M.clean_events(msgs(spark, rows)).drop("event_ts"))
    assert got == [(0, 0, "5", "true", 0, 0), (0, 1, "", None, 0, 0)]


def test_message_counts(f3):
    assert rows_of(M.message_counts(f3)) == [("pv", 0, 2), ("pv", 1, 2), ("pv", 2, 2)]


def test_late_messages_across_blocks(spark):
    rows = [(0, o, None, "{}", m) for o, m in enumerate([0, 30, 10, 14, 31, 5, 40, 20])]
    df = msgs(spark, rows)
    base = df.select("topic", "partition", "offset", "timestamp")
    got = M.running_max_before(base, ["topic", "partition"], "offset", "timestamp", "seen", block_rows=3)
    seen = {r.offset: r.seen for r in got.collect()}
    assert seen[0] is None and seen[5] == T0 + dt.timedelta(minutes=31)
    late = {r.offset: r.lag_ms for r in M.late_messages(df).collect()}
    assert late == {2: 20 * 60000, 3: 16 * 60000, 5: 26 * 60000, 7: 20 * 60000}


def test_trend_fit_single_hour(spark):
    rows = [(0, 0, None, '{"project":"en","views":4}', 0), (0, 1, None, '{"project":"en","views":6}', 10)]
    got = rows_of(M.hourly_views_trend_fit(M.clean_events(msgs(spark, rows))))
    assert got == [("en", 1, 0.0, 10.0, 10.0)]


def test_trend_fit_fills_gaps(spark):
    rows = [(0, 0, None, '{"project":"en","views":3}', 0), (0, 1, None, '{"project":"en","views":9}', 180)]
    ((project, hours, slope, intercept, forecast),) = rows_of(M.hourly_views_trend_fit(M.clean_events(msgs(spark, rows))))
    # y = 3, 0, 0, 9 at x = 0..3
    assert hours == 4 and slope == pytest.approx(1.8) and intercept == pytest.approx(0.3)
    assert forecast == pytest.approx(7.5)


def test_approx_distinct_pages_within_five_percent(spark, sf001):
    events = M.clean_events(read_table(spark, sf001, "topic_messages"))
    exact = {r[0]: r[1] for r in duck(sf001, M.CLEAN_EVENTS_SQL + " SELECT project, count(DISTINCT page) FROM ev WHERE project IS NOT NULL GROUP BY project")}
    for project, _, est in M.approx_distinct_pages_per_project(events).collect():
        assert abs(est - exact[project]) <= 0.05 * exact[project]


def test_number_types_are_told_from_one_look_at_the_type(spark):
    types = ["BIGINT", "DECIMAL(3,2)", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT", "STRING", "BOOLEAN", "VOID", "OBJECT<a: INT>", "ARRAY<INT>"]
    is_number = J.is_number_type(F.col("found_type"))
    assert str(is_number).count("found_type") == 1  # finding out a value's type costs as much as reading it
    got = spark.createDataFrame([(t,) for t in [*types, None]], "found_type string").select("found_type", is_number).collect()
    assert dict(map(tuple, got)) == {t: i < 7 for i, t in enumerate(types)} | {None: None}
