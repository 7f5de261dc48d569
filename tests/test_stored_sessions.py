"""The session table and the session stream under odd settings, restarts and oversized values."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from table_checks import rows_of

from navstream.operators import messages as M
from navstream.operators import parsing as P
from navstream.plans import loads
from navstream.sources import warehouse as W
from navstream.sources.topic import ENVELOPE_SCHEMA
from navstream.streaming import sessions as live

START = dt.datetime(2024, 1, 1)
RAW = "raw string, source_file string, line_number bigint, ingested_at timestamp, source_partition int"
HUGE = 9_000_000_000_000_000_000


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def publish(spark, topic: str, events: list[tuple[str, int]], offset: int) -> None:
    """One file of made-up pageview messages."""
    rows = [
        (b"P", json.dumps({"project": project, "views": 1}).encode(), "pv", 0, offset + i, minute(at))
        for i, (project, at) in enumerate(events)
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    time.sleep(1.1)


def session_rows(spark, table: str) -> list[tuple]:
    return rows_of(W.read_session_table(spark, table).select("project", "session_start", "events", "origin"))


def stored(spark, table: str, batch: str, rows: list[tuple[str, int, str | None]]) -> None:
    schema = "project string, session_start timestamp, session_end timestamp, events long, total_views long, total_bytes long, loaded_at timestamp, origin string"
    made = [(p, minute(m), minute(m + 10), 1, 1, 1, START, origin) for p, m, origin in rows]
    W.append_batch(spark.createDataFrame(made, schema), table, batch)


def test_late_row_is_left_out_beside_one_on_time(spark, scratch):
    topic, table = os.path.join(scratch, "topic"), os.path.join(scratch, "sessions")
    for offset, events in enumerate([[("en", 0)], [("en", 60)], [("fr", 60)], [("en", 30), ("en", 39), ("en", 48)], [("zz", 300)], [("zz", 301)]]):
        publish(spark, topic, events, 10 * offset)
    live.stream_sessions(spark, table, os.path.join(scratch, "ckpt"), topic_path=topic, max_per_trigger=1)
    got = [row for row in session_rows(spark, table) if row[0] == "en"]
    assert got == [("en", minute(0), 1, "stream"), ("en", minute(39), 2, "stream"), ("en", minute(60), 1, "stream")]


def test_stream_from_latest_reads_only_what_arrives_later(spark, scratch):
    topic, table, ckpt = (os.path.join(scratch, x) for x in ("topic", "sessions", "ckpt"))
    publish(spark, topic, [("old", 0), ("old", 1)], 0)
    live.stream_sessions(spark, table, ckpt, topic_path=topic, start="latest")
    publish(spark, topic, [("new", 5), ("new", 6), ("end", 100)], 2)
    live.stream_sessions(spark, table, ckpt, topic_path=topic, start="latest")
    assert session_rows(spark, table) == [("new", minute(5), 2, "stream")]


def test_truncate_works_under_dynamic_overwrite(spark, scratch):
    table = os.path.join(scratch, "sessions")
    stored(spark, table, "import", [("en", 0, "stream")])
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        W.truncate_sessions(spark, table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert session_rows(spark, table) == []


def test_reseed_removes_every_earlier_seed_row(spark, scratch):
    table = os.path.join(scratch, "sessions")
    stored(spark, table, "seed", [("a", 0, "seed")])
    stored(spark, table, "import", [("b", 0, "seed"), ("c", 0, "stream"), ("d", 0, None)])
    live.replace_seed_rows(spark, table, spark.createDataFrame([], RAW))
    assert [row[0] for row in session_rows(spark, table)] == ["c", "d"]


def test_adopted_seed_rows_can_be_replaced(spark, scratch):
    old, table = os.path.join(scratch, "old"), os.path.join(scratch, "sessions")
    stored(spark, old, "x", [("seeded", 3, None)])
    sessions = W.read_session_table(spark, old).drop("origin", "batch_key")
    odd_start = sessions.selectExpr("'streamed' project", "session_start + interval 1 second session_start", "* except (project, session_start)")
    live.adopt_sessions(spark, sessions.unionByName(odd_start), table)
    assert {(row[0], row[3]) for row in session_rows(spark, table)} == {("seeded", "seed"), ("streamed", "stream")}
    live.replace_seed_rows(spark, table, spark.createDataFrame([], RAW))
    assert [row[0] for row in session_rows(spark, table)] == ["streamed"]


def test_numbers_keep_their_text_and_repeated_keys_their_last_value(spark):
    values = ['{"project": 1.50, "page": 1e2}', '{"project": 1.0, "page": 10}', '{"project": "a", "project": "b"}']
    rows = [(None, value.encode(), "pv", 0, i, START) for i, value in enumerate(values)]
    events = M.clean_events(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).select("offset", "project", "page")
    assert rows_of(events) == [(0, "1.50", "1e2"), (1, "1.0", "10"), (2, "b", None)]
    lines = spark.createDataFrame([("f", 1, '{"project": "a", "project": "b", "views": 1}')], "source_file string, line_pos long, line string")
    assert rows_of(P.parse_pageviews(lines).select("project", "views", "reject_reason")) == [("b", 1, None)]


def test_publishing_again_reports_its_own_rows(spark, scratch):
    dumps, topic = os.path.join(scratch, "dumps"), os.path.join(scratch, "topic")
    spark.createDataFrame([("en A 1 2",), ("en B 1 2",), ("bad",)], "value string").write.text(dumps)
    assert [loads.publish_pageviews(spark, dumps, topic) for _ in range(2)] == [2, 2]
